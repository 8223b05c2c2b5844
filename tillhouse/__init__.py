"""A real-time e-commerce data warehouse built on Spark.

Ingests clickstream logs and a database change data capture (CDC) feed, and produces cleaned topics,
dimension tables, ten-second window aggregates and dashboard reports.
"""
