"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries named ``*_stream`` run the actual streaming job over all available input in a fresh scratch
directory and return its output. The accompanying ``<QUERY>_SQL`` constant is the equivalent query in
DuckDB SQL; the tests compare the two results.
"""
