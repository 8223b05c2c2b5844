"""Batch analytics on the warehouse: user journeys, sales, audits, approximate aggregates, graphs and models."""
