"""Column expressions for timestamps, numeric parsing, JSON and business metrics. None of them use Python UDFs."""
