"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

import json
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillhouse.streaming.runner import Runner

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet file or directory in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def to_row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count rows for order-independent comparison, rounding floats to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(f"{value:.10g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual = to_row_multiset(actual)
    expected = to_row_multiset(expected)
    extra = actual - expected
    missing = expected - actual
    assert not extra and not missing, (
        f"{extra.total()} unexpected rows, such as {list(extra)[:3]}; "
        f"{missing.total()} missing, such as {list(missing)[:3]}"
    )


def assert_matches_sql(
    actual: DataFrame, sql: str, data_dir: str, ignore: Iterable[str] = ()
) -> None:
    """Assert that column names, types and rows match the DuckDB result. Values in ``ignore`` columns are skipped."""
    expected = connect_duckdb(data_dir).sql(sql)
    actual_schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in actual.dtypes
    ]
    assert actual_schema == list(zip(expected.columns, map(str, expected.types)))
    compared_columns = [name for name in actual.columns if name not in ignore]
    assert_same_rows(
        actual.select(*compared_columns), expected.select(*compared_columns).fetchall()
    )


def published(runner: Runner, topic: str) -> list[dict]:
    return [
        json.loads(record.value)
        for record in runner.broker.read(topic).sort("seq", "value").collect()
    ]


def published_seqs(runner: Runner, topic: str) -> list[int]:
    return sorted(record.seq for record in runner.broker.read(topic).collect())
