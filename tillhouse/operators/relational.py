"""Skew-tolerant relational helpers."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, struct

MAX_BROADCAST_ROWS = 1_000_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return reduce(and_, [col(name).isNotNull() for name in columns])


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate that has one row per key, using null-safe equality.

    AQE splits a skewed partition only if both sides come directly from the join's own shuffle. An aggregate
    on the same keys would reuse its existing partitioning, leaving the hot key in one task.
    Joining on a struct of the keys forces a separate shuffle; a small side is still broadcast.
    """
    value_columns = [name for name in agg_df.columns if name not in keys]
    keyed = agg_df.select(struct(*keys).alias("summary_key"), *value_columns)
    return df.join(keyed, struct(*keys) == col("summary_key"), how).drop("summary_key")


def broadcast_if_small(df: DataFrame, row_count_bound: int) -> DataFrame:
    """Add a broadcast hint if a guaranteed upper bound on the row count is small enough. Assumes narrow rows."""
    return broadcast(df) if row_count_bound <= MAX_BROADCAST_ROWS else df


def top_n_per_group(
    df: DataFrame, partition_by: str, order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group with ``rank_no``. Spark applies a partial limit before the shuffle."""
    ranked = df.withColumn(
        "rank_no",
        row_number().over(Window.partitionBy(partition_by).orderBy(*order_by)),
    )
    return ranked.filter(col("rank_no") <= limit)
