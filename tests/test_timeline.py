"""Tests comparing Timeline with plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, when

from tests.comparing import assert_same_rows
from tillhouse.operators.timeline import (
    SLICE_ROWS_SETTING,
    Timeline,
    running_max,
    running_sum,
)
from tillhouse.session import configured


@pytest.fixture
def rows(spark):
    """Return skewed rows, split equally among a hot key with a constant timestamp, the null key and many small keys."""
    bucket = col("id") % 3
    return spark.range(6_000).select(
        when(bucket == 0, -1).when(bucket == 1, col("id") % 500).alias("key"),
        when(bucket == 0, 0).otherwise(F.hash("id") % 50).alias("ts"),
        "id",
        when(col("id") % 11 == 0, F.hash("id", lit(1)).cast("bigint")).alias("value"),
    )


@pytest.mark.parametrize("slice_rows", [2, 100, 1_000_000])
def test_running_aggregates_are_independent_of_slice_size(spark, rows, slice_rows):
    with configured(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        timeline = Timeline.of(rows, ["key"], ["ts", "id"])
    value = col("value")
    actual_df = timeline.with_earlier(
        total=running_sum(value),
        peak=running_max(value),
        previous=timeline.latest("value"),
    ).rows

    window = Window.partitionBy("key").orderBy("ts", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    assert_same_rows(
        actual_df.select("id", "total", "peak", "previous.value"),
        rows.select(
            "id",
            F.sum(value).over(preceding),
            F.max(value).over(preceding),
            lag(value).over(window),
        ),
    )


def test_skewed_keys_are_split_into_bounded_window_partitions(spark, rows):
    with configured(spark, {SLICE_ROWS_SETTING: "100"}):
        sliced_df = Timeline.of(rows, ["key"], ["ts", "id"]).rows
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] <= 200
    )
    assert {
        row.key for row in sliced_df.filter("is_cut").select("key").distinct().collect()
    } == {-1, None}
