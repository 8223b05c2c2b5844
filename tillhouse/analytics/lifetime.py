"""Lifetime sales totals per SKU, updated incrementally from the CDC feed one day at a time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, timestamp_millis, unix_millis

from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.times import day_start, local_day
from tillhouse.operators.changes import (
    get_distinct_changes,
    is_allowed_topic,
    get_typed_inserts,
)
from tillhouse.operators.orders import with_event_time
from tillhouse.operators.relational import all_not_null
from tillhouse.schemas import DB_CHANGES, ORDER_DETAIL
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Commit, Table


def totals_table(root: Location) -> Table:
    """Return the table of per-SKU totals: line count, units, amount, and first and last sale times."""
    return Table(root, _aggregate_totals)


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("sku_id").agg(
        F.sum("line_ct").alias("line_ct"),
        total("units").alias("units"),
        money_total("amount").alias("amount"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )


def _lines_to_totals(order_lines: DataFrame) -> DataFrame:
    return with_event_time(order_lines.filter(all_not_null("sku_id"))).select(
        "sku_id",
        lit(1).alias("line_ct"),
        col("sku_num").alias("units"),
        col("split_total_amount").alias("amount"),
        col("create_time").alias("first_time"),
        col("create_time").alias("last_time"),
    )


def initialize_totals(table: Table, order_detail: DataFrame) -> None:
    """Run a one-time backfill of the totals from order lines that predate the CDC feed."""
    order_lines = order_detail.select(
        "id", "sku_id", "sku_num", "split_total_amount", "create_time"
    ).distinct()
    table.append(_lines_to_totals(order_lines), Commit("start"))


def merge_day(table: Table, captured: DataFrame, day: date) -> None:
    """Merge the order lines captured on ``day`` into the totals, without reading older lines.

    The table stores a high-water mark (the last merged ``seq``) for each day. A rerun therefore adds only
    records captured since the last merge, and is a no-op if the day was already complete.
    """
    start, end = (
        timestamp_millis(lit(day_start(boundary)))
        for boundary in (day, day + timedelta(days=1))
    )
    records = captured.filter(
        (col("captured_at") >= start) & (col("captured_at") < end)
    )
    high_water_mark = (
        table.manifest().commits.get(str(day)) if table.manifest() else None
    )
    if high_water_mark is not None:
        records = records.filter(col("seq") > high_water_mark)
    last_seq = records.agg(F.max("seq")).first()[0]
    if last_seq is not None:
        order_lines = get_typed_inserts(
            get_distinct_changes(records, "order_detail"), ORDER_DETAIL
        )
        table.append(_lines_to_totals(order_lines), Commit(str(day), last_seq))


def merge_sku_totals(
    spark: SparkSession,
    *,
    table: str,
    captured: str,
    start_from: str | None = None,
    day: date | None = None
) -> DataFrame:
    """Update lifetime sales per SKU from one day of the CDC feed, or from all days if none is given.

    ``start_from`` is the path to the order lines that predate the feed.
    """
    totals = totals_table(Location(spark, table))
    if start_from:
        initialize_totals(totals, spark.read.schema(ORDER_DETAIL).parquet(start_from))
    changes = (
        spark.read.schema(DB_CHANGES)
        .parquet(captured)
        .filter(is_allowed_topic(tables=["order_detail"]))
    )
    capture_days = (
        [day]
        if day
        else changes.agg(collect_set(local_day(unix_millis("captured_at")))).first()[0]
    )
    for capture_day in sorted(capture_days):
        merge_day(totals, changes, capture_day)
    return totals.read()
