"""Streaming jobs that compute the dashboard's real-time metrics.

The ranking, ticker and estimate jobs emit results immediately and update them later, so they accept arbitrarily late
data. Their state grows without bound unless ``allowed_disorder`` is set, in which case older rows are dropped and
reported.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, from_csv
from pyspark.sql.types import StructType

from tillhouse.analytics import estimates
from tillhouse.functions.documents import decode_trusted
from tillhouse.functions.numbers import money_total
from tillhouse.functions.times import to_interval_string, event_time_to_epoch_ms
from tillhouse.operators import orders
from tillhouse.operators.dimensions import SKUS, dimensions_at
from tillhouse.operators.measures import click_measures, build_order_measures
from tillhouse.operators.relational import top_n_per_group
from tillhouse.operators.summaries import (
    WINDOW,
    aggregate_by_window,
    window_bounds,
    window_day,
)
from tillhouse.operators.visitors import filter_timestamped_views
from tillhouse.schemas import (
    LONG,
    ORDER_DETAIL,
    ORDER_INFO,
    select_fields,
    build_schema,
)
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Table, create_empty_df
from tillhouse.sources.topics import Broker, is_topic, to_json_records
from tillhouse.streaming import names
from tillhouse.streaming.lanes import plan_lanes
from tillhouse.streaming.orders import facts
from tillhouse.streaming.runner import Job, Runner
from tillhouse.streaming.summaries import store_windows
from tillhouse.streaming.traffic import read_page_views

_CSV_SCHEMA = "id BIGINT, name STRING"


def count_views(
    runner: Runner,
    *,
    table: str,
    views: str = names.PAGE_LOG,
    window: timedelta = WINDOW,
    allowed_disorder: timedelta = timedelta(seconds=11),
) -> None:
    """Count page views per window. Rows that arrive after their window is finalized are dropped and reported."""
    job = runner.job("count-views")
    views_df = read_page_views(
        job, views, lambda df: filter_timestamped_views(df).select("seq", "ts")
    )
    counts_df = aggregate_by_window(
        job.watermarked(views_df, allowed_disorder),
        window,
        [],
        count("*").alias("pv_ct"),
    )
    store_windows(
        job,
        counts_df,
        lambda df: df.select(*window_bounds(), "pv_ct", window_day()),
        table,
    )


def count_csv_rows(
    runner: Runner,
    *,
    lines: str,
    output: str = names.RUNNING_COUNTS,
    row_schema: str = _CSV_SCHEMA,
    key: str = "id",
) -> None:
    """Read CSV lines from a topic or directory and publish each key's running count ``ct`` in update mode."""
    job = runner.job("count-csv-rows")
    raw_df = (
        job.in_order(lines)
        if is_topic(lines)
        else job.files(lines, build_schema("value"), "text")
    )
    parsed_df = raw_df.select(from_csv("value", row_schema).alias("row")).select(
        "row.*"
    )
    job.publish(
        to_json_records(parsed_df.groupBy(key).agg(count("*").alias("ct")), output),
        "update",
    )


def read_latest_counts(
    broker: Broker,
    topic: str = names.RUNNING_COUNTS,
    row_schema: str = _CSV_SCHEMA,
    key: str = "id",
) -> DataFrame:
    """Return the latest count for each key from the updates published by :func:`count_csv_rows`."""
    updates_df = decode_trusted(
        broker.read(topic),
        select_fields(StructType.fromDDL(row_schema), key).add("ct", LONG),
    )
    return updates_df.groupBy(key).agg(F.max("ct").alias("ct"))


def rank_hot_skus(
    runner: Runner,
    *,
    table: str,
    views: str = names.PAGE_LOG,
    limit: int = 5,
    window: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=10),
    allowed_disorder: timedelta | None = None,
) -> None:
    """Incrementally maintain a table of the top N SKUs by click count in each sliding window.

    Counts only increase, so a window's new top N can be computed from its previous top N and the newly clicked SKUs.
    """
    job = runner.job("rank-hot-skus")
    counts_df = (
        job.expiring(read_page_views(job, views, click_measures), allowed_disorder)
        .groupBy(
            F.window(
                "event_time", to_interval_string(window), to_interval_string(slide)
            ),
            "sku_id",
        )
        .agg(count("*").alias("click_ct"))
        .withColumns(
            {
                "start_ms": event_time_to_epoch_ms(col("window.start")),
                "end_ms": event_time_to_epoch_ms(col("window.end")),
            }
        )
        .select(*window_bounds(), "sku_id", "click_ct", window_day())
    )

    def get_top_skus(df: DataFrame) -> DataFrame:
        latest_df = df.groupBy("stt", "edt", "sku_id", "dt").agg(
            F.max("click_ct").alias("click_ct")
        )
        ranked_df = top_n_per_group(
            latest_df, "stt", [desc("click_ct"), asc("sku_id")], limit
        )
        return ranked_df.select("stt", "edt", "rank_no", "sku_id", "click_ct", "dt")

    rankings_table = Table(runner.location(table), get_top_skus, max_writes=1).create(
        get_top_skus(counts_df).schema
    )
    job.evict_with_next_delivery()
    job.each_batch(
        lambda batch: rankings_table.append(batch["counts"], batch.commit),
        "update",
        counts=counts_df,
    )


def _join_order_lines(
    job: Job,
    headers: str,
    lines: str,
    allowed_disorder: timedelta | None,
    lanes: int | None,
) -> DataFrame:
    return orders.join_lines(
        job.watermarked(
            orders.with_event_time(facts(job, headers, ORDER_INFO)), allowed_disorder
        ),
        job.watermarked(
            orders.with_event_time(facts(job, lines, ORDER_DETAIL)), allowed_disorder
        ),
        lanes=plan_lanes(job, headers, lines, lanes),
    )


def tick_sales(
    runner: Runner,
    *,
    table: str,
    headers: str = names.ORDER_INFO,
    lines: str = names.ORDER_DETAIL,
    allowed_disorder: timedelta | None = None,
    lanes: int | None = None,
) -> None:
    """Maintain the daily running sales total at ten-second granularity. Late orders update the stored totals."""
    job = runner.job("tick-sales")
    sales_df = build_order_measures(
        _join_order_lines(job, headers, lines, allowed_disorder, lanes)
    ).select("ts", "amount")

    def sum_by_window(df: DataFrame) -> DataFrame:
        windowed_df = aggregate_by_window(
            df, WINDOW, [], money_total("amount").alias("window_amount")
        )
        return windowed_df.select(*window_bounds(), "window_amount", window_day())

    ticker_table = Table(runner.location(table), _compute_running_totals, max_writes=1)
    ticker_table.create(
        _compute_running_totals(
            sum_by_window(create_empty_df(runner.spark, sales_df.schema))
        ).schema
    )
    job.each_batch(
        lambda batch: ticker_table.append(sum_by_window(batch["sales"]), batch.commit),
        sales=sales_df,
    )


def _compute_running_totals(windows: DataFrame) -> DataFrame:
    """Compute running totals per day. A day has at most 8,640 windows, so each partition fits in one task."""
    amounts_df = windows.groupBy("dt", "stt").agg(
        money_total("window_amount").alias("window_amount")
    )
    running_total = F.sum("window_amount").over(Window.partitionBy("dt").orderBy("stt"))
    return amounts_df.withColumn(
        "running_amount",
        running_total.cast(amounts_df.schema["window_amount"].dataType),
    )


def estimate_brand_orders(
    runner: Runner,
    *,
    table: str,
    dimensions: str,
    headers: str = names.ORDER_INFO,
    lines: str = names.ORDER_DETAIL,
    allowed_disorder: timedelta | None = None,
    lanes: int | None = None,
) -> None:
    """Maintain fixed-size sketches for approximate distinct counts of orders and buyers per brand and day."""
    job = runner.job("estimate-brand-orders")
    read_dimension = dimensions_at(runner.location(dimensions))
    sales_df = _join_order_lines(job, headers, lines, allowed_disorder, lanes).select(
        "ts", "sku_id", "order_id", "user_id"
    )
    sketch_table = Table(runner.location(table), estimates.merge_brand_sketches)
    sketch_table.create(
        estimates.build_brand_sketches(sales_df, read_dimension(SKUS)).schema
    )
    job.each_batch(
        lambda batch: sketch_table.append(
            estimates.build_brand_sketches(batch["sold"], read_dimension(SKUS)),
            batch.commit,
        ),
        sold=sales_df,
    )


def read_brand_estimates(table: Location) -> DataFrame:
    """Return the current estimates from a table maintained by :func:`estimate_brand_orders`."""
    return estimates.estimate_brand_counts(
        Table(table, estimates.merge_brand_sketches).read()
    )
