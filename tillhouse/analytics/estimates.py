"""Approximate aggregates computed from sketches, whose size is bounded regardless of data volume."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tillhouse.functions.times import local_day
from tillhouse.operators.dimensions import lookup, sku_hierarchy_columns
from tillhouse.operators.relational import all_not_null
from tillhouse.operators.visitors import filter_timestamped_views

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14


def _event_date() -> Column:
    return local_day(col("ts")).alias("dt")


def build_device_sketches(views: DataFrame) -> DataFrame:
    """Return the view count and a HyperLogLog sketch of device ids per day and channel."""
    groups = filter_timestamped_views(views).groupBy(
        _event_date(), col("common.ch").alias("ch")
    )
    # Hash the id first: sketches skip empty strings, but '' is a valid device id.
    device_sketch = hll_sketch_agg(xxhash64("mid"), _HLL_PRECISION)
    return groups.agg(count("*").alias("pv_ct"), device_sketch.alias("devices"))


def estimate_active_devices(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate daily and trailing ``days``-day active devices per channel from :func:`build_device_sketches` output."""
    is_current_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy(date_add("dt", col("age")).alias("dt"), "ch")
        .agg(
            F.sum(when(is_current_day, col("pv_ct"))).alias("pv_ct"),
            F.sum(when(is_current_day, hll_sketch_estimate("devices"))).alias(
                "day_devices"
            ),
            hll_sketch_estimate(hll_union_agg("devices")).alias("week_devices"),
        )
        .filter(all_not_null("pv_ct"))
    )


def build_brand_sketches(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Return the joined order line count and HyperLogLog sketches of orders and buyers per day and brand."""
    lines_with_brand = lookup(
        lines, "sku_id", skus, tm_id=sku_hierarchy_columns()["tm_id"]
    )
    return lines_with_brand.groupBy(_event_date(), "tm_id").agg(
        count("*").alias("line_ct"),
        hll_sketch_agg("order_id", _HLL_PRECISION).alias("orders"),
        hll_sketch_agg("user_id", _HLL_PRECISION).alias("buyers"),
    )


def merge_brand_sketches(sketches: DataFrame) -> DataFrame:
    """Merge :func:`build_brand_sketches` output into one row per day and brand."""
    return sketches.groupBy("dt", "tm_id").agg(
        F.sum("line_ct").alias("line_ct"),
        *[hll_union_agg(name).alias(name) for name in ("orders", "buyers")],
    )


def estimate_brand_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct order and buyer counts from :func:`build_brand_sketches` output."""
    order_count = hll_sketch_estimate("orders")
    buyer_count = hll_sketch_estimate("buyers")
    return sketches.select(
        "dt",
        "tm_id",
        "line_ct",
        order_count.alias("order_est"),
        buyer_count.alias("buyer_est"),
    )


def estimate_dwell_quantiles(views: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time per day and page, with a relative rank error of at most ``1 / accuracy``."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "page.during_time", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        filter_timestamped_views(views)
        .filter(col("page.during_time").isNotNull())
        .groupBy(_event_date(), col("page.page_id").alias("page_id"))
        .agg(
            count("*").alias("view_ct"),
            *[quantiles[i].alias(f"p{p}_ms") for i, p in enumerate(percentiles)],
        )
    )


def find_frequent_words(
    words: DataFrame, min_support: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Return words with a relative frequency of at least ``min_support``, counted to within ``error`` of the total.

    Words up to ``2 * error`` below the threshold may also be returned. Each task keeps one
    frequent-items sketch, whose count error is at most 3.5 * total / sketch size.
    """
    top_k = int(1 / (min_support - 2 * error)) + 1
    max_items_tracked = int(3.5 / error)
    top_words = call_function(
        "approx_top_k", col("word"), lit(top_k), lit(max_items_tracked)
    )
    candidates = words.agg(
        top_words.alias("top"), count("word").alias("total_ct")
    ).select(inline("top"), "total_ct")
    frequent_words = candidates.filter(
        col("count") >= (min_support - error) * col("total_ct")
    )
    return frequent_words.select(
        col("item").alias("keyword"), col("count").alias("ct_est"), "total_ct"
    )
