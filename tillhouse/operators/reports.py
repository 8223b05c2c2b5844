"""Dashboard reports. Each returns per-day results for the dates in its input summary."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    max_by,
    when,
)

from tillhouse.functions.dashboard import source_weight, visit_ratios
from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.times import extract_hour_string
from tillhouse.operators.dimensions import DimensionSource, with_province
from tillhouse.operators.measures import VISITOR_COUNTS
from tillhouse.operators.relational import top_n_per_group, union_all
from tillhouse.schemas import MONEY_SUM


def _pad_days(df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add a row of nulls for each day so that days without data are still reported."""
    date_spine = explode(array(*map(lit, days)).cast("array<date>")).alias("dt")
    return (
        union_all(df, df.sparkSession.range(1, numPartitions=1).select(date_spine))
        if days
        else df
    )


def gmv(product_stats: DataFrame, always: Sequence[date] = ()) -> DataFrame:
    """Return daily gross merchandise value. Days in ``always`` that have no orders are reported as 0."""
    sales = product_stats.filter(col("order_ct") > 0).select("dt", "order_amount")
    return (
        _pad_days(sales, always)
        .groupBy("dt")
        .agg(money_total("order_amount").alias("gmv"))
    )


def _get_top_sellers(
    product_stats: DataFrame,
    key_col: str,
    name_col: str,
    limit: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Return the top groups by positive order amount. A group renamed during the day uses its latest name."""
    totals = (
        product_stats.filter(col("order_ct") > 0)
        .groupBy("dt", key_col)
        .agg(
            max_by(name_col, "stt").alias(name_col),
            money_total("order_amount").alias("order_amount"),
            *extra_aggs,
        )
        .filter(col("order_amount") > 0)
    )
    ranked = top_n_per_group(
        totals, "dt", [desc("order_amount"), asc_nulls_last(key_col)], limit
    )
    return ranked.select("dt", "rank_no", *totals.columns[1:])


def top_brands(product_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top brands by order amount."""
    return _get_top_sellers(product_stats, "tm_id", "tm_name", limit)


def top_categories(product_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top categories by order amount."""
    return _get_top_sellers(product_stats, "category3_id", "category3_name", limit)


def top_spus(product_stats: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top SPUs (product families) by order amount. An order is counted once per SKU."""
    return _get_top_sellers(
        product_stats, "spu_id", "spu_name", limit, F.sum("order_ct").alias("order_ct")
    )


def province_amounts(province_stats: DataFrame) -> DataFrame:
    """Sum the order amount per province for the dashboard map."""
    return province_stats.groupBy("dt", "province_id").agg(
        max_by("province_name", "stt").alias("province_name"),
        money_total("order_amount").alias("order_amount"),
    )


def visitors_by_flag(visitor_stats: DataFrame) -> DataFrame:
    """Sum visitors, page views, visits, bounces and duration per new-visitor flag."""
    return visitor_stats.groupBy("dt", "is_new").agg(
        *[F.sum(name).alias(name) for name in VISITOR_COUNTS]
    )


def new_vs_old(visitor_stats: DataFrame) -> DataFrame:
    """Compare five traffic metrics between new visitors and all other visitors."""
    is_new = col("is_new").eqNullSafe("1")
    totals_by_flag = visitors_by_flag(visitor_stats.withColumn("is_new", is_new))
    metrics = {"uv": col("uv_ct"), "pv": col("pv_ct"), **visit_ratios()}
    metric_values = totals_by_flag.select(
        "dt",
        "is_new",
        *[value.cast(MONEY_SUM).alias(name) for name, value in metrics.items()],
    )
    return (
        metric_values.unpivot(["dt", "is_new"], list(metrics), "metric", "value")
        .groupBy("dt", "metric")
        .agg(
            money_total(when(col("is_new"), col("value"))).alias("new_value"),
            money_total(when(~col("is_new"), col("value"))).alias("old_value"),
        )
    )


def hourly_traffic(visitor_stats: DataFrame, always: Sequence[date] = ()) -> DataFrame:
    """Sum visitors, new visitors, page views and bounces for all 24 hours of each day with data or in ``always``."""
    metrics = {
        "uv_ct": col("uv_ct"),
        "new_uv": when(col("is_new") == "1", col("uv_ct")),
        "pv_ct": col("pv_ct"),
        "uj_ct": col("uj_ct"),
    }
    hourly_totals = visitor_stats.groupBy(
        "dt", extract_hour_string(col("stt")).alias("busy_hr")
    ).agg(*[total(value).alias(name) for name, value in metrics.items()])
    hours = lit([f"{hour:02d}" for hour in range(24)])
    padded = _pad_days(hourly_totals, always).withColumn("hr", explode(hours))
    return padded.groupBy("dt", "hr").agg(
        *[
            total(when(col("hr") == col("busy_hr"), col(name))).alias(name)
            for name in metrics
        ]
    )


def aggregate_hourly_visitors_by_flag(visitor_stats: DataFrame) -> DataFrame:
    """Sum the five visitor metrics per hour and new-visitor flag."""
    grouped = visitor_stats.groupBy(
        "dt", extract_hour_string(col("stt")).cast("int").alias("hr"), "is_new"
    )
    return grouped.agg(*[F.sum(name).alias(name) for name in VISITOR_COUNTS])


def daily_trade(product_stats: DataFrame) -> DataFrame:
    """Sum favorites, cart adds, orders, payments, refunds and comments per day and SKU."""
    first_index, last_index = (
        product_stats.columns.index(name) for name in ("favor_ct", "good_comment_ct")
    )
    fields = product_stats.schema.fields[first_index : last_index + 1]
    return product_stats.groupBy("dt", "sku_id").agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in fields]
    )


def top_keywords(keyword_stats: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top keywords by ``raw_ct``, along with the ``weighted_ct`` used by the word cloud."""
    keyword_counts = keyword_stats.groupBy("dt", "keyword").agg(
        F.sum("ct").alias("raw_ct"),
        F.sum(col("ct") * source_weight(col("source"))).alias("weighted_ct"),
    )
    ranked = top_n_per_group(
        keyword_counts, "dt", [desc("raw_ct"), asc("keyword")], limit
    )
    return ranked.select("dt", "rank_no", "keyword", "raw_ct", "weighted_ct")


def aggregate_hourly_keywords(keyword_stats: DataFrame) -> DataFrame:
    """Return the total count, number of windows and peak window count per hour and keyword."""
    return keyword_stats.groupBy(
        "dt", extract_hour_string(col("stt")).cast("int").alias("hr"), "keyword"
    ).agg(
        F.sum("ct").alias("ct"),
        count("*").alias("window_ct"),
        F.max("ct").alias("peak_ct"),
    )


def aggregate_daily_provinces(
    province_stats: DataFrame, dimensions: DimensionSource
) -> DataFrame:
    """Aggregate windows with sales, line count and order amount per day and province, using its current name."""
    daily_totals = province_stats.groupBy("dt", "province_id").agg(
        count_distinct("stt").alias("window_ct"),
        F.sum("order_count").alias("order_count"),
        money_total("order_amount").alias("order_amount"),
    )
    return with_province(daily_totals, dimensions).select(
        "dt", "province_id", "province_name", *daily_totals.columns[2:]
    )
