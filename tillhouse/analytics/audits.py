"""Data quality audits that detect silent data loss and errors in the streaming jobs."""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from tillhouse.functions.numbers import integer_divide, money_total, total
from tillhouse.functions.times import SECOND_MS, local_day, to_millis
from tillhouse.operators import dimensions as dims
from tillhouse.operators import orders
from tillhouse.operators.relational import join_aggregate, all_not_null, union_all
from tillhouse.operators.timeline import Timeline, running_max
from tillhouse.schemas import MONEY

# How far out of order the streaming jobs allow events to arrive, per topic.
STREAMING_ALLOWED_LATENESS = {
    "page_log": timedelta(seconds=11),
    "sku_actions": timedelta(seconds=2),
    "payment_info": timedelta(seconds=1),
    "order_info": timedelta(0),
    "order_detail": timedelta(0),
}

# Sentinel for a lag that overflows a 64-bit integer.
_MAX_LONG = 2**63 - 1


def audit_lateness(
    topics: Mapping[str, DataFrame],
    allowed_lateness: Mapping[str, timedelta] = STREAMING_ALLOWED_LATENESS,
) -> DataFrame:
    """Count out-of-order rows and rows exceeding the allowed lateness, per topic and day.

    A row's lag is how far its event time is behind the maximum event time of the rows that arrived before it.
    """

    def extract_event_times(df: DataFrame) -> DataFrame:
        if "ts" not in df.columns:
            return orders.with_event_time(df).groupBy("seq", "ts").count()
        return df.filter(all_not_null("ts")).select("seq", "ts", lit(1).alias("count"))

    def union_topics(transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        return union_all(
            *[
                transform(df).withColumn("topic", lit(name))
                for name, df in topics.items()
            ]
        )

    positions = union_topics(
        lambda df: df.select("seq", lit(0).cast("bigint").alias("ts"))
    )
    # Break seq ties by ascending event time so that rows with the same seq never lag behind each other.
    timeline = Timeline.of(
        union_topics(extract_event_times), ["topic"], ["seq", "ts"], like=positions
    )
    lag = when(
        col("clock") > col("ts"), coalesce(try_subtract("clock", "ts"), lit(_MAX_LONG))
    ).otherwise(0)
    allowed_lag = coalesce(
        *[
            when(col("topic") == name, to_millis(allowed_lateness[name]))
            for name in topics
        ]
    )
    return (
        timeline.with_earlier(clock=running_max(col("ts")))
        .rows.groupBy("topic", local_day(col("ts")).alias("dt"))
        .agg(
            total("count").alias("row_ct"),
            total(when(lag > 0, col("count"))).alias("disordered_ct"),
            total(when(lag > allowed_lag, col("count"))).alias("late_ct"),
            F.max(lag).alias("max_lag_ms"),
        )
    )


def find_rows_dropped_by_joins(
    order_info: DataFrame, order_detail: DataFrame, payment_info: DataFrame
) -> DataFrame:
    """Return the distinct order lines and payments dropped by the interval joins, with the reason for each."""
    headers = order_info.select(
        col("id").alias("order_id"),
        orders.created_at().alias("order_ts"),
        lit(True).alias("has_order"),
    ).distinct()

    def with_drop_reason(
        fact: str, df: DataFrame, lower_bound: timedelta, upper_bound: timedelta
    ) -> DataFrame:
        df = df.select("id", "order_id", orders.created_at().alias("ts")).distinct()
        gap_ms = col("ts") - col("order_ts")
        reason = (
            when(col("has_order").isNull(), "no_order")
            .when(gap_ms.isNull(), "bad_time")
            .when(gap_ms < to_millis(lower_bound), "too_early")
            .when(gap_ms > to_millis(upper_bound), "too_late")
        )
        return df.join(headers, "order_id", "left").select(
            lit(fact).alias("fact"),
            "id",
            "order_id",
            reason.alias("reason"),
            integer_divide(gap_ms, SECOND_MS).alias("gap_seconds"),
        )

    lines = with_drop_reason(
        "line", order_detail, -orders.LINE_JOIN_TOLERANCE, orders.LINE_JOIN_TOLERANCE
    )
    orders_with_lines = (
        lines.filter(col("reason").isNull())
        .groupBy("order_id")
        .agg(lit(True).alias("has_lines"))
    )
    payments = with_drop_reason(
        "payment", payment_info, timedelta(0), orders.PAYMENT_WINDOW
    )
    payments = join_aggregate(
        payments, orders_with_lines, ["order_id"], "left"
    ).withColumn(
        "reason", coalesce("reason", when(col("has_lines").isNull(), "no_lines"))
    )
    return lines.unionByName(payments.drop("has_lines")).filter(all_not_null("reason"))


def find_missing_dimension_keys(
    lines: DataFrame, dimensions: dims.DimensionSource
) -> DataFrame:
    """Return foreign keys in joined order lines that have no dimension row, with affected line and order counts.

    A SKU's SPU, brand and category are looked up only if the SKU itself is found.
    """

    def flag_missing_key(dim: str, key: str) -> Column:
        missing_key = struct(
            lit(dim).alias("dim"), col(key).cast("string").alias("missing_id")
        )
        return when(col(f"has_{dim}").isNull(), missing_key)

    parent_dims = {
        "spu": ("spu_id", dims.SPUS),
        "trademark": ("tm_id", dims.BRANDS),
        "category3": ("category3_id", dims.CATEGORIES),
    }
    skus = dimensions(dims.SKUS)
    for dim, (key, table) in parent_dims.items():
        skus = skus.join(
            dimensions(table).select(
                col("id").alias(key), lit(True).alias(f"has_{dim}")
            ),
            key,
            "left",
        )
    missing_parent_keys = array(
        *[flag_missing_key(dim, key) for dim, (key, _) in parent_dims.items()]
    )

    lines = dims.lookup(
        lines, "sku_id", skus, has_sku=lit(True), parent_misses=missing_parent_keys
    )
    lines = dims.lookup(lines, "user_id", dimensions(dims.USERS), has_user=lit(True))
    lines = dims.lookup(
        lines, "province_id", dimensions(dims.PROVINCES), has_province=lit(True)
    )
    missing_direct_keys = array(
        *[flag_missing_key(dim, f"{dim}_id") for dim in ("user", "sku", "province")]
    )
    missing_keys = array_compact(
        concat(missing_direct_keys, coalesce("parent_misses", array()))
    )
    return (
        lines.select("order_id", "copies", inline(missing_keys))
        .groupBy("dim", "missing_id")
        .agg(
            F.sum("copies").alias("line_ct"),
            count_distinct("order_id").alias("order_ct"),
        )
    )


def find_unreconciled_orders(
    order_info: DataFrame,
    order_detail: DataFrame,
    payment_info: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Return orders whose total differs from their lines or payments, or whose refunds exceed the amount paid.

    The four tables are unioned and aggregated in a single groupBy, which avoids join fan-out.
    """

    def to_entries(df: DataFrame, order_id_col: str, **amounts: Column) -> DataFrame:
        amount_cols = [value.alias(name) for name, value in amounts.items()]
        return (
            df.select("id", col(order_id_col).alias("order_id"), *amount_cols)
            .filter(all_not_null("order_id"))
            .distinct()
        )

    ledger = union_all(
        to_entries(
            order_info,
            "id",
            due=col("total_amount"),
            itemised=col("feight_fee"),
            is_header=lit(True),
        ),
        to_entries(order_detail, "order_id", itemised=col("split_total_amount")),
        to_entries(
            payment_info, "order_id", paid=col("total_amount"), is_payment=lit(True)
        ),
        to_entries(
            actions.filter(col("kind") == "refund"),
            "order_id",
            refunded=col("refund_amount"),
        ),
    )
    due, itemised, paid, refunded = map(
        money_total, ("due", "itemised", "paid", "refunded")
    )
    balances = ledger.groupBy("order_id").agg(
        due.cast(MONEY).alias("total_amount"),
        itemised.alias("lines_amount"),
        paid.alias("paid_amount"),
        refunded.alias("refund_amount"),
        (itemised != due).alias("lines_differ"),
        ((count("is_payment") > 0) & (paid != due)).alias("payments_differ"),
        (refunded > paid).alias("over_refunded"),
        (count("is_header") > 0).alias("has_header"),
    )
    has_mismatch = col("lines_differ") | col("payments_differ") | col("over_refunded")
    return balances.filter(col("has_header") & has_mismatch).drop("has_header")
