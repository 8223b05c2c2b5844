"""Sales analytics: line-level amounts without double counting, breakdowns, conversion and attribution."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.times import age_years, local_day, to_millis, parse_date
from tillhouse.functions.views import is_search
from tillhouse.operators import orders
from tillhouse.operators.dimensions import lookup, sku_hierarchy_columns
from tillhouse.operators.relational import all_not_null, union_all
from tillhouse.operators.summaries import (
    product_partial_aggregates,
    product_final_aggregates,
)
from tillhouse.operators.timeline import Timeline, reverse_sort_key, running_max
from tillhouse.operators.visitors import filter_timestamped_views
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.folders import materialize


def _event_date() -> Column:
    return local_day(col("ts")).alias("dt")


def header_vs_line_amounts(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Measure how much summing the order total once per line overstates the line amounts, per day and province."""
    amounts = (
        orders.join_distinct_lines(order_info, order_detail)
        .groupBy(_event_date(), "province_id")
        .agg(
            F.sum("copies").alias("line_ct"),
            money_total(col("total_amount") * col("copies")).alias("header_amount"),
            count_distinct("order_id").alias("order_ct"),
            money_total("split_total_amount").alias("line_amount"),
        )
    )
    return amounts.withColumn(
        "overstated", (col("header_amount") - col("line_amount")).cast(MONEY_SUM)
    )


def sku_scorecard(product_measures: DataFrame) -> DataFrame:
    """Compute all-time display-to-payment funnel counts and rates per SKU. Rates with a zero denominator are null."""
    totals = (
        product_measures.groupBy("sku_id", "order_id")
        .agg(*product_partial_aggregates())
        .groupBy("sku_id")
        .agg(*[expr.alias(name) for name, expr in product_final_aggregates().items()])
    )
    return totals.select(
        "sku_id",
        *("display_ct", "click_ct", "favor_ct", "cart_ct"),
        *("order_ct", "paid_order_ct", "refund_order_ct", "comment_ct"),
        try_divide("click_ct", "display_ct").alias("click_rate"),
        try_divide("paid_order_ct", "order_ct").alias("pay_rate"),
        try_divide("refund_order_ct", "order_ct").alias("refund_rate"),
        try_divide("good_comment_ct", "comment_ct").alias("good_rate"),
    )


def hierarchy_rollup(
    order_info: DataFrame, order_detail: DataFrame, skus: DataFrame
) -> DataFrame:
    """Roll up line-level sales from category, brand and SPU (``depth`` 3) to the grand total (``depth`` 0)."""
    levels = ("category3_id", "tm_id", "spu_id")
    order_lines = lookup(
        orders.join_distinct_lines(order_info, order_detail),
        "sku_id",
        skus,
        **sku_hierarchy_columns(),
    )
    totals = order_lines.rollup(*levels).agg(
        (len(levels) - bit_count(grouping_id())).alias("depth"),
        total("sku_num").alias("units"),
        money_total("split_total_amount").alias("amount"),
        count_distinct("order_id").alias("order_ct"),
        count_distinct("user_id").alias("buyer_ct"),
    )
    return totals.select("depth", *levels, "units", "amount", "order_ct", "buyer_ct")


def sales_by_age_and_gender(
    order_info: DataFrame,
    order_detail: DataFrame,
    payment_info: DataFrame,
    users: DataFrame,
    as_of: date,
) -> DataFrame:
    """Aggregate line-level sales and the amount paid on time by buyer gender and ten-year age band."""
    order_totals = (
        orders.join_distinct_lines(order_info, order_detail)
        .groupBy(col("order_id").alias("id"), "user_id", "ts")
        .agg(F.sum("split_total_amount").alias("amount"))
    )
    birthday = parse_date(col("birthday"))
    age = age_years(birthday, as_of)
    age_band = when(birthday <= lit(as_of), age - age % 10)
    enriched_orders = lookup(
        orders.with_paid_flag(order_totals, payment_info),
        "user_id",
        users,
        age_band=age_band,
        gender=col("gender"),
    )
    return enriched_orders.groupBy("age_band", "gender").agg(
        count_distinct("user_id").alias("buyer_ct"),
        count("*").alias("order_ct"),
        money_total("amount").alias("amount"),
        money_total(when(col("paid"), col("amount"))).alias("paid_amount"),
    )


def attribute_orders_to_searches(
    views: DataFrame,
    order_info: DataFrame,
    lookback_window: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Attribute each order to the buyer's last search on any device within ``lookback_window``, if there is one."""
    searches = filter_timestamped_views(views).filter(
        is_search() & col("common.uid").isNotNull()
    )
    searches = searches.select(
        "common.uid", "ts", lit(False).alias("is_order"), "seq", "page.item"
    )
    order_events = orders.deduplicate_orders(order_info).select(
        col("user_id").cast("string").alias("uid"),
        "ts",
        lit(True).alias("is_order"),
        col("id").alias("seq"),
        "user_id",
        "total_amount",
    )
    timeline = Timeline.of(
        union_all(searches, materialize(order_events)),
        ["uid"],
        ["ts", "is_order", "seq"],
    )
    order_events = timeline.with_earlier(
        search=timeline.latest("item", where=~col("is_order"))
    ).rows.filter("is_order")
    attributed_search = when(
        col("search.ts") >= col("ts") - to_millis(lookback_window), col("search")
    )
    return order_events.select(
        col("seq").alias("order_id"),
        "user_id",
        "total_amount",
        attributed_search["seq"].alias("search_seq"),
        attributed_search["item"].alias("phrase"),
        (col("ts") - attributed_search["ts"]).alias("lag_ms"),
    )


def action_conversion(
    actions: DataFrame,
    order_info: DataFrame,
    order_detail: DataFrame,
    conversion_window: timedelta = timedelta(days=1),
) -> DataFrame:
    """Count cart adds, favorites and their conversions per day and SKU.

    An action converts if the same user orders the SKU within ``conversion_window`` after it.
    """
    intent_actions = orders.with_event_time(
        actions.filter(col("kind").isin("cart", "favor"))
    )
    intent_actions = intent_actions.select(
        "user_id", "sku_id", "ts", "kind", "id"
    ).distinct()
    purchases = (
        orders.join_batch_lines(order_info, order_detail)
        .select("user_id", "sku_id", "ts")
        .distinct()
    )
    events = materialize(
        union_all(intent_actions, purchases).filter(all_not_null("user_id", "sku_id"))
    )

    # Reverse the time order to find the next purchase. Purchases have a null kind, so they sort first within a second.
    events = events.withColumn("back_ts", reverse_sort_key("ts"))
    reverse_timeline = Timeline.of(
        events, ["user_id", "sku_id"], ["back_ts", "kind", "id"]
    )
    reverse_timeline = reverse_timeline.with_earlier(
        purchase=running_max(when(col("kind").isNull(), col("back_ts")))
    )
    is_converted = reverse_sort_key("purchase") - col("ts") <= to_millis(
        conversion_window
    )
    return (
        reverse_timeline.rows.filter(col("kind").isNotNull())
        .groupBy(_event_date(), "kind", "sku_id")
        .agg(
            count("*").alias("action_ct"), count_if(is_converted).alias("converted_ct")
        )
    )
