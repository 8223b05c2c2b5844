"""Normalize all event types into the two measure schemas that the summaries aggregate.

A *visitor measure* has ``ts``, the traffic segment and the five ``VISITOR_COUNTS``. A *product measure* has
``source``, ``sku_id``, ``ts``, ``order_id``, ``sku_num``, ``amount``, ``good`` and ``copies``, the number of
identical events that the row represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)

from tillhouse.functions.times import local_day
from tillhouse.functions.views import (
    SEGMENT_COLUMNS,
    clicked_sku,
    displayed_sku,
    is_entry,
    is_product_page,
    segment,
)
from tillhouse.operators.orders import (
    get_paid_lines,
    count_payments_per_second,
    join_batch_lines,
    with_event_time,
)
from tillhouse.operators.relational import union_all
from tillhouse.operators.visitors import flag_bounces, filter_timestamped_views
from tillhouse.schemas import LONG, MONEY

VISITOR_COUNTS = ("uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum")
ACTION_KINDS = ("favor", "cart", "refund", "comment")

# The ``appraise`` value for a positive review.
POSITIVE_REVIEW_CODE = "1201"


def _build_visitor_measures(rows: DataFrame, **counts: Column | int) -> DataFrame:
    segment_columns = segment() if "common" in rows.columns else SEGMENT_COLUMNS
    count_columns = [
        lit(counts.get(name, 0)).cast(LONG).alias(name) for name in VISITOR_COUNTS
    ]
    return filter_timestamped_views(rows).select("ts", *segment_columns, *count_columns)


def build_view_measures(views: DataFrame) -> DataFrame:
    """Build page view and time-on-page measures. Entry views also count as visits."""
    return _build_visitor_measures(
        views, pv_ct=1, sv_ct=is_entry(), dur_sum=coalesce("page.during_time", lit(0))
    )


def build_unique_visit_measures(visits: DataFrame) -> DataFrame:
    """Count each daily unique visit as one unique visitor, attributed to the window of its entry view."""
    return _build_visitor_measures(visits, uv_ct=1)


def build_bounce_measures(bounces: DataFrame) -> DataFrame:
    """Count each bounce in the window of its entry view rather than the window in which it is detected."""
    return _build_visitor_measures(bounces, uj_ct=1)


def build_batch_visitor_measures(views: DataFrame) -> DataFrame:
    """Build all visitor measures from stored page views.

    Unique visits and bounces are computed in a single pass. Entry views are grouped by device and day to find
    the first by ``seq``, and each bounced entry is also duplicated into its own group.
    """
    entries = flag_bounces(views, *segment())
    bounce_keys = F.slice(array(lit(None), "seq"), 1, col("bounced").cast("int") + 1)
    grouped = entries.withColumn("bounce", explode(bounce_keys)).groupBy(
        "mid", local_day(col("ts")), "bounce"
    )
    first_entries = grouped.agg(
        min_by(struct("ts", *SEGMENT_COLUMNS), "seq").alias("first")
    ).select("first.*", "bounce")
    entry_measures = _build_visitor_measures(
        first_entries, uv_ct=isnull("bounce"), uj_ct=isnotnull("bounce")
    )
    return union_all(build_view_measures(views), entry_measures)


def _build_product_measures(
    rows: DataFrame, source: Column | str, sku_id: Column, **values: Column
) -> DataFrame:
    measures = rows.select(
        lit(source).alias("source"),
        sku_id.alias("sku_id"),
        "ts",
        lit(values.get("order_id")).cast(LONG).alias("order_id"),
        lit(values.get("sku_num")).cast(LONG).alias("sku_num"),
        lit(values.get("amount")).cast(MONEY).alias("amount"),
        lit(values.get("good", False)).alias("good"),
        (col("copies") if "copies" in rows.columns else lit(1))
        .cast(LONG)
        .alias("copies"),
    )
    return measures.filter(col("sku_id").isNotNull() & col("ts").isNotNull())


def click_measures(views: DataFrame) -> DataFrame:
    """Build click measures from product detail page views."""
    return _build_product_measures(
        views.filter(is_product_page()), "click", clicked_sku()
    )


def build_action_measures(actions: DataFrame) -> DataFrame:
    """Build measures for favorites, cart adds (one per event, regardless of quantity), refunds and comments."""
    kind = col("kind")
    return _build_product_measures(
        with_event_time(actions.filter(kind.isin(*ACTION_KINDS))),
        kind,
        col("sku_id"),
        order_id=when(kind == "refund", col("order_id")),
        amount=when(kind == "refund", col("refund_amount")),
        good=(kind == "comment") & col("appraise").eqNullSafe(POSITIVE_REVIEW_CODE),
    )


def order_amount(basis: str) -> Column:
    """Return the amount that a joined order line contributes to order totals.

    The 'header' basis, used by the dashboard, takes the full order total, so an order with three lines is
    counted three times. The 'line' basis takes the amount allocated to the line.
    """
    return col({"header": "total_amount", "line": "split_total_amount"}[basis])


def build_order_measures(lines: DataFrame, basis: str = "header") -> DataFrame:
    """Build order measures from joined order lines, using the order header's event time."""
    values = {
        "order_id": col("order_id"),
        "sku_num": col("sku_num"),
        "amount": order_amount(basis),
    }
    return _build_product_measures(lines, "order", col("sku_id"), **values)


def build_payment_measures(lines: DataFrame) -> DataFrame:
    """Build payment measures from paid order lines, using the payment's event time."""
    values = {"order_id": col("order_id"), "amount": col("split_total_amount")}
    return _build_product_measures(lines, "payment", col("sku_id"), **values)


def build_page_measures(views: DataFrame) -> DataFrame:
    """Build SKU click and display measures from page views in a single pass."""
    clicked = array(when(is_product_page(), struct("page.item", "page.item_type")))
    items = views.select(
        "ts",
        posexplode(concat(clicked, coalesce("displays", array()))).alias(
            "place", "item"
        ),
    )
    source = when(col("place") == 0, "click").otherwise("display")
    return _build_product_measures(items, source, displayed_sku(col("item")))


def build_trade_measures(
    lines: DataFrame, payments: DataFrame, sku_actions: DataFrame
) -> DataFrame:
    """Build product measures from joined order lines, timestamped payments and SKU actions."""
    return union_all(
        build_action_measures(sku_actions),
        build_order_measures(lines),
        build_payment_measures(get_paid_lines(payments, lines)),
    )


def build_batch_trade_measures(
    order_info: DataFrame,
    order_detail: DataFrame,
    payment_info: DataFrame,
    sku_actions: DataFrame,
) -> DataFrame:
    """Build product measures from stored fact tables, counting duplicate headers and payments in ``copies``."""
    return build_trade_measures(
        join_batch_lines(order_info, order_detail),
        count_payments_per_second(payment_info),
        sku_actions,
    )
