"""Windowed summaries of visitors, products, provinces and keywords.

Each has two stages. ``aggregate_*_windows`` runs on both batch tables and watermarked streams. ``*_stats``
then finalizes complete windows in batch, relying on a stream emitting all groups of a window together.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    window,
)
from pyspark.sql.types import StructType

from tillhouse.functions.numbers import money_total, total
from tillhouse.functions.times import (
    emit_time,
    floor_to,
    format_datetime,
    to_interval_string,
    local_day,
    to_millis,
    event_time_to_epoch_ms,
    clamp_to_date_range,
)
from tillhouse.functions.views import SEGMENT_COLUMNS
from tillhouse.operators.dimensions import DimensionSource, with_product
from tillhouse.operators.measures import VISITOR_COUNTS, order_amount
from tillhouse.operators.words import Tokenizer, cut_longest_first, explode_words
from tillhouse.schemas import MONEY_SUM
from tillhouse.sources.folders import Location
from tillhouse.sources.tables import Table

WINDOW = timedelta(seconds=10)

PROVINCE_COLUMNS = (
    "province_name",
    "province_area_code",
    "province_iso_code",
    "province_3166_2_code",
)
_PRODUCT_COLUMNS = (
    "sku_name",
    "sku_price",
    "spu_id",
    "spu_name",
    "tm_id",
    "tm_name",
    "category3_id",
    "category3_name",
)


def summary_table(
    location: Location, schema: StructType, basis: str = "header"
) -> Table:
    """Get or create a summary table, raising ``ValueError`` if it records a different order amount ``basis``."""
    table = Table(location).create(schema, {"basis": basis})
    if (stored_basis := table.manifest().properties.get("basis", "header")) != basis:
        raise ValueError(
            f"{location.path} holds amounts on the {stored_basis} basis, not on the {basis} basis"
        )
    return table


def aggregate_by_window(
    df: DataFrame,
    window_size: timedelta,
    keys: Sequence[Column | str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by tumbling window and keys, with epoch-millisecond bounds in ``start_ms`` and ``end_ms``."""
    if df.isStreaming:
        aggregated = df.groupBy(
            window("event_time", to_interval_string(window_size)), *keys
        ).agg(*aggregates)
        aggregated = aggregated.withColumn(
            "start_ms", event_time_to_epoch_ms(col("window.start"))
        ).drop("window")
    else:
        window_start = floor_to(clamp_to_date_range(col("ts")), to_millis(window_size))
        aggregated = df.groupBy(window_start.alias("start_ms"), *keys).agg(*aggregates)
    return aggregated.withColumn("end_ms", col("start_ms") + to_millis(window_size))


def window_bounds() -> list[Column]:
    """Format the window bounds as the datetime strings ``stt`` (inclusive) and ``edt`` (exclusive)."""
    return [
        format_datetime(col("start_ms")).alias("stt"),
        format_datetime(col("end_ms")).alias("edt"),
    ]


def window_day() -> Column:
    """Return the window's partition date, ``dt``."""
    return local_day(col("start_ms")).alias("dt")


def aggregate_visitor_windows(
    measures: DataFrame, window_size: timedelta = WINDOW
) -> DataFrame:
    """Sum visitor measures per window and traffic segment."""
    sums = [F.sum(name).alias(name) for name in VISITOR_COUNTS]
    return aggregate_by_window(
        measures, window_size, SEGMENT_COLUMNS, *sums, F.min("ts").alias("ts")
    )


def visitor_stats(windows: DataFrame) -> DataFrame:
    """Return visitors, page views, visits, bounces and duration per window and traffic segment."""
    return windows.select(
        *window_bounds(), *SEGMENT_COLUMNS, *VISITOR_COUNTS, "ts", window_day()
    )


def product_partial_aggregates() -> list[Column]:
    """Return partial aggregates for product measures grouped by ``order_id`` in addition to the final keys.

    This avoids collecting id sets to count distinct orders, and spreads a hot SKU's orders across tasks.
    """

    def weight_for_source(source: str, value: Column | int = 1) -> Column:
        return when(col("source") == source, col("copies") * value)

    sources = (
        "display",
        "click",
        "favor",
        "cart",
        "comment",
        "order",
        "payment",
        "refund",
    )
    return [
        *[total(weight_for_source(source)).alias(f"{source}_ct") for source in sources],
        # Leave missing amounts null: most groups have none, and high-precision decimals are expensive to shuffle.
        *[
            F.sum(weight_for_source(source, col("amount"))).alias(f"{source}_amount")
            for source in ("order", "payment", "refund")
        ],
        total(weight_for_source("order", col("sku_num"))).alias("order_sku_num"),
        total(weight_for_source("comment", col("good").cast("int"))).alias(
            "good_comment_ct"
        ),
        F.min("ts").alias("ts"),
    ]


def product_final_aggregates() -> dict[str, Column]:
    """Return the final aggregates over :func:`product_partial_aggregates`, in summary column order."""

    def count_orders(source: str) -> Column:
        return count_if(col("order_id").isNotNull() & (col(f"{source}_ct") > 0))

    return {
        **{
            name: F.sum(name)
            for name in (
                "display_ct",
                "click_ct",
                "favor_ct",
                "cart_ct",
                "order_sku_num",
            )
        },
        "order_amount": money_total("order_amount"),
        "order_ct": count_orders("order"),
        "payment_amount": money_total("payment_amount"),
        "paid_order_ct": count_orders("payment"),
        "refund_order_ct": count_orders("refund"),
        "refund_amount": money_total("refund_amount"),
        **{name: F.sum(name) for name in ("comment_ct", "good_comment_ct")},
        "ts": F.min("ts"),
    }


def aggregate_product_windows(
    measures: DataFrame, window_size: timedelta = WINDOW
) -> DataFrame:
    """Sum product measures per window, SKU and order."""
    return aggregate_by_window(
        measures, window_size, ["sku_id", "order_id"], *product_partial_aggregates()
    )


def finalize_product_windows(windows: DataFrame) -> DataFrame:
    """Roll up partial product aggregates to one row per window and SKU."""
    aggregates = [
        value.alias(name) for name, value in product_final_aggregates().items()
    ]
    counts = windows.groupBy("start_ms", "end_ms", "sku_id").agg(*aggregates)
    return counts.select(
        *window_bounds(), "sku_id", *product_final_aggregates(), window_day()
    )


def enrich_product_stats(counts: DataFrame, dimensions: DimensionSource) -> DataFrame:
    """Enrich the output of :func:`finalize_product_windows` with each SKU's name, price, SPU, brand and category."""
    return with_product(counts, dimensions).select(
        "stt", "edt", "sku_id", *_PRODUCT_COLUMNS, *counts.columns[3:]
    )


def product_stats(windows: DataFrame, dimensions: DimensionSource) -> DataFrame:
    """Return all product metrics per window and SKU. Dimensions are joined last to minimize the join input."""
    return enrich_product_stats(finalize_product_windows(windows), dimensions)


def aggregate_province_windows(
    lines: DataFrame, window_size: timedelta = WINDOW, basis: str = "header"
) -> DataFrame:
    """Aggregate joined lines with ``PROVINCE_COLUMNS`` by window and province, and also by order on the line basis."""
    order_key = col("order_id") if basis == "line" else lit(None).cast("bigint")
    return aggregate_by_window(
        lines,
        window_size,
        ["province_id", *PROVINCE_COLUMNS, order_key.alias("counted_order")],
        F.sum(order_amount(basis) * col("copies")).alias("order_amount"),
        F.sum("copies").alias("line_ct"),
        F.max("seq").alias("seq"),
    )


def province_stats(windows: DataFrame) -> DataFrame:
    """Return order amount and ``order_count`` (lines on the header basis, else orders) per window and province.

    A province renamed mid-window still produces one row, with its latest name and codes.
    """
    order_count = when(col("counted_order").isNotNull(), 1).otherwise(col("line_ct"))
    provinces = windows.groupBy("start_ms", "end_ms", "province_id").agg(
        max_by(struct(*PROVINCE_COLUMNS), struct("seq")).alias("names"),
        F.sum("order_amount").alias("order_amount"),
        F.sum(order_count).alias("order_count"),
    )
    return province_rows(provinces)


def province_rows(provinces: DataFrame) -> DataFrame:
    """Project sales per window and province to the summary schema, flattening the ``names`` struct."""
    return provinces.withColumn(
        "order_amount", col("order_amount").cast(MONEY_SUM)
    ).select(
        *window_bounds(),
        "province_id",
        "names.*",
        "order_amount",
        "order_count",
        emit_time().alias("ts"),
        window_day(),
    )


def aggregate_keyword_windows(
    searches: DataFrame, window_size: timedelta = WINDOW
) -> DataFrame:
    """Count searches per window and phrase so that a frequent phrase is tokenized only once."""
    return aggregate_by_window(searches, window_size, ["text"], count("*").alias("ct"))


def keyword_stats(
    windows: DataFrame, lexicon: DataFrame, cut: Tokenizer = cut_longest_first
) -> DataFrame:
    """Tokenize search phrases and count each keyword per window."""
    words = explode_words(windows, lexicon, cut)
    counts = words.groupBy("start_ms", "end_ms", col("word").alias("keyword")).agg(
        F.sum("ct").alias("ct")
    )
    return keyword_rows(counts)


def keyword_rows(counts: DataFrame) -> DataFrame:
    """Project search counts per window and ``keyword`` to the summary schema."""
    return counts.select(
        "keyword",
        "ct",
        lit("SEARCH").alias("source"),
        *window_bounds(),
        emit_time().alias("ts"),
        window_day(),
    )
