"""Batch and streaming interval joins of order headers, order lines and payments."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.functions.documents import with_column_evaluated_once
from tillhouse.functions.numbers import amount
from tillhouse.functions.times import (
    extract_date_string,
    day_key,
    floor_to,
    extract_hour_string,
    to_millis,
    parse_datetime,
)
from tillhouse.operators.dimensions import (
    DimensionSource,
    lookup,
    with_product,
    with_province,
    with_user,
)
from tillhouse.schemas import MONEY, ORDER_WIDE, PAYMENT_WIDE, TEXT

# Maximum time difference between a line and its header, and maximum delay from an order to its payment.
LINE_JOIN_TOLERANCE = timedelta(seconds=5)
PAYMENT_WINDOW = timedelta(minutes=15)

_HEADER_COLUMNS = (
    "province_id",
    "order_status",
    "user_id",
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "create_time",
)
_LINE_COLUMNS = ("order_id", "sku_id", "order_price", "sku_num")
_SPLIT_AMOUNTS = ("split_activity_amount", "split_coupon_amount", "split_total_amount")

CREATED_MS_COLUMN = "created_ms"


def created_at() -> Column:
    """Parse ``create_time`` to epoch milliseconds, returning null if it is invalid."""
    return parse_datetime(col("create_time"))


def with_created_ms(facts: DataFrame) -> DataFrame:
    """Add ``CREATED_MS_COLUMN`` if missing: ``create_time`` in epoch milliseconds, or null if invalid."""
    return (
        facts
        if CREATED_MS_COLUMN in facts.columns
        else with_column_evaluated_once(facts, CREATED_MS_COLUMN, created_at())
    )


def with_event_time(facts: DataFrame) -> DataFrame:
    """Keep rows with a valid ``create_time`` and add the parsed event time as ``ts``."""
    return (
        with_created_ms(facts)
        .filter(col(CREATED_MS_COLUMN).isNotNull())
        .withColumn("ts", col(CREATED_MS_COLUMN))
        .drop(CREATED_MS_COLUMN)
    )


def untimed(facts: DataFrame) -> DataFrame:
    """Return the rows without a valid ``create_time``, which :func:`with_event_time` drops."""
    return (
        with_created_ms(facts)
        .filter(col(CREATED_MS_COLUMN).isNull())
        .drop(CREATED_MS_COLUMN)
    )


def with_date_parts(headers: DataFrame) -> DataFrame:
    """Add ``create_date``, ``create_hour`` and the integer ``day_key`` to rows with a valid ``create_time``."""
    create_time = col("create_time")
    return headers.withColumns(
        {
            "create_date": extract_date_string(create_time),
            "create_hour": extract_hour_string(create_time),
            "day_key": day_key(create_time),
        }
    )


@dataclass(frozen=True)
class JoinSalting:
    """Key salting for stream-stream joins, where Spark does not handle skew automatically.

    Each row on one side is assigned to one salt bucket (``lane``); the other side is replicated to all buckets.
    Hot order ids get ``hot`` buckets and are salted on their skewed side; all others get ``usual`` buckets.
    """

    usual: int = 1
    hot_on_right: Sequence[int] = ()
    hot_on_left: Sequence[int] = ()
    hot: int = 256

    @property
    def is_spread(self) -> bool:
        """Whether any order has more than one salt bucket."""
        return bool(self.usual > 1 or self.hot_on_left or self.hot_on_right)

    def assign(self, df: DataFrame, is_left: bool) -> DataFrame:
        """Salt one side of the join, adding the salt (``lane``) and each row's replica count (``lane_ct``)."""
        order_id = col("order_id")
        num_buckets = when(
            order_id.isin(*self.hot_on_right, *self.hot_on_left), self.hot
        ).otherwise(self.usual)
        # Hash the partition id too: duplicates share a seq, but a large group of them spans many partitions.
        single_salt = array(pmod(F.hash("seq", spark_partition_id()), num_buckets))
        salts = when(
            order_id.isin(*self.hot_on_left) == is_left, single_salt
        ).otherwise(sequence(lit(0), num_buckets - 1))
        salted = df.withColumn("lanes", salts).withColumn(
            "lane_ct", array_size("lanes")
        )
        return salted.withColumn("lane", explode("lanes")).drop("lanes")


def interval_join(
    left: DataFrame,
    right: DataFrame,
    lower_bound: timedelta,
    upper_bound: timedelta,
    how: str = "inner",
    lanes: JoinSalting | None = None,
) -> DataFrame:
    """Join on ``order_id`` where right time minus left time is from ``lower_bound`` to ``upper_bound``, inclusive.

    Reference output columns as ``left.<name>`` and ``right.<name>``. Streaming joins compare the watermarked
    ``event_time`` so that Spark can evict state that can no longer match. Batch joins compare ``ts`` within
    time buckets, so an order id that recurs throughout history produces no distant candidate pairs.
    """
    condition = col("left.order_id") == col("right.order_id")
    if lanes:
        condition &= col("left.lane") == col("right.lane")
        left = lanes.assign(left, is_left=True)
        right = lanes.assign(right, is_left=False)
    if left.isStreaming:
        left_time = col("left.event_time")
        condition &= col("right.event_time").between(
            left_time + _to_interval(lower_bound), left_time + _to_interval(upper_bound)
        )
    else:
        left, right = _assign_time_buckets(
            left, right, to_millis(lower_bound), to_millis(upper_bound)
        )
        condition &= col("left.period") == col("right.period")
        condition &= (col("right.ts") - col("left.ts")).between(
            to_millis(lower_bound), to_millis(upper_bound)
        )
    return left.alias("left").join(right.alias("right"), condition, how)


def _assign_time_buckets(
    left: DataFrame, right: DataFrame, lower_ms: int, upper_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Add the time bucket ``period``, exploding left rows into each bucket their interval overlaps (usually one)."""
    bucket_ms = 16 * (upper_ms - lower_ms + 1)
    ts = col("ts")
    buckets = sequence(
        floor_to(ts + lower_ms, bucket_ms),
        floor_to(ts + upper_ms, bucket_ms),
        lit(bucket_ms),
    )
    return left.withColumn("period", explode(buckets)), right.withColumn(
        "period", floor_to(ts, bucket_ms)
    )


def _to_interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {to_millis(duration)} MILLISECONDS")


def join_lines(
    headers: DataFrame,
    lines: DataFrame,
    tolerance: timedelta = LINE_JOIN_TOLERANCE,
    lanes: JoinSalting | None = None,
) -> DataFrame:
    """Interval-join order lines to their headers, keeping the header's ``ts``. Both inputs need an event time.

    Duplicate rows produce duplicate pairs. ``copies`` is the number of pairs an output row represents, which
    is 1 unless an input comes from :func:`deduplicate_with_counts`.
    """
    headers = _with_default_copies(headers).withColumnRenamed("id", "order_id")
    return interval_join(
        headers, _with_default_copies(lines), -tolerance, tolerance, lanes=lanes
    ).select(
        "right.seq",
        col("right.id").alias("detail_id"),
        *[f"right.{name}" for name in (*_LINE_COLUMNS, *_SPLIT_AMOUNTS)],
        *[f"left.{name}" for name in (*_HEADER_COLUMNS, "ts")],
        (col("left.copies") * col("right.copies")).alias("copies"),
    )


def _with_default_copies(facts: DataFrame) -> DataFrame:
    return (
        facts
        if "copies" in facts.columns
        else facts.withColumn("copies", lit(1).cast("bigint"))
    )


def deduplicate_with_counts(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate on ``id`` and ``extra_keys``, recording each group's row count in ``copies``.

    Weighting sums by ``copies`` gives the same totals as joining all duplicates, without materializing the pairs.
    """
    value_aggs = [
        any_value(name).alias(name)
        for name in facts.columns
        if name not in ("id", *extra_keys)
    ]
    return facts.groupBy("id", *extra_keys).agg(*value_aggs, count("*").alias("copies"))


def deduplicate_orders(order_info: DataFrame) -> DataFrame:
    """Deduplicate orders with a valid event time on ``id`` and ``ts``, counting occurrences in ``copies``."""
    return deduplicate_with_counts(with_event_time(order_info), "ts")


def join_batch_lines(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Run :func:`join_lines` on batch tables, deduplicating headers so that redeliveries do not fan out lines."""
    return join_lines(deduplicate_orders(order_info), with_event_time(order_detail))


def join_distinct_lines(order_info: DataFrame, order_detail: DataFrame) -> DataFrame:
    """Like :func:`join_batch_lines`, but also deduplicate the order lines."""
    return join_lines(
        deduplicate_orders(order_info),
        deduplicate_with_counts(with_event_time(order_detail)),
    )


def enrich_lines(
    lines: DataFrame, dimensions: DimensionSource, age_as_of: date | None = None
) -> DataFrame:
    """Enrich joined lines to ``seq`` plus ``schemas.ORDER_WIDE``. Lines with no dimension match are kept with nulls."""
    enriched = with_product(
        with_province(with_user(lines, dimensions, age_as_of), dimensions), dimensions
    )
    # These columns are part of the topic schema but are never populated.
    reserved_columns = {
        "expire_time": TEXT,
        "operate_time": TEXT,
        "split_feight_fee": MONEY,
    }
    enriched = with_date_parts(enriched).withColumns(
        {name: lit(None).cast(dtype) for name, dtype in reserved_columns.items()}
    )
    return enriched.select("seq", *ORDER_WIDE.names)


def join_payments(
    payments: DataFrame,
    wide_lines: DataFrame,
    max_delay: timedelta = PAYMENT_WINDOW,
    lanes: JoinSalting | None = None,
) -> DataFrame:
    """Interval-join payments to their enriched order lines, returning ``seq`` plus ``schemas.PAYMENT_WIDE``.

    Both inputs need an event time. ``user_id`` and ``total_amount`` come from the payment, not the order.
    """
    column_mapping = {name: f"right.{name}" for name in PAYMENT_WIDE.names} | {
        "payment_id": "left.id",
        "payment_create_time": "left.create_time",
        "order_create_time": "right.create_time",
        **{
            name: f"left.{name}"
            for name in (
                "subject",
                "payment_type",
                "callback_time",
                "user_id",
                "total_amount",
            )
        },
    }
    joined = interval_join(payments, wide_lines, -max_delay, timedelta(0), lanes=lanes)
    return joined.select(
        "left.seq",
        *[col(source).alias(name) for name, source in column_mapping.items()],
    )


def count_payments_per_second(payment_info: DataFrame) -> DataFrame:
    """Count payments per order and second as ``copies``, which bounds the rows in an order's payment window."""
    return (
        with_event_time(payment_info)
        .groupBy("order_id", "ts")
        .agg(count("*").alias("copies"))
    )


def get_paid_lines(
    payments: DataFrame, lines: DataFrame, max_delay: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Match payments to joined lines as in :func:`join_payments`, keeping only the summary inputs and ``copies``."""
    return interval_join(
        _with_default_copies(payments), lines, -max_delay, timedelta(0)
    ).select(
        "right.order_id",
        "right.sku_id",
        "right.split_total_amount",
        "left.ts",
        (col("left.copies") * col("right.copies")).alias("copies"),
    )


def with_paid_flag(
    orders: DataFrame, payment_info: DataFrame, max_delay: timedelta = PAYMENT_WINDOW
) -> DataFrame:
    """Add ``paid``: whether the order was paid within ``max_delay``. Expects one row per ``id`` and ``ts``."""
    payments = count_payments_per_second(payment_info).select(
        col("order_id").alias("paid_id"), col("ts").alias("paid_ts")
    )
    in_window = (col("paid_ts") - col("ts").outer()).between(0, to_millis(max_delay))
    return orders.withColumn(
        "paid",
        payments.filter((col("paid_id") == col("id").outer()) & in_window).exists(),
    )


def merge_partial_rows(df: DataFrame, primary_col: str, fallback_col: str) -> DataFrame:
    """Coalesce two struct columns field by field into one flat row.

    Each field comes from ``primary_col``, or from ``fallback_col`` if it is null or missing. The three split
    amounts are line-level values and are never taken from the fallback.
    """
    merged = {
        name: col(primary_col)[name] for name in df.schema[primary_col].dataType.names
    }
    for name in df.schema[fallback_col].dataType.names:
        if name not in _SPLIT_AMOUNTS:
            merged[name] = coalesce(
                merged.get(name, lit(None)), col(fallback_col)[name]
            )
    return df.select(*[value.alias(name) for name, value in merged.items()])


def fill_missing_line_fields(
    order_info: DataFrame, order_detail: DataFrame, skus: DataFrame
) -> DataFrame:
    """Deduplicate order lines and fill missing fields from the header (joined with no time bound) and the SKU."""
    lines = order_detail.withColumnRenamed("id", "detail_id").drop("seq").distinct()
    headers = order_info.select(
        col("id").alias("order_id"), *_HEADER_COLUMNS
    ).distinct()
    joined = lines.select("order_id", "sku_id", struct("*").alias("own")).join(
        headers, "order_id", "left"
    )
    joined = lookup(
        joined,
        "sku_id",
        skus,
        sku_name=col("sku_name"),
        order_price=amount(col("price")),
    )
    joined = joined.withColumn(
        "borrowed", struct(*_HEADER_COLUMNS, "sku_name", "order_price")
    )
    return merge_partial_rows(joined, "own", "borrowed").select(
        "detail_id",
        "order_id",
        "order_status",
        "create_time",
        "coupon_reduce_amount",
        "activity_reduce_amount",
        "original_total_amount",
        "feight_fee",
        "total_amount",
        "user_id",
        "sku_id",
        "sku_name",
        "order_price",
        "sku_num",
        *_SPLIT_AMOUNTS,
    )
