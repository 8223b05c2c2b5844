"""Full outer joins of order headers and lines, which expose the unmatched rows that inner joins drop.

Each side has ``order_id``, ``seq``, ``ts`` and a struct of its output columns, named ``header`` or ``line``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, struct

from tillhouse.operators.orders import with_event_time
from tillhouse.operators.relational import join_aggregate


def header_struct() -> Column:
    return struct(col("id").alias("order_id"), col("create_time").alias("order_time"))


def line_struct() -> Column:
    order_id = col("order_id").alias("line_order_id")
    line_time = col("create_time").alias("line_time")
    return struct(col("id").alias("detail_id"), order_id, line_time)


def prepare_headers(order_info: DataFrame) -> DataFrame:
    return with_event_time(order_info).select(
        col("id").alias("order_id"), "seq", "ts", header_struct().alias("header")
    )


def prepare_lines(order_detail: DataFrame) -> DataFrame:
    return with_event_time(order_detail).select(
        "order_id", "seq", "ts", line_struct().alias("line")
    )


def merge_salted_pairs(pairs: DataFrame) -> DataFrame:
    """Collapse rows replicated by salting. A row is unmatched only if all ``lane_ct`` replicas are unmatched.

    Replicas share an event time, so the join emits the unmatched ones in the same micro-batch.
    """
    is_unmatched_replica = (col("header").isNull() | col("line").isNull()) & (
        col("lane_ct") > 1
    )
    unmatched_counts = (
        pairs.filter(is_unmatched_replica)
        .groupBy("header", "line", "lane_ct")
        .agg(count_distinct("lane").alias("alone_ct"))
    )
    fully_unmatched = unmatched_counts.filter(col("alone_ct") == col("lane_ct"))
    unmatched = join_aggregate(
        pairs.filter(is_unmatched_replica & (col("lane") == 0)),
        fully_unmatched,
        ["header", "line"],
        "semi",
    )
    return (
        pairs.filter(~is_unmatched_replica)
        .unionByName(unmatched)
        .drop("lane", "lane_ct")
    )
