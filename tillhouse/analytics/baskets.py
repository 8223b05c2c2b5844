"""Frequent itemset mining for SKUs that are ordered together.

Itemsets are built Apriori-style, by extending frequent itemsets one SKU at a time. FP-growth is unsuitable because
it cannot stop at three items: one large basket ordered a few times would make it enumerate all of its subsets.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.operators.relational import join_aggregate, all_not_null, union_all
from tillhouse.sources.folders import materialize

_ITEM_COLUMNS = ("sku_a", "sku_b", "sku_c")


def find_frequent_itemsets(
    order_detail: DataFrame,
    min_orders: int = 3,
    support_divisor: int = 10_000,
    giant_size: int = 100,
) -> DataFrame:
    """Return frequent SKU pairs and triples with their lift.

    An itemset is frequent if it occurs in at least ``min_orders`` orders and ``1 / support_divisor`` of all orders.

    Baskets with more than ``giant_size`` frequent SKUs are excluded from candidate generation. The number excluded
    is capped below the minimum support count, so every frequent itemset is still generated by another basket.
    Candidates are then looked up in the excluded baskets, so the counts are exact.
    """
    items = materialize(
        order_detail.filter(all_not_null("order_id", "sku_id"))
        .select("order_id", "sku_id")
        .distinct()
    )
    basket_count = items.agg(count_distinct("order_id")).first()[0]
    min_support = max(min_orders, ceil(basket_count / support_divisor))
    frequent_skus = materialize(
        items.groupBy("sku_id")
        .agg(count("*").alias("ct"))
        .filter(col("ct") >= min_support)
    )
    items = items.join(frequent_skus, "sku_id")

    oversized_baskets = (
        items.groupBy("order_id").count().filter(col("count") > giant_size)
    )
    excluded_baskets = materialize(
        oversized_baskets.orderBy(desc("count"), "order_id").limit(min_support - 1)
    )
    excluded_count = excluded_baskets.count()

    def count_frequent(occurrences: DataFrame, item_cols: list[str]) -> DataFrame:
        counts = occurrences.groupBy(*item_cols).agg(count("*").alias("order_ct"))
        if excluded_count:
            candidates = counts.filter(col("order_ct") + excluded_count >= min_support)
            counts = _add_large_basket_counts(
                candidates,
                item_cols,
                items.join(excluded_baskets, "order_id", "left_semi"),
            )
        return materialize(counts.filter(col("order_ct") >= min_support))

    # Extend each itemset from its least frequent SKU, so that best-sellers generate few candidates.
    basket_items = items.join(excluded_baskets, "order_id", "left_anti").select(
        "order_id", struct("ct", "sku_id").alias("member")
    )
    order_pairs = generate_pairs_by_key(
        materialize(basket_items), ["order_id"], giant_size
    )
    order_pairs = order_pairs.select(
        "order_id",
        col("first.sku_id").alias("sku_a"),
        col("second.sku_id").alias("sku_b"),
    )
    pairs = count_frequent(order_pairs, ["sku_a", "sku_b"])

    extensions = order_pairs.join(
        pairs, ["sku_a", "sku_b"], "left_semi"
    ).withColumnRenamed("sku_b", "member")
    order_triples = generate_pairs_by_key(
        materialize(extensions), ["order_id", "sku_a"], giant_size
    )
    triples = count_frequent(
        order_triples.toDF("order_id", *_ITEM_COLUMNS), list(_ITEM_COLUMNS)
    )
    return _with_lift(union_all(pairs, triples), frequent_skus, basket_count)


def generate_pairs_by_key(df: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Return every pair of ``member`` values that share the same ``keys``, as ``first`` < ``second``.

    Each key's members are hashed into blocks, and each pair of blocks gets its own join key. This spreads a
    large basket's pairs across many tasks and avoids collecting a whole basket into one row.
    """
    block_counts = df.groupBy(*keys).agg(
        F.ceil(count("*") / block_size).alias("block_ct")
    )
    block_id = pmod(xxhash64("member"), "block_ct")
    all_block_ids = sequence(lit(0), col("block_ct") - 1)
    salted_df = join_aggregate(df, block_counts, keys).select(
        *keys, "member", block_id, explode(all_block_ids)
    )
    left_df = salted_df.toDF(*keys, "first", "row", "column")
    right_df = salted_df.toDF(*keys, "second", "column", "row")
    return (
        left_df.join(right_df, [*keys, "row", "column"])
        .filter("first < second")
        .select(*keys, "first", "second")
    )


def _add_large_basket_counts(
    counts: DataFrame, item_cols: list[str], large_basket_items: DataFrame
) -> DataFrame:
    """Increase each candidate itemset's count by the number of large baskets that contain all its items."""
    counts = materialize(counts)
    matches = counts.select(*item_cols)
    for item_col in item_cols:
        join_keys = (
            [item_col, "order_id"] if "order_id" in matches.columns else [item_col]
        )
        matches = matches.join(
            large_basket_items.select("order_id", col("sku_id").alias(item_col)),
            join_keys,
        )
    combined_counts = counts.unionByName(
        matches.select(*item_cols, lit(1).alias("order_ct"))
    )
    return combined_counts.groupBy(*item_cols).agg(F.sum("order_ct").alias("order_ct"))


def _with_lift(
    itemsets: DataFrame, frequent_skus: DataFrame, basket_count: int
) -> DataFrame:
    lift = col("order_ct") / basket_count
    for item_col in _ITEM_COLUMNS:
        support_df = frequent_skus.select(
            col("sku_id").alias(item_col),
            (col("ct") / basket_count).alias(f"{item_col}_share"),
        )
        itemsets = itemsets.join(support_df, item_col, "left")
        lift /= coalesce(f"{item_col}_share", lit(1.0))
    sorted_items = array_sort(array(*_ITEM_COLUMNS))
    sorted_cols = [
        sorted_items[i].alias(item_col) for i, item_col in enumerate(_ITEM_COLUMNS)
    ]
    return itemsets.select(*sorted_cols, "order_ct", lift.alias("lift"))
