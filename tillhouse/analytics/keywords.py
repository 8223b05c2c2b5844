"""Keyword counts for every source the dashboard weights: searches, clicks, cart adds and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from tillhouse.functions.times import local_day
from tillhouse.operators import measures
from tillhouse.operators.dimensions import lookup
from tillhouse.operators.relational import union_all
from tillhouse.operators.visitors import filter_timestamped_views
from tillhouse.operators.words import explode_words, extract_search_phrases


def daily_keywords(
    views: DataFrame,
    order_lines: DataFrame,
    actions: DataFrame,
    skus: DataFrame,
    lexicon: DataFrame,
) -> DataFrame:
    """Count daily keywords in search phrases and in the names of SKUs clicked, added to a cart or ordered.

    Events are pre-aggregated per day and SKU or phrase before the name lookup and tokenization.
    """
    event_date = local_day(col("ts")).alias("dt")
    events = union_all(
        measures.click_measures(views),
        measures.build_action_measures(actions.filter(col("kind") == "cart")),
        measures.build_order_measures(order_lines),
    )
    sku_counts = events.groupBy(
        event_date, upper("source").alias("source"), "sku_id"
    ).agg(F.sum("copies").alias("count"))
    sku_names = lookup(sku_counts, "sku_id", skus, "inner", text=col("sku_name")).drop(
        "sku_id"
    )
    phrases = (
        extract_search_phrases(filter_timestamped_views(views))
        .groupBy(event_date, lit("SEARCH").alias("source"), "text")
        .count()
    )
    words = explode_words(union_all(phrases, sku_names), lexicon)
    return words.groupBy("dt", "source", col("word").alias("keyword")).agg(
        F.sum("count").alias("ct")
    )
