"""Queries on search keywords."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.keywords import daily_keywords
from tillhouse.backfill import BackfillInputs
from tillhouse.operators import reports, words
from tillhouse.operators.smart_words import cut_smartly
from tillhouse.plans import sql_parts as sql
from tillhouse.sources.inputs import read_inputs


def search_phrase_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every search phrase, and register the same tokenizer for SQL as ``split_words``."""
    views, lexicon = read_inputs(spark, data_dir, "page_log", "lexicon")
    words.register_split_words(lexicon)
    return words.explode_words(
        words.extract_search_phrases(views).select("seq", "text"), lexicon
    )


SEARCH_PHRASE_WORDS_SQL = f"SELECT seq, pos, word FROM {sql.words(sql.SEARCHES)}"


def smart_phrase_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every search phrase, resolving overlapping matches and merging numbers with their units."""
    views, lexicon = read_inputs(spark, data_dir, "page_log", "lexicon")
    return words.explode_words(
        words.extract_search_phrases(views).select("seq", "text"), lexicon, cut_smartly
    )


def unknown_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Han search terms that are missing from the lexicon."""
    views, lexicon = read_inputs(spark, data_dir, "page_log", "lexicon")
    return words.find_unknown_terms(words.extract_search_phrases(views), lexicon)


UNKNOWN_SEARCH_TERMS_SQL = f"""
SELECT term, count(*) AS occurrence_ct, count(DISTINCT mid) AS device_ct FROM {sql.SEARCHES} JOIN (
    SELECT text, string_agg(piece, '' ORDER BY step) AS term
    FROM (SELECT *, step - row_number() OVER (PARTITION BY text ORDER BY step) AS stretch
          FROM {sql.segment_texts(sql.SEARCHES)} WHERE NOT known AND regexp_full_match(piece, '[一-鿿]'))
    GROUP BY text, stretch HAVING count(*) > 1) USING (text)
GROUP BY term
"""


def keyword_stats_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords per day from searches, clicks, cart adds and orders."""
    views, *other_inputs = read_inputs(
        spark, data_dir, "page_log", "sku_actions", "dim_sku_info", "lexicon"
    )
    return daily_keywords(views, BackfillInputs(spark, data_dir).lines(), *other_inputs)


_ALL_SOURCE_TEXTS_SQL = f"""(
    SELECT dt, 'SEARCH' AS source, text FROM {sql.SEARCHES} WHERE ts IS NOT NULL
    UNION ALL SELECT {sql.day('ts')}, upper(source), sku_name
    FROM {sql.PRODUCT_MEASURES} JOIN dim_sku_info ON id = sku_id::VARCHAR WHERE source IN ('click', 'cart', 'order'))"""

KEYWORD_STATS_ALL_SOURCES_SQL = f"""
SELECT dt, source, word AS keyword, count(*) AS ct FROM {sql.words(_ALL_SOURCE_TEXTS_SQL)} GROUP BY ALL
"""


def top_keywords_all_sources(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the most frequent keywords per day across all four sources, with their weighted counts."""
    return reports.top_keywords(keyword_stats_all_sources(spark, data_dir), limit)


_WEIGHTED_WORDS_SQL = f"""
    SELECT dt, keyword, sum(ct)::BIGINT AS raw_ct,
           sum(ct * CASE source WHEN 'SEARCH' THEN 10 WHEN 'ORDER' THEN 3 WHEN 'CART' THEN 2 ELSE 1 END)::BIGINT
           AS weighted_ct
    FROM ({KEYWORD_STATS_ALL_SOURCES_SQL}) GROUP BY ALL"""

TOP_KEYWORDS_ALL_SOURCES_SQL = f"""
SELECT dt, rank_no, keyword, raw_ct, weighted_ct FROM {sql.top_n_per_group(_WEIGHTED_WORDS_SQL, 'dt', 'raw_ct DESC, keyword', 20)}
"""
