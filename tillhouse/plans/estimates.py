"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import estimates
from tillhouse.operators.words import explode_words, extract_search_phrases
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.sources.tables import Table


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day active devices per channel from stored daily sketches."""
    sketches = Table(create_scratch_folder(spark)).replace(
        estimates.build_device_sketches(read_input(spark, data_dir, "page_log"))
    )
    return estimates.estimate_active_devices(sketches.read())


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of dwell time per day and page."""
    return estimates.estimate_dwell_quantiles(read_input(spark, data_dir, "page_log"))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.5% of all search tokens."""
    views, lexicon = read_inputs(spark, data_dir, "page_log", "lexicon")
    return estimates.find_frequent_words(
        explode_words(extract_search_phrases(views).select("text"), lexicon)
    )
