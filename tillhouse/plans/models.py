"""Queries that train and apply machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import models
from tillhouse.plans.dates import AS_OF, SPLIT_DAY
from tillhouse.sources.inputs import read_input, read_inputs


def bounce_model(
    spark: SparkSession, data_dir: str, split_day: date = SPLIT_DAY
) -> DataFrame:
    """Train on entry page views before ``split_day`` and predict the bounce probability of later ones."""
    return models.predict_bounce_probability(
        read_input(spark, data_dir, "page_log"), split_day
    )


def payment_model(
    spark: SparkSession, data_dir: str, split_day: date = SPLIT_DAY
) -> DataFrame:
    """Train on orders before ``split_day`` and predict the on-time payment probability of later ones."""
    return models.predict_payment_probability(
        *read_inputs(spark, data_dir, "order_info", "payment_info"), split_day
    )


def sku_recommendations(
    spark: SparkSession, data_dir: str, split_day: date = SPLIT_DAY
) -> DataFrame:
    """Recommend ten unseen SKUs for each logged-in user."""
    return models.recommend_skus(read_input(spark, data_dir, "page_log"), split_day)


def buyer_segments(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group buyers into five segments by recency, frequency and monetary value (RFM)."""
    return models.segment_buyers(read_input(spark, data_dir, "order_info"), as_of)
