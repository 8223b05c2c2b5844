"""Dashboard reports across all dates. Each report materializes the summary table it needs, then queries it."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse import backfill
from tillhouse.operators import reports
from tillhouse.plans import sql_parts as sql
from tillhouse.plans.dates import AS_OF
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.tables import Table


def _materialize(
    spark: SparkSession,
    data_dir: str,
    build: Callable[[backfill.BackfillInputs], DataFrame],
) -> DataFrame:
    return (
        Table(create_scratch_folder(spark))
        .replace(build(backfill.BackfillInputs(spark, data_dir)))
        .read()
    )


def report_gmv(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return daily GMV. The ten days before ``as_of`` are included even if they have no sales."""
    required_dates = [as_of - timedelta(days=offset) for offset in range(1, 11)]
    return reports.gmv(
        _materialize(spark, data_dir, backfill.sku_order_stats), required_dates
    )


REPORT_GMV_SQL = f"""
SELECT dt, {sql.money_sum('total_amount')} AS gmv FROM (
    SELECT dt, total_amount FROM {sql.LINES} WHERE sku_id IS NOT NULL
    UNION ALL
    SELECT unnest(generate_series(DATE '{AS_OF}' - 10, DATE '{AS_OF}' - 1, INTERVAL 1 DAY))::DATE, 0)
GROUP BY dt
"""


def _top_sellers_sql(level: str, extra_aggs: str = "") -> str:
    totals_sql = f"""
        SELECT dt, {level}_id, {level}_name, {sql.money_sum('total_amount')} AS order_amount {extra_aggs}
        FROM {sql.LINES} {sql.PRODUCT_JOIN} WHERE sku_id IS NOT NULL GROUP BY ALL HAVING order_amount > 0"""
    order_by = f"order_amount DESC, {level}_id NULLS LAST"
    return f"SELECT dt, rank_no, * EXCLUDE (dt, rank_no) FROM {sql.top_n_per_group(totals_sql, 'dt', order_by, 10)}"


def report_top_brands(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top brands by order amount for each day."""
    return reports.top_brands(
        _materialize(spark, data_dir, backfill.ordered_product_stats), limit
    )


REPORT_TOP_BRANDS_SQL = _top_sellers_sql("tm")


def report_top_categories(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top categories by order amount for each day."""
    return reports.top_categories(
        _materialize(spark, data_dir, backfill.ordered_product_stats), limit
    )


REPORT_TOP_CATEGORIES_SQL = _top_sellers_sql("category3")


def report_top_spus(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Return the top SPUs (product families) by order amount for each day, with their order counts."""
    return reports.top_spus(
        _materialize(spark, data_dir, backfill.ordered_product_stats), limit
    )


REPORT_TOP_SPUS_SQL = _top_sellers_sql(
    "spu", ", count(DISTINCT (order_id, sku_id)) AS order_ct"
)


def report_province_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order amount per province."""
    return reports.province_amounts(
        _materialize(spark, data_dir, backfill.province_stats)
    )


REPORT_PROVINCE_AMOUNTS_SQL = f"""
SELECT dt, province_id, province_name, {sql.money_sum('total_amount')} AS order_amount
FROM {sql.LINES} {sql.PROVINCE_JOIN} GROUP BY ALL
"""


def report_visitors_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visitors, page views, visits, bounces and total duration, grouped by new-visitor flag."""
    return reports.visitors_by_flag(
        _materialize(spark, data_dir, backfill.visitor_stats)
    )


REPORT_VISITORS_BY_FLAG_SQL = (
    f"SELECT dt, is_new, {sql.VISITOR_COUNTS} FROM {sql.FLAGGED_VIEWS} GROUP BY ALL"
)


def report_new_vs_old(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and returning visitors across five daily metrics."""
    return reports.new_vs_old(_materialize(spark, data_dir, backfill.visitor_stats))


REPORT_NEW_VS_OLD_SQL = f"""
WITH sides AS (
    SELECT dt, is_new IS NOT DISTINCT FROM '1' AS is_new_side, {sql.VISITOR_COUNTS} FROM {sql.FLAGGED_VIEWS} GROUP BY ALL
), hundredths AS (
    SELECT dt, is_new_side, uv_ct * 100 AS uv, pv_ct * 100 AS pv,
           if(uv_ct = 0, 0, {sql.divide_half_up('uj_ct * 10000', 'sv_ct')}) AS bounce_pct,
           if(uv_ct = 0, 0, {sql.divide_half_up(sql.divide_half_up('dur_sum', 'sv_ct'), '100')} * 10) AS seconds_per_visit,
           if(uv_ct = 0, 0, {sql.divide_half_up('pv_ct * 100', 'sv_ct')}) AS pages_per_visit
    FROM sides
)
SELECT dt, metric, {sql.money_sum('if(is_new_side, figure, 0) * 0.01')} AS new_value,
       {sql.money_sum('if(is_new_side, 0, figure) * 0.01')} AS old_value
FROM hundredths UNPIVOT (figure FOR metric IN (uv, pv, bounce_pct, seconds_per_visit, pages_per_visit)) GROUP BY ALL
"""


def report_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitor, new-visitor, page view and bounce counts for all 24 hours of each day."""
    return reports.hourly_traffic(_materialize(spark, data_dir, backfill.visitor_stats))


REPORT_HOURLY_TRAFFIC_SQL = f"""
SELECT dt, printf('%02d', h) AS hr, count(*) FILTER (is_unique) AS uv_ct,
       count(*) FILTER (is_unique AND is_new = '1') AS new_uv, count(seq) AS pv_ct, count(*) FILTER (is_bounce) AS uj_ct
FROM (SELECT dt, unnest(range(24)) AS h FROM (SELECT DISTINCT dt FROM {sql.VIEWS}))
LEFT JOIN (SELECT *, hour(epoch_ms(ts + 28800000)) AS h FROM {sql.FLAGGED_VIEWS}) USING (dt, h) GROUP BY ALL
"""


def report_top_keywords(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the top search keywords for each day, with the weighted counts used by the word cloud."""
    top_keywords_df = reports.top_keywords(
        _materialize(spark, data_dir, backfill.keyword_stats), limit
    )
    return top_keywords_df.drop("raw_ct").withColumnRenamed("weighted_ct", "ct")


_DAILY_WORDS_SQL = f"""
    SELECT dt, word AS keyword, count(*) * 10 AS ct FROM {sql.words(sql.SEARCHES)} WHERE ts IS NOT NULL GROUP BY ALL"""

REPORT_TOP_KEYWORDS_SQL = f"""
SELECT dt, rank_no, keyword, ct FROM {sql.top_n_per_group(_DAILY_WORDS_SQL, 'dt', 'ct DESC, keyword', 20)}
"""
