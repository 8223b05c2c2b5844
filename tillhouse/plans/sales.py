"""Sales analytics queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import baskets, lifetime, sales
from tillhouse.backfill import BackfillInputs
from tillhouse.plans import sql_parts as sql
from tillhouse.plans.dates import AS_OF
from tillhouse.schemas import ORDER_DETAIL
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.inputs import get_input_path, read_input, read_inputs


def gmv_header_vs_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the dashboard's header-based GMV exceeds line-based GMV per day and province."""
    return sales.header_vs_line_amounts(
        *read_inputs(spark, data_dir, "order_info", "order_detail")
    )


GMV_HEADER_VS_LINE_SQL = f"""
SELECT *, (header_amount - line_amount)::DECIMAL(26,2) AS overstated FROM (
    SELECT dt, province_id, count(*) AS line_ct, {sql.money_sum('total_amount')} AS header_amount,
           count(DISTINCT order_id) AS order_ct, {sql.money_sum('if(nth = 1, split_total_amount, 0)')} AS line_amount
    FROM (SELECT *, row_number() OVER (PARTITION BY detail_id) AS nth FROM {sql.LINES}) GROUP BY ALL)
"""


def sku_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display-to-payment funnel for each SKU, with refund and positive review rates."""
    return sales.sku_scorecard(BackfillInputs(spark, data_dir).product_measures())


SKU_SCORECARD_SQL = f"""
SELECT sku_id, count(*) FILTER (source = 'display') AS display_ct, count(*) FILTER (source = 'click') AS click_ct,
       count(*) FILTER (source = 'favor') AS favor_ct, count(*) FILTER (source = 'cart') AS cart_ct,
       count(DISTINCT order_id) FILTER (source = 'order') AS order_ct,
       count(DISTINCT order_id) FILTER (source = 'payment') AS paid_order_ct,
       count(DISTINCT order_id) FILTER (source = 'refund') AS refund_order_ct,
       count(*) FILTER (source = 'comment') AS comment_ct, click_ct / nullif(display_ct, 0) AS click_rate,
       paid_order_ct / nullif(order_ct, 0) AS pay_rate, refund_order_ct / nullif(order_ct, 0) AS refund_rate,
       count(*) FILTER (good) / nullif(comment_ct, 0) AS good_rate
FROM {sql.PRODUCT_MEASURES} GROUP BY sku_id
"""


def sales_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up line-based sales from SPU through brand and category to the grand total."""
    return sales.hierarchy_rollup(
        *read_inputs(spark, data_dir, "order_info", "order_detail", "dim_sku_info")
    )


SALES_HIERARCHY_ROLLUP_SQL = f"""
SELECT (3 - bit_count(grouping(category3_id, tm_id, spu_id)))::INT AS depth, category3_id, tm_id, spu_id,
       {sql.count_sum('sku_num')} AS units, {sql.money_sum('split_total_amount')} AS amount,
       count(DISTINCT order_id) AS order_ct, count(DISTINCT user_id) AS buyer_ct
FROM {sql.DISTINCT_LINES} {sql.PRODUCT_JOIN} GROUP BY ROLLUP (category3_id, tm_id, spu_id) HAVING count(*) > 0
"""


def sales_by_age_gender(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate ordered and paid sales by buyer age band and gender."""
    input_dfs = read_inputs(
        spark, data_dir, "order_info", "order_detail", "payment_info", "dim_user_info"
    )
    return sales.sales_by_age_and_gender(*input_dfs, as_of)


SALES_BY_AGE_GENDER_SQL = f"""
SELECT CASE WHEN born <= DATE '{AS_OF}' THEN (DATE '{AS_OF}' - born) // 3650 * 10 END::INT AS age_band, gender,
       count(DISTINCT user_id) AS buyer_ct, count(DISTINCT order_id) AS order_ct,
       {sql.money_sum('split_total_amount')} AS amount,
       {sql.money_sum('if(paid, split_total_amount, 0)')} AS paid_amount
FROM (SELECT *, EXISTS (FROM {sql.PAYMENTS} p WHERE p.order_id = l.order_id
                        AND p.ts - l.ts BETWEEN 0 AND 900000) AS paid
      FROM {sql.DISTINCT_LINES} l)
LEFT JOIN {sql.USERS} ON id = user_id::VARCHAR GROUP BY ALL
"""


def search_order_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to the buyer's last search within a 30-minute lookback window."""
    return sales.attribute_orders_to_searches(
        *read_inputs(spark, data_dir, "page_log", "order_info")
    )


SEARCH_ORDER_ATTRIBUTION_SQL = f"""
SELECT o.id AS order_id, user_id, total_amount, s.seq AS search_seq, item AS phrase, o.ts - s.ts AS lag_ms
FROM {sql.ORDERS} o LEFT JOIN {sql.SEARCHES} s ON uid = user_id::VARCHAR AND s.ts BETWEEN o.ts - 1800000 AND o.ts
WHERE o.ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY s.ts DESC, s.seq DESC) = 1
"""


def cart_to_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cart adds and favorites that convert to an order within 24 hours, per day and SKU."""
    return sales.action_conversion(
        *read_inputs(spark, data_dir, "sku_actions", "order_info", "order_detail")
    )


CART_TO_ORDER_CONVERSION_SQL = f"""
SELECT {sql.day('ts')} AS dt, kind, sku_id, count(*) AS action_ct, count(*) FILTER (converted) AS converted_ct
FROM (SELECT DISTINCT *, EXISTS (FROM {sql.LINES} l WHERE l.user_id = a.user_id AND l.sku_id = a.sku_id
                                 AND l.ts - a.ts BETWEEN 0 AND 86400000) AS converted
      FROM {sql.ACTIONS} a WHERE kind IN ('cart', 'favor') AND user_id NOTNULL AND sku_id NOTNULL AND ts NOTNULL)
GROUP BY ALL
"""


def frequent_sku_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKU pairs and triples that are frequently ordered together, with their lift."""
    return baskets.find_frequent_itemsets(read_input(spark, data_dir, "order_detail"))


FREQUENT_SKU_SETS_SQL = """
WITH items AS (
    SELECT *, count(DISTINCT order_id) OVER () AS n, count(*) OVER (PARTITION BY sku_id) AS ct
    FROM (SELECT DISTINCT order_id, sku_id FROM order_detail WHERE order_id NOTNULL AND sku_id NOTNULL)
), pairs AS (
    SELECT a.order_id, a.n, a.sku_id AS sku_a, b.sku_id AS sku_b, NULL::BIGINT AS sku_c,
           a.ct / a.n * b.ct / a.n AS chance
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id
), triples AS (
    SELECT p.* REPLACE (sku_id AS sku_c, chance * ct / p.n AS chance)
    FROM pairs p JOIN items i ON p.order_id = i.order_id AND sku_b < sku_id
)
SELECT sku_a, sku_b, sku_c, count(*) AS order_ct, count(*) / n / chance AS lift FROM (FROM pairs UNION ALL FROM triples)
GROUP BY sku_a, sku_b, sku_c, n, chance HAVING order_ct >= 3 AND order_ct * 10000 >= n
"""


def sku_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day of the CDC feed into the stored totals and return lifetime sales per SKU."""
    cdc_path = get_input_path(data_dir, "db_changes")
    snapshot_path = get_input_path(data_dir, "order_detail")
    return lifetime.merge_sku_totals(
        spark,
        table=create_scratch_folder(spark).path,
        captured=cdc_path,
        start_from=snapshot_path,
    )


SKU_TOTALS_MERGE_SQL = f"""
SELECT sku_id, count(*) AS line_ct, {sql.count_sum('sku_num')} AS units,
       {sql.money_sum('split_total_amount')} AS amount, min(create_time) AS first_time, max(create_time) AS last_time
FROM (SELECT DISTINCT * FROM order_detail UNION ALL SELECT {sql.typed_fields(ORDER_DETAIL)}, seq
      FROM {sql.CHANGES} WHERE table_name = 'order_detail' AND change_type = 'insert')
WHERE sku_id IS NOT NULL AND {sql.to_epoch_ms('create_time')} IS NOT NULL GROUP BY sku_id
"""
