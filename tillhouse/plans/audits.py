"""Data quality audits of the warehouse's inputs."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import audits, feed_audits
from tillhouse.backfill import BackfillInputs
from tillhouse.operators.changes import get_distinct_changes
from tillhouse.plans import sql_parts as sql
from tillhouse.plans.dimensions import DIM_TABLE_DEFINITIONS_SQL
from tillhouse.sources.inputs import read_input, read_inputs


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per topic that exceed the streaming jobs' allowed lateness."""
    return audits.audit_lateness(
        {
            name: read_input(spark, data_dir, name)
            for name in audits.STREAMING_ALLOWED_LATENESS
        }
    )


LATE_ROW_AUDIT_SQL = f"""
WITH arrivals(topic, allowance, seq, ts) AS (
    SELECT 'page_log', 11000, seq, ts FROM page_log UNION ALL SELECT 'sku_actions', 2000, seq, ts FROM {sql.ACTIONS}
    UNION ALL SELECT 'payment_info', 1000, seq, ts FROM {sql.PAYMENTS}
    UNION ALL SELECT 'order_info', 0, seq, ts FROM {sql.ORDERS}
    UNION ALL SELECT 'order_detail', 0, seq, ts FROM {sql.DETAILS}
)
SELECT topic, {sql.day('ts')} AS dt, count(*) AS row_ct, count(*) FILTER (lag > 0) AS disordered_ct,
       count(*) FILTER (lag > allowance) AS late_ct, max(lag) AS max_lag_ms
FROM (SELECT *, greatest(max(ts) OVER earlier - ts, 0) AS lag FROM arrivals WHERE ts IS NOT NULL
      WINDOW earlier AS (PARTITION BY topic ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
GROUP BY ALL
"""


def interval_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines and payments dropped by the interval joins, with the reason."""
    return audits.find_rows_dropped_by_joins(
        *read_inputs(spark, data_dir, "order_info", "order_detail", "payment_info")
    )


INTERVAL_JOIN_LOSSES_SQL = f"""
SELECT DISTINCT fact, f.id, order_id,
       CASE WHEN o.id IS NULL THEN 'no_order' WHEN f.ts IS NULL OR o.ts IS NULL THEN 'bad_time'
            WHEN f.ts - o.ts < earliest THEN 'too_early' WHEN f.ts - o.ts > latest THEN 'too_late'
            WHEN order_id NOT IN (SELECT order_id FROM {sql.LINES}) THEN 'no_lines' END AS reason,
       (f.ts - o.ts) // 1000 AS gap_seconds
FROM (SELECT 'line', id, order_id, ts, -5000, 5000 FROM {sql.DETAILS}
      UNION ALL SELECT 'payment', id, order_id, ts, 0, 900000 FROM {sql.PAYMENTS}
) f(fact, id, order_id, ts, earliest, latest) LEFT JOIN {sql.ORDERS} o ON o.id = order_id
WHERE reason IS NOT NULL
"""


def dimension_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order line foreign keys with no matching dimension row, and the number of lines each affects."""
    inputs = BackfillInputs(spark, data_dir)
    return audits.find_missing_dimension_keys(inputs.lines(), inputs.dimensions())


DIMENSION_MISS_AUDIT_SQL = f"""
WITH lines AS {sql.LINES}, lookups AS (
    SELECT order_id, unnest(['user', 'sku', 'province']) AS dim,
           unnest([user_id, sku_id, province_id])::VARCHAR AS missing_id FROM lines
    UNION ALL SELECT order_id, unnest(['spu', 'trademark', 'category3']), unnest([spu_id, tm_id, category3_id])
    FROM lines JOIN dim_sku_info ON id = sku_id::VARCHAR
), known AS (
    SELECT dim, id AS missing_id FROM dim_base UNION ALL SELECT 'user', id FROM dim_user_info
    UNION ALL SELECT 'sku', id FROM dim_sku_info
)
SELECT dim, missing_id, count(*) AS line_ct, count(DISTINCT order_id) AS order_ct
FROM lookups ANTI JOIN known USING (dim, missing_id) GROUP BY ALL
"""


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total does not match their lines or payments, or whose refunds exceed the amount paid."""
    tables = read_inputs(
        spark, data_dir, "order_info", "order_detail", "payment_info", "sku_actions"
    )
    return audits.find_unreconciled_orders(*tables)


def _order_sum_sql(amount_col: str, table: str) -> str:
    return f"(SELECT {sql.money_sum('t.' + amount_col)} FROM (SELECT DISTINCT * FROM {table}) t WHERE t.order_id = o.id)"


ORDER_AMOUNT_RECONCILIATION_SQL = f"""
SELECT * EXCLUDE (has_payment), lines_amount <> total_amount AS lines_differ,
       has_payment AND paid_amount <> total_amount AS payments_differ, refund_amount > paid_amount AS over_refunded
FROM (SELECT DISTINCT id AS order_id, coalesce(total_amount, 0)::DECIMAL(16,2) AS total_amount,
             ({_order_sum_sql('split_total_amount', 'order_detail')} + coalesce(feight_fee, 0))::DECIMAL(26,2)
                 AS lines_amount,
             {_order_sum_sql('total_amount', 'payment_info')} AS paid_amount,
             {_order_sum_sql('refund_amount', "sku_actions WHERE kind = 'refund'")} AS refund_amount,
             EXISTS (FROM payment_info p WHERE p.order_id = o.id) AS has_payment
      FROM order_info o)
WHERE lines_differ OR payments_differ OR over_refunded
"""


def routing_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each routing rule's fields as kept, dropped, never populated or not stored."""
    cdc_records, rules = read_inputs(spark, data_dir, "db_changes", "route_rules")
    return feed_audits.audit_routed_fields(get_distinct_changes(cdc_records), rules)


ROUTING_FIELD_AUDIT_SQL = f"""
WITH routed AS MATERIALIZED (FROM {sql.ROUTED_CHANGES}), rules AS (
    SELECT rule_seq, table_name AS source_table, change_type AS operate_type, sink_type, sink_table,
           [name FOR name IN coalesce(listed, []) IF name <> ''] AS names, count(*) AS change_ct
    FROM routed GROUP BY ALL
), fields AS (
    SELECT rule_seq, field_name, sum(carried)::BIGINT AS carried_ct FROM (
        SELECT rule_seq, unnest([k FOR k IN json_keys(new) IF json_extract_string(new, k) IS NOT NULL]) AS field_name,
               1 AS carried
        FROM routed
        UNION ALL SELECT rule_seq, unnest(names), 0 FROM rules)
    GROUP BY ALL
)
SELECT rule_seq, source_table, operate_type, rules.sink_table, field_name,
       CASE WHEN NOT list_contains(names, field_name) THEN 'dropped' WHEN carried_ct = 0 THEN 'never_filled'
            WHEN sink_type = 'hbase' AND column_name IS NULL THEN 'not_stored' ELSE 'kept' END AS status,
       change_ct, carried_ct
FROM fields JOIN rules USING (rule_seq)
LEFT JOIN ({DIM_TABLE_DEFINITIONS_SQL}) defined ON defined.sink_table = rules.sink_table AND column_name = field_name
"""


def change_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CDC gaps: changes that are inconsistent with the previous change to the same row."""
    return feed_audits.find_cdc_gaps(
        get_distinct_changes(read_input(spark, data_dir, "db_changes"))
    )


CHANGE_GAP_AUDIT_SQL = f"""
WITH steps AS (
    SELECT *, lag(seq) OVER w AS prev_seq, lag(change_type) OVER w AS prev_type, lag(new) OVER w AS prev_new
    FROM (SELECT *, if(change_type = 'delete', old, new)->>if(table_name = 'pickup_point', 'point_code', 'id') AS row_id
          FROM {sql.CHANGES})
    WHERE row_id IS NOT NULL WINDOW w AS (PARTITION BY table_name, row_id ORDER BY seq)
), compared AS (
    SELECT *, [k FOR k IN list_sort(list_distinct(list_concat(json_keys(old), json_keys(prev_new))))
               IF json_extract_string(old, k) IS DISTINCT FROM json_extract_string(prev_new, k)] AS names
    FROM steps
)
SELECT seq, table_name, row_id, prev_seq,
       CASE WHEN change_type IN ('update', 'delete') AND prev_seq IS NULL THEN 'no_start'
            WHEN change_type <> 'insert' AND prev_type = 'delete' THEN 'missed_insert'
            WHEN change_type = 'insert' AND prev_type <> 'delete' THEN 'missed_delete'
            WHEN change_type IN ('update', 'delete') AND len(names) > 0 THEN 'missed_update' END AS reason,
       if(reason = 'missed_update', array_to_string(names, ','), '') AS differing
FROM compared WHERE reason IS NOT NULL
"""
