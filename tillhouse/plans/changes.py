"""Queries on the CDC feed: ingestion, routing, changelogs and version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, from_json, get_json_object, when
from pyspark.sql.types import StructType

from tillhouse.functions.documents import decode_trusted, format_fields
from tillhouse.operators import changes as feed
from tillhouse.operators import history, orders, routing
from tillhouse.plans import sql_parts as sql
from tillhouse.schemas import LONG, MONEY, ORDER_INFO, TEXT, TEXT_MAP, build_schema
from tillhouse.sources.folders import materialize, create_scratch_folder
from tillhouse.sources.inputs import get_input_path, read_input, read_inputs
from tillhouse.sources.tables import Table
from tillhouse.streaming import changes as jobs
from tillhouse.streaming import names
from tillhouse.streaming.runner import Runner

_DESTINATION_COLUMNS = ("table_name", "change_type", "sink_type", "sink_table")


def change_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC envelopes that the ingestion job writes to the raw change topic."""
    runner = Runner.scratch(spark)
    jobs.ingest_changes(runner, captured=get_input_path(data_dir, "db_changes"))
    changes = feed.decode_envelopes(runner.broker.read(names.RAW_CHANGES))
    return changes.select(
        "seq",
        "db_name",
        "table_name",
        "change_type",
        format_fields(col("after")).alias("data"),
    )


CHANGE_INGEST_STREAM_SQL = f"""
SELECT seq, 'shop' AS db_name, table_name, change_type, {sql.shown('new')} AS data FROM {sql.CHANGES}
"""


def snapshot_then_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change topic after an initial snapshot of the user and SKU tables, followed by their changes."""
    runner = Runner.scratch(spark)
    snapshots = {
        table: get_input_path(data_dir, f"dim_{table}")
        for table in ("user_info", "sku_info")
    }
    cdc_path = get_input_path(data_dir, "db_changes")
    jobs.ingest_changes(
        runner,
        captured=cdc_path,
        tables=list(snapshots),
        start="initial",
        snapshots=snapshots,
    )
    row_id = coalesce(col("after")["id"], col("before")["id"]).alias("row_id")
    changes = feed.decode_envelopes(runner.broker.read(names.RAW_CHANGES))
    return changes.select(
        "table_name",
        "seq",
        row_id,
        "change_type",
        format_fields(col("after")).alias("data"),
    )


SNAPSHOT_THEN_CHANGES_SQL = f"""
SELECT table_name, seq, coalesce(new->>'id', old->>'id') AS row_id, change_type, {sql.shown('new')} AS data
FROM (SELECT table_name, seq, change_type, new, old FROM {sql.CHANGES} WHERE table_name IN ('user_info', 'sku_info')
      UNION ALL SELECT 'user_info', NULL, 'insert', to_json(u), NULL FROM dim_user_info u
      UNION ALL SELECT 'sku_info', NULL, 'insert', to_json(s), NULL FROM dim_sku_info s)
"""


def change_routing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records routed to the fact topics and the dimension store."""
    runner = Runner.scratch(spark)
    jobs.route_changes(
        runner,
        changes=get_input_path(data_dir, "db_changes"),
        rules=get_input_path(data_dir, "route_rules"),
    )
    is_envelope = col("topic").isin(names.DIMENSION_CHANGES, names.UNROUTED_CHANGES)
    data = when(is_envelope, get_json_object("value", "$.data")).otherwise(col("value"))
    records = runner.broker.read().withColumns(
        {name: col("headers")[name] for name in _DESTINATION_COLUMNS}
    )
    routed = records.filter(
        col("sink_type").isin(routing.FACT_SINK, routing.DIMENSION_SINK)
    )
    return routed.select(
        "seq",
        *_DESTINATION_COLUMNS,
        format_fields(from_json(data, TEXT_MAP)).alias("data"),
    )


CHANGE_ROUTING_STREAM_SQL = f"""
SELECT seq, table_name, change_type, sink_type, sink_table, {sql.shown('new', 'list_contains(listed, k)')} AS data
FROM {sql.ROUTED_CHANGES}
"""


def bootstrap_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the bulk reload from a second CDC tool using the current rules."""
    cdc_records, rules = read_inputs(spark, data_dir, "db_changes", "route_rules")
    routed = routing.route(
        feed.get_reload_changes(cdc_records), rules, by_current_rules=True
    )
    return routed.filter(col("reason").isNull()).select(
        "seq", *_DESTINATION_COLUMNS, format_fields(col("data")).alias("data")
    )


BOOTSTRAP_ROUTING_SQL = f"""
SELECT c.seq, c.table_name, c.change_type, sink_type, sink_table,
       {sql.shown('image', "list_contains(string_split(sink_columns, ','), k)")} AS data
FROM (SELECT seq, doc->>'table' AS table_name, doc->'data' AS image,
             if((doc->>'type') = 'bootstrap-insert', 'insert', doc->>'type') AS change_type
      FROM {sql.CDC_RECORDS} WHERE topic = 'reload' AND json_type(doc, '$.data') = 'OBJECT') c
JOIN (FROM {sql.RULES} QUALIFY seq = max(seq) OVER (PARTITION BY source_table, operate_type))
ON source_table = c.table_name AND operate_type = c.change_type
WHERE sink_type IN ('kafka', 'hbase')
"""


def unrouted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CDC records not routed to any fact topic or dimension, with the reason."""
    return routing.get_unrouted_records(
        *read_inputs(spark, data_dir, "db_changes", "route_rules")
    )


UNROUTED_CHANGES_SQL = f"""
SELECT seq, topic, payload,
       CASE WHEN NOT from_shop THEN 'other_source' WHEN change_type IS NULL THEN 'bad_payload'
            WHEN rule_seq IS NULL THEN 'no_rule' ELSE 'other_sink' END AS reason
FROM {sql.CHANGES_WITH_RULES} WHERE seq NOT IN (SELECT seq FROM {sql.ROUTED_CHANGES})
"""


def changelog_retractions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user table's changelog as typed add and retract rows."""
    runner = Runner.scratch(spark)
    jobs.publish_changelog(runner, captured=get_input_path(data_dir, "db_changes"))
    return decode_trusted(
        runner.broker.read(names.CHANGELOG),
        StructType.fromDDL(f"is_add BOOLEAN, {jobs.USER_SCHEMA}"),
    )


CHANGELOG_RETRACTIONS_STREAM_SQL = f"""
WITH users AS (FROM {sql.CHANGES} WHERE table_name = 'user_info')
SELECT seq, is_add, {sql.whole(sql.json_field('image', 'id'))} AS id, image->>'login_name' AS login_name,
       image->>'user_level' AS user_level, image->>'gender' AS gender
FROM (SELECT seq, true AS is_add, new AS image FROM users WHERE change_type <> 'delete'
      UNION ALL SELECT seq, false, old FROM users WHERE change_type IN ('update', 'delete'))
WHERE image IS NOT NULL
"""


def changelog_current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mirrored source tables after applying the entire CDC feed."""
    mirror = create_scratch_folder(spark)
    jobs.mirror_tables(
        Runner.scratch(spark),
        captured=get_input_path(data_dir, "db_changes"),
        mirror=mirror.path,
    )
    return (
        jobs.read_mirror(mirror)
        .withColumn("data", format_fields(col("image")))
        .drop("image")
    )


CHANGELOG_CURRENT_ROWS_SQL = f"""
SELECT table_name, row_id, seq AS last_seq, {sql.shown('new')} AS data
FROM (SELECT *, if(change_type = 'delete', old, new)->>'id' AS row_id FROM {sql.CHANGES}) WHERE row_id IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY table_name, row_id) AND change_type <> 'delete'
"""


def typed_orders_from_feed(
    spark: SparkSession, data_dir: str, quarantine: Table | None = None
) -> DataFrame:
    """Parse CDC order inserts into typed order headers, quarantining rows with an invalid timestamp."""
    changes = feed.get_distinct_changes(
        read_input(spark, data_dir, "db_changes"), "order_info"
    )
    headers = materialize(feed.get_typed_inserts(changes, ORDER_INFO))
    (quarantine or Table(create_scratch_folder(spark))).replace(orders.untimed(headers))
    dated_orders = orders.with_date_parts(orders.with_event_time(headers))
    return dated_orders.withColumn("create_ts", col("ts")).drop("timestamp", "ts")


TYPED_ORDERS_FROM_FEED_SQL = f"""
SELECT *, create_time[:10] AS create_date, create_time[12:13] AS create_hour,
       TRY_CAST(replace(create_time[:10], '-', '') AS INT) AS day_key, {sql.to_epoch_ms('create_time')} AS create_ts
FROM (SELECT seq, {sql.typed_fields(ORDER_INFO)} FROM {sql.CHANGES}
      WHERE table_name = 'order_info' AND change_type = 'insert')
WHERE create_ts IS NOT NULL
"""


def sku_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each SKU, with the ``seq`` range in which each version was valid."""
    skus, cdc_records = read_inputs(spark, data_dir, "dim_sku_info", "db_changes")
    return history.build_version_history(
        skus, feed.get_distinct_changes(cdc_records, "sku_info")
    )


SKU_VERSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT id, NULL::BIGINT AS seq, [sku_name, price, spu_id, tm_id, category3_id] AS state FROM dim_sku_info
    UNION ALL
    SELECT if(change_type = 'delete', old, new)->>'id', seq,
           if(change_type = 'delete', NULL, new->>['sku_name', 'price', 'spu_id', 'tm_id', 'category3_id'])
    FROM {sql.CHANGES} WHERE table_name = 'sku_info'
), turns AS (
    FROM states WHERE id IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY seq NULLS FIRST)
)
SELECT id, (count(state) OVER w)::INT AS version_no, seq AS from_seq, lead(seq) OVER w AS to_seq,
       state[1] AS sku_name, state[2] AS price, state[3] AS spu_id, state[4] AS tm_id, state[5] AS category3_id
FROM turns WINDOW w AS (PARTITION BY id ORDER BY seq NULLS FIRST) QUALIFY state IS NOT NULL
"""


def live_sku_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each new order line with the SKU name and price as of the time it was captured."""
    runner = Runner.scratch(spark)
    cdc_path = get_input_path(data_dir, "db_changes")
    sku_path = get_input_path(data_dir, "dim_sku_info")
    jobs.price_order_lines(
        runner,
        captured=cdc_path,
        skus=sku_path,
        store=create_scratch_folder(spark).path,
    )
    line_schema = build_schema(
        detail_id=LONG, sku_id=LONG, sku_name=TEXT, sku_price=MONEY
    )
    return decode_trusted(runner.broker.read(names.PRICED_LINES), line_schema)


LIVE_SKU_LOOKUP_STREAM_SQL = f"""
SELECT * EXCLUDE (price), {sql.money('price')} AS sku_price FROM (
    SELECT l.seq, detail_id, sku_id, coalesce(arg_max(e.new->>'sku_name', e.seq), any_value(s.sku_name)) AS sku_name,
           coalesce(arg_max(e.new->>'price', e.seq), any_value(s.price)) AS price
    FROM (SELECT seq, {sql.whole(sql.json_field('new', 'id'))} AS detail_id,
                 {sql.whole(sql.json_field('new', 'sku_id'))} AS sku_id
          FROM {sql.CHANGES} WHERE table_name = 'order_detail' AND change_type = 'insert') l
    LEFT JOIN (FROM {sql.CHANGES} WHERE table_name = 'sku_info' AND change_type IN ('insert', 'update')) e
    ON (e.new->>'id') = sku_id::VARCHAR AND e.seq < l.seq
    LEFT JOIN dim_sku_info s ON s.id = sku_id::VARCHAR
    GROUP BY ALL)
"""


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order status transitions per day, with the time spent in the previous status."""
    return history.aggregate_status_transitions(
        feed.get_distinct_changes(
            read_input(spark, data_dir, "db_changes"), "order_info"
        )
    )


ORDER_STATUS_TRANSITIONS_SQL = f"""
WITH runs AS (
    FROM (SELECT seq, epoch_ms(captured_at) AS ts, new->>'id' AS id, new->>'order_status' AS status FROM {sql.CHANGES}
          WHERE table_name = 'order_info' AND change_type IN ('insert', 'update'))
    WHERE id IS NOT NULL AND status IS NOT NULL
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY id ORDER BY seq)
)
SELECT {sql.day('ts')} AS dt, from_status, status AS to_status, count(*) AS transition_ct, avg(stay) AS avg_stay_ms,
       max(stay) AS max_stay_ms
FROM (SELECT *, lag(status) OVER w AS from_status, ts - lag(ts) OVER w AS stay FROM runs
      WINDOW w AS (PARTITION BY id ORDER BY seq))
WHERE from_status IS NOT NULL GROUP BY ALL
"""
