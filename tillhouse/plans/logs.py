"""Clickstream queries: archiving, cleaning, unique visits and bounces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit

from tillhouse.functions.documents import decode, decode_trusted
from tillhouse.functions.times import local_day
from tillhouse.functions.views import segment
from tillhouse.operators import logs, visitors
from tillhouse.operators.relational import union_all
from tillhouse.plans import sql_parts as sql
from tillhouse.schemas import LONG, RECORD, build_schema
from tillhouse.sources.folders import create_scratch_folder
from tillhouse.sources.inputs import get_input_path, read_input
from tillhouse.sources.tables import Table, create_empty_df
from tillhouse.streaming import names, traffic
from tillhouse.streaming.runner import Runner


def raw_log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log, partitioned by arrival date, and return the unmodified lines."""
    archive_path = create_scratch_folder(spark).path
    traffic.archive_raw_log(
        Runner.scratch(spark),
        lines=get_input_path(data_dir, "app_log"),
        archive=archive_path,
    )
    return (
        spark.read.schema("line STRING, dt DATE")
        .parquet(archive_path)
        .select("dt", "line")
    )


RAW_LOG_ARCHIVE_SQL = (
    f"SELECT {sql.day('epoch_ms(received_at)')} AS dt, line FROM app_log"
)


def log_clean_split_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log cleaning job and return the union of its start, page and display topics."""
    runner = Runner.scratch(spark)
    traffic.clean_log(runner, lines=get_input_path(data_dir, "app_log"))

    def read_events(topic: str, log_type: str, *extra_cols: str) -> DataFrame:
        events_df = logs.decode_views(runner.broker.read(topic))
        literal_cols = (lit(0).alias("pos"), lit(log_type).alias("log_type"))
        return events_df.select(
            "seq", *literal_cols, "mid", "ts", "common.is_new", *extra_cols
        )

    display_schema = build_schema(
        "mid", "is_new", "page_id", "item", "item_type", pos=LONG, ts=LONG
    )
    displays_df = decode(runner.broker.read(names.DISPLAY_LOG), display_schema)
    return union_all(
        read_events(
            names.PAGE_LOG, "page", "page.page_id", "page.item", "page.item_type"
        ),
        read_events(names.START_LOG, "start"),
        displays_df.withColumns(
            {"pos": col("pos").cast("int"), "log_type": lit("display")}
        ),
    )


LOG_CLEAN_SPLIT_STREAM_SQL = f"""
WITH lines AS {sql.VALID_LOG_LINES}
SELECT seq, 0 AS pos, 'page' AS log_type, mid, ts, is_new, doc->>'$.page.page_id' AS page_id,
       doc->>'$.page.item' AS item, doc->>'$.page.item_type' AS item_type FROM lines WHERE NOT is_start
UNION ALL SELECT seq, 0, 'start', mid, ts, is_new, NULL, NULL, NULL FROM lines WHERE is_start
UNION ALL SELECT seq, pos::INT, 'display', mid, ts, is_new, doc->>'$.page.page_id', shown->>'item', shown->>'item_type'
FROM lines, unnest(json_extract(doc, '$.displays[*]')) WITH ORDINALITY d(shown, pos) WHERE NOT is_start
"""


def page_log_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill page views from the stored raw log, using the same cleaning logic as the streaming job."""
    views_df = logs.extract_page_views(
        logs.log_records(read_input(spark, data_dir, "app_log"))
    )
    return views_df.select(
        "seq",
        "mid",
        "ts",
        "common.*",
        "page.*",
        array_size("displays").alias("display_ct"),
    )


PAGE_LOG_BACKFILL_SQL = f"""
SELECT seq, mid, ts, doc->>'$.common.ar' AS ar, doc->>'$.common.ba' AS ba, doc->>'$.common.ch' AS ch, is_new,
       doc->>'$.common.md' AS md, doc->>'$.common.os' AS os, doc->>'$.common.uid' AS uid, doc->>'$.common.vc' AS vc,
       doc->>'$.page.page_id' AS page_id, doc->>'$.page.last_page_id' AS last_page_id, doc->>'$.page.item' AS item,
       doc->>'$.page.item_type' AS item_type, {sql.whole(sql.json_field('doc', 'page.during_time'))} AS during_time,
       if(json_type(doc, '$.displays') = 'ARRAY', json_array_length(doc, '$.displays'), NULL)::INT AS display_ct
FROM {sql.VALID_LOG_LINES} WHERE NOT is_start
"""


def log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid log lines, partitioned by arrival date, and return them with their rejection reasons."""
    invalid_df = logs.get_quarantined_lines(
        logs.log_records(read_input(spark, data_dir, "app_log"))
    )
    return Table(create_scratch_folder(spark)).replace(invalid_df).read()


LOG_QUARANTINE_SQL = f"""
SELECT seq, {sql.day('epoch_ms(received_at)')} AS dt, reason, line FROM {sql.LOG_LINES} WHERE reason IS NOT NULL
"""


def json_page_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming SQL query against the typed page table over the raw log and return the results."""
    runner = Runner.scratch(spark)
    query = "SELECT * EXCEPT (ts, last_page_id, event_time) FROM page_table"
    traffic.query_page_table(
        runner, lines=get_input_path(data_dir, "app_log"), sql=query
    )
    result_schema = (
        logs.page_table(create_empty_df(spark, RECORD))
        .drop("seq", "ts", "last_page_id")
        .schema
    )
    return decode_trusted(runner.broker.read(names.QUERY_RESULTS), result_schema)


JSON_PAGE_TABLE_STREAM_SQL = f"""
SELECT seq, {sql.format_timestamp('ts')} AS rowtime, mid, {sql.whole(sql.json_field('doc', 'common.uid'))} AS uid,
       doc->>'$.page.page_id' AS page_id, doc->>'$.page.item' AS item,
       {sql.whole(sql.json_field('doc', 'page.during_time'))} AS during_time,
       coalesce(json_array_length(doc, '$.displays'), 0)::INT AS display_ct,
       {sql.whole(sql.json_field('doc', 'displays[0].item'))} AS first_display_item,
       {sql.whole(sql.json_field('doc', 'err.code'))} AS err_code
FROM {sql.LOG_LINES} WHERE json_type(doc, '$.page') = 'OBJECT' AND ts IS NOT NULL
"""


def new_visitor_flag_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored page views with the new-visitor flag corrected in event-time order."""
    return visitors.repair_new_visitor_flags(read_input(spark, data_dir, "page_log"))


NEW_VISITOR_FLAG_BACKFILL_SQL = """
SELECT seq, mid, ts, common.is_new AS claimed,
       CASE WHEN claimed = '1' AND row_number() OVER (PARTITION BY mid, claimed ORDER BY ts NULLS LAST, seq) > 1
            THEN '0' ELSE claimed END AS is_new
FROM page_log
"""


def resend_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page views after deduplicating resent events."""
    runner = Runner.scratch(spark)
    traffic.drop_resent_views(runner, views=get_input_path(data_dir, "page_log"))
    return logs.decode_views(runner.broker.read(names.DISTINCT_PAGE_LOG)).select(
        "seq", "mid", "ts", "page.page_id"
    )


RESEND_DEDUP_STREAM_SQL = """
SELECT min(seq) AS seq, mid, ts, page.page_id FROM page_log GROUP BY mid, common, page, displays, ts
"""


def unique_visit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first entry page view per device and day."""
    runner = Runner.scratch(spark)
    traffic.find_unique_visits(runner, views=get_input_path(data_dir, "page_log"))
    visits_df = logs.decode_views(runner.broker.read(names.UNIQUE_VISITS))
    return visits_df.select(
        "mid", local_day(col("ts")).alias("dt"), "seq", "ts", "page.page_id", *segment()
    )


UNIQUE_VISIT_STREAM_SQL = f"""
SELECT mid, dt, seq, ts, page_id, vc, ch, ar, is_new FROM {sql.FLAGGED_VIEWS} WHERE is_unique
"""


def bounce_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bounces: entry page views with no follow-up view from the same device within ten seconds."""
    runner = Runner.scratch(spark)
    traffic.find_bounces(runner, views=get_input_path(data_dir, "page_log"))
    return logs.decode_views(runner.broker.read(names.BOUNCES)).select(
        "seq", "mid", "ts", "page.page_id", *segment()
    )


BOUNCE_STREAM_SQL = f"SELECT seq, mid, ts, page_id, vc, ch, ar, is_new FROM {sql.FLAGGED_VIEWS} WHERE is_bounce"
