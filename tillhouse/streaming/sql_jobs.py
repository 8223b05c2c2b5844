"""Streaming SQL over JSON topics, and the summary jobs built on it.

Each registered view has the record's ``seq``, its declared columns, and four event-time columns: ``ts`` in epoch
milliseconds, the shop's local date ``dt`` and hour ``hr``, and the watermarked ``rowtime``. Use ``rowtime`` only in
``window``. A result's ``window`` column is written as the datetime strings ``stt`` and ``edt`` and the date ``dt``.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_millis
from pyspark.sql.types import StructType

from tillhouse.functions.documents import decode_with_schema, with_column_evaluated_once
from tillhouse.functions.times import (
    to_interval_string,
    local_day,
    local_hour,
    event_time_to_epoch_ms,
    clamp_to_date_range,
    parse_datetime,
    utc_offset,
)
from tillhouse.operators import summaries
from tillhouse.operators.words import register_split_words
from tillhouse.schemas import LEXICON
from tillhouse.sources.folders import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.topics import is_topic, to_json_records
from tillhouse.streaming import names
from tillhouse.streaming.runner import Job, Runner
from tillhouse.streaming.summaries import store_windows

_PAGE_VIEW_SCHEMA = "common MAP<STRING, STRING>, page MAP<STRING, STRING>, ts BIGINT"
_SEARCHES_CTE = """
WITH search AS (
    SELECT page['item'] AS phrase, rowtime FROM page_view
    WHERE page['last_page_id'] = 'search' AND page['item'] IS NOT NULL
)"""
_KEYWORD_COUNTS_SQL = _SEARCHES_CTE + """
SELECT window, word AS keyword, count(*) AS ct
FROM search, LATERAL split_words(phrase)
GROUP BY window(rowtime, '{window}'), word
"""
_PHRASE_COUNTS_SQL = _SEARCHES_CTE + """
SELECT window, phrase AS text, count(*) AS ct
FROM search
GROUP BY window(rowtime, '{window}'), phrase
"""

_ORDER_WIDE_SCHEMA = """province_id BIGINT, province_name STRING, province_area_code STRING, province_iso_code STRING,
    province_3166_2_code STRING, total_amount DECIMAL(16, 2), create_time STRING"""
_PROVINCE_SALES_SQL = """
SELECT window, province_id, sum(total_amount) AS order_amount, count(*) AS order_count,
       max_by(struct(province_name, province_area_code, province_iso_code, province_3166_2_code), struct(seq)) AS names
FROM order_wide
GROUP BY window(rowtime, '{window}'), province_id
"""

_LOG_EVENT_SCHEMA = "common STRUCT<vc: STRING>, err STRUCT<code: STRING>, ts BIGINT"
_APP_HEALTH_SQL = """
WITH event AS (
    SELECT rowtime, hr, common.vc, true AS is_start, err IS NOT NULL AS failed, start.load_ms FROM start_log
    UNION ALL
    SELECT rowtime, hr, common.vc, false, err IS NOT NULL, NULL FROM page_log
)
SELECT window, hr, vc, count_if(is_start) AS start_ct, count_if(NOT is_start) AS pv_ct, count_if(failed) AS error_ct,
       count(load_ms) AS timed_ct,
       try_divide(double(sum(CAST(load_ms AS DECIMAL(28, 0)))), count(load_ms)) AS avg_load_ms,
       max(load_ms) AS max_load_ms
FROM event
GROUP BY window(rowtime, '1 hour', '1 hour', '{offset}'), hr, vc
"""


def register_topic_view(
    job: Job,
    name: str,
    topic: str,
    columns: str,
    row_time: str,
    allowed_disorder: timedelta,
) -> None:
    """Register a JSON topic as a temporary view with the DDL schema in ``columns``. No schema is inferred.

    ``row_time`` is a SQL expression that returns epoch milliseconds, a datetime string or a timestamp. Records are
    dropped if it is null, invalid or outside the years 1 to 9999. Fields that cannot be parsed become null.
    """

    def parse_records(records_df: DataFrame) -> DataFrame:
        df = decode_with_schema(records_df, StructType.fromDDL(columns))
        to_epoch_ms = {"string": parse_datetime, "timestamp": unix_millis}.get(
            df.selectExpr(row_time).dtypes[0][1]
        )
        df = with_column_evaluated_once(
            df,
            "ts",
            (
                to_epoch_ms(expr(row_time))
                if to_epoch_ms
                else expr(row_time).cast("bigint")
            ),
        )
        return df.filter(clamp_to_date_range(col("ts")) == col("ts"))

    df = job.watermarked(
        job.in_order(topic, prepare=parse_records, time=col("ts")), allowed_disorder
    )
    df = df.withColumns({"dt": local_day(col("ts")), "hr": local_hour(col("ts"))})
    df.withColumnRenamed("event_time", "rowtime").createOrReplaceTempView(name)


def _with_window_bounds(df: DataFrame) -> DataFrame:
    bounds = {
        "start_ms": event_time_to_epoch_ms(col("window.start")),
        "end_ms": event_time_to_epoch_ms(col("window.end")),
    }
    return df.withColumns(bounds).drop("window")


def query_topics(
    runner: Runner,
    *,
    tables: Mapping[str, str],
    columns: Mapping[str, str],
    row_times: Mapping[str, str],
    sql: str,
    output: str,
    name: str = "query-topics",
    lexicon: str | None = None,
    allowed_disorder: timedelta = timedelta(0),
) -> None:
    """Register JSON topics as views, run a SQL query over them, and write the result to a topic or table.

    ``tables``, ``columns`` and ``row_times`` map each view name to its topic, DDL schema and event-time expression.
    With a ``lexicon``, the query can use ``LATERAL split_words(text)``. ``name`` identifies the job's checkpoint.
    """
    if not tables.keys() == columns.keys() == row_times.keys():
        raise ValueError("every table needs a topic, columns and a row time")
    job = runner.job(name)
    for table, topic in tables.items():
        register_topic_view(
            job, table, topic, columns[table], row_times[table], allowed_disorder
        )
    if lexicon:
        register_split_words(runner.spark.read.schema(LEXICON).parquet(lexicon))

    result_df = runner.spark.sql(sql)
    if "window" in result_df.columns:
        other_cols = [
            column for column in result_df.columns if column not in ("window", "dt")
        ]
        result_df = _with_window_bounds(result_df).select(
            *summaries.window_bounds(), summaries.window_day(), *other_cols
        )
    if is_topic(output):
        job.publish(to_json_records(result_df, output))
    else:
        output_table = Table(runner.location(output)).create(result_df.schema)
        job.each_batch(
            lambda batch: output_table.append(batch["rows"], batch.commit),
            rows=result_df,
        )


def summarize_app_health(
    runner: Runner,
    *,
    table: str,
    starts: str = names.START_LOG,
    views: str = names.PAGE_LOG,
    allowed_disorder: timedelta = timedelta(seconds=11),
) -> None:
    """Aggregate app starts, page views, errors and load times by hour and app version."""
    query_topics(
        runner,
        name="summarize-app-health",
        tables={"start_log": starts, "page_log": views},
        columns={
            "start_log": f"{_LOG_EVENT_SCHEMA}, start STRUCT<load_ms: BIGINT>",
            "page_log": _LOG_EVENT_SCHEMA,
        },
        row_times={"start_log": "ts", "page_log": "ts"},
        sql=_APP_HEALTH_SQL.format(
            offset=to_interval_string(-utc_offset() % timedelta(hours=1))
        ),
        output=table,
        allowed_disorder=allowed_disorder,
    )


def summarize_keywords_in_sql(
    runner: Runner,
    *,
    table: str,
    lexicon: str,
    views: str = names.PAGE_LOG,
    window: timedelta = summaries.WINDOW,
    allowed_disorder: timedelta = timedelta(0),
) -> None:
    """Maintain the keyword summary using streaming SQL. The lexicon is read once at startup.

    If the lexicon is too large to ship with ``split_words``, the stream counts whole phrases and tokenizes them with a
    lexicon join as their windows close. This fallback persists across restarts because the window state holds phrases.
    """
    job = runner.job("summarize-keywords-in-sql")
    register_topic_view(
        job, "page_view", views, _PAGE_VIEW_SCHEMA, "ts", allowed_disorder
    )
    lexicon_df = runner.spark.read.schema(LEXICON).parquet(lexicon)
    phrase_mode_marker = job.folder / "counts-phrases"
    if not phrase_mode_marker.exists() and register_split_words(lexicon_df):
        query = _KEYWORD_COUNTS_SQL
        finalize = summaries.keyword_rows
    else:
        phrase_mode_marker.make_folder()
        query = _PHRASE_COUNTS_SQL
        finalize = partial(summaries.keyword_stats, lexicon=materialize(lexicon_df))
    counts_df = _with_window_bounds(
        runner.spark.sql(query.format(window=to_interval_string(window)))
    )
    store_windows(job, counts_df, finalize, table, ["keyword"])


def summarize_provinces_in_sql(
    runner: Runner,
    *,
    table: str,
    wide_lines: str = names.ORDER_WIDE,
    window: timedelta = summaries.WINDOW,
    allowed_disorder: timedelta = timedelta(0),
) -> None:
    """Maintain the province summary from order header totals using streaming SQL."""
    job = runner.job("summarize-provinces-in-sql")
    register_topic_view(
        job,
        "order_wide",
        wide_lines,
        _ORDER_WIDE_SCHEMA,
        "create_time",
        allowed_disorder,
    )
    sales_df = _with_window_bounds(
        runner.spark.sql(_PROVINCE_SALES_SQL.format(window=to_interval_string(window)))
    )
    store_windows(job, sales_df, summaries.province_rows, table, ["province_id"])
