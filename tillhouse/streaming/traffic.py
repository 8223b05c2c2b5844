"""Clickstream streaming jobs, from raw log ingestion to unique visit and bounce detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_trunc,
    explode,
    lit,
    pmod,
    sha2,
    timestamp_millis,
    try_multiply,
    unhex,
    when,
)

from tillhouse.functions.times import (
    DAY_MS,
    event_time,
    floor_to,
    to_interval_string,
    to_millis,
    clamp_to_date_range,
    utc_offset,
)
from tillhouse.functions.views import is_entry
from tillhouse.operators import logs
from tillhouse.operators.visitors import (
    BOUNCE_TIMEOUT,
    has_bounced,
    explode_adjacent_slots,
    slot_aggregates,
    filter_timestamped_views,
)
from tillhouse.schemas import APP_LOG, PAGE_LOG
from tillhouse.sources.topics import is_topic, to_json_records, to_records
from tillhouse.streaming import names
from tillhouse.streaming.deliveries import Transform
from tillhouse.streaming.firsts import (
    prepare_first_seqs_for_join,
    get_first_seq_per_key,
    filter_first_occurrences,
)
from tillhouse.streaming.runner import (
    Job,
    MicroBatch,
    Runner,
    override_event_time,
    unchanged,
)

_ONE_DAY = timedelta(days=1)
_ENTRY_SALT_BUCKETS = 256


def read_raw_logs(
    job: Job,
    source: str,
    transform: Transform = unchanged,
    time_col: Column | None = None,
) -> DataFrame:
    """Read raw log lines as records from a topic or the collector's table, and apply ``transform``."""
    as_records = unchanged if is_topic(source) else logs.log_records
    return job.in_order(source, APP_LOG, lambda df: transform(as_records(df)), time_col)


def read_page_views(
    job: Job, source: str, transform: Transform, time_col: Column | None = None
) -> DataFrame:
    """Read typed page views, with their JSON in ``value``, and apply ``transform``. ``time_col`` defaults to ``ts``."""

    def normalize_and_transform(df: DataFrame) -> DataFrame:
        return transform(
            logs.decode_views(df)
            if is_topic(source)
            else df.withColumn("value", logs.view_to_json())
        )

    return job.in_order(
        source,
        PAGE_LOG,
        normalize_and_transform,
        col("ts") if time_col is None else time_col,
    )


def archive_raw_log(
    runner: Runner, *, lines: str, archive: str, output: str = names.RAW_LOG
) -> None:
    """Write every raw log line to an archive partitioned by arrival date, and forward it to a topic.

    The archive uses Parquet rather than text to preserve embedded line breaks. It includes the columns
    of the collector's table and can be read in its place.
    """

    def read_unordered(job: Job) -> DataFrame:
        return (
            job.in_order(lines)
            if is_topic(lines)
            else logs.log_records(job.files(lines, APP_LOG))
        )

    job = runner.job("archive-raw-log")
    archive_df = (
        read_unordered(job)
        .select("seq", "timestamp", "value", logs.arrival_day())
        .toDF(*APP_LOG.names, "dt")
    )
    job.run(
        archive_df.writeStream.format("parquet")
        .partitionBy("dt")
        .option("path", archive)
    )

    job = runner.job("forward-raw-log")
    job.publish(to_records(read_unordered(job), output, col("value")))


def clean_log(
    runner: Runner,
    *,
    lines: str = names.RAW_LOG,
    starts: str = names.START_LOG,
    pages: str = names.PAGE_LOG,
    displays: str = names.DISPLAY_LOG,
    quarantine: str = names.DIRTY_LOG,
) -> None:
    """Validate raw logs, flag each device as new at most once, and route records to start, page and display topics."""
    job = runner.job("clean-log")
    raw_df = read_raw_logs(job, lines)
    topics_by_log_type = {
        "start": starts,
        "page": pages,
        "display": displays,
        "dirty": quarantine,
    }

    def split_and_publish(batch: MicroBatch) -> None:
        topic = coalesce(
            *[
                when(col("log_type") == log_type, name)
                for log_type, name in topics_by_log_type.items()
            ]
        )
        split_df = logs.split_log(batch["rows"], prepare_first_seqs_for_join(batch))
        runner.broker.publish(
            to_records(split_df, topic, col("value"), reason=col("reason")),
            batch.commit,
        )

    job.each_batch(
        split_and_publish,
        "update",
        rows=raw_df,
        firsts=get_first_seq_per_key(logs.get_new_visitor_candidates(raw_df), "mid"),
    )


def drop_resent_views(
    runner: Runner,
    *,
    views: str = names.PAGE_LOG,
    output: str = names.DISTINCT_PAGE_LOG,
) -> None:
    """Deduplicate page views, keeping the first occurrence regardless of how far apart duplicates arrive.

    State holds a SHA-256 digest of every view ever seen. Duplicates share an event time, so a replay can
    evict state as it progresses.
    """
    job = runner.job("drop-resent-views")
    digest = unhex(sha2(logs.view_to_json(), 256)).alias("digest")
    ts = coalesce("ts", lit(0)).alias("ts")
    views_df = read_page_views(
        job, views, lambda df: df.select("seq", ts, "value", digest)
    )
    _publish_first_occurrences(
        job,
        views_df,
        get_first_seq_per_key(job.expiring(views_df, None), "digest", "event_time"),
        output,
    )


def find_unique_visits(
    runner: Runner,
    *,
    views: str = names.PAGE_LOG,
    output: str = names.UNIQUE_VISITS,
    remember: timedelta = _ONE_DAY,
) -> None:
    """Publish the first entry view per device per day.

    State for each day is retained for ``remember`` after the day ends. Entries arriving after that are late data.
    """
    job = runner.job("find-unique-visits")
    # A replay must preserve arrival order within each day.
    day_start_ms = floor_to(
        clamp_to_date_range(col("ts")) + to_millis(utc_offset()), DAY_MS
    ) - to_millis(utc_offset())
    entries_df = read_page_views(
        job,
        views,
        lambda df: filter_timestamped_views(df)
        .filter(is_entry())
        .select("seq", "mid", "ts", "value"),
        day_start_ms,
    )
    local_day_window = F.window(
        "event_time",
        to_interval_string(_ONE_DAY),
        startTime=to_interval_string(-utc_offset() % _ONE_DAY),
    )
    _publish_first_occurrences(
        job,
        entries_df,
        get_first_seq_per_key(
            job.expiring(entries_df, remember), "mid", local_day_window
        ),
        output,
    )


def _publish_first_occurrences(
    job: Job, views: DataFrame, first_seqs_df: DataFrame, output: str
) -> None:
    def publish_batch(batch: MicroBatch) -> None:
        job.runner.broker.publish(
            to_records(filter_first_occurrences(batch), output, col("value")),
            batch.commit,
        )

    job.evict_with_next_delivery()
    job.each_batch(
        publish_batch, "update", rows=views.select("seq", "value"), firsts=first_seqs_df
    )


def find_bounces(
    runner: Runner,
    *,
    views: str = names.PAGE_LOG,
    output: str = names.BOUNCES,
    timeout: timedelta = BOUNCE_TIMEOUT,
    allowed_disorder: timedelta = timedelta(seconds=1),
) -> None:
    """Publish bounces: entry views with no follow-up page view from the same device within the timeout.

    Joining entries to later views would cause a join explosion for high-traffic devices. Instead, event time
    is bucketed into slots of length ``timeout``. An entry is not a bounce if the last follow-up view in its own
    slot comes after it, or if the first one in the next slot is within the timeout. Each entry therefore joins
    to one summary row and is evaluated when the next slot closes. The join key is salted (``lane``), and each
    summary is replicated only to the salt buckets that contain its entries.
    """
    job = runner.job("find-bounces")
    value = when(is_entry(), col("value")).alias("value")
    salt = when(is_entry(), pmod(F.hash("seq"), lit(_ENTRY_SALT_BUCKETS))).alias("lane")
    views_df = read_page_views(
        job,
        views,
        lambda df: filter_timestamped_views(df).select("seq", "mid", "ts", value, salt),
    )

    def assign_next_slot_window(df: DataFrame) -> DataFrame:
        exploded_df = explode_adjacent_slots(
            job.watermarked(df, allowed_disorder), timeout
        )
        next_slot_start_ms = coalesce(
            try_multiply(col("slot") + 1, lit(to_millis(timeout))), "ts"
        )
        window = F.window("event_time", to_interval_string(timeout))
        return override_event_time(exploded_df, event_time(next_slot_start_ms)).select(
            *df.columns, "slot", "is_own", window
        )

    is_own_slot = col("is_own")
    is_follow_up = col("lane").isNull()
    summaries_df = (
        assign_next_slot_window(views_df.drop("value"))
        .filter(is_own_slot | is_follow_up)
        .groupBy("mid", "slot", "window")
        .agg(
            *slot_aggregates(is_follow_up),
            collect_set(when(is_own_slot, col("lane"))).alias("lanes"),
        )
        .withColumn("lane", explode("lanes"))
    )
    entries_df = assign_next_slot_window(views_df.filter(~is_follow_up)).filter(
        is_own_slot
    )
    bounces_df = entries_df.join(
        summaries_df, ["mid", "slot", "window", "lane"]
    ).filter(has_bounced(timeout))
    job.evict_with_next_delivery()
    job.publish(to_records(bounces_df, output, col("value")))


def query_page_table(
    runner: Runner,
    *,
    lines: str = names.RAW_LOG,
    output: str = names.QUERY_RESULTS,
    name: str = "page_table",
    sql: str | None = None,
    allowed_disorder: timedelta = timedelta(0),
) -> None:
    """Register typed page views from the raw log as a temporary view, and publish the result of a SQL query on it.

    ``event_time`` is the page view timestamp, truncated to the second and watermarked for use in ``window``.
    """
    job = runner.job(f"query-{name}")
    truncated_ts = date_trunc(
        "second", timestamp_millis(clamp_to_date_range(col("ts")))
    )
    views_df = read_raw_logs(job, lines, logs.page_table, col("ts"))
    job.watermarked(
        views_df, allowed_disorder, by=truncated_ts
    ).createOrReplaceTempView(name)
    job.publish(
        to_json_records(
            runner.spark.sql(sql or f"SELECT * EXCEPT (event_time) FROM {name}"), output
        )
    )
