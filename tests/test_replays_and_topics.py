"""Tests for bounded-batch replays, topic inputs, duplicate delivery and SQL over topics. All data is synthetic."""

import json
import random
from dataclasses import dataclass

import pytest
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    lit,
    posexplode,
    translate,
)

from tests.comparing import assert_same_rows, published, published_seqs
from tests.rows import (
    NOON_MS,
    order_event,
    cdc_record,
    append_input_file,
    epoch_ms_at,
    search,
    timestamp_string_at,
    view,
)
from tillhouse.operators.logs import view_to_json
from tillhouse.session import configured
from tillhouse.sources.folders import unique_name
from tillhouse.sources.tables import Commit, Table
from tillhouse.sources.topics import FolderBroker, to_records
from tillhouse.streaming import changes, eager_join, names, sql_jobs, traffic
from tillhouse.streaming.deliveries import BATCH_ROWS_SETTING
from tillhouse.streaming.runner import Job, Mode, Runner


@dataclass(frozen=True)
class DuplicatingBroker(FolderBroker):
    """Delivers every batch twice, as Kafka may after a failure."""

    def publish(self, records, commit):
        super().publish(
            records.withColumn("copy", explode(lit([1, 2]))).drop("copy"),
            Commit(unique_name()),
        )


def publish_documents(
    runner: Runner, topic: str, first_seq: int, *documents: dict
) -> None:
    df = runner.spark.range(1).select(posexplode(lit(list(map(json.dumps, documents)))))
    records = to_records(
        df.withColumn("seq", col("pos") + first_seq), topic, col("col")
    )
    runner.broker.publish(records, Commit(unique_name()))


@pytest.fixture
def peak_state(spark, monkeypatch):
    """Set the replay batch size to 400 rows and yield a function returning the peak state row count of any batch."""
    original_report = Job.report_dropped_rows
    state_sizes = []

    def record_state_sizes(job):
        batches = [progress.stateOperators for progress in job.query.recentProgress]
        state_sizes.extend(
            sum(state.numRowsTotal + state.numRowsRemoved for state in states)
            for states in batches
        )
        original_report(job)

    monkeypatch.setattr(Job, "report_dropped_rows", record_state_sizes)
    metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with configured(spark, {BATCH_ROWS_SETTING: "400", **metrics_conf}):
        yield lambda: max(state_sizes)


def test_epoch_zero_timestamps_do_not_block_state_eviction_in_replay(
    spark, peak_state, tmp_path
):
    views = [
        view(seq, -NOON_MS / 1000 if seq % 50 == 49 else seq * 30, mid=str(seq))
        for seq in range(2_000)
    ]
    runner = Runner.scratch(spark)
    traffic.find_bounces(runner, views=append_input_file(tmp_path, "page_log", *views))
    assert published_seqs(runner, names.BOUNCES) == list(range(2_000))
    # Each entry view is held in state three times: as a raw row, in its slot's aggregate, and as that aggregate in the join.
    assert 0 < peak_state() < 3 * 2_000 / 3


def test_eager_join_processes_both_sides_of_each_batch_together(spark, tmp_path):
    headers = append_input_file(
        tmp_path,
        "header_arrivals",
        *[order_event(n, n, 2 * n + n % 2) for n in range(60)],
    )
    lines = append_input_file(
        tmp_path, "line_arrivals", *[order_event(n, n, 2 * n + 0.5) for n in range(60)]
    )
    runner = Runner.scratch(spark)
    with configured(spark, {BATCH_ROWS_SETTING: "15"}):
        eager_join.pair_arrivals_eagerly(runner, headers=headers, lines=lines)
    retracted = [
        row for row in published(runner, names.ORDER_PAIR_CHANGES) if not row["is_add"]
    ]
    first_arrivals = [(None, n) if n % 2 else (n, None) for n in range(60)]
    assert_same_rows(
        [(row.get("header_seq"), row.get("line_seq")) for row in retracted],
        first_arrivals,
    )


@pytest.mark.parametrize("mode", [Mode.CATCH_UP, Mode.REPLAY])
def test_routing_reads_stream_once_and_rejects_checkpoint_reuse_between_replay_and_other_modes(
    spark, tmp_path, mode
):
    feed = append_input_file(
        tmp_path,
        "db_changes",
        *[cdc_record(seq % 7, "t", "c", {"id": 1}) for seq in range(10)],
    )
    runner = Runner.scratch(spark, mode)
    changes.route_changes(
        runner, changes=feed, rules=append_input_file(tmp_path, "route_rules")
    )
    assert published_seqs(runner, names.UNROUTED_CHANGES) == list(range(7))
    assert (
        sum(progress.numInputRows for progress in runner.jobs[0].query.recentProgress)
        == 10
    )
    runner.mode = Mode.DRAIN if mode == Mode.REPLAY else Mode.REPLAY
    with pytest.raises(ValueError, match="a checkpoint of its own"):
        changes.route_changes(
            runner, changes=feed, rules=append_input_file(tmp_path, "route_rules")
        )


def test_sql_keyword_summary_supports_any_lexicon_size_across_restarts(
    spark, runner, folder, tmp_path
):
    small = append_input_file(tmp_path, "lexicon", {"word": "手机"})
    large = (folder / "large").path
    filler_words = translate(
        format_string("%010d", "id"), "0123456789", "零一二三四五六七八九"
    )
    spark.range(500_001).select(filler_words.alias("word")).union(
        spark.sql("VALUES '手机', '电视'")
    ).write.parquet(large)
    runs = [
        (small, 0, "TV手机壳"),
        (large, 1, "tv电视手机 tv"),
        (large, 11, "手机壳"),
        (small, 30, "!"),
    ]
    for seq, (lexicon, offset, phrase) in enumerate(runs):
        publish_documents(
            runner,
            names.PAGE_LOG,
            seq,
            {
                "page": {"last_page_id": "search", "item": phrase},
                "ts": epoch_ms_at(offset),
            },
        )
        sql_jobs.summarize_keywords_in_sql(
            runner, lexicon=lexicon, table=(folder / "sql").path
        )
    expected = [
        (0, "tv", 3),
        (0, "手机", 2),
        (0, "壳", 1),
        (0, "电视", 1),
        (10, "手机", 1),
        (10, "壳", 1),
    ]
    stored_df = Table(folder / "sql").read().select("stt", "keyword", "ct")
    assert_same_rows(
        stored_df,
        [(timestamp_string_at(offset), *values) for offset, *values in expected],
    )


def test_json_topic_can_be_queried_as_table(runner):
    readings = [
        {"at": timestamp_string_at(1), "value": 1.5, "tags": {"on": True}},
        {"at": timestamp_string_at(2), "value": "2.5"},
    ]
    publish_documents(
        runner,
        "sensors",
        1,
        *readings,
        {"at": "never"},
        {"at": timestamp_string_at(3), "value": {}},
        {"at": timestamp_string_at(61)},
    )
    sql_jobs.query_topics(
        runner,
        tables={"reading": "sensors"},
        columns={"reading": "at STRING, value DOUBLE, tags MAP<STRING, BOOLEAN>"},
        row_times={"reading": "at"},
        sql="""SELECT window, count(*) AS ct, sum(value) AS total, count_if(tags['on']) AS on_ct, min(ts) AS first_ts
               FROM reading GROUP BY window(rowtime, '1 minute')""",
        output="minutes",
    )
    bounds = {
        "stt": timestamp_string_at(0),
        "edt": timestamp_string_at(60),
        "dt": "2024-03-01",
    }
    assert published(runner, "minutes") == [
        bounds | {"ct": 3, "total": 4.0, "on_ct": 1, "first_ts": epoch_ms_at(1)}
    ]
