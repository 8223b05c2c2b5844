"""Test that the per-batch cost of a replay does not grow with history size. All test data is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, repeat, xxhash64

from tests.comparing import published_seqs
from tests.rows import append_input_file, view
from tillhouse.schemas import PAGE_LOG
from tillhouse.session import configured
from tillhouse.sources.folders import materialize
from tillhouse.streaming import names, traffic
from tillhouse.streaming.deliveries import BATCH_ROWS_SETTING
from tillhouse.streaming.runner import Mode, Runner

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_state_partitions_are_capped_by_batch_size_only_in_replay_mode(spark, tmp_path):
    views = append_input_file(tmp_path, "page_log", view(1, 0), view(2, 1))
    core_count = spark.sparkContext.defaultParallelism
    for mode, expected in ((Mode.REPLAY, core_count), (Mode.DRAIN, core_count + 3)):
        runner = Runner.scratch(spark, mode)
        with configured(spark, {SHUFFLE_PARTITIONS_KEY: str(core_count + 3)}):
            traffic.find_unique_visits(runner, views=views)
            assert spark.conf.get(SHUFFLE_PARTITIONS_KEY) == str(core_count + 3)
        assert published_seqs(runner, names.UNIQUE_VISITS) == [1]
        assert (
            runner.jobs[0].query.lastProgress.stateOperators[0].numShufflePartitions
            == expected
        )


def test_large_dimension_is_not_broadcast_per_batch(spark, tmp_path):
    views = append_input_file(
        tmp_path, "page_log", *[view(seq, seq) for seq in range(40)]
    )
    small_df, large_df = (
        materialize(spark.range(row_count).select(xxhash64("id").alias("seq")))
        for row_count in (100, 600_000)
    )
    plans = []

    def join_dimensions(batch):
        joined_df = (
            batch["rows"].join(small_df, "seq", "left").join(large_df, "seq", "left")
        )
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())

    job = Runner.scratch(spark).job("look-up")
    with configured(spark, {BATCH_ROWS_SETTING: "10"}):
        job.each_batch(join_dimensions, rows=job.in_order(views, PAGE_LOG))
    assert [plan.count("BroadcastHashJoin") for plan in plans] == [1] * 4


def test_long_replay_lists_only_recent_batches_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillhouse.streaming.runner._DELIVERIES_PER_START", 2, raising=False
    )
    views = append_input_file(
        tmp_path, "page_log", *[view(seq, seq) for seq in range(80)]
    )
    runner = Runner.scratch(spark)
    seqs = []
    listing_sizes = []

    def replay():
        job = runner.job("note-views")

        def record_batch(batch):
            listing_sizes.append(len((job.folder / "deliveries" / "arrived").names()))
            if len(listing_sizes) == 6:
                raise OSError("planted failure")
            seqs.extend(row.seq for row in batch["rows"].collect())

        job.each_batch(record_batch, rows=job.in_order(views, PAGE_LOG))

    with configured(spark, {BATCH_ROWS_SETTING: "10"}):
        with pytest.raises(StreamingQueryException, match="planted failure"):
            replay()
        replay()
    assert sorted(seqs) == list(range(80))
    assert max(listing_sizes) == 3


def test_replay_feeds_all_inputs_in_same_micro_batch(spark, tmp_path, monkeypatch):
    # Allow enough time to hand off a batch to all inputs on a busy machine.
    monkeypatch.setattr(
        "tillhouse.streaming.runner._HAND_OVER_PAUSE", "2s", raising=False
    )
    views = append_input_file(
        tmp_path, "page_log", *[view(seq, seq) for seq in range(30)]
    )
    job = Runner.scratch(spark).job("count-views")
    counts = []
    inputs = {name: job.in_order(views, PAGE_LOG).select("seq") for name in "abcdef"}
    with configured(spark, {BATCH_ROWS_SETTING: "30"}):
        job.each_batch(lambda batch: counts.append(batch.counts), **inputs)
    assert counts == [dict.fromkeys(inputs, 5)] * 6


def test_view_deduplication_broadcasts_only_duplicates_when_they_are_rare(
    spark, tmp_path, monkeypatch
):
    views = append_input_file(
        tmp_path,
        "page_log",
        *[view(seq, seq % 97) for seq in range(100)],
        view(None, 500),
    )
    runner = Runner.scratch(spark)
    original_broadcast = broadcast
    broadcast_sizes = []
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    traffic.drop_resent_views(runner, views=views)
    assert published_seqs(runner, names.DISTINCT_PAGE_LOG) == list(range(97))
    assert sum(broadcast_sizes) == 3


def test_highly_compressed_dimension_is_not_broadcast_per_batch(spark, tmp_path):
    views = append_input_file(
        tmp_path, "page_log", *[view(seq, seq) for seq in range(20)]
    )
    name_col = repeat(lit("name "), 40).alias("name")
    dimension_df = materialize(
        spark.range(100_000).select(col("id").alias("seq"), name_col)
    )
    matched_seqs, plans = [], []

    def join_dimension(batch):
        joined_df = batch["rows"].join(dimension_df, "seq", "left")
        matched_seqs.extend(row.seq for row in joined_df.collect() if row.name)
        plans.append(joined_df._jdf.queryExecution().executedPlan().toString())

    job = Runner.scratch(spark).job("look-up")
    with configured(spark, {BATCH_ROWS_SETTING: "10"}):
        job.each_batch(join_dimension, rows=job.in_order(views, PAGE_LOG))
    assert sorted(matched_seqs) == list(range(20))
    assert ["BroadcastHashJoin" in plan for plan in plans] == [False] * 2
