"""Test that replays avoid empty micro-batches and tasks, since each task sends metrics. All test data is synthetic."""

from collections import defaultdict
from math import ceil

import pytest

from tests.comparing import assert_same_rows
from tests.rows import (
    click,
    append_input_file,
    header,
    line,
    epoch_ms_at,
    timestamp_string_at,
    view,
)
from tillhouse.session import configured
from tillhouse.streaming import names
from tillhouse.streaming.deliveries import BATCH_ROWS_SETTING
from tillhouse.streaming.runner import Job

TIMES = range(0, 300, 10)


@pytest.fixture
def batches(spark, monkeypatch):
    """Set the replay batch size to 20 rows and yield a function that returns micro-batch progress by job name."""
    original_report = Job.report_dropped_rows
    progress_by_job = defaultdict(dict)

    def record_progress(job):
        progress_by_job[job.name] |= {
            batch.batchId: batch
            for batch in job.query.recentProgress
            if "addBatch" in batch.durationMs
        }
        original_report(job)

    monkeypatch.setattr(Job, "report_dropped_rows", record_progress)
    with configured(spark, {BATCH_ROWS_SETTING: "20"}):
        yield lambda job_name: list(progress_by_job[job_name].values())


def assert_no_empty_intermediate_batches(progress):
    assert len(progress) > 2
    assert [batch.batchId for batch in progress[:-1] if not batch.numInputRows] == []


def write_order_inputs(input_dir):
    return {
        "headers": append_input_file(
            input_dir,
            "order_info",
            *[header(event_time, event_time, province_id=7) for event_time in TIMES],
        ),
        "lines": append_input_file(
            input_dir,
            "order_detail",
            *[line(event_time, event_time, event_time) for event_time in TIMES],
        ),
    }


def test_bounce_state_partitions_are_capped_by_batch_size(
    spark, answer, batches, tmp_path
):
    append_input_file(tmp_path, "page_log", view(1, 0), view(2, 5, "home"), view(3, 60))
    core_count = spark.sparkContext.defaultParallelism
    with configured(spark, {"spark.sql.shuffle.partitions": str(core_count + 3)}):
        assert_same_rows(answer("bounce_stream", "seq"), [(3,)])
    assert [
        operator.numShufflePartitions
        for operator in batches("find-bounces")[-1].stateOperators
    ] == [core_count] * 2


def test_bounces_are_detected_without_empty_intermediate_batches(
    answer, batches, tmp_path
):
    delays = dict(enumerate([9.999, 10] * 20))
    entry_views = [
        view(event_time, event_time, mid=f"m{event_time}") for event_time in delays
    ]
    follow_up_views = [
        view(100 + event_time, event_time + delay, "home", mid=f"m{event_time}")
        for event_time, delay in delays.items()
    ]
    append_input_file(
        tmp_path, "page_log", *entry_views, *follow_up_views, view(200, 50)
    )
    assert_same_rows(
        answer("bounce_stream", "seq"),
        [(event_time,) for event_time, delay in delays.items() if delay == 10]
        + [(200,)],
    )
    assert_no_empty_intermediate_batches(batches("find-bounces"))


def test_hot_sku_state_is_evicted_without_empty_intermediate_batches(
    answer, batches, tmp_path
):
    event_times = range(0, 15_000, 300)
    append_input_file(
        tmp_path,
        "page_log",
        *[click(event_time, event_time, 1) for event_time in event_times],
    )
    counts = {
        start: sum(start <= event_time < start + 3_600 for event_time in event_times)
        for start in range(-3_000, 15_000, 600)
    }
    result_df = answer("hot_sku_sliding_stream", "stt", "click_ct")
    assert_same_rows(
        result_df,
        [(timestamp_string_at(start), count) for start, count in counts.items()],
    )
    assert_no_empty_intermediate_batches(batches("rank-hot-skus"))
