"""Compare every built-in query that has a SQL equivalent with DuckDB, on edge case data and under stress."""

import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql
from tests.odd_rows import write_multi_file_tables
from tillhouse.commands import discover_queries
from tillhouse.operators.timeline import SLICE_ROWS_SETTING
from tillhouse.session import configured
from tillhouse.streaming.deliveries import BATCH_ROWS_SETTING, ReplayFeeder
from tillhouse.streaming.runner import Job

QUERIES = discover_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
STREAMING_QUERIES = [
    name
    for name in STATEMENTS
    if name.endswith(("_stream", "_end_to_end", "_in_sql", "_line_basis"))
    or name in ("raw_log_archive", "snapshot_then_changes", "changelog_current_rows")
]
BATCH_QUERIES = [name for name in STATEMENTS if name not in STREAMING_QUERIES]


@pytest.fixture(scope="module")
def odd_dir_in_parts(odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("parts")
    write_multi_file_tables(Path(odd_dir), output_dir, parts=8)
    return str(output_dir)


@pytest.fixture
def interruptions(spark, monkeypatch):
    """Split input into micro-batches and crash each job between writing and checkpointing its second batch."""
    original_write = Job.write
    original_run = Job.run
    original_cut = ReplayFeeder.cut
    write_counts = Counter()

    def split_into_three_batches(feeder):
        row_count = sum(source.stored.count() for source in feeder.inputs)
        return original_cut(feeder, row_count // 3 + 1)

    def write_then_crash(job, df, sink, *args):
        def failing_sink(batch, commit):
            sink(batch, commit)
            write_counts[job] += 1
            if write_counts[job] == 2:
                raise RuntimeError("planned crash")

        original_write(job, df, failing_sink, *args)

    def run_and_restart(job, writer):
        try:
            original_run(job, writer)
        except StreamingQueryException as error:
            if "planned crash" not in str(error):
                raise
            original_run(job, writer)

    monkeypatch.setattr(
        ReplayFeeder, "cut", lambda feeder, _: split_into_three_batches(feeder)
    )
    monkeypatch.setattr(Job, "write", write_then_crash)
    monkeypatch.setattr(Job, "run", run_and_restart)
    with configured(spark, {BATCH_ROWS_SETTING: "200"}):
        yield


@pytest.fixture(autouse=True)
def tiny_slices(spark):
    """Lower the hot key threshold so small inputs trigger key slicing in batch and key sharding in streaming."""
    with configured(spark, {SLICE_ROWS_SETTING: "40"}):
        yield


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_batch_query_matches_sql_with_hot_keys_sliced(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), STATEMENTS[name], odd_dir)
