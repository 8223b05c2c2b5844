"""Tests for shard assignment against a sequential greedy reference implementation."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    assign_run_to_shards,
    shard_documents,
    write_shards,
)
from tillhouse.llm.tables import read_corpus


def expected_record_size(text: str | None) -> int:
    return len((text or "").encode()) + 16


def assert_scheduled_largest_first(rows, num_shards: int) -> None:
    """Assert that duplicates are adjacent in one shard, slots are contiguous, and loads match greedy scheduling."""
    group_sizes = Counter()
    slots = defaultdict(list)
    loads = [0] * num_shards
    positions = defaultdict(list)
    for row in rows:
        group_sizes[row.text or ""] += expected_record_size(row.text)
        loads[row.shard] += expected_record_size(row.text)
        slots[row.shard].append(row.slot)
        positions[row.text or ""].append((row.shard, row.slot))
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        max(group) == (min(group)[0], min(group)[1] + len(group) - 1)
        for group in positions.values()
    )
    expected = [0] * num_shards
    for group_size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += group_size
    assert loads == expected


def test_run_assignment_matches_sequential_assignment():
    rng = random.Random(1)
    for _ in range(500):
        heap = sorted(
            (rng.choice([0, rng.randrange(40), rng.randrange(900)]), shard)
            for shard in range(7)
        )
        ref_heap, group_size, num_groups = (
            list(heap),
            rng.randint(1, 20),
            rng.randrange(300),
        )
        groups_per_shard = assign_run_to_shards(heap, group_size, num_groups)
        assignments = [
            heapq.heapreplace(ref_heap, (ref_heap[0][0] + group_size, ref_heap[0][1]))
            for _ in range(num_groups)
        ]
        assert groups_per_shard == Counter(
            shard for _, shard in assignments
        ) and sorted(heap) == sorted(ref_heap)
    assert assign_run_to_shards([(0, 0), (10**12, 1)], 1, 3 * 10**12) == {
        0: 2 * 10**12,
        1: 10**12,
    }


@pytest.mark.usefixtures("small_batches")
def test_sharding_handles_skewed_groups_skewed_sizes_and_edge_case_rows(spark):
    rng = random.Random(2)
    texts = (
        ["copied"] * 1_000
        + [f"{i:05}" for i in range(1_000)]
        + ["long" * 300_000, *EDGE_CASE_TEXTS]
    )
    texts += ["é" * rng.randrange(200) for _ in range(1_000)]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), (0, "copied"), (None, "copied"), (None, None)]
        )
    )
    sharded_df = shard_documents(docs, 7)
    assert_same_rows(sharded_df.drop("shard", "slot"), docs.drop("slot"))
    assert_scheduled_largest_first(sharded_df.collect(), 7)
    assert_same_rows(shard_documents(docs.repartition(5), 7), sharded_df)


def test_shards_with_custom_group_and_size_columns_are_written_in_order(
    spark, tmp_path
):
    docs = documents(
        spark,
        [
            (1, "aaaa", "x"),
            (2, None, None),
            (3, "b", None),
            (4, "cc", "x"),
            (5, "ddd", "y"),
        ],
    )
    write_shards(
        assign_shards(docs, 2, col("lang"), col("n_chars"), -col("doc_id")),
        str(tmp_path / "out"),
    )
    shard_files = [
        sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        for shard in range(2)
    ]
    assert [pq.read_table(paths)["doc_id"].to_pylist() for paths in shard_files] == [
        [4, 1],
        [5, 3, 2],
    ]


def test_sharding_accepts_empty_input_and_rejects_zero_shards(spark):
    assert shard_documents(documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError, match="one shard"):
        shard_documents(documents(spark, []), 0)


def test_shard_manifest_covers_all_documents(spark, tables_dir):
    docs = read_corpus(spark, tables_dir, "documents")
    rows = queries.document_shards(spark, tables_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        (row.size, row.text_crc32)
        == (expected_record_size(row.text), zlib.crc32(row.text.encode()))
        for row in rows
    )
    assert_scheduled_largest_first(rows, queries.SHARD_COUNT)
