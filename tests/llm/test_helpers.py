"""Tests for block slicing, labelled sampling and connected components."""

import random
import zlib

import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, reference_components
from tillhouse.llm.columns import iter_block_slices
from tillhouse.llm.components import with_component_ids
from tillhouse.llm.labelled import in_fold, labelled_sample


def test_block_slices_are_bounded_and_never_split_values():
    texts = pa.array(["aa", None, "bb", "c" * 50, "", "", "", "", "d"])
    assert [(block.start, block.stop) for block in iter_block_slices(texts, 4, 3)] == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 9),
    ]
    assert list(iter_block_slices(texts[:0])) == []


def test_fold_assignment_uses_crc32_of_id_string(spark):
    fold_df = documents(
        spark, [(doc_id, "") for doc_id in (None, *range(-5, 20))]
    ).select("doc_id", in_fold(1, 3))
    for doc_id, is_in_fold in fold_df.collect():
        assert is_in_fold is (
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        )


def test_labelled_sample_is_bounded_with_duplicates_and_ignores_invalid_labels(spark):
    docs = documents(
        spark, [(1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e"), *[(1, "b")] * 500]
    )
    labels_df = spark.createDataFrame(
        [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1)], "doc_id long, toxic int"
    )
    assert_same_rows(
        labelled_sample(docs, labels_df, "toxic", 10), [(1, 1, "b"), (2, 0, "")]
    )
    assert labelled_sample(docs, labels_df, "toxic", 1).count() == 1


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:80], nodes[1:81]),
        *[(nodes[100], other) for other in nodes[101:180]],
    ]
    edges += [tuple(rng.sample(nodes[200:], 2)) for _ in range(40)]
    first_ids = dict(zip(nodes, rng.sample(range(1000), 300)))
    nodes_df = spark.createDataFrame(
        list(first_ids.items()), "node long, first_id long"
    )
    result_df = with_component_ids(
        nodes_df, spark.createDataFrame(edges, "a long, b long"), links_per_task
    )
    expected = reference_components(
        first_ids.values(), [(first_ids[a], first_ids[b]) for a, b in edges]
    )
    assert_same_rows(result_df.select("first_id", "component_id"), expected.items())
