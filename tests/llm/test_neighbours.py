"""Tests for the approximate nearest-neighbour graph index, with recall measured against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import explode

from tests.comparing import assert_same_rows
from tests.llm.corpus import embeddings, load_vectors, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.neighbours import build_index, search
from tillhouse.llm.pruned_graph import Space, robust_prune


def compute_recall(result_df, vectors: np.ndarray, k: int = 20) -> float:
    """Return mean recall@k over every 20th vector, asserting that each has k sorted neighbours with exact scores."""
    results_by_query = defaultdict(list)
    for row in result_df.sort("rank").collect():
        results_by_query[row.query_id].append(row)
    recalls = []
    for query_id in range(0, len(vectors), 20):
        scores, rows = vectors @ vectors[query_id], results_by_query[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        recalls.append(
            len({row.vec_id for row in rows} & set(np.argsort(-scores)[:k])) / k
        )
    return np.mean(recalls)


def test_robust_prune_drops_redundant_edges_unless_relaxed():
    space = Space.of(np.array([[0, 0], [1, 0], [2, 0], [10, 0], [0, 1.5]]))
    candidates = np.array([[3, 2, 1, 4, 1, 0, space.none]])
    assert robust_prune(space, np.array([0]), candidates, 1.0, 3).tolist() == [
        [1, 4, space.none]
    ]
    assert robust_prune(space, np.array([0]), candidates, 1.2, 3).tolist() == [
        [1, 4, 3]
    ]


def test_recall_on_corpus_embeddings(spark, large_tables_dir):
    vectors = load_vectors(spark, large_tables_dir)
    assert (
        compute_recall(queries.nearest_neighbours(spark, large_tables_dir), vectors)
        >= 0.95
    )


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize("shard_rows", [700, 10_000])
def test_recall_with_varying_norms_and_dense_cluster(spark, shard_rows):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2_000, 32)) * rng.lognormal(0, 0.6, (2_000, 1))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=vectors[::3].shape)
    df = embeddings(spark, enumerate(vectors))
    index = build_index(df, shard_rows)
    assert index.select(explode("ids")).distinct().count() == len(vectors)
    assert (
        compute_recall(
            search(index, df.filter("vec_id % 20 = 0"), block_rows=60), vectors
        )
        >= 0.9
    )


def test_duplicate_vectors_break_ties_by_id(spark):
    other_vectors = np.random.default_rng(2).uniform(-1, 1, (100, 2))
    df = embeddings(
        spark,
        [
            *[(vec_id, [3.0, 4.0]) for vec_id in range(900)],
            *enumerate(other_vectors, 900),
        ],
        "float",
    )
    result_df = search(build_index(df, shard_rows=400), df.filter("vec_id = 1"), k=3)
    assert_same_rows(result_df, [(1, 1, 0, 25.0), (1, 2, 2, 25.0), (1, 3, 3, 25.0)])


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1e30]),
        (3, [1e-30, 0.0]),
        (4, [1.0]),
        (None, [1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    )
    expected = [(1, 1, 3, 1e-30), (1, 2, 2, -2.0), (2, 1, 3, -2e-30), (2, 2, 1, -2.0)]
    expected += [(3, 1, 1, 1e-30), (3, 2, 2, -2e-30)]
    assert_same_rows(search(build_index(df), df), expected)
    assert search(build_index(embeddings(spark, [])), df).collect() == []
    assert search(build_index(df), embeddings(spark, [])).collect() == []
