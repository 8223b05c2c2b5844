"""Tests for cover trees and embedding deduplication, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    embeddings,
    reference_components,
    load_vectors,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.cover_tree import MARGIN, build_tree, find_close_node_pairs
from tillhouse.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    find_similar_pairs,
)
from tillhouse.llm.vectors import normalize_rows


def brute_force_pairs(vectors: np.ndarray, threshold: float) -> list[list[int]]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= threshold, 1)).tolist()


def brute_force_dedup(vectors: np.ndarray, threshold: float) -> list[tuple]:
    edges = brute_force_pairs(vectors, threshold)
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(vectors))
    component_ids = reference_components(range(len(vectors)), edges)
    return [
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    ]


def make_clustered_vectors(num_rows: int, dims: int) -> np.ndarray:
    """Generate random vectors with a tight cluster (a third of the rows), a loose one, and exact and scaled copies."""
    rng = np.random.default_rng(dims)
    vectors = rng.normal(size=(num_rows, dims))
    vectors[::3] = vectors[0] + 0.02 * rng.normal(size=vectors[::3].shape)
    vectors[1::6] = vectors[1] + 0.33 * rng.normal(size=vectors[1::6].shape)
    vectors[-40:] = np.vstack([vectors[:20], 3 * vectors[:20]])
    return vectors


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree, order = build_tree(
        normalize_rows(make_clustered_vectors(900, 3)), np.zeros(900)
    )
    assert sorted(order) == list(range(900))
    for node in np.flatnonzero((tree.size > 1) & (tree.radius > MARGIN)):
        children = tree.children(np.array([node]))
        centres = tree.points[tree.start[children]]
        node_points = tree.points[tree.start[node] :][: tree.size[node]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(tree.radius[node])
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.size[children].sum() == tree.size[node]
        )
        assert tree.radius[children].max() <= tree.radius[node] / 2 + MARGIN
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(children), 1)
        ]
        assert centre_distances.min() > tree.radius[node] / 2 - MARGIN


def test_distance_bounds_resolve_clusters_without_point_comparisons():
    noise = 0.01 * np.random.default_rng(1).normal(size=(1_000, 8))
    tree, _ = build_tree(
        normalize_rows(np.eye(8)[np.arange(1_000) % 2] + noise), np.zeros(1_000)
    )
    matches = [
        (tree.size[a].tolist(), all_close.tolist())
        for a, _, all_close in find_close_node_pairs(tree, tree, 0.45)
    ]
    assert matches == [([500, 500], [True, True])]


@pytest.mark.usefixtures("small_batches")
@pytest.mark.parametrize(
    "dims, threshold, block_rows", [(3, 0.995, 24), (16, 0.9, 300), (64, 0.9, 10_000)]
)
def test_counts_and_groups_match_brute_force_across_block_sizes(
    spark, dims, threshold, block_rows
):
    vectors = make_clustered_vectors(900, dims)
    result_df = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors)), threshold, block_rows
    )
    assert_same_rows(result_df, brute_force_dedup(vectors, threshold))


def test_similar_pairs_match_brute_force(spark):
    vectors = make_clustered_vectors(400, 8)[:-40]
    assert_same_rows(
        find_similar_pairs(embeddings(spark, enumerate(vectors)), block_rows=100),
        brute_force_pairs(vectors, 0.9),
    )


def test_corpus_embedding_groups_match_brute_force(spark, tables_dir):
    vectors = load_vectors(spark, tables_dir)
    assert_same_rows(
        queries.embedding_groups(spark, tables_dir), brute_force_dedup(vectors, 0.9)
    )


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * (1 - cosine**2) ** 0.5]

    boundary_rows = [
        (1, [1e200, 0.0]),
        (2, make_unit_vector(0.9 + 1e-13, 1)),
        (3, make_unit_vector(0.9 - 1e-13, -1)),
    ]
    duplicate_rows = [(4, [1.0]), (4, [1.0]), (None, [1e-200]), (5, [1.0, 0.0, 0.0])]
    invalid_rows = list(
        enumerate(
            [None, None, [], [0.0, 0.0], [0.0, 0.0], [1.0, None], [np.nan], [np.inf]],
            10,
        )
    )
    assert_same_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(
                embeddings(spark, boundary_rows + duplicate_rows + invalid_rows)
            )
        ),
        [
            *[(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)],
            *[(4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False), (5, 0, 5, True)],
            *[(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows],
        ],
    )
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []


@pytest.mark.parametrize("kind", ["float", "double"])
def test_grouping_ignores_sign_of_zero_but_not_position_or_padding(spark, kind):
    rows = enumerate([[1.0, -0.0], [1.0, 0.0], [-0.0, 1.0], [1.0], [1.0, 0.0, 0.0]])
    assert_same_rows(
        find_near_duplicate_vectors(embeddings(spark, rows, kind)),
        [
            (0, 1, 0, True),
            (1, 1, 0, False),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, 0, 4, True),
        ],
    )
