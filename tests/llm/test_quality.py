"""Tests for text statistics, gradient-boosted trees and the quality classifier."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.boosting import Booster
from tillhouse.llm.quality import (
    STATISTICS,
    fit_quality,
    score_quality,
    text_statistics,
)
from tillhouse.llm.tables import read_corpus

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_expected_values():
    actual = dict(
        zip(
            STATISTICS,
            text_statistics(pa.array(["BUY now now!\n\nBUY now now!\n#1"]))[0],
        )
    )
    expected = {
        "characters": 29,
        "upper_share": 6 / 29,
        "symbol_share": 1 / 29,
        "words": 7,
        "mean_word_length": 22 / 7,
        "shouted_word_share": 2 / 7,
        "top_word_share": 2 / 7,
        "stutter_share": 0,
        "repeated_word_share": 3 / 7,
        "repeated_pair_share": 2 / 7,
        "repeated_run_share": 0,
        "lines": 3,
        "finished_line_share": 2 / 3,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b",
        "a b",
        "b a b a b a b",
        "b",
    ]
    unbatched_stats = [text_statistics(pa.array([text]))[0].tolist() for text in texts]
    assert (
        text_statistics(pa.array(["cut off", *texts])[1:]).tolist() == unbatched_stats
    )
    assert not any(unbatched_stats[0])


def test_booster_learns_feature_interaction_and_matches_recursive_traversal():
    features = np.random.default_rng(1).random((3_000, 5))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 3] > 0.6)).astype(float)
    model = Booster(trees=30).fit(features[:2_500], labels[:2_500])
    predicted = model.predict(features[2_500:])
    assert ((predicted > 0.5) == labels[2_500:]).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= model.feature.shape[1]:
            return model.leaf_value[tree, node - model.feature.shape[1]]
        return traverse(
            row,
            tree,
            2 * node
            + (
                2 if row[model.feature[tree, node]] > model.threshold[tree, node] else 1
            ),
        )

    log_odds = np.array(
        [
            model.base + sum(traverse(row, tree) for tree in range(30))
            for row in features[2_500:]
        ]
    )
    assert predicted == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_detects_trailing_spam_and_scores_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        generate_text(rng, 80)
        + ("" if doc_id % 2 else " spam$$$" * rng.randrange(40, 200))
        for doc_id in range(200)
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )
    model = fit_quality(documents(spark, enumerate(texts)), labels)

    test_texts = [
        generate_text(rng, 80),
        generate_text(rng, 20_000) + " spam$$$" * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, [*enumerate(test_texts)] * 2)), model
    )
    rows = sorted(scored_df.select("doc_id", "score", "predicted").collect())
    assert [row.predicted for row in rows[:4]] == [1, 1, 0, 0]
    assert rows[::2] == rows[1::2] and all(0 <= row.score <= 1 for row in rows)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_quality(documents(spark, [(1, "text")]), model).first().score == 0.5
    assert score_quality(documents(spark, []), model).collect() == []


def test_accuracy_on_held_out_documents(spark, tables_dir):
    labels = read_corpus(spark, tables_dir, "labels")
    rows = (
        queries.quality_scores(spark, tables_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.97
