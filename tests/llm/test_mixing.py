"""Tests for hierarchical token budget allocation and mixture sampling."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql.functions import array, col, lit, xxhash64

from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, get_physical_plan, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.mixing import MixtureConfig, compute_token_budgets, sample_mixture
from tillhouse.llm.tables import read_corpus

DOMAINS = {"blogs": "web", "forums": "web", "novels": "books"}
AVAILABLE_TOKENS = {
    ("en", "blogs"): 1_000,
    ("en", "forums"): 10,
    ("de", "blogs"): 100,
    ("en", "novels"): 5_000,
}


@pytest.mark.parametrize(
    "options, expected",
    [
        pytest.param({"total_tokens": 80}, [10, 10, 20, 40], id="no shortage"),
        pytest.param(
            {"total_tokens": 400}, [90, 10, 100, 200], id="a sibling source makes up"
        ),
        pytest.param(
            {"total_tokens": 1_000},
            [390, 10, 100, 500],
            id="a sibling language makes up",
        ),
        pytest.param(
            {"total_tokens": 4_000},
            [1_000, 10, 100, 2_890],
            id="another domain makes up",
        ),
        pytest.param(
            {"total_tokens": 10**12, "max_epochs": 2},
            [2_000, 20, 200, 10_000],
            id="all run dry",
        ),
        pytest.param(
            {"total_tokens": 80, "lang_weights": {"web/en": 0, "en": 9}},
            [0, 0, 40, 40],
            id="path first",
        ),
        pytest.param(
            {"share": 0.1, "domain_weights": {"web": 0}},
            [0, 0, 0, 611],
            id="share of the corpus",
        ),
    ],
)
def test_shortfall_is_redistributed_to_siblings_before_ancestors(
    spark, options, expected
):
    docs = documents(
        spark,
        [
            (1, "word " * num_tokens, *leaf)
            for leaf, num_tokens in AVAILABLE_TOKENS.items()
        ],
    )
    budgets_df = compute_token_budgets(
        docs, replace(MixtureConfig(DOMAINS, max_epochs=1), **options)
    )
    assert {(row.lang, row.source): row.budget for row in budgets_df.collect()} == dict(
        zip(AVAILABLE_TOKENS, expected)
    )


def test_samples_shortest_prefix_across_epochs_that_meets_each_leaf_budget(spark):
    rng = random.Random(1)
    sources = ["blogs"] * 30 + ["forums", "novels", "novels", None]
    langs = ["en", "en", None]
    rows = [
        (n, "w " * rng.randint(1, 40), rng.choice(langs), rng.choice(sources))
        for n in range(3_000)
    ]
    docs = documents(spark, rows)
    config = MixtureConfig(DOMAINS, {"web": 3.3}, total_tokens=30_001)

    sort_keys = [config.draw(lit(epoch)) for epoch in range(config.max_epochs)]
    rows_by_leaf = defaultdict(list)
    for row in (
        docs.withColumn("identity", xxhash64("doc_id", "text"))
        .withColumn("draws", array(*sort_keys))
        .collect()
    ):
        rows_by_leaf[row.lang or "unknown", row.source or "unknown"].append(row)
    budgets = compute_token_budgets(docs, config).collect()
    expected = []
    for leaf in budgets:
        leaf_rows, remaining_tokens = rows_by_leaf[leaf.lang, leaf.source], leaf.budget
        candidates = (
            (row, epoch)
            for epoch in count()
            for row in sorted(leaf_rows, key=lambda row: row.draws[epoch])
        )
        while remaining_tokens > 0:
            row, epoch = next(candidates)
            expected.append((row.doc_id, epoch))
            remaining_tokens -= len(row.text.split())

    assert sum(leaf.budget for leaf in budgets) == 30_001
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    assert_same_rows(
        sample_mixture(docs.repartition(5), config).select("doc_id", "epoch"), expected
    )
    assert sorted(
        sample_mixture(docs, replace(config, seed=1))
        .select("doc_id", "epoch")
        .collect()
    ) != sorted(expected)


def test_handles_edge_case_rows_and_custom_token_count(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, " \n"), (3, "a b"), (3, "a b"), (None, "word " * 200_000)],
        )
    )
    mixed_df = sample_mixture(docs, MixtureConfig(share=2))
    assert sorted(mixed_df.columns) == sorted([*docs.columns, "draw"])
    assert_same_rows(
        mixed_df.select("doc_id", "tokens", "epoch"),
        [(n, "mine", e) for n in (3, 3, None) for e in (0, 1)],
    )
    assert_same_rows(
        sample_mixture(docs, MixtureConfig(), tokens=col("doc_id") - 1).select(
            "doc_id"
        ),
        [(2,), (3,), (3,)],
    )
    assert sample_mixture(documents(spark, []), MixtureConfig()).collect() == []
    with pytest.raises(ValueError, match="not negative"):
        MixtureConfig(lang_weights={"en": -1})


def test_corpus_mixture_matches_weights_without_python_udfs_or_text_shuffle(
    spark, large_tables_dir
):
    mixed_df = queries.training_mix(spark, large_tables_dir)
    assert not [
        op
        for op in ("Python", "Arrow", "ExistingRDD", "Exchange hash")
        if op in get_physical_plan(mixed_df)
    ]
    tokens_by_domain = Counter(
        dict(mixed_df.groupBy("domain").sum("n_tokens").collect())
    )
    corpus_tokens = sum(
        len(row.text.split())
        for row in read_corpus(spark, large_tables_dir, "documents").collect()
    )
    expected = {
        "web": 0.4 * corpus_tokens,
        "news": 0.24 * corpus_tokens,
        "books": 0.16 * corpus_tokens,
    }
    assert tokens_by_domain == pytest.approx(expected, rel=0.03)
