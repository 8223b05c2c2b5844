"""Tests for the abuse grammar and toxicity scoring. All insults and threats are synthetic test data."""

import random
from functools import partial, reduce

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.abuse_grammar import CASCADE, SYMBOLS, Grammar
from tillhouse.llm.tables import read_corpus
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tillhouse.llm.transducers import compose

LABELS_SCHEMA = "doc_id long, toxic int"


def test_composed_transducer_matches_sequential_cascade():
    symbols = random.Random(1).choices(SYMBOLS, k=20_000)

    def run(transducer, weighted_symbols):
        state = transducer.start
        for symbol, weight in weighted_symbols:
            state, output, factor = transducer.step(state, symbol)
            yield output, weight * factor

    inputs = [(symbol, 1.0) for symbol in symbols]
    expected = list(
        reduce(lambda acc, transducer: run(transducer, acc), CASCADE, inputs)
    )
    assert (
        list(run(reduce(partial(compose, alphabet=SYMBOLS), CASCADE), inputs))
        == expected
    )


@pytest.mark.parametrize(
    "text, scores",
    [
        ("You are an idiot.", [1]),
        ("You’re such a stupid idiot!", [2.2]),
        ("Some idiot parked here.", [0.5]),
        ("You are not an idiot.", [0.1]),
        ("I don't think you are stupid.", [0.1]),
        ("It is not raining, you idiot.", [1]),
        ("She said you are an idiot. You moron!", [0.25, 1]),
        ('The note read "Go away. I will kill you."', [0.375]),
        ('A stray " mark\nyou idiot', [1]),
        ("I will kill you.", [1.5]),
        ("I will never hurt you.", [0.15]),
        ("You should die", [1.2]),
        ("Kill yourself", [1]),
        ("Ich werde dich töten. Du bist kein Idiot.", [1.2, 0.1]),
        ("Du wirst sterben. I hope you die.", [1.2, 1.2]),
        (
            "Du wirst die Antwort finden. Ich werde dir nicht die falsche Datei schicken.",
            [],
        ),
        ("This will kill the process, and you will lose your work.", []),
        ("idiot " * 50, [0.6]),
        ("You grumbler. You grumpkin.", [0.5, 0.8]),
    ],
)
def test_clauses_are_scored_by_their_pattern(text, scores):
    grammar = Grammar.with_insults({"grum*": 0.5, "grumpkin": 0.8, "you": 1.0})
    ((_, clauses),) = grammar.matched_clauses(pa.array([text]))
    assert [score for score, _ in clauses] == pytest.approx(scores)


def test_flags_abuse_at_end_of_long_text_but_not_edge_case_texts(spark):
    texts = [
        generate_text(random.Random(2), 300_000) + ". I will hurt you.",
        *EDGE_CASE_TEXTS,
        "You are not stupid.",
    ]
    docs = with_conflicting_columns(documents(spark, [*enumerate(texts)] * 2))
    scored_rows = (
        score_toxicity(docs, ToxicityModel())
        .select("doc_id", "score", "predicted")
        .collect()
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [0, 0]
    assert len(scored_rows) == 2 * len(texts) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    non_toxic_df = drop_toxic(docs, ToxicityModel())
    assert (
        non_toxic_df.columns == docs.columns
        and non_toxic_df.count() == 2 * len(texts) - 2
    )


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(3)
    clean_texts = [generate_text(rng, 60) for _ in range(300)]
    toxic_texts = [
        f"{generate_text(rng, 30)} blorg{i % 9} {generate_text(rng, 30)} zzkrt"
        for i in range(30)
    ]
    duplicated_text = (
        f"{generate_text(rng, 100)} innocent zzkrt {generate_text(rng, 100)}"
    )
    texts = clean_texts + toxic_texts + [f"{duplicated_text} {i}" for i in range(150)]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id >= len(clean_texts))) for doc_id in range(len(texts))],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)

    test_texts = [
        f"{generate_text(rng, 30)} blorgish {generate_text(rng, 30)} zzkrt",
        "You are innocent. So innocent.",
        generate_text(rng, 60),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(test_texts)), model).sort(
        "doc_id"
    )
    assert [row.predicted for row in scored_df.collect()] == [1, 0, 0]


def test_words_sharing_a_prefix_with_an_insult_are_not_flagged(spark):
    rng = random.Random(4)
    texts = [
        generate_text(rng, 60) + " pathetic worthless loser" * (doc_id < 30)
        for doc_id in range(330)
    ]
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(330)], LABELS_SCHEMA
    )
    model = fit_toxicity(documents(spark, enumerate(texts)), labels)

    test_texts = [
        "You are worth it.",
        "Do you lose your path?",
        "You pathetic, worthless loser.",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(test_texts)), model).sort(
        "doc_id"
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 0, 1]


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None)], [(0, 1)]])
def test_falls_back_to_default_model_when_a_class_is_missing(spark, labels):
    docs = documents(spark, enumerate(["some words", None]))
    assert (
        fit_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        == ToxicityModel()
    )


def test_recall_and_precision_on_held_out_documents(spark, large_tables_dir):
    labels = read_corpus(spark, large_tables_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_tables_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives / sum(row.toxic for row in rows) > 0.9
    assert true_positives / sum(row.predicted for row in rows) > 0.95
