"""Tests for language identification, using a reference implementation and held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit, unhex

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tillhouse.llm import queries
from tillhouse.llm.language import (
    Encoder,
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tillhouse.llm.tables import read_corpus

ENGLISH = (
    "The weather was fine and the children were playing in the garden behind the house."
)
GERMAN = "Das Wetter war schön und die Kinder spielten im Garten hinter dem Haus."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, GERMAN, None),
        (4, None, "fr"),
        (5, "12 34", "es"),
    ]
    return fit_languages(documents(spark, rows))


@pytest.mark.parametrize("n", [2, 3, 4])
def test_profile_is_sum_of_products_of_rotated_letter_vectors(n):
    encoder = Encoder(64, n)
    texts = ["Abc, abc;  ABC! Ça va", "", "x", "漢字 1 2"]
    ngrams = encoder.ngrams(texts)
    for text, profile in zip(
        texts, encoder.bundle(ngrams, ngrams.weights), strict=True
    ):
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        expected = np.zeros(64)
        for ngram, count in Counter(
            normalized[start : start + n] for start in range(len(normalized) - n + 1)
        ).items():
            letter_vectors = [
                1 - 2 * encoder.letter_bits(letter).astype(int) for letter in ngram
            ]
            ngram_vector = np.prod(
                [np.roll(vector, n - 1 - i) for i, vector in enumerate(letter_vectors)],
                axis=0,
            )
            expected += round(4 * math.sqrt(count)) * ngram_vector
        assert profile.tolist() == expected.tolist()


def test_accuracy_on_held_out_documents(spark, tables_dir):
    predictions_df = queries.document_languages(spark, tables_dir).join(
        read_corpus(spark, tables_dir, "documents"), "doc_id"
    )
    held_out = predictions_df.filter("held_out").collect()
    assert np.mean([row.lang_pred == row.lang for row in held_out]) > 0.99
    assert all(0 <= row.score <= 1 for row in held_out)


def test_only_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ["de", "en"]
    rows = identify_languages(
        documents(spark, enumerate(EDGE_CASE_TEXTS * 2)), model
    ).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_long_text_is_not_truncated_and_invalid_utf8_is_tolerated(spark, model):
    docs = documents(spark, [(1, ENGLISH * 2_000 + GERMAN * 30_000)])
    # Deliberately append an invalid UTF-8 byte.
    docs = docs.withColumn("text", concat("text", unhex(lit("FF")).cast("string")))
    assert identify_languages(docs, model).select("lang_pred").first()[0] == "de"


def test_prototypes_are_independent_of_partitioning_and_ties_break_alphabetically(
    spark,
):
    docs = documents(
        spark, [(i, ENGLISH[i:], lang) for i in range(40) for lang in ("zz", "aa")]
    )
    model = fit_languages(docs)
    assert (model.prototypes == fit_languages(docs.repartition(3)).prototypes).all()
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "aa"
    }


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    russian = "Погода была хорошей, и дети весь день играли в большом саду за нашим старым домом."
    rows = [(1, "fine", None), (2, GERMAN, "xx"), (3, None), (4, russian)]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_language(docs, model)
    assert filtered_df.columns == docs.columns
    assert filtered_df.select("doc_id", "lang", "score").sort("doc_id").collect() == [
        (1, "en", "mine"),
        (2, "xx", "mine"),
    ]
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["de"]).collect()
    ] == [2]
    assert identify_languages(docs, model).columns.count("score") == 1


def test_empty_model_predicts_undetermined_and_too_many_languages_raises(spark):
    model = fit_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), model).count() == 0
    assert (
        identify_languages(documents(spark, [(1, ENGLISH)]), model).first().lang_pred
        == "und"
    )
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(documents(spark, [(1, "a", "x"), (2, "b", "y")]), max_languages=1)
