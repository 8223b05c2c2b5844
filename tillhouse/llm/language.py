"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. An n-gram *binds* its letters: each vector is rotated by its offset
from the end of the n-gram, and the results are multiplied element-wise. A text *bundles* (sums) its n-grams, and a
language prototype bundles its texts. The prediction is the language whose prototype has the highest cosine similarity.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, length, lit, posexplode

from tillhouse.llm.columns import (
    Characters,
    iter_block_slices,
    apply_in_blocks,
    sanitize_text,
    unpack_row,
    pack_row,
)

UNDETERMINED = "und"

_FULL_CONFIDENCE_LENGTH = 80
_TEXTS_PER_BLOCK = 96
_NGRAMS_PER_STEP = 256
# Weights are scaled and rounded to integers, so that sums don't depend on row order or partitioning.
_COUNT_SCALE = 4
_TEXT_SCALE = 1 << 16


@dataclass(frozen=True)
class Ngrams:
    """A block's distinct n-grams, as rows of indexes into ``alphabet``, with their weight in each text."""

    alphabet: list[str]
    letters: np.ndarray
    weights: np.ndarray


@dataclass(frozen=True)
class Encoder:
    """Encodes texts in ``dimensions`` (a multiple of 8). Unrelated texts have cosines near 1/sqrt(dimensions)."""

    dimensions: int = 1024
    n: int = 3
    seed: int = 42

    def ngrams(self, texts: list[str]) -> Ngrams:
        """Extract n-grams of lowercased letters, with a single space around each word.

        Each n-gram is weighted by the square root of its count, so that a frequently repeated word cannot dominate.
        """
        characters = Characters.of([f" {text.lower()} " for text in texts])
        alphabet = characters.alphabet
        row = characters.row
        space = alphabet.index(" ")
        symbol_map = [
            index if unicodedata.category(char)[0] in "LM" else space
            for index, char in enumerate(alphabet)
        ]
        symbol = np.take(symbol_map, characters.symbol)
        keep_mask = np.concatenate(
            [
                [True],
                (symbol[1:] != space) | (symbol[:-1] != space) | (row[1:] != row[:-1]),
            ]
        )
        symbol, row = symbol[keep_mask], row[keep_mask]

        end_rows = row[self.n - 1 :]
        starts = np.flatnonzero(row[: len(end_rows)] == end_rows)
        ngram_ids = symbol[starts]
        letters = np.arange(len(alphabet))[:, None]
        for offset in range(1, self.n):
            ngram_ids, codes = pd.factorize(
                ngram_ids * len(alphabet) + symbol[starts + offset], size_hint=1 << 14
            )
            letters = np.column_stack(
                [letters[codes // len(alphabet)], codes % len(alphabet)]
            )
        counts = np.bincount(
            row[starts] * np.int64(len(letters)) + ngram_ids,
            minlength=len(texts) * len(letters),
        )
        weights = np.rint(_COUNT_SCALE * np.sqrt(counts, dtype=np.float32))
        return Ngrams(alphabet, letters, weights.reshape(len(texts), len(letters)))

    def letter_bits(self, letter: str) -> np.ndarray:
        """Return a letter's vector as bits, where 1 encodes -1. Hashing the letter supports any writing system."""
        digest = hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
            self.dimensions // 8
        )
        return np.unpackbits(np.frombuffer(digest, np.uint8))

    def bundle(self, ngrams: Ngrams, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of n-gram vectors for each row of ``weights``. Binding is XOR on the bit vectors."""
        bits = np.stack([self.letter_bits(letter) for letter in ngrams.alphabet])
        rotated = np.stack(
            [
                np.packbits(np.roll(bits, shift, axis=1), axis=1)
                for shift in reversed(range(self.n))
            ]
        )
        negative_sums = np.zeros((len(weights), self.dimensions))
        for start in range(0, len(ngrams.letters), _NGRAMS_PER_STEP):
            batch = slice(start, start + _NGRAMS_PER_STEP)
            ngram_bits = np.bitwise_xor.reduce(
                rotated[np.arange(self.n)[:, None], ngrams.letters[batch].T]
            )
            negative_sums += weights[:, batch] @ np.unpackbits(
                ngram_bits, axis=1
            ).astype(weights.dtype)
        return weights.sum(axis=1, keepdims=True, dtype=np.float64) - 2 * negative_sums


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier: sorted ``languages``, each with a unit-length prototype vector."""

    encoder: Encoder
    languages: list[str]
    prototypes: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the full text's cosine similarity to it, clipped at 0.

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Ties are broken by language sort order.
        """
        return apply_in_blocks(
            self._identify,
            sanitize_text(text),
            "lang_pred string, score double",
            _TEXTS_PER_BLOCK,
        )

    def _identify(self, block: pa.Array) -> pa.Array:
        texts = block.to_pylist()
        ngrams = self.encoder.ngrams(texts)
        scores = (
            _normalize_rows(self.encoder.bundle(ngrams, ngrams.weights))
            @ self.prototypes.T
        )
        scores[[not any(map(str.isalpha, text)) for text in texts]] = -np.inf
        scores = np.column_stack([scores.round(9), np.full(len(texts), -2.0)])
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.max(axis=1).clip(0, 1))], ["lang_pred", "score"]
        )


def fit_languages(
    docs: DataFrame, encoder: Encoder = Encoder(), max_languages: int = 1000
) -> LanguageModel:
    """Fit one prototype per ``lang``. Every ``text`` is weighted equally, and duplicates are not removed.

    Rows with a null ``lang`` or no letters are ignored. Each task emits one partial sum per language, so a
    dominant language causes no skew. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for block in iter_block_slices(batch["text"], max_rows=_TEXTS_PER_BLOCK):
                ngrams = encoder.ngrams(batch["text"][block].to_pylist())
                languages = batch["lang"][block].dictionary_encode()
                lang_mask = (
                    np.arange(len(languages.dictionary))[:, None]
                    == languages.indices.to_numpy()
                )
                weights = lang_mask @ np.rint(
                    _TEXT_SCALE * _normalize_rows(ngrams.weights.astype(np.float64))
                )
                for language, vector in zip(
                    languages.dictionary.to_pylist(), encoder.bundle(ngrams, weights)
                ):
                    sums[language] += vector.astype(np.int64)
        for language, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [language], "vector": [vector]})

    examples = docs.where(col("lang").isNotNull()).select(
        "lang", sanitize_text("text").alias("text")
    )
    sums_df = examples.mapInArrow(
        sum_partition, "lang string, vector array<long>"
    ).select("lang", posexplode("vector"))
    sums_df = sums_df.groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    row_limit = max_languages * encoder.dimensions
    table = (
        sums_df.limit(row_limit + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("pos", "ascending")])
    )
    if len(table) > row_limit:
        raise ValueError(f"lang has more than {max_languages} values")
    totals = (
        table["total"].to_numpy().astype(np.float64).reshape(-1, encoder.dimensions)
    )
    return LanguageModel(
        encoder, table["lang"].unique().to_pylist(), _normalize_rows(totals)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` for each row's ``text``, overwriting existing columns with those names."""
    return unpack_row(
        pack_row(docs, found=model.identify("text")).select("row", "found.*"),
        "lang_pred",
        "score",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows predicted to be in ``languages`` (default: all in the model), filling null ``lang`` with the prediction.

    The default ``min_score`` is three times the cosine similarity expected by chance with 1024 dimensions.
    It rejects texts in other writing systems and random strings. Short texts have too few n-grams to reach it
    in any language, so the threshold scales down linearly below 80 characters.
    """
    languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    scored = pack_row(docs, found=model.identify("text"))
    threshold = min_score * least(length("row.text") / _FULL_CONFIDENCE_LENGTH, lit(1))
    matched = scored.where(
        col("found.lang_pred").isin(languages) & (col("found.score") >= threshold)
    )
    return unpack_row(
        matched.withColumn(
            "row", col("row").withField("lang", coalesce("row.lang", "found.lang_pred"))
        )
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
    return vectors / np.where(norms > 0, norms, 1)
