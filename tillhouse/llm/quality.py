"""Text quality classifier using boosted trees over character, word, line and repetition features."""

import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.boosting import Booster, Forest
from tillhouse.llm.columns import Characters, apply_in_blocks, sanitize_text
from tillhouse.llm.labelled import labelled_sample, training_matrix

THRESHOLD = 0.3

_CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "prose_mark",
    "exclamation",
    "symbol",
)
STATISTICS = (
    "characters",
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
    "words",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "plain_word_share",
    "shouted_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_run_share",
    "lines",
    "mean_line_length",
    "finished_line_share",
    "repeated_line_share",
)


@dataclass(frozen=True)
class _Pieces:
    """Dictionary-encoded non-empty words or lines from a batch of texts.

    For each piece, ``row`` is the index of its text and ``code`` is its index in ``distinct``.
    """

    row_ct: int
    row: np.ndarray
    code: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, lists: pa.ListArray) -> "_Pieces":
        non_empty = pc.not_equal(lists.flatten(), "")
        encoded = lists.flatten().filter(non_empty).dictionary_encode()
        row = pc.list_parent_indices(lists).filter(non_empty).to_numpy()
        return cls(
            len(lists),
            row,
            encoded.indices.to_numpy().astype(np.int64),
            encoded.dictionary,
        )

    def count(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.row_ct)

    def share(self, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's (optionally weighted) count in ``rows``, divided by its number of pieces."""
        return np.bincount(rows, weights, self.row_ct) / self.count().clip(1)

    def mean(self, values_by_code: pa.Array) -> np.ndarray:
        return self.share(
            self.row, values_by_code.to_numpy(zero_copy_only=False)[self.code]
        )

    def tally(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and count of each distinct n-gram per text. ``ngram_size`` must be a power of 2."""
        code, span = self.code, 1
        while span < ngram_size:
            code = pd.factorize(code[:-span] << 32 | code[span:])[0]
            span = 2 * span
        row = self.row[: len(code)]
        keys, counts = np.unique(
            (row << 32 | code)[row == self.row[ngram_size - 1 :]], return_counts=True
        )
        return keys >> 32, counts

    def repeated_share(self, ngram_size: int = 1) -> np.ndarray:
        rows, counts = self.tally(ngram_size)
        return self.share(rows, counts - 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per full text. All are language-independent and are 0 for an empty text."""
    features = (
        _character_statistics(texts) | _word_statistics(texts) | _line_statistics(texts)
    )
    return np.column_stack([features[name] for name in STATISTICS]).astype(np.float64)


def _character_kind(char: str) -> str:
    if char.isupper():
        return "upper"
    if char.isspace():
        return "space"
    if char in ".,;:?'\"()-。，、":
        return "prose_mark"
    if char == "!":
        return "exclamation"
    return {"L": "lower", "M": "lower", "N": "digit"}.get(
        unicodedata.category(char)[0], "symbol"
    )


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    characters = Characters.of(texts.to_pylist())
    num_kinds = len(_CHARACTER_KINDS)
    kinds = np.array(
        [_CHARACTER_KINDS.index(_character_kind(char)) for char in characters.alphabet],
        np.int32,
    )
    counts = np.bincount(
        characters.row * num_kinds + kinds[characters.symbol],
        minlength=len(texts) * num_kinds,
    )
    counts = counts.reshape(-1, num_kinds).T
    total = counts.sum(axis=0)
    return {"characters": total} | {
        f"{kind}_share": n / total.clip(1) for kind, n in zip(_CHARACTER_KINDS, counts)
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _Pieces.of(pc.utf8_split_whitespace(texts))
    lengths = pc.utf8_length(words.distinct)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, *words.tally(1))
    repeats_previous = (words.code[1:] == words.code[:-1]) & (
        words.row[1:] == words.row[:-1]
    )
    return {
        "words": words.count(),
        "mean_word_length": words.mean(lengths),
        "short_word_share": words.mean(pc.less_equal(lengths, 3)),
        "long_word_share": words.mean(pc.greater_equal(lengths, 20)),
        "plain_word_share": words.mean(pc.utf8_is_alpha(words.distinct)),
        "shouted_word_share": words.mean(pc.utf8_is_upper(words.distinct)),
        "top_word_share": top_word_counts / words.count().clip(1),
        "stutter_share": words.share(words.row[1:][repeats_previous]),
        "repeated_word_share": words.repeated_share(),
        "repeated_pair_share": words.repeated_share(2),
        "repeated_run_share": words.repeated_share(4),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _Pieces.of(pc.split_pattern(texts, "\n"))
    last_char = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.distinct), -1)
    return {
        "lines": lines.count(),
        "mean_line_length": lines.mean(pc.utf8_length(lines.distinct)),
        "finished_line_share": lines.mean(
            pc.is_in(last_char, pa.array(list('.!?"。')))
        ),
        "repeated_line_share": lines.repeated_share(),
    }


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    booster: Booster = Booster(),
) -> Forest:
    """Fit trees to the ``quality`` labels of at most ``max_rows`` documents. Without labels every score is 0.5."""
    sample = labelled_sample(docs, labels, "quality", max_rows)
    return booster.fit(*training_matrix(sample, text_statistics, len(STATISTICS)))


def score_quality(
    docs: DataFrame, forest: Forest, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row's ``text``, adding or replacing the ``score`` and ``predicted`` (0 or 1) columns.

    Null text is scored as an empty string. No shuffle is required.
    """
    score = apply_in_blocks(
        lambda texts: pa.array(forest.predict(text_statistics(texts))),
        sanitize_text("text"),
        "double",
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )
