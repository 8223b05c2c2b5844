"""Toxicity scoring based on the clauses matched by :mod:`tillhouse.llm.abuse_grammar`.

Labels are used to learn additional insult words and stems, and to calibrate a text's clause scores into a toxicity
probability. Without labels, the built-in lexicon and default calibration are used.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    log,
    median,
    struct,
    substring,
    when,
)

from tillhouse.llm.abuse_grammar import STEM_LENGTHS, Grammar, tokenize
from tillhouse.llm.columns import apply_in_blocks, sanitize_text
from tillhouse.llm.labelled import labelled_sample, sigmoid, training_matrix
from tillhouse.llm.simhash import shingle_hashes
from tillhouse.operators.relational import broadcast_if_small, join_aggregate
from tillhouse.sources.folders import materialize

THRESHOLD = 0.5

# Log-odds coefficients for _extract_features. One targeted insult or threat, or two untargeted insults, make a text
# toxic.
_PRIOR_COEFFICIENTS = (-4.0, 5.0, 2.0, 0.0, 0.0)
_PRIOR_STRENGTH = 0.3
_MAX_CLAUSE_SCORE = 2.0

# Toxic-to-clean frequency ratios: a term counts as an insult at _MIN_RATIO and reaches full weight at _FULL_RATIO.
_MIN_RATIO, _FULL_RATIO = 15, 100
# Minimum log-likelihood ratio, set to rule out chance results among the many thousands of words tested.
_MIN_SIGNIFICANCE = 9.0
# A stem is learned only if no single continuation accounts for more than this share of its occurrences in toxic texts.
_MAX_BRANCH_SHARE = 0.9
_SKETCH_SIZE, _SKETCH_WORDS = 15, 3


@dataclass(frozen=True)
class ToxicityModel:
    """Learned ``insults`` with their weights, and the ``calibration`` from clause scores to log odds."""

    insults: Mapping[str, float] = field(default_factory=dict)
    calibration: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts are scored as having no matches."""
        grammar = Grammar.with_insults(self.insults)
        calibration = np.array(self.calibration)

        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid((_extract_features(grammar, texts) * calibration).sum(axis=1))
            )

        return apply_in_blocks(score_block, sanitize_text(text), "double")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_insults: int = 20_000,
) -> ToxicityModel:
    """Fit a model to the ``toxic`` labels of at most ``max_rows`` documents.

    The lexicon keeps the ``max_insults`` most significant entries. None are learned unless both classes are present.
    """
    sample = materialize(labelled_sample(docs, labels, "toxic", max_rows))
    insults = _learn_insult_lexicon(
        sample.join(
            broadcast_if_small(_compute_sample_weights(sample), max_rows), "doc_id"
        ),
        max_insults,
    )
    features, targets = training_matrix(
        sample,
        partial(_extract_features, Grammar.with_insults(insults)),
        len(_PRIOR_COEFFICIENTS),
    )
    return ToxicityModel(
        insults,
        (
            _fit_calibration(features, targets)
            if 0 < targets.sum() < len(targets)
            else _PRIOR_COEFFICIENTS
        ),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row's ``text``, adding or replacing the ``score`` and ``predicted`` (0 or 1) columns."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows whose ``text`` scores below ``threshold``, leaving their columns unchanged."""
    return docs.filter(model.score("text") < threshold)


def _extract_features(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    """Return features per text: intercept, total distinct clause score, max score, density and repeat score."""
    rows = []
    for num_tokens, clauses in grammar.matched_clauses(texts):
        total = sum(score for score, _ in clauses)
        max_score = min(
            max((score for score, _ in clauses), default=0), _MAX_CLAUSE_SCORE
        )
        repeat_score = sum(score for score, count in clauses if count > 1)
        rows.append(
            (
                1,
                math.log1p(total),
                max_score,
                math.log1p(100 * total / (num_tokens + 20)),
                math.log1p(repeat_score),
            )
        )
    return np.array(rows)


def _compute_sample_weights(sample: DataFrame) -> DataFrame:
    """Weight each text by the inverse of its near-duplicate count, estimated from bottom-k shingle sketches.

    Without weighting, every rare word in a heavily duplicated toxic text would be learned as an insult.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        bottom_k = [
            np.unique(shingle_hashes(text, _SKETCH_WORDS))[:_SKETCH_SIZE]
            for text in texts.to_pylist()
        ]
        return pa.array(
            [hashes.view(np.int64) for hashes in bottom_k], pa.list_(pa.int64())
        )

    sketches = sample.select(
        "doc_id",
        apply_in_blocks(
            compute_sketches, col("text").cast("binary"), "array<long>"
        ).alias("sketch"),
    )
    shingles = materialize(
        sketches.select("doc_id", explode("sketch").alias("shingle"))
    )
    with_counts = join_aggregate(
        shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    return with_counts.groupBy("doc_id").agg(
        (1 / median("count")).cast("decimal(10,9)").alias("weight")
    )


def _learn_insult_lexicon(sample: DataFrame, max_insults: int) -> dict[str, float]:
    """Return weights for the words and stems that are strongly and significantly overrepresented in toxic texts."""
    tokenized = sample.withColumn(
        "tokens", apply_in_blocks(tokenize, col("text"), "array<string>")
    )
    occurrences = tokenized.select(
        "label", "weight", explode(array_distinct("tokens")).alias("word")
    )
    word_counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum(when(col("label") == 1, col("weight")).otherwise(0)).alias("toxic"),
            F.sum(when(col("label") == 0, col("weight")).otherwise(0)).alias("clean"),
        )
    )
    sums = [F.sum(name).cast("double").alias(name) for name in ("toxic", "clean")]
    total_toxic, total_clean = word_counts.agg(*sums).first()
    if not total_toxic or not total_clean:
        return {}

    entries = word_counts.withColumnRenamed("word", "entry").unionByName(
        _count_branching_stems(word_counts)
    )
    toxic = col("toxic").cast("double")
    clean = col("clean").cast("double")
    base_rate = total_toxic / (total_toxic + total_clean)
    ratio = (toxic + base_rate) / (clean + 1 - base_rate) * (total_clean / total_toxic)
    significance = sum(
        when(
            observed > 0, observed * log(observed / (toxic + clean) / expected_rate)
        ).otherwise(0)
        for observed, expected_rate in ((toxic, base_rate), (clean, 1 - base_rate))
    )
    candidates = entries.filter(
        (ratio >= _MIN_RATIO) & (significance >= _MIN_SIGNIFICANCE)
    )
    top_entries = candidates.orderBy(significance.desc(), "entry").limit(max_insults)
    return dict(
        top_entries.select(
            "entry", least(log(ratio) / math.log(_FULL_RATIO), lit(1.0))
        ).collect()
    )


def _count_branching_stems(word_counts: DataFrame) -> DataFrame:
    """Aggregate ``toxic`` and ``clean`` counts for the stems with no dominant continuation in toxic texts.

    A single word is not evidence about others with the same prefix: "pathetic" must not make "path" an insult.
    """
    prefixes = [substring("word", 1, length) for length in STEM_LENGTHS]
    stem_branches = [
        when(
            F.length("word") >= length,
            struct(concat(stem, lit("*")).alias("entry"), branch.alias("branch")),
        )
        for length, stem, branch in zip(
            STEM_LENGTHS, prefixes, [*prefixes[1:], col("word")]
        )
    ]
    exploded = word_counts.select(
        "toxic", "clean", inline(array_compact(array(*stem_branches)))
    )
    sums = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    stems = (
        exploded.groupBy("entry", "branch")
        .agg(*sums)
        .groupBy("entry")
        .agg(*sums, F.max("toxic").alias("main_branch"))
    )
    return stems.filter(col("main_branch") <= _MAX_BRANCH_SHARE * col("toxic")).drop(
        "main_branch"
    )


def _fit_calibration(
    features: np.ndarray, targets: np.ndarray, max_steps: int = 50
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps.

    L2 regularization keeps the coefficients close to the prior where the labels provide little evidence.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + _PRIOR_STRENGTH / 2 * ((weights - _PRIOR_COEFFICIENTS) ** 2).sum()

    weights = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(max_steps):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs - targets) + _PRIOR_STRENGTH * (
            weights - _PRIOR_COEFFICIENTS
        )
        hessian = (
            features.T * (probs * (1 - probs))
        ) @ features + _PRIOR_STRENGTH * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    return tuple(weights.tolist())
