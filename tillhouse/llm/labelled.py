"""Training data helpers for the classifiers: fold assignment and bounded sampling of labelled texts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, xxhash64

from tillhouse.llm.columns import apply_in_blocks, sanitize_text
from tillhouse.operators.relational import broadcast_if_small


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Labels are sampled before the join, so only sampled texts are shuffled. Null ids and labels other than 0 and 1
    are ignored. Rows are deduplicated by id, keeping the maximum label and the maximum text.
    """
    valid_labels = labels.filter(col(label_col).isin(0, 1) & col("doc_id").isNotNull())
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    return texts.groupBy("doc_id", "label").agg(
        sanitize_text(F.max("text")).alias("text")
    )


def training_matrix(
    sample: DataFrame, feature_fn: Callable[[pa.Array], np.ndarray], dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``dims`` features per text of a bounded sample in Spark, then collect features and labels in id order."""

    def featurize(texts: pa.Array) -> pa.Array:
        return pa.FixedSizeListArray.from_arrays(feature_fn(texts).ravel(), dims).cast(
            pa.list_(pa.float64())
        )

    df = sample.select(
        "doc_id",
        "label",
        apply_in_blocks(featurize, col("text"), "array<double>").alias("features"),
    )
    table = df.toArrow().sort_by("doc_id")
    return pc.list_flatten(table["features"]).to_numpy().reshape(-1, dims), table[
        "label"
    ].to_numpy().astype(float)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
