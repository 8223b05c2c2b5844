"""Utilities for working with embedding columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, forall


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with no null, NaN or infinite components."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return (all_finite & exists(vector, lambda value: value != 0)).eqNullSafe(True)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a float64 matrix with one row per list."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, summing in component order so that results are deterministic."""
    return np.cumsum(left * right, axis=-1)[..., -1]


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two so that its largest absolute value is near 1.

    This preserves cosine similarity and prevents overflow when components are squared.
    """
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_rows(left)
    right = rescale_rows(right)
    return inner_products(left, right) / np.sqrt(
        inner_products(left, left) * inner_products(right, right)
    )
