"""Column helpers for applying NumPy functions in size-limited blocks and packing input rows into a struct."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

BLOCK_SIZE = 1 << 20
BLOCK_ROWS = 4096

# Use smaller batches than Spark's default: several copies of each are held off-heap, in the JVM and in Python.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so that Python can decode the text."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_block_slices(
    values: pa.Array, max_size: int = BLOCK_SIZE, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield slices of at most ``max_rows`` rows and ``max_size`` bytes (for strings) or elements (for lists).

    A value larger than ``max_size`` gets its own block.
    """
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    offsets = lengths_to_offsets(lengths.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def apply_in_blocks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    max_rows: int = BLOCK_ROWS,
    max_size: int = BLOCK_SIZE,
) -> Column:
    """Apply a vectorised function block by block, so its memory use scales with the longest value, not the batch.

    Also lowers the session's Arrow batch size limit, unless one is already configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)

    @arrow_udf(return_type)
    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(batch[block])
                for block in iter_block_slices(batch, max_size, max_rows)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter that uses its result.
    return apply.asNondeterministic()(column)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Characters:
    """Concatenated, dictionary-encoded texts: each character's index into ``alphabet`` and its source ``row``."""

    alphabet: list[str]
    symbol: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> "Characters":
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.int32)
        is_used = np.bincount(code_points) > 0
        row_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) for text in texts]
        )
        return cls(
            [chr(code) for code in np.flatnonzero(is_used)],
            (np.cumsum(is_used) - 1).take(code_points),
            row_ids,
        )


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``extra_cols`` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items())
    )


def unpack_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_row` and append ``extra_cols``, which replace any of the same name."""
    original_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
