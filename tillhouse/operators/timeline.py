"""Skew-tolerant running aggregates over each key's ordered rows.

A plain window sends all rows of a key to one task. A :class:`Timeline` samples its input, range-partitions
only the skewed keys into slices, and evaluates the window per slice. Aggregates of preceding slices come
from a table of slice totals, whose size is bounded by the number of slices. Sampling affects only the
slice boundaries; the result is exact, and the rows are still shuffled once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    get,
    greatest,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tillhouse.sources.folders import materialize

SLICE_ROWS_SETTING = "spark.tillhouse.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 20


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be reapplied to its partial results, with a function that combines two partials."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest)


def running_sum(value: Column) -> RunningAggregate:
    """Define a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted ascending by ``order``, which should be unique within each key."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    has_slices: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline, eagerly scanning the key and sort columns to detect and split skewed keys.

        If ``df`` is expensive, materialize it first or pass a cheaper, similarly distributed DataFrame as ``like``.
        """
        split_plan = _cut_points(
            (df if like is None else like).select(*keys, *order_by), keys, order_by
        )
        if split_plan is None:
            return cls(
                df.withColumns({"is_cut": lit(False), "slice": lit(0)}),
                keys,
                order_by,
                False,
            )
        return cls(
            _assign_slices(df, keys, order_by, *split_plan), keys, order_by, True
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Timeline":
        """Apply ``func`` to filter rows or add columns, preserving the slice boundaries."""
        return replace(self, rows=func(self.rows))

    def latest(self, *columns: str, where: Column | None = None) -> RunningAggregate:
        """Track the latest row matching ``where``, as a struct of the sort columns and ``columns``."""
        row = struct(*self.order, *columns)
        return running_max(row if where is None else when(where, row))

    def with_earlier(self, **aggregates: RunningAggregate) -> "Timeline":
        """Add columns that aggregate all preceding rows of the same key, or null if there are none."""
        # Partitioning by is_cut lets a later filter on it be pushed below the window, skipping other keys.
        slice_window = _preceding_rows_window(
            [*self.keys, "is_cut", "slice"], self.order
        )
        df = self.rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.has_slices:
            return replace(self, rows=df)

        join_condition = struct(*self.keys, "slice") == col("carried_to")
        df = df.join(broadcast(self._carried(aggregates)), join_condition, "left")
        totals = {
            name: agg.combine(col(name), col("carried")[name])
            for name, agg in aggregates.items()
        }
        return replace(self, rows=df.withColumns(totals).drop("carried_to", "carried"))

    def _carried(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice aggregating its key's preceding slices, materialized so steps can be chained."""
        totals = self.rows.filter("is_cut").groupBy(*self.keys, "slice")
        totals = totals.agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        preceding_slices = _preceding_rows_window(self.keys, ["slice"])
        prefix_aggs = [
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        ]
        join_key = struct(*self.keys, "slice").alias("carried_to")
        return materialize(
            totals.select(join_key, struct(*prefix_aggs).alias("carried"))
        )


def slice_rows(spark: SparkSession) -> int:
    """Return the configured limit on rows per task for a single key."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def reverse_sort_key(int_col: Column | str) -> Column:
    """Reverse an integer's sort order, for aggregating following rows. Applying it twice restores the value."""
    return bitwise_not(int_col)


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]):
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cut_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return sorted boundaries per skewed key (up to about ``MAX_SLICES`` in total) and the maximum count per key."""
    spark = df.sparkSession
    row_count = df.count()
    rows_per_slice = max(slice_rows(spark), row_count // MAX_SLICES)
    if row_count <= rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    # Collect to the driver so that every use and every task retry sees the same boundaries.
    boundaries = (
        df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .filter(col("place") % samples_per_slice == 0)
        .groupBy(struct(*keys).alias("cut_key"))
        .agg(sort_array(collect_set(struct(*order_by))).alias("cuts"))
        .toArrow()
    )
    if not boundaries.num_rows:
        return None
    return spark.createDataFrame(boundaries), max(
        len(key_boundaries) for key_boundaries in boundaries["cuts"]
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``is_cut`` and ``slice``, the number of the key's boundaries at or before the row, using binary search.

    Never filter on ``slice``: the optimizer would inline each step of the search into the next.
    """
    df = df.join(broadcast(boundaries), struct(*keys) == col("cut_key"), "left")
    df = df.withColumns({"is_cut": col("cuts").isNotNull(), "slice": lit(0)})
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("slice") + 2**bit
        at_or_after_boundary = get("cuts", candidate_slice - 1) <= struct(*order_by)
        df = df.withColumn(
            "slice", when(at_or_after_boundary, candidate_slice).otherwise(col("slice"))
        )
    return df.drop("cut_key", "cuts")
