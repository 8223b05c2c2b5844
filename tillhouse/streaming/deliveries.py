"""Feed historical data to a streaming job in bounded, ordered replay batches.

A file source orders files by modification time, which is unrelated to row order, and no watermark can both wait for
all late rows and evict state. A replay therefore first splits all of a job's inputs at shared boundaries of a
job-defined ordering, such as event time. Later batches then contain no late rows, and state is retained no longer
than in a live run. Splitting costs one copy of the job's input and requires no shuffle.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.relational import union_all
from tillhouse.session import run_in_parallel
from tillhouse.sources.folders import Location, unique_name
from tillhouse.sources.inputs import read_file_stream

BATCH_ROWS_SETTING = "spark.tillhouse.batchRows"

# Each replay batch takes up to two micro-batches. With fewer rows, planning takes as long as task execution.
_BATCH_ROWS_PER_CORE = 100_000
_MIN_ROWS_PER_FILE = 2_000
_SAMPLES_PER_BATCH = 50
# Caps the sample collected to the driver. Beyond this limit, batches get larger instead.
_MAX_REPLAY_BATCHES = 10_000
_POSITION_SCHEMA = "struct<time:bigint,seq:bigint>"

Transform = Callable[[DataFrame], DataFrame]


def get_rows_per_batch(spark: SparkSession) -> int:
    """Return the target number of rows per replay batch."""
    return int(
        spark.conf.get(BATCH_ROWS_SETTING, None)
        or _BATCH_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    )


def get_partitions_per_batch(spark: SparkSession) -> int:
    """Return the number of partitions per replay batch, independent of the total input size."""
    return max(
        ceil(get_rows_per_batch(spark) / _BATCH_ROWS_PER_CORE),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class _ReplayInput:
    stored: DataFrame
    prepare: Transform
    place: Column


@dataclass
class ReplayFeeder:
    """Stages a job's inputs as batches in ``folder`` and moves them into its streaming source directories."""

    folder: Location
    inputs: list[_ReplayInput] = field(default_factory=list)

    def stream(
        self, source_df: DataFrame, transform: Transform, event_time: Column | None
    ) -> DataFrame:
        """Register an input and stream its transformed rows, batched by ``event_time`` and ``seq`` if present."""
        schema = transform(source_df).schema
        position = struct(
            lit(event_time), col("seq") if "seq" in schema.names else lit(None)
        ).cast(_POSITION_SCHEMA)
        source_glob = (
            (self.folder / "arrived").make_folder() / "*" / str(len(self.inputs))
        )
        self.inputs.append(_ReplayInput(source_df, transform, position))
        return read_file_stream(self.folder.spark, source_glob.path, schema)

    def cut(self, rows_per_batch: int) -> dict:
        """Stage all batches and return the staging directory name (``waiting``) and the boundary ``times``."""
        row_count = (
            union_all(*[source.stored.select() for source in self.inputs]).count()
            if self.inputs
            else 0
        )
        boundaries = self._cut_points(row_count, rows_per_batch)
        staging_name = unique_name()
        # Target at least one file per core in each batch, regardless of the number of source files.
        file_count = (
            len(boundaries) + 1
        ) * self.folder.spark.sparkContext.defaultParallelism
        rows_per_file = max(ceil(row_count / file_count), _MIN_ROWS_PER_FILE)
        boundaries_col = from_json(
            lit(json.dumps(boundaries)), f"array<{_POSITION_SCHEMA}>"
        )
        strides = lit(
            [2**power for power in reversed(range(len(boundaries).bit_length()))]
        ).cast("array<int>")

        def stage_input(input_index: int) -> None:
            source = self.inputs[input_index]

            def binary_search_step(offset: Column, stride: Column) -> Column:
                return when(
                    get(boundaries_col, offset + stride - 1) <= source.place,
                    offset + stride,
                ).otherwise(offset)

            df = source.prepare(source.stored).withColumn(
                "delivery", aggregate(strides, lit(0), binary_search_step)
            )
            # The write already sorts by ``delivery``. Clustering null times into a few files lets scans skip the rest.
            df = df.sortWithinPartitions("delivery", source.place.time.isNull())
            writer = df.write.partitionBy("delivery").option(
                "maxRecordsPerFile", rows_per_file
            )
            writer.parquet((self.folder / staging_name / str(input_index)).path)

        run_in_parallel(self.folder.spark, stage_input, range(len(self.inputs)))
        return {
            "waiting": staging_name,
            "times": [boundary["time"] for boundary in boundaries],
        }

    def hand_over(self, staging_name: str, batch_id: int) -> bool:
        """Idempotently publish all inputs of a batch in a single move. Return whether every input has rows."""
        if (self.folder / "read" / str(batch_id)).exists():
            return len((self.folder / "read" / str(batch_id)).names()) == len(
                self.inputs
            )
        staged_dir = self.folder / staging_name / f"delivery-{batch_id}"
        published_dir = self.folder / "arrived" / str(batch_id)
        if self.inputs and not published_dir.exists():
            staged_dir.make_folder()
            for input_name in map(str, range(len(self.inputs))):
                partition_dir = (
                    self.folder / staging_name / input_name / f"delivery={batch_id}"
                )
                if partition_dir.exists():
                    partition_dir.move_to(staged_dir / input_name)
            staged_dir.move_to(published_dir)
        return len(published_dir.names()) == len(self.inputs)

    def set_aside(self, before: int) -> None:
        """Archive batches with an ID below ``before``. The job must have read them and must not be running."""
        for name in (self.folder / "arrived").names():
            if int(name) < before:
                (self.folder / "arrived" / name).move_to(
                    (self.folder / "read").make_folder() / name
                )

    def _cut_points(self, row_count: int, rows_per_batch: int) -> list[dict]:
        """Estimate batch boundaries from sample quantiles. Sampling affects only the batch sizes."""
        batch_count = min(ceil(row_count / rows_per_batch), _MAX_REPLAY_BATCHES)
        if batch_count < 2:
            return []
        fraction = min(_SAMPLES_PER_BATCH * batch_count / row_count, 1.0)
        sample_dfs = [
            s.prepare(s.stored.sample(fraction, seed=0)).select(s.place.alias("place"))
            for s in self.inputs
        ]
        positions = (
            union_all(*sample_dfs).agg(sort_array(collect_list("place"))).first()[0]
        )
        quantiles = [
            positions[len(positions) * i // batch_count]
            for i in range(1, batch_count)
            if positions
        ]
        return [position.asDict() for position in dict.fromkeys(quantiles)]
