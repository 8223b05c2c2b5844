"""Shared infrastructure for streaming jobs: sources, watermarks, checkpoints, triggers and late-row reporting."""

import json
import logging
import time
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from enum import StrEnum
from functools import cached_property, partial
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    current_timestamp,
    inline_outer,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.documents import decode
from tillhouse.functions.times import (
    MINUTE_MS,
    event_time,
    floor_to,
    to_interval_string,
    to_millis,
)
from tillhouse.operators.relational import union_all
from tillhouse.schemas import RECORD, build_schema
from tillhouse.session import configured, run_in_parallel
from tillhouse.sources.databases import Database
from tillhouse.sources.folders import Location, create_scratch_folder, unique_name
from tillhouse.sources.inputs import read_file_stream
from tillhouse.sources.tables import Commit
from tillhouse.sources.topics import Broker, FolderBroker, is_topic
from tillhouse.streaming.deliveries import (
    ReplayFeeder,
    Transform,
    get_partitions_per_batch,
    get_rows_per_batch,
)
from tillhouse.streaming.settings import get_shared_broadcast_conf, streaming_defaults

logger = logging.getLogger(__name__)

# Exceeds the supported date range, so no row is ever late. The end-of-input timestamp is later still.
_UNBOUNDED_WATERMARK_DELAY = timedelta(days=366 * 10_000)
_END_OF_INPUT_MS = 3 * to_millis(_UNBOUNDED_WATERMARK_DELAY)
_END_MARKER = "end"

# Estimated row size, used to convert a replay's rows per batch into a byte limit for inputs read in place.
_STORED_ROW_BYTES = 100

# The file source lists all visible replay chunks on every poll. Above 32 chunks, it launches one task per chunk.
_DELIVERIES_PER_START = 24

_NO_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# An idle query polls its sources almost continuously. A replay chunk published mid-poll is seen by only some sources
# and takes two micro-batches, so leave time to publish between polls. Correctness does not depend on this delay.
_HAND_OVER_PAUSE = "250ms"


class Mode(StrEnum):
    """Execution mode that determines when a job stops."""

    LIVE = "live"
    """Run until explicitly stopped."""

    CATCH_UP = "catch-up"
    """Process all available input and stop. Open windows stay open, and the next run resumes from the checkpoint."""

    DRAIN = "drain"
    """Process all available input, close every window and stop. Any data that arrives afterwards is late."""

    REPLAY = "replay"
    """Drain historical data of any size in bounded batches, ordered so that no row is ever late."""

    @property
    def is_final(self) -> bool:
        """Whether all input is available when the job starts."""
        return self in (Mode.DRAIN, Mode.REPLAY)


@dataclass
class Runner:
    """Runs streaming jobs against one broker, each with its own directory under ``checkpoints``.

    Attributes:
        min_disorder: Minimum watermark delay for every job.
        keep_late: Use an unbounded watermark delay, so no rows are dropped and no windows close before a drain.
        batch_limit: Maximum number of files or Kafka records per input in each micro-batch.
        idle_after: Maximum lag behind the wall clock that live jobs assume for any input, so an idle input
            cannot hold windows open.
        max_clock_lead: Rows timestamped further than this ahead of the wall clock do not advance the watermark,
            since a single one would make all subsequent rows late. They are reported and otherwise processed normally.
        serving: Optional database to which closed windows are also exported, under the same table name.
    """

    broker: Broker
    checkpoints: Location
    mode: Mode = Mode.LIVE
    min_disorder: timedelta = timedelta(0)
    keep_late: bool = False
    trigger_every: timedelta = timedelta(seconds=5)
    batch_limit: int | None = None
    idle_after: timedelta | None = None
    max_clock_lead: timedelta = timedelta(minutes=10)
    serving: Database | None = None
    early_rows: Counter[str] = field(default_factory=Counter, init=False)
    late_rows: Counter[str] = field(default_factory=Counter, init=False)
    jobs: list["Job"] = field(default_factory=list, init=False)
    _last_beat_ms: int = field(default=0, init=False)

    @classmethod
    def scratch(cls, spark: SparkSession, mode: Mode = Mode.REPLAY) -> "Runner":
        """Create a runner with temporary topics and checkpoints. By default it replays entire tables."""
        scratch_dir = create_scratch_folder(spark)
        return cls(
            FolderBroker(scratch_dir / "topics"), scratch_dir / "checkpoints", mode
        )

    @property
    def spark(self) -> SparkSession:
        return self.checkpoints.spark

    def location(self, path: str) -> Location:
        return Location(self.spark, path)

    def job(self, name: str, inputs_in_step: bool = False) -> "Job":
        return Job(self, name, inputs_in_step)

    def side_by_side(self, *jobs: Callable[..., None], **options) -> None:
        """Start jobs in parallel with the same options. The jobs must not read each other's output."""
        run_in_parallel(self.spark, lambda start_job: start_job(self, **options), jobs)

    def wait(self, until: Callable[[], bool] = lambda: False) -> None:
        """Monitor the jobs until one terminates or fails, or ``until`` returns true, then stop them all."""
        try:
            while (
                self.jobs
                and all(job.query.isActive for job in self.jobs)
                and not until()
            ):
                for job in self.jobs:
                    job.report_dropped_rows()
                self._beat_if_due()
                time.sleep(self.trigger_every.total_seconds())
        finally:
            jobs, self.jobs = self.jobs, []
            failures = [job.query.exception() for job in jobs if not job.query.isActive]
            for job in jobs:
                job.query.stop()
                job.report_dropped_rows()
        for failure in filter(None, failures):
            raise failure

    def _beat_if_due(self) -> None:
        """Send heartbeats at most twice per ``idle_after``, since each one writes a file."""
        now_ms = time.time_ns() // 1_000_000
        if (
            self.idle_after is None
            or now_ms - self._last_beat_ms < to_millis(self.idle_after) / 2
        ):
            return
        self._last_beat_ms = now_ms
        for job in self.jobs:
            if job.takes_heartbeats:
                job.heartbeat(now_ms - to_millis(self.idle_after))


@dataclass(frozen=True)
class MicroBatch:
    """The cached output and row count of each of a job's streams for one trigger.

    ``delivery_ct`` is the total number of chunks (deliveries) in a replay, or 1 in other modes.
    """

    commit: Commit
    parts: Mapping[str, DataFrame]
    counts: Mapping[str, int]
    delivery_ct: int = 1

    def __getitem__(self, name: str) -> DataFrame:
        return self.parts[name]


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def override_event_time(
    rows: DataFrame, timestamp: Column, watermark_col: str = "event_time"
) -> DataFrame:
    """Set the ``event_time`` used for windows, joins and lateness separately from the column driving the watermark."""
    return rows.withColumn("event_time", timestamp).withMetadata(
        "event_time", rows.schema[watermark_col].metadata
    )


class Job:
    """Builds and runs a single streaming query.

    Set ``inputs_in_step`` if the result depends on row order across inputs. A replay then processes each chunk
    (delivery) in a single micro-batch, at the cost of one query restart per chunk.
    """

    def __init__(self, runner: Runner, name: str, inputs_in_step: bool = False):
        self.runner = runner
        self.spark = runner.spark
        self.name = name
        self.inputs_in_step = inputs_in_step
        self.folder = runner.checkpoints / name
        self.query: StreamingQuery | None = None
        self.takes_heartbeats = False
        self._heartbeat_folder = self.folder / "heartbeats"
        self._deliveries = ReplayFeeder(self.folder / "deliveries")
        self._delivery_ct = 1
        self._delivery_settings = {"spark.sql.streaming.pollingDelay": _HAND_OVER_PAUSE}
        self._batch_settings = {"spark.sql.adaptive.enabled": "true"}
        self._observations = count(1)
        self._reported_batch = -1

    def in_order(
        self,
        source: str,
        schema: StructType = RECORD,
        prepare: Transform = unchanged,
        time: Column | None = None,
    ) -> DataFrame:
        """Stream a topic, or a table with the given ``schema``, through the row-wise transform ``prepare``.

        A replay orders rows by ``time`` (epoch milliseconds), then by ``seq``. A watermarked input must pass the
        ``time`` its watermark is derived from. Without ``time``, rows are replayed in their original arrival order.
        """
        broker = self.runner.broker
        if self.runner.mode != Mode.REPLAY:
            df = (
                broker.stream(source, self.runner.batch_limit)
                if is_topic(source)
                else self.files(source, schema)
            )
            return prepare(df)
        return self._deliveries.stream(self.stored(source, schema), prepare, time)

    def rows(
        self,
        source: str,
        schema: StructType,
        time: Column | None = None,
        prepare: Transform = unchanged,
    ) -> DataFrame:
        """Stream typed rows from a JSON topic or a Parquet table. See :meth:`in_order` for ordering."""
        parse = partial(decode, schema=schema) if is_topic(source) else unchanged
        return self.in_order(source, schema, lambda rows: prepare(parse(rows)), time)

    def replayed(self, batch_df: DataFrame, time: Column) -> DataFrame:
        """Stream a DataFrame computed from complete inputs, ordered by ``time`` and ``seq``. Replay mode only."""
        return self._deliveries.stream(batch_df, unchanged, time)

    def files(
        self, path: str, schema: StructType, file_format: str = "parquet"
    ) -> DataFrame:
        """Stream an append-only table's files in place, for jobs that do not depend on row order."""
        max_bytes = (
            _STORED_ROW_BYTES * get_rows_per_batch(self.spark)
            if self.runner.mode == Mode.REPLAY
            else None
        )
        return read_file_stream(
            self.spark, path, schema, file_format, self.runner.batch_limit, max_bytes
        )

    def stored(self, source: str, schema: StructType) -> DataFrame:
        """Batch-read the current contents of a topic, or of a table with the given ``schema``."""
        if is_topic(source):
            return self.runner.broker.read(source).drop("topic")
        return self.spark.read.schema(schema).parquet(source, recursiveFileLookup=True)

    def watermarked(
        self,
        rows: DataFrame,
        allowed_disorder: timedelta | None,
        by: Column | None = None,
    ) -> DataFrame:
        """Add a watermarked ``event_time``, by default from ``ts``, which must not be null.

        ``allowed_disorder`` is the watermark delay; None means unbounded. Watermark each input before any
        union or join, so Spark uses the minimum watermark and does not drop a lagging input's rows as late.
        The job's heartbeats pass through every watermark and are then filtered out. ``observe`` prevents
        that filter from being pushed down, and adds each input's row count to the progress reports.
        """
        self.takes_heartbeats = True
        timestamp = event_time(col("ts")) if by is None else by
        heartbeats_df = self._heartbeats.withColumn(
            "ts", col("value").try_cast("bigint")
        ).select(
            when(col("value") == _END_MARKER, timestamp_millis(lit(_END_OF_INPUT_MS)))
            .otherwise(timestamp)
            .alias("clock"),
            lit(True).alias("is_heartbeat"),
            # Avoid null literals. In a batch with only a heartbeat on this side of a join, the optimizer would infer
            # that nothing can match and prune the other side's rows before they reach the state store.
            inline_outer(lit(None).cast(ArrayType(rows.schema))),
        )
        is_data = col("is_heartbeat").isNull()
        # A batch without heartbeats is planned without the union, so force nullability to keep the state schema stable.
        nullable_cols = {
            c.name: when(col("ts").isNotNull(), col(c.name))
            for c in rows.schema
            if not c.nullable
        }
        watermarked_df = (
            self._with_clock(rows, timestamp)
            .withColumns(nullable_cols)
            .unionByName(heartbeats_df, allowMissingColumns=True)
            .withWatermark("clock", self._delay(allowed_disorder))
            .observe(
                f"input_{next(self._observations)}", count_if(is_data).alias("rows")
            )
            .filter(is_data)
        )
        return override_event_time(watermarked_df, timestamp, "clock").drop(
            "clock", "is_heartbeat"
        )

    def expiring(
        self, rows: DataFrame, state_ttl: timedelta | None, by: Column | None = None
    ) -> DataFrame:
        """Add a watermark for state eviction only. Like :meth:`watermarked`, but without heartbeats."""
        timestamp = event_time(col("ts")) if by is None else by
        watermarked_df = self._with_clock(rows, timestamp).withWatermark(
            "clock", self._delay(state_ttl)
        )
        return override_event_time(watermarked_df, timestamp, "clock").drop("clock")

    def evict_with_next_delivery(self) -> None:
        """Disable no-data micro-batches in a replay, deferring window closing and state eviction to the next chunk.

        This skips every second micro-batch and its task metrics, but the state store holds the state of two
        chunks instead of one. The final windows close as usual, and other modes are not affected.
        """
        self._delivery_settings |= _NO_EMPTY_BATCHES_CONF

    def decide_once(self, name: str, compute: Callable[[], str]) -> str:
        """Return a string that is computed on the job's first start and persisted across restarts."""
        metadata_dir = self.folder / "notes"
        if not (metadata_dir / name).exists():
            metadata_dir.publish_text(name, compute())
        return (metadata_dir / name).read_text()

    def heartbeat(self, timestamp_ms: int) -> None:
        """Signal that all inputs, including idle ones, have reached the given event time."""
        self._heartbeat_folder.publish_text(unique_name(), str(timestamp_ms))

    def each_batch(
        self,
        handler: Callable[[MicroBatch], object],
        output_mode: str = "append",
        **streams: DataFrame,
    ) -> None:
        """Run the named streams as one query with one checkpoint, passing each non-empty micro-batch to ``handler``.

        After a failure, ``handler`` is called again with the same rows and the same commit.
        """

        def tag_stream(name: str) -> DataFrame:
            prefixed_cols = [
                col(column).alias(f"{name}_{column}")
                for column in streams[name].columns
            ]
            return streams[name].select(lit(name).alias("part"), *prefixed_cols)

        def extract_stream(rows: DataFrame, name: str) -> DataFrame:
            original_cols = [
                col(f"{name}_{column}").alias(column)
                for column in streams[name].columns
            ]
            return rows.filter(col("part") == name).select(*original_cols)

        def process_batch(rows: DataFrame, commit: Commit) -> None:
            rows.persist()
            try:
                counts = rows.agg(
                    *[count_if(col("part") == name).alias(name) for name in streams]
                ).first()
                if any(counts):
                    parts = {name: extract_stream(rows, name) for name in streams}
                    handler(
                        MicroBatch(commit, parts, counts.asDict(), self._delivery_ct)
                    )
            finally:
                rows.unpersist()

        self.write(union_all(*map(tag_stream, streams)), process_batch, output_mode)

    def publish(self, records_df: DataFrame, output_mode: str = "append") -> None:
        """Write a stream of serialized records to their topics."""
        self.write(records_df, self.runner.broker.publish, output_mode)

    def write(
        self,
        rows: DataFrame,
        sink: Callable[[DataFrame, Commit], object],
        output_mode: str = "append",
    ) -> None:
        """Write a stream to a sink. For a stateful stream, the sink must consume every batch once and in full."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            commit = Commit(
                self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
            # Spark disables adaptive query execution for stateful queries, but the sink's batch operations
            # need it to size joins and handle skewed keys.
            with configured(batch_df.sparkSession, self._batch_settings):
                sink(batch_df, commit)

        self.run(rows.writeStream.outputMode(output_mode).foreachBatch(write_batch))

    def run(self, writer: DataStreamWriter) -> None:
        """Start the query. In live mode it runs in the background; in other modes this blocks until it finishes."""
        is_drained = (self._heartbeat_folder / _END_MARKER).exists()
        if is_drained and not self.runner.mode.is_final:
            raise ValueError(
                f"{self.name} has been drained and would drop every row; give it a new checkpoint"
            )
        was_replayed = (self.folder / "notes" / "deliveries").exists()
        if (self.folder / "query").exists() and was_replayed != (
            self.runner.mode == Mode.REPLAY
        ):
            raise ValueError(
                f"{self.name} would read its rows again; a replay needs a checkpoint of its own"
            )
        writer = writer.option("checkpointLocation", (self.folder / "query").path)
        if self.runner.mode == Mode.LIVE:
            self._start(
                writer.queryName(self.name).trigger(
                    processingTime=to_interval_string(self.runner.trigger_every)
                )
            )
            return
        if self.runner.mode == Mode.REPLAY and not is_drained:
            self._deliver(writer)
        writer = writer.trigger(availableNow=True)
        if self.runner.mode.is_final and self.takes_heartbeats and not is_drained:
            # The end marker may share the last micro-batch with data rows, but must not precede any of them.
            if self.runner.batch_limit:
                self._run_to_end(writer)
            self._heartbeat_folder.publish_text(_END_MARKER, _END_MARKER)
        self._run_to_end(writer)

    def report_dropped_rows(self) -> None:
        """Log and count the late rows dropped and the future-dated rows seen since the last call.

        Aggregations drop late rows after partial aggregation, so they report groups rather than input rows.
        """
        for progress in self.query.recentProgress:
            if (
                progress.batchId <= self._reported_batch
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._reported_batch = progress.batchId
            if late := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                self.runner.late_rows[self.name] += late
                logger.warning(
                    "%s dropped %d late rows in batch %d",
                    self.name,
                    late,
                    progress.batchId,
                )
            if early := sum(
                row.early
                for name, row in progress.observedMetrics.items()
                if name.startswith("clock")
            ):
                self.runner.early_rows[self.name] += early
                logger.warning(
                    "%s saw %d rows dated in the future in batch %d",
                    self.name,
                    early,
                    progress.batchId,
                )

    def _delay(self, allowed_disorder: timedelta | None) -> str:
        if self.runner.mode == Mode.REPLAY:
            delay = timedelta(0)
        elif self.runner.keep_late or allowed_disorder is None:
            delay = _UNBOUNDED_WATERMARK_DELAY
        else:
            delay = max(allowed_disorder, self.runner.min_disorder)
        # Spark also drops rows exactly at the watermark, so add 1 ms to make the allowed delay inclusive.
        return to_interval_string(delay + timedelta(milliseconds=1))

    def _with_clock(self, rows: DataFrame, timestamp: Column) -> DataFrame:
        """Add the ``clock`` column that drives the watermark. Outside a replay, future-dated rows get epoch zero."""
        if self.runner.mode == Mode.REPLAY:
            return rows.withColumn("clock", timestamp)
        # The cutoff is compiled into the plan, so advance it once a minute rather than with every batch.
        next_minute = floor_to(unix_millis(current_timestamp()), MINUTE_MS) + MINUTE_MS
        return (
            rows.withColumn(
                "is_early",
                col("ts") > next_minute + to_millis(self.runner.max_clock_lead),
            )
            .observe(
                f"clock_{next(self._observations)}", count_if("is_early").alias("early")
            )
            .withColumn(
                "clock",
                when(col("is_early"), timestamp_millis(lit(0))).otherwise(timestamp),
            )
            .drop("is_early")
        )

    def _deliver(self, writer: DataStreamWriter) -> None:
        """Process all replay chunks except the last, then publish the last one. Resumable after a failure."""
        chunk_size = get_rows_per_batch(self.spark)
        plan = json.loads(
            self.decide_once(
                "deliveries", lambda: json.dumps(self._deliveries.cut(chunk_size))
            )
        )
        self._delivery_ct = len(plan["times"]) + 1
        self._batch_settings |= get_shared_broadcast_conf(self.spark, self._delivery_ct)
        # A running query lists its sources sequentially, so it may see a new chunk in only some of them.
        chunks_per_run = 1 if self.inputs_in_step else _DELIVERIES_PER_START
        try:
            for chunk_index, next_time in enumerate(plan["times"]):
                all_inputs_have_rows = self._deliveries.hand_over(
                    plan["waiting"], chunk_index
                )
                if chunk_index % chunks_per_run == 0:
                    self._start(
                        writer.trigger(processingTime="0 seconds"),
                        self._delivery_settings,
                    )
                # Report on earlier chunks while this one runs, leaving the polling delay free to publish the next.
                self.report_dropped_rows()
                self.query.processAllAvailable()
                if (chunk_index + 1) % chunks_per_run == 0:
                    self.query.stop()
                    self.report_dropped_rows()
                    self._deliveries.set_aside(before=chunk_index)
                # Without a heartbeat, an input with no rows in this chunk would hold back the watermark.
                if (
                    self.takes_heartbeats
                    and not all_inputs_have_rows
                    and next_time is not None
                ):
                    self.heartbeat(next_time)
        finally:
            if self.query:
                self.query.stop()
                self.report_dropped_rows()
        self._deliveries.hand_over(plan["waiting"], len(plan["times"]))

    @cached_property
    def _heartbeats(self) -> DataFrame:
        return read_file_stream(
            self.spark,
            self._heartbeat_folder.make_folder().path,
            build_schema("value"),
            "text",
        )

    def _start(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> None:
        max_partitions = (
            get_partitions_per_batch(self.spark)
            if self.runner.mode == Mode.REPLAY
            else None
        )
        with streaming_defaults(self.folder, max_partitions), configured(
            self.spark, settings or {}
        ):
            self.query = writer.start()
        if self not in self.runner.jobs:
            self.runner.jobs.append(self)

    def _run_to_end(self, writer: DataStreamWriter) -> None:
        self._start(writer)
        try:
            while not self.query.awaitTermination(timeout=10):
                self.report_dropped_rows()
        finally:
            self.query.stop()
        self.report_dropped_rows()
