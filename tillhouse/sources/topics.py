"""Durable topics that connect streaming jobs, backed by Kafka or shared folders.

Both backends hold ``schemas.RECORD`` records, and each published row specifies its destination topic.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    create_map,
    current_timestamp,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_entries,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.documents import drop_null_entries
from tillhouse.schemas import RECORD, TEXT, TEXT_MAP
from tillhouse.sources.folders import Location
from tillhouse.sources.inputs import read_file_stream
from tillhouse.sources.tables import Commit

TOPIC_NAME_PATTERN = "[A-Za-z0-9._-]{1,249}"

_MAX_KAFKA_PARTITIONS = 1 << 16


def is_topic(source: str) -> bool:
    """Return whether a job input is a topic name. Anything else, such as a name with a slash, is a table path."""
    return re.fullmatch(TOPIC_NAME_PATTERN, source) is not None


def to_records(
    rows: DataFrame, topic: Column | str, value: Column, **headers: Column
) -> DataFrame:
    """Convert rows to records for :meth:`Broker.publish`, preserving ``seq`` and ``timestamp`` if present."""
    map_args = [
        expr
        for name, header in headers.items()
        for expr in (lit(name), header.cast("string"))
    ]
    return rows.select(
        lit(topic).alias("topic"),
        (col("seq") if "seq" in rows.columns else lit(None))
        .cast("bigint")
        .alias("seq"),
        (
            col("timestamp") if "timestamp" in rows.columns else current_timestamp()
        ).alias("timestamp"),
        create_map(*map_args).cast(TEXT_MAP).alias("headers"),
        value.alias("value"),
    )


def to_json_records(rows: DataFrame, topic: str, **headers: Column) -> DataFrame:
    """Convert each row to a record whose value is a JSON object of its non-null payload columns."""
    payload_columns = [
        name for name in rows.columns if name not in ("seq", "timestamp")
    ]
    return to_records(rows, topic, to_json(struct(*payload_columns)), **headers)


class Broker(Protocol):
    """Interface for reading from and publishing to topics."""

    def stream(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        """Read a topic as a streaming DataFrame."""

    def read(self, *topics: str) -> DataFrame:
        """Read the records currently in the given topics (all by default), including a ``topic`` column."""

    def publish(self, records: DataFrame, commit: Commit) -> None:
        """Publish each record to the topic in its ``topic`` column."""


@dataclass(frozen=True)
class FolderBroker:
    """A broker that stores topics as folders of Parquet files, with exactly-once writes.

    Each write is staged in a hidden folder, given a completion marker, and then moved into each topic under its
    commit name. A retry first completes the moves listed in the marker, which an object store may have left partial,
    and then skips topics that already have the commit. Readers may see a partial commit unless renames are atomic.
    """

    root: Location

    def stream(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        return read_file_stream(
            self.root.spark,
            self._folder(topic).path,
            RECORD,
            files_per_batch=batch_limit,
        )

    def read(self, *topics: str) -> DataFrame:
        schema = StructType([StructField("topic", TEXT), *RECORD])
        paths = [self._folder(topic).path for topic in topics] or [
            self.root.make_folder().path
        ]
        reader = self.root.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(*schema.names)

    def publish(self, records: DataFrame, commit: Commit) -> None:
        staging_root = self.root / "_drafts"
        commit_name = f"commit={commit.writer}-{commit.number}"
        for marker in staging_root.glob(f"*/_{commit_name}"):
            self._finish_moves(staging_root / marker.path.split("/")[-2], commit_name)
        staging = staging_root.new_folder()
        try:
            records.write.mode("append").partitionBy("topic").parquet(staging.path)
            pending_topics = [
                topic
                for topic in staging.names()
                if not (self.root / topic / commit_name).exists()
            ]
            staging.publish_text(f"_{commit_name}", "\n".join(pending_topics))
        except BaseException:
            staging.remove()
            raise
        self._finish_moves(staging, commit_name)
        staging.remove()

    def _finish_moves(self, staging: Location, commit_name: str) -> None:
        """Move any remaining staged files into the topics listed in the completion marker."""
        for topic in (staging / f"_{commit_name}").read_text().splitlines():
            target = (self.root / topic).make_folder() / commit_name
            if not target.exists():
                (staging / topic).move_to(target)
                continue
            for file in sorted(set((staging / topic).names()) - set(target.names())):
                (staging / topic / file).move_to(target / file)

    def _folder(self, topic: str) -> Location:
        if not is_topic(topic):
            raise ValueError(f"{topic!r} is no topic name")
        return (self.root / f"topic={topic}").make_folder()


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by Kafka, using the ``spark-sql-kafka`` package.

    Spark's Kafka sink is not transactional: retries produce duplicates, which ``DeduplicatingBroker`` drops on read.
    ``options`` are passed through to the connector, for example ``startingOffsets`` or security settings.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "includeHeaders": "true",
            "startingOffsets": "earliest",
            **self.options,
        }

    def stream(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self._options(), subscribe=topic
        )
        if batch_limit:
            reader = reader.option("maxOffsetsPerTrigger", batch_limit)
        return from_kafka(reader.load()).drop("topic")

    def read(self, *topics: str) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        )
        options = self._options() | subscription | {"startingOffsets": "earliest"}
        return from_kafka(self.spark.read.format("kafka").options(**options).load())

    def publish(self, records: DataFrame, commit: Commit) -> None:
        to_kafka(records).write.format("kafka").options(**self._options()).save()


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema, storing ``seq`` and the arrival time as headers."""
    metadata = create_map(
        lit("seq"),
        col("seq").cast("string"),
        lit("timestamp"),
        unix_micros("timestamp").cast("string"),
    )
    entries = map_entries(drop_null_entries(map_concat("headers", metadata)))
    return records.select(
        "topic",
        "value",
        entries.cast("array<struct<key:string,value:binary>>").alias("headers"),
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Invert :func:`to_kafka`. For messages from external producers, derive ``seq`` from the offset and partition."""
    entries = coalesce(
        col("headers").cast("array<struct<key:string,value:string>>"), array()
    )
    unique_entries = F.filter(
        entries,
        lambda entry, index: array_position(entries["key"], entry["key"]) == index + 1,
    )
    headers = col("headers")
    has_metadata = headers["timestamp"].isNotNull() | headers["seq"].isNotNull()
    fallback_seq = col("offset") * _MAX_KAFKA_PARTITIONS + col("partition")
    return messages.withColumn("headers", map_from_entries(unique_entries)).select(
        "topic",
        when(has_metadata, headers["seq"].try_cast("bigint"))
        .otherwise(fallback_seq)
        .alias("seq"),
        coalesce(
            timestamp_micros(headers["timestamp"].try_cast("bigint")), "timestamp"
        ).alias("timestamp"),
        map_filter(headers, lambda name, _: ~name.isin("seq", "timestamp")).alias(
            "headers"
        ),
        col("value").cast("string").alias("value"),
    )
