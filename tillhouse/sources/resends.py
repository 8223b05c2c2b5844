"""Record deduplication for at-least-once brokers such as Kafka, which may redeliver a batch after a failure."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    create_map,
    lit,
    map_concat,
    md5,
    struct,
    to_json,
    unhex,
)

from tillhouse.sources.tables import Commit
from tillhouse.sources.topics import Broker

_RECORD_ID = "record_id"


@dataclass(frozen=True)
class DeduplicatingBroker:
    """A broker wrapper that assigns each published record an ID and deduplicates by that ID on read.

    The ID combines the commit, the record's ``seq`` and its row number within that commit and ``seq``. It is
    therefore stable across batch retries, while intentional duplicates get distinct IDs. A streaming reader
    keeps 16 bytes of state for every record it has read.
    """

    broker: Broker

    def stream(self, topic: str, batch_limit: int | None = None) -> DataFrame:
        return _deduplicate_records(self.broker.stream(topic, batch_limit))

    def read(self, *topics: str) -> DataFrame:
        return _deduplicate_records(self.broker.read(*topics), "topic")

    def publish(self, records: DataFrame, commit: Commit) -> None:
        source_key = coalesce(col("seq").cast("string"), md5("value"))
        row_number = F.row_number().over(
            Window.partitionBy("topic", source_key).orderBy("value")
        )
        record_id = concat_ws(
            "/",
            lit(f"{commit.writer}/{commit.number}"),
            source_key,
            row_number.cast("string"),
        )
        keyed_df = records.withColumn(
            "headers", map_concat("headers", create_map(lit(_RECORD_ID), record_id))
        )
        self.broker.publish(keyed_df, commit)


def _deduplicate_records(records: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by record ID, falling back to ``seq``, timestamp and value for records from external producers."""
    record_id = coalesce(
        col("headers")[_RECORD_ID], to_json(struct("seq", "timestamp", "value"))
    )
    return (
        records.withColumn(_RECORD_ID, unhex(md5(record_id)))
        .dropDuplicates([*extra_keys, _RECORD_ID])
        .drop(_RECORD_ID)
    )
