"""Default Spark configuration for streaming queries, applied unless the session overrides it."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse.session import configured, is_local
from tillhouse.sources.folders import Location

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"

# Keep state on disk so it can exceed the heap size, with one state store per join and partition.
_STATE_STORE_CONF = {
    _STATE_STORE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# from_json accepts duplicate JSON keys, so they must also be accepted when a record is rewritten.
# Correctness depends on this setting, so the session cannot override it.
_JSON_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# On a POSIX file system, renames are atomic and Hadoop writes its own checksums. Spark's safeguards for
# other storage systems would only spawn several extra subprocesses per checkpoint file.
_POSIX_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Roughly the size of the task metrics that a micro-batch reports anyway.
_NEGLIGIBLE_BROADCAST_BYTES = 1 << 20

# Spark estimates table size from compressed files, but the rows can be many times larger in memory.
_NEGLIGIBLE_FILE_BYTES = 128 << 10

_QUERY_START_LOCK = threading.Lock()


def get_shared_broadcast_conf(spark: SparkSession, num_batches: int) -> dict[str, str]:
    """Return settings that divide the session's broadcast threshold across ``num_batches`` batches.

    Each batch collects and broadcasts the small side of its joins again. For a dimension that grows with the history,
    the total cost would be quadratic. Unless its files are clearly small enough, AQE therefore measures a side first.
    """
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    batch_limit = min(
        threshold, max(threshold // num_batches, _NEGLIGIBLE_BROADCAST_BYTES)
    )
    return {
        _BROADCAST_THRESHOLD_SETTING: str(
            min(batch_limit, _NEGLIGIBLE_FILE_BYTES) if num_batches > 1 else batch_limit
        ),
        _AQE_BROADCAST_THRESHOLD_SETTING: spark.conf.get(
            _AQE_BROADCAST_THRESHOLD_SETTING, None
        )
        or str(batch_limit),
    }


@contextmanager
def streaming_defaults(
    checkpoint: Location, most_partitions: int | None = None
) -> Iterator[None]:
    """Apply the streaming defaults while a query starts and copies the session config, then restore the session.

    ``most_partitions`` caps the shuffle partitions of a query with bounded batches. Extra partitions are costly: each
    commits its state in every micro-batch, and each task reports metrics for all partitions, which scales quadratically.
    """
    spark = checkpoint.spark
    with _QUERY_START_LOCK:
        defaults = {}
        if spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None) is None:
            defaults |= _STATE_STORE_CONF
        if checkpoint.is_posix():
            defaults |= _POSIX_CHECKPOINT_CONF
        if is_local(spark):
            defaults[_SHUFFLE_PARTITIONS_SETTING] = str(
                spark.sparkContext.defaultParallelism
            )
        missing_conf = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        exceeds_cap = (
            most_partitions
            and int(
                missing_conf.get(_SHUFFLE_PARTITIONS_SETTING)
                or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
            )
            > most_partitions
        )
        with configured(
            spark,
            missing_conf
            | _JSON_CONF
            | (
                {_SHUFFLE_PARTITIONS_SETTING: str(most_partitions)}
                if exceeds_cap
                else {}
            ),
        ):
            yield
