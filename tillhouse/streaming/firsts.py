"""Deduplicate a stream, keeping the first row per key.

``dropDuplicates`` keeps an arbitrary row of a micro-batch, not the earliest, and shuffles all rows of a key to
one task. This module tracks keys with a streaming aggregation instead. It partially aggregates before the shuffle,
stores three values per key, and emits each key's minimum ``seq`` in the micro-batch where the key first appears.
A job runs it in update mode alongside the input stream and joins the two on ``seq``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, current_timestamp

from tillhouse.operators.relational import MAX_BROADCAST_ROWS, all_not_null
from tillhouse.streaming.runner import MicroBatch


def get_first_seq_per_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the ``seq`` of each key's first row, emitted once per key."""
    # current_timestamp() is constant within a micro-batch and stable across retries.
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    seen_keys_df = timestamped_df.groupBy(*keys).agg(
        F.min("seq").alias("first_seq"),
        (F.min("batch_time") == F.max("batch_time")).alias("is_new_key"),
    )
    return seen_keys_df.filter("is_new_key").select(col("first_seq").alias("seq"))


def _should_broadcast(batch: MicroBatch, row_count: int) -> bool:
    """Check ``row_count`` against the broadcast limit. Replay batches share the limit to keep their total bounded."""
    return row_count * batch.delivery_ct <= MAX_BROADCAST_ROWS


def prepare_first_seqs_for_join(batch: MicroBatch) -> DataFrame:
    """Return the micro-batch's ``firsts`` with a broadcast or sort-merge join hint, depending on size."""
    return batch["firsts"].hint(
        "broadcast" if _should_broadcast(batch, batch.counts["firsts"]) else "merge"
    )


def filter_first_occurrences(batch: MicroBatch) -> DataFrame:
    """Return the micro-batch's ``rows`` whose ``seq`` appears in ``firsts``.

    When most rows are first occurrences, anti-join against the duplicates to avoid broadcasting nearly every ``seq``.
    """
    df = batch["rows"].filter(all_not_null("seq"))
    max_duplicates = batch.counts["rows"] - batch.counts["firsts"]
    if batch.counts["firsts"] <= max_duplicates or not _should_broadcast(
        batch, max_duplicates
    ):
        return df.join(prepare_first_seqs_for_join(batch), "seq", "left_semi")
    duplicates_df = df.select("seq").join(
        batch["firsts"].hint("merge"), "seq", "left_anti"
    )
    return df.join(broadcast(duplicates_df), "seq", "left_anti")
