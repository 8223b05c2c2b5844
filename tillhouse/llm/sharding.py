"""Size-balanced sharding using longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are assigned, largest first, to the least-loaded shard in a min-heap. Groups
with the same size and row count are interchangeable and form a *run*, so the scheduler only needs one count per run.
Spark then numbers the groups within each run and looks up their shards. The resulting loads match assigning groups
one at a time: no shard exceeds the least-loaded shard by more than its own smallest group.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    element_at,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import unpack_row, pack_row
from tillhouse.operators.relational import join_aggregate
from tillhouse.sources.folders import materialize

RECORD_OVERHEAD = 16

_RUN_KEYS = ["load", "row_ct"]
_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct(
        {"first_group": pa.int64(), "shard": pa.int32(), "first_slot": pa.int64()}
    )
)
_MAX_UNSALTED_ROWS = 128


def record_size(text: Column | str) -> Column:
    """Return the text's UTF-8 byte length (0 for null) plus the record header size."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


def text_digest(text: Column | str) -> Column:
    """Return the text's SHA-256 digest as a compact grouping key. Null is treated as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def assign_shards(
    df: DataFrame, num_shards: int, group_key: Column, size: Column, order_by: Column
) -> DataFrame:
    """Add or replace the ``shard`` and ``slot`` columns. Slots are contiguous 0-based positions within a shard.

    Rows with the same ``group_key``, including null, share a shard and get consecutive slots. ``order_by`` should be
    unique within a group: it makes slots deterministic and spreads a large group across tasks. Ties are broken
    arbitrarily. A ``size`` that is null or below 1 counts as 1. When loads are equal, the lower shard id is chosen.
    """
    if num_shards < 1:
        raise ValueError("there must be one shard at least")
    df = pack_row(
        df, group=group_key, size=greatest(size.cast("long"), lit(1)), order=order_by
    )
    groups = materialize(
        df.groupBy("group").agg(F.sum("size").alias("load"), count("*").alias("row_ct"))
    )
    runs = materialize(
        _schedule_runs(
            groups.groupBy(*_RUN_KEYS).agg(count("*").alias("group_ct")), num_shards
        )
    )

    groups = _with_salted_row_number(
        join_aggregate(groups, runs.drop("deals"), _RUN_KEYS),
        _RUN_KEYS,
        "group_ct",
        "group",
    )
    assignment = element_at(
        F.filter("deals", lambda entry: entry.first_group <= col("number")), -1
    )
    groups = join_aggregate(groups, runs.drop("group_ct"), _RUN_KEYS).withColumn(
        "deal", assignment
    )
    first_slot = col("deal.first_slot") + (
        col("number") - col("deal.first_group")
    ) * col("row_ct")
    group_slots = materialize(
        groups.select("group", "row_ct", "deal.shard", first_slot.alias("first_slot"))
    )

    sharded = _with_salted_row_number(
        join_aggregate(df, group_slots, ["group"]),
        ["shard", "first_slot"],
        "row_ct",
        "order",
    )
    return unpack_row(
        sharded.withColumn("slot", col("first_slot") + col("number")), "shard", "slot"
    )


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts."""
    return assign_shards(
        docs, num_shards, text_digest("text"), record_size("text"), col("doc_id")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_run_to_shards(
    heap: list[tuple[int, int]], group_load: int, num_groups: int
) -> Counter:
    """Assign each of ``num_groups`` equal-sized groups to the least-loaded shard and return the count per shard.

    ``heap`` holds (load, shard) pairs and is updated in place. Shards within ``group_load`` of the minimum are filled
    round-robin until they reach the next shard's load. Full rounds are assigned in bulk, so the running time does not
    depend on the number of groups.
    """
    groups_per_shard = Counter()
    while num_groups:
        least_loaded = [heapq.heappop(heap)]
        while (
            heap
            and len(least_loaded) < num_groups
            and heap[0][0] < least_loaded[0][0] + group_load
        ):
            least_loaded.append(heapq.heappop(heap))
        rounds = num_groups // len(least_loaded)
        if heap:
            rounds = max(
                min(rounds, (heap[0][0] - least_loaded[-1][0]) // group_load), 1
            )
        for shard_load, shard in least_loaded:
            heapq.heappush(heap, (shard_load + rounds * group_load, shard))
            groups_per_shard[shard] += rounds
        num_groups -= rounds * len(least_loaded)
    return groups_per_shard


def _schedule_runs(runs: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``deals`` column listing each run's shard assignments as (first group, shard, first slot).

    A single task streams over the counts with only the heap in memory. The distinct loads sum to at most the corpus
    size, so there are fewer than sqrt(2 * corpus size) of them.
    """

    def schedule(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap = [(0, shard) for shard in range(num_shards)]
        next_slot = [0] * num_shards

        def assign_run(
            load: int, row_ct: int, group_ct: int
        ) -> Iterator[tuple[int, int, int]]:
            first_group = 0
            for shard, num_assigned in assign_run_to_shards(
                heap, load, group_ct
            ).items():
                yield first_group, shard, next_slot[shard]
                first_group += num_assigned
                next_slot[shard] += num_assigned * row_ct

        for batch in batches:
            yield batch.append_column(
                "deals",
                pa.array(
                    [list(assign_run(**run)) for run in batch.to_pylist()],
                    _ASSIGNMENTS_TYPE,
                ),
            )

    largest_first = runs.repartition(1).sortWithinPartitions(
        desc("load"), desc("row_ct")
    )
    assignments_ddl = "array<struct<first_group long, shard int, first_slot long>>"
    return largest_first.mapInArrow(
        schedule, f"load long, row_ct long, group_ct long, deals {assignments_ddl}"
    )


def _with_salted_row_number(
    df: DataFrame, keys: Sequence[str], count_col: str, order_col: str
) -> DataFrame:
    """Add ``number``, a contiguous 0-based row number per key. ``count_col`` holds each key's row count.

    To mitigate skew, a hot key with n rows is salted into sqrt(n) buckets. Each bucket's row numbers are offset by
    the total size of the preceding buckets.
    """
    is_hot_key = col(count_col) > _MAX_UNSALTED_ROWS
    salted = df.withColumn(
        "slice",
        when(is_hot_key, pmod(xxhash64(order_col), ceil(sqrt(count_col)))).otherwise(0),
    )
    bucket_sizes = (
        salted.filter(is_hot_key).groupBy(*keys, "slice").agg(count("*").alias("held"))
    )
    offset = F.sum("held").over(Window.partitionBy(*keys).orderBy("slice")) - col(
        "held"
    )
    with_offsets = salted.join(
        bucket_sizes.select(*keys, "slice", offset.alias("before")),
        [*keys, "slice"],
        "left",
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy(*keys, "slice").orderBy(order_col)) - 1
    )
    return with_offsets.withColumn(
        "number", coalesce("before", lit(0)) + index_in_bucket
    ).drop("slice", "before")
