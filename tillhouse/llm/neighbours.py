"""Approximate nearest neighbour search by inner product, using an index with one pruned graph per shard.

Vectors are hash-partitioned into shards by id, so clusters of similar vectors do not cause task skew. The index is a
plain table that can be persisted and reused. Each block of queries runs against every shard, and Spark merges the
per-shard results.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.columns import lengths_to_offsets, concat_ranges
from tillhouse.llm.pruned_graph import BATCH_SIZE, GraphBuilder, Space, beam_search
from tillhouse.llm.vectors import (
    to_list_array,
    to_matrix,
    inner_products,
    is_valid_vector,
    normalize_rows,
)
from tillhouse.operators.relational import top_n_per_group
from tillhouse.sources.folders import materialize

_MIN_SHARD_ROWS = 1024
_PROBES = 64


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 65_536,
    min_shards: int = 12,
    builder: GraphBuilder = GraphBuilder(),
) -> DataFrame:
    """Index every valid ``embedding``. Each row is a graph node with its shard, number, vector, edges and vector ids.

    Shards hold up to about ``shard_rows`` vectors; small tables still get up to ``min_shards`` for parallelism.
    Null ids and vectors that are null, zero or contain a null or non-finite component are dropped. Rows are
    deduplicated by ``vec_id``, keeping the maximum vector. Vectors of different lengths are never compared.
    """
    vectors = _filter_valid_embeddings(embeddings)
    num_rows = embeddings.count()
    num_shards = max(
        math.ceil(num_rows / shard_rows),
        min(min_shards, num_rows // _MIN_SHARD_ROWS),
        1,
    )

    def build_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        distinct, first, inverse = np.unique(
            to_matrix(shard["vector"]), axis=0, return_index=True, return_inverse=True
        )
        permutation = np.random.default_rng(builder.seed).permutation(len(distinct))
        grouped_ids = shard["vec_id"].to_numpy()[
            np.argsort(inverse.ravel(), kind="stable")
        ]
        ids = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(inverse.ravel())).astype(np.int32),
            grouped_ids,
        )
        nodes = shard.select(["shard", "dims", "vector"]).take(first[permutation])
        nodes = nodes.append_column(
            "node", pa.array(np.arange(len(distinct), dtype=np.int32))
        )
        nodes = nodes.append_column("ids", ids.take(permutation))
        return nodes.append_column(
            "edges", to_list_array(builder.build(distinct[permutation]))
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    schema = f"shard int, dims int, vector {vector_type}, node int, ids array<long>, edges array<int>"
    sharded = vectors.withColumn("shard", _hash_bucket(num_shards)).repartitionById(
        num_shards, "shard"
    )
    return materialize(
        sharded.groupBy("shard", "dims").applyInArrow(build_shard, schema)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 64,
    target_recall: float = 0.96,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` per query (``vec_id``, ``embedding``) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the double-precision inner product of the original vectors. Ties go to the smaller id, and a
    query's own id is excluded. Queries are filtered and deduplicated as in :func:`build_index`.

    Each task measures recall against brute force on a sample of its queries, and increases ``beam_width`` until it
    reaches ``target_recall``. Difficult data and large shards therefore increase runtime instead of reducing recall.
    """
    queries = materialize(_filter_valid_embeddings(queries))
    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def group_by_task(df: DataFrame, replica_col: str, num_replicas: int):
        df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
        )
        df = df.withColumn(
            "task", col("block").cast("long") * num_shards + col("shard")
        )
        return df.repartition(
            _choose_partition_count(df, num_blocks * num_shards), "task", "dims"
        ).groupBy("task", "dims")

    def search_shard(nodes: pa.Table, block: pa.Table) -> pa.Table:
        hits = [
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ).empty_table()
        ]
        if len(nodes) and len(block):
            shard = _Shard.of(nodes)
            block = block.sort_by("vec_id")
            ids = block["vec_id"].to_numpy()
            vectors = to_matrix(block["vector"])
            width = shard.beam_for(
                vectors[:: math.ceil(len(ids) / _PROBES)],
                k + 1,
                beam_width,
                target_recall,
            )
            for start in range(0, len(ids), BATCH_SIZE):
                hits.append(
                    shard.nearest(
                        ids[start : start + BATCH_SIZE],
                        vectors[start : start + BATCH_SIZE],
                        k,
                        width,
                    )
                )
        return pa.concat_tables(hits)

    grouped_queries = group_by_task(
        queries.withColumn("block", _hash_bucket(num_blocks)), "shard", num_shards
    )
    tasks = group_by_task(index, "block", num_blocks).cogroup(grouped_queries)
    candidates = tasks.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    top_k = top_n_per_group(candidates, "query_id", [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", col("rank_no").alias("rank"), "vec_id", "score")


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_valid_vector(col("embedding"))
    )
    valid_df = valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("vector")
    )
    return valid_df.withColumn("dims", size("vector"))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")


def _choose_partition_count(df: DataFrame, num_tasks: int) -> int:
    """Choose enough partitions that few searches share one. Spark would coalesce these small, CPU-heavy partitions."""
    return min(
        4 * num_tasks,
        max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4096),
    )


@dataclass(frozen=True)
class _Shard:
    """An in-memory shard. The ids of node ``i``, in ascending order, are ``ids[id_offsets[i] : id_offsets[i + 1]]``."""

    vectors: np.ndarray
    space: Space
    edges: np.ndarray
    ids: np.ndarray
    id_offsets: np.ndarray

    @classmethod
    def of(cls, nodes: pa.Table) -> "_Shard":
        nodes = nodes.sort_by("node")
        vectors = to_matrix(nodes["vector"])
        ids = nodes["ids"].combine_chunks()
        edges = np.pad(
            to_matrix(nodes["edges"]).astype(np.int32),
            ((0, 1), (0, 0)),
            constant_values=len(nodes),
        )
        id_offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
        return cls(
            vectors, Space.of(vectors), edges, ids.flatten().to_numpy(), id_offsets
        )

    def _beams(self, queries: np.ndarray, width: int) -> np.ndarray:
        return beam_search(
            self.space, self.edges, normalize_rows(queries).astype(np.float32), width
        )[0]

    def beam_for(
        self, sample_queries: np.ndarray, k: int, width: int, target_recall: float
    ) -> int:
        """Increase the beam width until recall@k on ``sample_queries`` reaches ``target_recall``, and return it."""
        scores = normalize_rows(sample_queries) @ self.vectors.T
        k, width = min(k, len(self.vectors)), max(width, k)
        is_top_k = np.pad(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None], ((0, 0), (0, 1))
        )
        while width < len(self.vectors):
            hits = (
                np.take_along_axis(is_top_k, self._beams(sample_queries, width), axis=1)
                .sum(axis=1)
                .clip(max=k)
            )
            if hits.mean() >= target_recall * k:
                break
            width += width // 2 + 1
        return width

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, width: int
    ) -> pa.Table:
        """Rerank each query's beam by exact score and return the top ``k`` ids, excluding the query's own."""
        results = []
        for query_id, query, beam in zip(
            query_ids, queries, self._beams(queries, width)
        ):
            nodes = beam[beam != self.space.none]
            # Duplicate vectors have equal scores, so only a node's smallest ids can make the top k.
            id_counts = (self.id_offsets[nodes + 1] - self.id_offsets[nodes]).clip(
                max=k + 1
            )
            ids = self.ids[concat_ranges(self.id_offsets[nodes], id_counts)]
            scores = np.repeat(inner_products(self.vectors[nodes], query), id_counts)
            order = np.lexsort((ids, -scores))
            top_k = order[ids[order] != query_id][:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )
