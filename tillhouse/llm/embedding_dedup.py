"""Near-duplicate detection for embeddings, using cover trees to find all pairs that meet a cosine threshold.

Distinct vectors are partitioned into size-bounded blocks of neighbours, and each block is indexed by a cover tree
stored as rows. The roots' bounding balls are indexed recursively until a single tree remains. Traversing the upper
trees yields the candidate block pairs that may contain a link (a pair of similar vectors). Candidates are grouped
into size-bounded tiles, one per task, so that a tree is shuffled once for several comparisons.

Pruning depends on the data. No exact method can prune vectors that are uniformly distributed on a high-dimensional
sphere, so in that case the cost is quadratic in the number of vectors.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import apply_in_blocks, concat_ranges
from tillhouse.llm.components import union_sets, with_component_ids
from tillhouse.llm.cover_tree import CoverTree, build_tree, find_close_node_pairs
from tillhouse.llm.vectors import (
    to_matrix,
    cosine_similarities,
    is_valid_vector,
    normalize_rows,
)
from tillhouse.operators.relational import join_aggregate
from tillhouse.sources.folders import materialize

THRESHOLD = 0.9
BLOCK_ROWS = 16_384

_MAX_PIVOTS = 4096
_VECTORS_PER_STEP = 512
# Bounds task memory: a task holds two bundles of this many vector components, or two blocks if those are larger.
_VALUES_PER_BUNDLE = 1 << 22
_BLOCK_ID_STRIDE = 1 << 20
_TREE_COLUMNS = {
    "start": "long",
    "size": "long",
    "radius": "double",
    "first_child": "long",
    "child_ct": "long",
}


def find_near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links``, ``component_id`` (min id in its connected component) and ``kept``.

    Two rows are linked if the double-precision cosine similarity of their ``embedding`` is at least ``threshold``.
    Vectors that are null, zero or contain a null or non-finite component never link, nor do vectors of different
    lengths. Duplicate rows are all returned and link to each other. ``kept`` is always false for a null id.

    Links are counted and merged into components within each task, whole subtrees at a time, so the pairs in a large
    cluster of duplicates or near-duplicates are never enumerated.
    """
    vectors = _select_vectors(embeddings)
    distinct = _deduplicate_vectors(vectors)
    traverse = _prepare_traversal(_as_balls(distinct), threshold, block_rows)
    link_counts = materialize(
        traverse(_count_links, "node long, linked long, hub long")
    )
    distinct = with_component_ids(
        distinct, link_counts.filter("node != hub").select("node", "hub").toDF("a", "b")
    )
    # Each distinct vector links to itself, which counts all its duplicates. Subtract 1 to exclude the row itself.
    distinct = distinct.join(
        link_counts.groupBy("node").agg((F.sum("linked") - 1).alias("n_links")), "node"
    )
    row_digests = vectors.select("vec_id", _vector_digest().alias("digest"))
    joined = join_aggregate(
        row_digests,
        distinct.select("digest", "n_links", "component_id"),
        ["digest"],
        "left",
    )
    component_id = coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).eqNullSafe(True).alias("kept"),
    )


def find_similar_pairs(
    embeddings: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return linked id pairs with ``a`` <= ``b``. Identical vectors are represented by their smallest ``vec_id``."""
    distinct = _deduplicate_vectors(_select_vectors(embeddings))
    traverse = _prepare_traversal(_as_balls(distinct), threshold, block_rows)
    pairs = traverse(_list_links, "a long, b long").filter("a != b")
    for side in "ab":
        pairs = pairs.join(
            distinct.select(
                col("node").alias(side), col("first_id").alias(f"{side}_id")
            ),
            side,
        )
    return pairs.select(
        least("a_id", "b_id").alias("a"), greatest("a_id", "b_id").alias("b")
    )


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(
        "vec_id",
        when(is_valid_vector(col("embedding")), col("embedding")).alias("vector"),
    )


def _vector_digest() -> Column:
    """Return a 128-bit hash of ``vector`` for use as a compact join key, or null if the vector is null."""
    hashes = [xxhash64(lit(half), "vector").alias(half) for half in ("high", "low")]
    return when(col("vector").isNotNull(), struct(*hashes))


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    """Return distinct vectors with their min id, ``copies``, ``digest`` and ``node`` id (materialized to be stable)."""
    grouped = df.filter(col("vector").isNotNull()).groupBy("vector")
    grouped = grouped.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    return materialize(
        grouped.withColumns(
            {"digest": _vector_digest(), "node": monotonically_increasing_id()}
        )
    )


def _as_balls(distinct_vectors: DataFrame) -> DataFrame:
    return distinct_vectors.select("node", "vector", "copies", lit(0.0).alias("extent"))


@dataclass(frozen=True)
class _Block:
    """A cover tree deserialized from rows, with each point's ``node``, ``copies`` and original vector."""

    tree: CoverTree
    node: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Block":
        table = table.sort_by("number")
        leaves = table.filter(pc.field("size") == 1).sort_by("start")
        vectors = to_matrix(leaves["vector"])
        tree = CoverTree(
            normalize_rows(vectors), *(table[name].to_numpy() for name in _TREE_COLUMNS)
        )
        return cls(
            tree, leaves["node"].to_numpy(), leaves["copies"].to_numpy(), vectors
        )


_Visitor = Callable[[_Block, _Block, float], Iterator[pa.RecordBatch]]


def _prepare_traversal(
    balls: DataFrame, threshold: float, block_rows: int
) -> Callable[[_Visitor, str], DataFrame]:
    """Build cover trees over ``balls`` and return a function that applies a visitor to each candidate tree pair."""
    if not -1 <= threshold <= 1 or block_rows < 8:
        raise ValueError(
            "the threshold must be a cosine, and a block must hold 8 rows at least"
        )
    trees = _build_block_trees(balls, block_rows)
    roots = trees.filter("number = 0").selectExpr(
        "block AS node", "vector", "copies", "radius AS extent"
    )
    counts_by_dims = roots.groupBy(F.size("vector").alias("dims")).count()
    num_blocks, num_distinct_dims, max_dims = counts_by_dims.agg(
        F.sum("count"), count("*"), F.max("dims")
    ).first()
    if (num_blocks or 0) == num_distinct_dims:
        tiles = roots.selectExpr(
            "node AS tile", "node AS block", "array(node) AS partners"
        )
    else:
        pairs = materialize(
            _prepare_traversal(roots, threshold, block_rows)(
                _list_candidate_pairs, "a long, b long"
            )
        )
        tiles = _build_tiles(
            pairs, _assign_bundles(roots, num_blocks, block_rows * max_dims)
        )
    tiled_trees = trees.join(tiles, "block").withColumn(
        "partners", when(col("number") == 0, col("partners"))
    )

    def traverse(visitor: _Visitor, schema: str) -> DataFrame:
        def visit_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            partners = {
                root["block"]: root["partners"]
                for root in table.filter(pc.field("number") == 0).to_pylist()
            }
            blocks = {
                block_id: _Block.of(table.filter(pc.field("block") == block_id))
                for block_id in partners
            }
            for block_id, partner_ids in partners.items():
                for partner_id in partner_ids:
                    yield from visitor(blocks[block_id], blocks[partner_id], threshold)

        return tiled_trees.groupBy("tile").applyInArrow(visit_tile, schema)

    return traverse


def _assign_bundles(
    roots: DataFrame, num_blocks: int, values_per_block: int
) -> DataFrame:
    """Assign each block to a ``bundle``, sized as large as memory allows while leaving about one tile per core."""
    target_bundles = math.sqrt(2 * roots.sparkSession.sparkContext.defaultParallelism)
    size = max(
        min(
            _VALUES_PER_BUNDLE // values_per_block,
            math.ceil(num_blocks / target_bundles),
        ),
        1,
    )
    blocks = (
        roots.select("node")
        .repartition(num_blocks // _BLOCK_ID_STRIDE + 1)
        .sortWithinPartitions("node")
    )
    return materialize(
        blocks.selectExpr(
            "node AS block", f"monotonically_increasing_id() div {size} AS bundle"
        )
    )


def _build_tiles(pairs: DataFrame, bundles: DataFrame) -> DataFrame:
    """Group block pairs into one ``tile`` per bundle pair, listing each ``block``'s ``partners`` where it is ``a``."""
    for side in "ab":
        pairs = pairs.join(bundles.toDF(side, f"{side}_bundle"), side)
    tile = struct(
        least("a_bundle", "b_bundle").alias("low"),
        greatest("a_bundle", "b_bundle").alias("high"),
    )
    exploded = pairs.select(
        tile.alias("tile"),
        "a",
        "b",
        explode(array_distinct(array("a", "b"))).alias("block"),
    )
    partner = when(col("block") == col("a"), col("b"))
    return exploded.groupBy("tile", "block").agg(
        collect_list(partner).alias("partners")
    )


def _build_block_trees(balls: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per tree node with its centre's columns. Blocks are pivot cells, split evenly if oversized."""
    num_balls = balls.count()
    vector_hash = xxhash64("vector")
    num_pivots = min(num_balls // block_rows + 1, _MAX_PIVOTS)
    # Pivots are the vectors with the lowest hashes. Prefilter so that every partition doesn't send its own top N.
    candidates = balls.filter(
        vector_hash / 2.0**64 + 0.5 < 16 * num_pivots / max(num_balls, 1)
    ).select("vector")
    pivots = [row.vector for row in candidates.orderBy(vector_hash).take(num_pivots)]
    assigned = materialize(
        balls.withColumns({"dims": F.size("vector"), "cell": _nearest_pivot(pivots)})
    )
    cells = assigned.groupBy("dims", "cell").agg(
        ceil(count("*") / block_rows).alias("shares")
    )
    salted = join_aggregate(assigned, cells, ["dims", "cell"]).withColumn(
        "share", pmod(xxhash64("node"), "shares")
    )

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("node")
        tree, order = build_tree(
            normalize_rows(to_matrix(block["vector"])), block["extent"].to_numpy()
        )
        centres = block.take(order[tree.start])
        id_columns = {
            "block": pa.repeat(block["node"][0], len(centres)),
            "number": np.arange(len(centres)),
        }
        tree_columns = {name: getattr(tree, name) for name in _TREE_COLUMNS}
        return pa.table(
            id_columns
            | tree_columns
            | {name: centres[name] for name in ("node", "copies", "vector")}
        )

    tree_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in _TREE_COLUMNS.items()
    )
    vector_type = balls.schema["vector"].dataType.simpleString()
    schema = f"block long, number long, {tree_ddl}, node long, copies long, vector {vector_type}"
    return materialize(
        salted.groupBy("dims", "cell", "share").applyInArrow(build_block_tree, schema)
    )


def _nearest_pivot(pivots: list[list[float]]) -> Column:
    """Return the index of each vector's nearest pivot. Pivots only affect block assignment, not the links found."""
    pivots_by_length = defaultdict(list)
    for pivot in pivots:
        pivots_by_length[len(pivot)].append(pivot)
    matrices = {
        length: normalize_rows(np.array(group, np.float64))
        for length, group in pivots_by_length.items()
    }

    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids = np.zeros(len(vectors), np.int32)
        lengths = vectors.value_lengths().to_numpy()
        for length in matrices.keys() & set(lengths.tolist()):
            mask = lengths == length
            cell_ids[mask] = (
                normalize_rows(to_matrix(vectors.filter(mask))) @ matrices[length].T
            ).argmax(axis=1)
        return pa.array(cell_ids)

    return apply_in_blocks(assign_cells, col("vector"), "int", _VECTORS_PER_STEP)


def _cosine_to_distance(threshold: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * threshold)


def _linked_nodes(
    left: _Block, right: _Block, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs whose points are all linked. Borderline leaf pairs are checked by exact cosine similarity."""
    for a, b, is_match in find_close_node_pairs(
        left.tree, right.tree, _cosine_to_distance(threshold)
    ):
        borderline = (
            left.vectors[left.tree.start[a[~is_match]]],
            right.vectors[right.tree.start[b[~is_match]]],
        )
        is_match[~is_match] = cosine_similarities(*borderline) >= threshold
        yield a[is_match], b[is_match]


def _list_links(
    left: _Block, right: _Block, threshold: float
) -> Iterator[pa.RecordBatch]:
    for a, b in _linked_nodes(left, right, threshold):
        yield from _point_pairs(left, right, a, b)


def _list_candidate_pairs(
    left: _Block, right: _Block, threshold: float
) -> Iterator[pa.RecordBatch]:
    for a, b, _ in find_close_node_pairs(
        left.tree, right.tree, _cosine_to_distance(threshold)
    ):
        yield from _point_pairs(left, right, a, b)


def _point_pairs(
    left: _Block, right: _Block, a: np.ndarray, b: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Expand node pairs into bounded batches of point pairs. Pairs within a block are emitted in one direction only."""
    points = concat_ranges(left.tree.start[a], left.tree.size[a])
    partners = np.repeat(b, left.tree.size[a])
    for start in range(0, len(points), _VECTORS_PER_STEP):
        batch = slice(start, start + _VECTORS_PER_STEP)
        sizes = right.tree.size[partners[batch]]
        left_idx = np.repeat(points[batch], sizes)
        right_idx = concat_ranges(right.tree.start[partners[batch]], sizes)
        mask = (left_idx <= right_idx) | (left is not right)
        yield pa.record_batch(
            {"a": left.node[left_idx[mask]], "b": right.node[right_idx[mask]]}
        )


def _count_links(
    left: _Block, right: _Block, threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each point linked across two blocks, yield its ``linked`` row count and local component root (``hub``)."""
    blocks, offset = ([left], 0) if left is right else ([left, right], len(left.node))
    node_ids = np.concatenate([block.node for block in blocks])
    cum_copies = np.cumsum(np.concatenate([[0], *(block.copies for block in blocks)]))
    # Use difference arrays, so that updating a whole subtree only touches the two ends of its range.
    link_diffs, merge_next_diffs = np.zeros((2, len(node_ids) + 1), np.int64)
    roots = np.arange(len(node_ids))
    for a, b in _linked_nodes(left, right, threshold):
        starts = left.tree.start[a], right.tree.start[b] + offset
        stops = starts[0] + left.tree.size[a], starts[1] + right.tree.size[b]
        # A block's self-join visits every pair in both directions, so only one side needs counting.
        for side, other in [(0, 1), (1, 0)][: len(blocks)]:
            _add_to_ranges(
                link_diffs,
                starts[side],
                stops[side],
                cum_copies[stops[other]] - cum_copies[starts[other]],
            )
            _add_to_ranges(merge_next_diffs, starts[side], stops[side] - 1, 1)
        union_sets(roots, *starts)
    merge_idx = np.flatnonzero(np.cumsum(merge_next_diffs))
    union_sets(roots, merge_idx, merge_idx + 1)
    totals = np.cumsum(link_diffs)[:-1]
    yield pa.record_batch(
        {"node": node_ids, "linked": totals, "hub": node_ids[roots]}
    ).filter(totals > 0)


def _add_to_ranges(
    differences: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    amounts: np.ndarray | int,
) -> None:
    np.add.at(differences, starts, amounts)
    np.subtract.at(differences, stops, amounts)
