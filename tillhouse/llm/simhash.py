"""Near-duplicate detection with SimHash (Charikar, 2002) and an anchor-point similarity join (Afrati et al., 2012).

Anchors are the codewords of a covering code. Each fingerprint is bucketed under a *home* anchor within the covering
radius. It also *probes* every anchor within that radius plus the maximum distance, which by the triangle inequality
includes the home anchor of every nearby fingerprint. Joining probes to buckets on the anchor therefore finds every
matching pair.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    call_function,
    col,
    greatest,
    isnull,
    least,
    lit,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.llm.columns import apply_in_blocks, unpack_row, pack_row
from tillhouse.llm.components import with_component_ids
from tillhouse.operators.relational import join_aggregate, top_n_per_group
from tillhouse.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
# Each extra bit means about 10x more anchors to probe. This limit also bounds the broadcast table of bit-flip masks.
_MAX_SUPPORTED_DISTANCE = 3
_HASHES_PER_STEP = 65_535


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each word shingle, including duplicates.

    A text with fewer than ``shingle_words`` words forms a single shingle. Words are split on ASCII whitespace, joined
    with a single space, and lowercased (A-Z only).
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
        np.uint64,
    )


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full text: the bits set in more than half of its shingle hashes.

    Null texts and texts without words have fingerprint 0.
    """

    def compute_bits(text: bytes) -> np.ndarray:
        hashes = shingle_hashes(text, shingle_words)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + _HASHES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return 2 * bit_counts > len(hashes)

    def fingerprint_block(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.packbits([compute_bits(text or b"") for text in texts.to_pylist()]).view(
                np.int64
            )
        )

    return apply_in_blocks(fingerprint_block, text.cast("binary"), "long")


@dataclass(frozen=True)
class HammingCode:
    """The perfect covering code of radius 1 on a fingerprint's lowest ``2 ** order - 1`` bits.

    A word's syndrome is the XOR of the 1-based positions of its set bits. Anchors (codewords) have syndrome 0. Any
    other word maps to an anchor by flipping the bit at the position given by its syndrome.
    """

    order: int
    radius = 1

    @property
    def _numbers(self) -> range:
        return range(1, 1 << self.order)

    def _syndrome(self, word: Column) -> Column:
        masks = [
            _bitmask([pos for pos in self._numbers if pos >> bit & 1])
            for bit in range(self.order)
        ]
        return reduce(
            add,
            [
                bit_count(word.bitwiseAND(mask)) % 2 * (1 << bit)
                for bit, mask in enumerate(masks)
            ],
        )

    def _flipped(self, word: Column, flip_mask: Column) -> Column:
        return word.bitwiseXOR(flip_mask).bitwiseAND(_bitmask(self._numbers))

    def home(self, word: Column) -> Column:
        """Return the unique anchor within the covering radius. Syndrome 0 flips the top bit, which is masked out."""
        return self._flipped(
            word,
            call_function("shiftleft", lit(1).cast("long"), self._syndrome(word) + 63),
        )

    def visits(self, nodes: DataFrame, probe_radius: int) -> DataFrame:
        """Pair each ``node`` with every ``anchor`` within ``probe_radius`` bits by joining flip masks on syndrome."""
        flip_masks = broadcast(self._flips(nodes.sparkSession, probe_radius))
        probes = nodes.join(flip_masks, self._syndrome(col("node")) == col("syndrome"))
        return probes.select(
            self._flipped(col("node"), col("flips")).alias("anchor"), "node"
        )

    def _flips(self, spark: SparkSession, probe_radius: int) -> DataFrame:
        position_sets = [
            combo
            for size in range(probe_radius + 1)
            for combo in combinations(self._numbers, size)
        ]
        syndromes = pa.array(
            [reduce(xor, combo, 0) for combo in position_sets], pa.int32()
        )
        return spark.createDataFrame(
            pa.table(
                {"syndrome": syndromes, "flips": list(map(_bitmask, position_sets))}
            )
        )


def _bitmask(numbers) -> int:
    return sum(1 << (pos - 1) for pos in numbers)


def find_close_pairs(
    nodes: DataFrame, max_distance: int = MAX_DISTANCE, max_bucket_size: int = 1024
) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct 64-bit fingerprints (``node``) within Hamming distance ``max_distance``.

    The first pass uses the 31-bit code, which has 67 million anchors and needs 156 probes per fingerprint at distance
    2. It finds every pair with a member in a bucket no larger than ``max_bucket_size``. Fingerprints in larger buckets
    are self-joined using the 63-bit code, which needs 652 probes but has at most 128 fingerprints per bucket. This
    bounds the comparisons per fingerprint regardless of data size or skew.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"max_distance must be between 0 and {_MAX_SUPPORTED_DISTANCE}"
        )

    def join_on_anchor(
        code: HammingCode, build_side: DataFrame, probe_side: DataFrame
    ) -> DataFrame:
        buckets = build_side.select(
            code.home(col("node")).alias("anchor"), col("node").alias("resident")
        )
        candidates = code.visits(probe_side, code.radius + max_distance).join(
            buckets.hint("shuffle_hash"), "anchor"
        )
        matches = candidates.filter(
            bit_count(col("node").bitwiseXOR(col("resident"))).between(1, max_distance)
        )
        return matches.select(
            least("node", "resident").alias("a"),
            greatest("node", "resident").alias("b"),
        )

    coarse_code = HammingCode(5)
    fine_code = HammingCode(6)
    nodes = nodes.select("node")
    bucketed = nodes.withColumn("home", coarse_code.home(col("node")))
    hot_buckets = materialize(
        bucketed.groupBy("home").count().filter(col("count") > max_bucket_size)
    )
    pairs = join_on_anchor(
        coarse_code, bucketed.join(hot_buckets, "home", "left_anti"), nodes
    )
    if not hot_buckets.isEmpty():
        skewed_nodes = materialize(
            bucketed.join(hot_buckets, "home", "left_semi")
            .select("node")
            .repartition("node")
        )
        pairs = pairs.union(join_on_anchor(fine_code, skewed_nodes, skewed_nodes))
    return pairs.distinct()


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its connected component).

    Fingerprints are deduplicated before the search, so exact copies add no search cost. Null and empty texts have
    fingerprint 0 and are matched like any other. Duplicate input rows are preserved. Null ids are ignored when
    choosing ``component_id``, which is null only if every id in the component is null.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint(col("text"), shingle_words).alias("node"))
    )
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    nodes = with_component_ids(nodes, find_close_pairs(nodes, max_distance))
    return join_aggregate(fingerprints, nodes, ["node"]).select(
        "doc_id", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per connected component: the one with the smallest ``doc_id``, nulls last.

    Ties on ``doc_id`` are broken by a content hash, and identical rows are deduplicated.
    """
    content_hash = xxhash64("row.text", to_json(col("row").dropFields("text")))
    row_key = struct(
        isnull("row.doc_id").alias("nameless"),
        "row.doc_id",
        content_hash.alias("content"),
    )
    packed = pack_row(docs).withColumn("doc_id", row_key)
    groups = find_near_duplicates(
        packed.select("doc_id", "row.text"), shingle_words, max_distance
    )
    canonical_ids = (
        groups.filter(col("doc_id") == col("component_id")).select("doc_id").distinct()
    )
    return unpack_row(
        top_n_per_group(packed, "doc_id", [col("doc_id")], 1).join(
            canonical_ids, "doc_id", "left_semi"
        )
    )
