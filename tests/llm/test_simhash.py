"""Tests for SimHash fingerprints, anchors and near-duplicate groups against brute-force references."""

import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_components,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.simhash import (
    HammingCode,
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from tillhouse.llm.tables import read_corpus


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(word: int) -> int:
    return word - (word >> 63 << 64)


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "One two",
        "a b c d",
        "A\tb\nC  a b c",
        generate_text(random.Random(1), 70_000),
    ]
    actual_df = documents(spark, enumerate(texts)).select(
        "doc_id", fingerprint(col("text"))
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, signed(reference_fingerprint(text)))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_hamming_code_decodes_within_radius_and_enumerates_all_nearby_anchors(spark):
    code = HammingCode(3)
    words = spark.range(128).toDF("node")
    anchor_by_word = dict(words.select("node", code.home(col("node"))).collect())
    anchors = set(anchor_by_word.values())
    assert len(anchors) == 16 and all(
        (word ^ anchor).bit_count() <= code.radius
        for word, anchor in anchor_by_word.items()
    )
    expected = [
        (anchor, word)
        for anchor in anchors
        for word in anchor_by_word
        if (anchor ^ word).bit_count() <= 3
    ]
    assert_same_rows(code.visits(words, 3), expected)


@pytest.mark.parametrize(
    "max_distance, max_residents", [(2, 1024), (2, 2), (1, 0), (3, 1024)]
)
def test_close_pairs_match_brute_force_even_with_oversized_buckets(
    spark, max_distance, max_residents
):
    rng = random.Random(2)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres
        for _ in range(90)
    }
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    nodes_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "node long"
    )
    assert_same_rows(find_close_pairs(nodes_df, max_distance, max_residents), expected)


def test_simhash_groups_match_reference_components(spark, tables_dir):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in read_corpus(spark, tables_dir, "documents").collect()
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    components = reference_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in components.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, tables_dir), expected)


EDGE_CASE_ROWS = [
    (5, None),
    (6, ""),
    *[(2, "same text")] * 3,
    (1, "SAME  text"),
    (None, "same text"),
    (None, "x"),
    (2, "y"),
]


def test_find_near_duplicates_preserves_null_and_duplicate_rows(spark):
    actual_df = find_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    ).select("doc_id", "component_id")
    assert_same_rows(
        actual_df,
        [(5, 5), (6, 5), *[(2, 1)] * 3, (1, 1), (None, 1), (None, None), (2, 2)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            EDGE_CASE_ROWS * 2
            + [(doc_id, "much copied") for doc_id in range(100, 3_000)],
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (5, None),
        (1, "SAME  text"),
        (None, "x"),
        (2, "y"),
        (100, "much copied"),
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)
    assert drop_near_duplicates(documents(spark, [])).collect() == []
