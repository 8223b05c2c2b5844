"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import struct

import pytest
import tiktoken
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tillhouse.llm import queries
from tillhouse.llm.bpe import SPLIT_PATTERN, Tokenizer, read_ranks
from tillhouse.llm.tables import read_corpus


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(spark, ranks, texts):
    tokenizer = Tokenizer.of(ranks)
    reference_encode = tiktoken_encoder(ranks)
    encoded_df = documents(spark, enumerate(texts)).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    rows = (
        encoded_df.withColumn("decoded", tokenizer.decode("ids"))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row["ids"] == reference_encode(text or "")
        assert row["decoded"] == (text or "").encode()


@pytest.mark.parametrize(
    "rank_file", [queries.RANK_FILE, "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_and_random_texts_match_tiktoken(spark, rank_file):
    rng = random.Random(1)
    fragments = [
        "a",
        "aa",
        " ",
        "  ",
        "\n",
        "'s",
        "'LL",
        "é",
        "漢",
        "😀",
        "0",
        "٣",
        "!",
        " ",
        "\x1f",
        "́",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(500)]
    texts += [
        "".join(map(chr, range(0x800))),
        "<|endoftext|>",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    assert_matches_tiktoken(spark, read_ranks(rank_file), texts)


def test_unicode_character_classes_match_tiktoken(spark):
    # Every byte merges with a following "a", "1" or "!", so the token ids reveal the pre-tokenization boundaries.
    tokens = [
        bytes([byte]) + suffix
        for suffix in (b"", b"a", b"1", b"!")
        for byte in range(256)
    ]
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(f"{char}a{char}1{char}!" for char in characters[start::64])
        for start in range(64)
    ]
    assert_matches_tiktoken(
        spark, {token: rank for rank, token in enumerate(tokens)}, texts
    )


def test_long_texts_and_pieces_around_max_matrix_width_match_tiktoken(spark):
    rng = random.Random(2)
    long_words = [
        "".join(rng.choices("aeinrst", k=length))
        for length in (2047, 2048, 2049, 20_000)
    ]
    texts = [
        *long_words,
        "a" * 30_001,
        " " * 5_000 + "x",
        "漢" * 3_000,
        generate_text(rng, 700_000),
    ]
    assert_matches_tiktoken(spark, read_ranks(queries.RANK_FILE), texts)


def test_ties_merge_leftmost_and_exact_vocabulary_matches_bypass_merging(spark):
    tokens = [bytes([byte]) for byte in range(256)] + [
        b"aaa",
        b"aa",
        b"ba",
        b"abab",
        b"bab",
    ]
    rng = random.Random(3)
    texts = [
        "abab",
        *("".join(rng.choices("ab", k=length)) for length in [*range(1, 80), 3_000]),
    ]
    assert_matches_tiktoken(
        spark, {token: rank for rank, token in enumerate(tokens)}, texts
    )


def test_unknown_ids_decode_to_null_and_incomplete_vocabulary_raises(spark):
    tokenizer = Tokenizer.of({bytes([byte]): byte for byte in range(256)})
    ids_df = spark.createDataFrame(
        [([97],), ([],), (None,), ([97, None],), ([256],), ([-1],)], "ids array<int>"
    )
    assert [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert documents(spark, []).select(tokenizer.encode(col("text"))).collect() == []
    with pytest.raises(ValueError, match="every byte"):
        Tokenizer.of({b"a": 0})


def test_corpus_token_digests_match_tiktoken(spark, tables_dir):
    reference_encode = tiktoken_encoder(read_ranks(queries.RANK_FILE))
    expected = []
    for row in read_corpus(spark, tables_dir, "documents").collect():
        ids = reference_encode(row.text)
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), row.text.encode())
        ]
        expected.append((row.doc_id, len(ids), *digests))
    assert_same_rows(queries.token_digests(spark, tables_dir), expected)
