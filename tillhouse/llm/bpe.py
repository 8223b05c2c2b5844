"""Byte-level BPE encoding and decoding, using a published rank file.

Texts are pre-tokenized into pieces, and each distinct piece in a block is encoded once. Pieces are bucketed by
length into padded matrices, one piece per row. Each step merges the leftmost lowest-ranked pair in every row, then
shrinks the matrix by one column and drops the finished rows.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.llm.columns import (
    apply_in_blocks,
    lengths_to_offsets,
    sanitize_text,
    concat_ranges,
)
from tillhouse.llm.pieces import split_pieces

# Pre-tokenization pattern for the published 50k vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max
_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_WIDTH = 2048
# Larger blocks deduplicate better, since a smaller fraction of their pieces is distinct.
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class PairTable:
    """An open-addressing hash table mapping a token pair to the rank of the merged token, which is also its id."""

    keys: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "PairTable":
        """Build the table from every split of a token into two others, since ranks are keyed by bytes, not merges."""
        pairs = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        capacity = 4 << len(pairs).bit_length()
        table = cls(
            np.full(capacity, _EMPTY_SLOT, np.int64),
            np.full(capacity, _NO_RANK, np.int32),
        )
        for (key, rank), slot in zip(
            pairs.items(), table._slots(np.fromiter(pairs, np.int64)).tolist()
        ):
            while table.keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % capacity
            table.keys[slot], table.ranks[slot] = key, rank
        return table

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO
            >> np.uint64(65 - len(self.keys).bit_length())
        ).view(np.int64)

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._slots(keys)
        slot_keys = self.keys[slots]
        collisions = np.flatnonzero((slot_keys != keys) & (slot_keys != _EMPTY_SLOT))
        while len(collisions):
            slots[collisions] = (slots[collisions] + 1) % len(self.keys)
            slot_keys = self.keys[slots[collisions]]
            collisions = collisions[
                (slot_keys != keys[collisions]) & (slot_keys != _EMPTY_SLOT)
            ]
        return self.ranks[slots].reshape(left.shape)


def merge_rows(
    tokens: np.ndarray, pair_table: PairTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply BPE merges to matrix rows padded at both ends. Yield ``(row_ids, token_ids)`` arrays as rows finish."""
    row_ids = np.arange(len(tokens))
    ranks = pair_table.lookup(tokens, np.roll(tokens, -1, axis=1))
    while len(row_ids):
        pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(row_ids)), pos]
        active = min_rank != _NO_RANK
        finished = tokens[~active]
        yield np.broadcast_to(row_ids[~active, None], finished.shape)[
            finished != _NO_RANK
        ], finished[finished != _NO_RANK]

        row_ids, tokens, ranks, pos, merged = (
            row_ids[active],
            tokens[active],
            ranks[active],
            pos[active],
            min_rank[active],
        )
        idx = np.arange(len(row_ids))
        tokens[idx, pos] = merged
        ranks[idx, pos - 1] = pair_table.lookup(tokens[idx, pos - 1], merged)
        ranks[idx, pos] = pair_table.lookup(merged, tokens[idx, pos + 2])
        keep_mask = np.ones(tokens.shape, bool)
        keep_mask[idx, pos + 1] = False
        tokens, ranks = (
            matrix[keep_mask].reshape(len(row_ids), keep_mask.shape[1] - 1)
            for matrix in (tokens, ranks)
        )


def merge_long_piece(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece using a heap, avoiding the quadratic running time of :func:`merge_rows`."""
    token_stops = list(range(1, len(piece) + 1))
    prev_starts = list(range(-1, len(piece)))
    heap = []

    def push_candidate(start: int) -> None:
        if start >= 0 and token_stops[start] < len(piece):
            stop = token_stops[token_stops[start]]
            if (rank := ranks.get(piece[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, token_stops[start], stop))

    for start in range(len(piece)):
        push_candidate(start)
    while heap:
        _, start, middle, stop = heapq.heappop(heap)
        if token_stops[start] == middle and token_stops[middle] == stop:
            token_stops[start], token_stops[middle], prev_starts[stop] = (
                stop,
                None,
                start,
            )
            push_candidate(prev_starts[start])
            push_candidate(start)
    return [ranks[piece[start:stop]] for start, stop in enumerate(token_stops) if stop]


@dataclass(frozen=True)
class Tokenizer:
    """A BPE tokenizer: a ``vocabulary`` mapping ids to bytes, plus lookup tables. The rank file determines its size."""

    vocabulary: pa.Array
    byte_ids: np.ndarray
    pairs: PairTable
    pattern: str

    @classmethod
    def of(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"a byte-level vocabulary needs every byte; {len(missing)} have no rank"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        vocabulary = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(vocabulary, byte_ids, PairTable.of(ranks), pattern)

    @classmethod
    def load(
        cls, name: str, directory: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Tokenizer":
        return cls.of(read_ranks(name, directory), pattern)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null is treated as empty, and special tokens are encoded as ordinary text."""
        return apply_in_blocks(
            self.encode_block, sanitize_text(text), "array<int>", max_size=BLOCK_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        return apply_in_blocks(
            self.decode_block, col(ids) if isinstance(ids, str) else ids, "binary"
        )

    def encode_block(self, texts: pa.Array) -> pa.Array:
        pieces = [
            pa.array(text_pieces, pa.binary())
            for text_pieces in split_pieces(texts, self.pattern)
        ]
        dict_encoded = pa.concat_arrays(pieces).dictionary_encode()
        ids, counts = self._encode_pieces(dict_encoded.dictionary)
        indices = dict_encoded.indices.to_numpy()
        offsets = lengths_to_offsets(counts[indices])[
            lengths_to_offsets(list(map(len, pieces)))
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            ids[concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])],
        )

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count per piece. Pieces in the vocabulary skip merging."""
        vocab_ids = pc.index_in(pieces, self.vocabulary).fill_null(_NO_RANK).to_numpy()
        results = [
            (np.flatnonzero(vocab_ids != _NO_RANK), vocab_ids[vocab_ids != _NO_RANK])
        ]
        widths = 1 << np.ceil(
            np.log2(pc.binary_length(pieces).to_numpy().clip(1))
        ).astype(int)
        for width in np.unique(widths[vocab_ids == _NO_RANK]):
            bucket = np.flatnonzero((widths == width) & (vocab_ids == _NO_RANK))
            merge = (
                self._merge_as_matrix
                if width <= _MAX_MATRIX_WIDTH
                else self._merge_one_by_one
            )
            results += [
                (bucket[rows], ids)
                for rows, ids in merge(pieces.take(bucket).to_pylist())
            ]
        piece_indices, ids = map(np.concatenate, zip(*results))
        return ids[np.argsort(piece_indices, kind="stable")], np.bincount(
            piece_indices, minlength=len(pieces)
        )

    def _merge_as_matrix(
        self, pieces: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lengths = np.fromiter(map(len, pieces), np.int64)
        tokens = np.full((len(pieces), lengths.max() + 2), _NO_RANK, np.int32)
        token_mask = np.arange(lengths.max()) < lengths[:, None]
        tokens[:, 1:-1][token_mask] = self.byte_ids[
            np.frombuffer(b"".join(pieces), np.uint8)
        ]
        return merge_rows(tokens, self.pairs)

    def _merge_one_by_one(
        self, pieces: list[bytes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        ranks = {token: rank for rank, token in enumerate(self.vocabulary.to_pylist())}
        merged = [merge_long_piece(piece, ranks) for piece in pieces]
        yield np.repeat(np.arange(len(merged)), list(map(len, merged))), np.fromiter(
            chain(*merged), np.int32
        )

    def decode_block(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self.vocabulary.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.vocabulary)))
        )
        offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )


def read_ranks(name: str, directory: str | None = None) -> dict[bytes, int]:
    """Read a local file with one base64 token and its rank per line. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }
