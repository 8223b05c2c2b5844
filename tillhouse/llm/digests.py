"""Checksums of token ids and rendered chats, for comparing output across runs or tools without the underlying data."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.bpe import BLOCK_BYTES, Tokenizer
from tillhouse.llm.chats import ChatTemplate
from tillhouse.llm.columns import apply_in_blocks, sanitize_text
from tillhouse.sources.folders import materialize

_CHAT_DIGESTS_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_CHATS_PER_BATCH = 4096


def round_trip(
    tokenizer: Tokenizer, text: Column | str, with_ids: bool = True
) -> Column:
    """Encode text and decode the resulting token ids in the same Python worker.

    Returns a struct of ``n_tokens``, ``ids_sha256`` (hash of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (hash of the decoded bytes) and, if ``with_ids`` is set, ``ids``.
    """

    def round_trip_block(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode_block(texts)
        fields = {
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            "ids_sha256": [
                hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                for row in ids
            ],
            "decoded_sha256": [
                hashlib.sha256(data).hexdigest()
                for data in tokenizer.decode_block(ids).to_pylist()
            ],
        }
        return pa.record_batch(
            fields | ({"ids": ids} if with_ids else {})
        ).to_struct_array()

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string" + (
        ", ids array<int>" if with_ids else ""
    )
    return apply_in_blocks(
        round_trip_block, sanitize_text(text), schema, max_size=BLOCK_BYTES
    )


def chat_digests(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered chats and compute counts and checksums for each conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_sha256`` and ``loss_chars``
    cover the unescaped text under the loss mask. Single-row conversations are processed without a shuffle. SHA-256
    is sequential, so multi-row conversations are repartitioned by id and streamed through one task in batches.
    """
    schema = StructType(
        [rendered_df.schema["conv_id"], *StructType.fromDDL(_CHAT_DIGESTS_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_chat(parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in template.parse(part["text"]):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                text = template.unescape(part["text"][span["start"] : span["stop"]])
                counts["loss_chars"] += len(text)
                loss_hash.update(text.encode())
        return counts | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        chats = (
            {"conv_id": conv_id} | digest_chat(group)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        while digests := list(islice(chats, _CHATS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(digests, arrow_schema)

    flagged = rendered_df.withColumn(
        "is_whole", (col("part_ct") == 1) & col("piece").isNull()
    )
    combined_schema = StructType([*flagged.schema, *schema[1:]]).toNullable()
    empty = to_arrow_schema(combined_schema).empty_table()

    def digest_or_pass_through(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs = [
                *digest_batches([batch.filter(batch["is_whole"])]),
                batch.filter(pc.invert(batch["is_whole"])),
            ]
            yield from pa.concat_tables(
                [empty, *map(pa.table, outputs)], promote_options="permissive"
            ).to_batches()

    staged = materialize(flagged.mapInArrow(digest_or_pass_through, combined_schema))
    pending = (
        staged.where("n_turns IS NULL")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "piece")
    )
    return (
        staged.where("n_turns IS NOT NULL")
        .select(*schema.names)
        .union(pending.mapInArrow(digest_batches, schema))
    )
