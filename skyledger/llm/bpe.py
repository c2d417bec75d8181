"""Divide-and-conquer BPE encoding, so that no single task has to tokenize a very long text.

A long text is repeatedly halved, at arbitrary positions, into short leaf chunks that are encoded on different
executors. The chunks are then merged bottom-up. A split only affects nearby tokens, so a window around each
boundary is re-encoded, and widened until its tokens match the chunks on both sides.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import map_slices, make_sliced_udf, select_texts
from skyledger.llm.encoder import TOKEN_ID_DTYPE, Encoder, broadcast_encoder

LEAF_CHARS = 32_768

_INITIAL_WINDOW_CHARS = 64
# A large factor keeps the cost of failed attempts small relative to the final window.
_WINDOW_GROWTH_FACTOR = 8
_MIN_MATCHING_TOKENS = 8


class EncodedChunk(NamedTuple):
    """A chunk of text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    leaf_chars: int = LEAF_CHARS,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents into ``doc_id``, ``n_tokens`` and ``ids``, packed as little-endian uint32 for memory mapping.

    The ids match those of encoding the whole text at once, regardless of ``leaf_chars``. A null text is treated
    as empty and produces no tokens. Null document ids and duplicate rows are preserved, and empty input gives
    empty output. ``round_trip`` adds the same ``text`` column as ``decode``, without a second Python worker per task.
    """
    encoder_bc = broadcast_encoder(documents.sparkSession, tokenizer_file)
    texts_df = select_texts(documents)
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)

    def encode_rows(
        df: DataFrame, compute_ids: Callable[[Encoder, pa.RecordBatch], pa.Array]
    ) -> DataFrame:
        def encode_batch(batch: pa.RecordBatch) -> list:
            ids = compute_ids(encoder_bc.value, batch)
            return [
                batch["doc_id"],
                batch["count"],
                ids,
                encoder_bc.value.decode(ids) if round_trip else [None] * len(ids),
            ]

        return map_slices(
            df,
            "text",
            encode_batch,
            "doc_id BIGINT, count INT, ids BINARY, text STRING",
        )

    short_df = encode_rows(
        texts_df.where(~is_long).withColumn("count", F.lit(1)),
        lambda encoder, batch: encoder.encode(batch["text"]),
    )
    long_df = encode_rows(
        _encode_leaves(texts_df.where(is_long), encoder_bc, leaf_chars), _merge_leaves
    )
    encoded_df = short_df.union(
        long_df.withColumn(
            "doc_id", F.explode(F.array_repeat("doc_id", F.col("count")))
        )
    )
    n_tokens = (
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    return encoded_df.select(
        "doc_id", n_tokens, "ids", *(["text"] if round_trip else [])
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add or replace ``text`` with the decoded ``ids``, including special tokens. Null ``ids`` are treated as empty."""
    encoder_bc = broadcast_encoder(encoded_df.sparkSession, tokenizer_file)
    return encoded_df.withColumn(
        "text",
        make_sliced_udf(lambda ids: encoder_bc.value.decode(ids), "STRING")(
            F.col("ids")
        ),
    )


def merge_chunks(
    chunks: Sequence[EncodedChunk], encode_one: Callable[[str], np.ndarray]
) -> EncodedChunk:
    """Merge consecutive chunks into one, pairwise along a balanced binary tree."""
    if len(chunks) == 1:
        return chunks[0]
    mid = len(chunks) // 2
    return _merge_chunk_pair(
        merge_chunks(chunks[:mid], encode_one),
        merge_chunks(chunks[mid:], encode_one),
        encode_one,
    )


def _encode_leaves(
    texts_df: DataFrame, encoder_bc: Broadcast, leaf_chars: int
) -> DataFrame:
    """Return each distinct row with its ``count`` and the ``lengths`` and ``ids`` of its leaf chunks.

    The shuffle that deduplicates rows also distributes each text's leaves across the executors.
    """
    leaves_df = (
        texts_df.withColumn("text_hash", F.xxhash64("text"))
        .select(
            "doc_id",
            "text_hash",
            F.posexplode_outer(_split_into_leaves(F.col("text"), leaf_chars)).alias(
                "leaf", "text"
            ),
        )
        .groupBy("doc_id", "text_hash", "leaf", "text")
        .count()
    )
    leaf_struct = F.struct("leaf", "text", F.length("text").alias("lengths"), "ids")
    return (
        leaves_df.withColumn(
            "ids",
            make_sliced_udf(lambda texts: encoder_bc.value.encode(texts), "BINARY")(
                F.col("text")
            ),
        )
        .groupBy("doc_id", "text_hash", "count")
        .agg(F.sort_array(F.collect_list(leaf_struct)).alias("leaves"))
        .select(
            "doc_id",
            "count",
            F.array_join("leaves.text", "").alias("text"),
            "leaves.lengths",
            "leaves.ids",
        )
    )


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split the text into the leaf chunks produced by repeated halving.

    Never splits before a combining mark, which can modify a base character several positions earlier.
    """
    num_leaves = F.pow(F.lit(2), F.ceil(F.log2(F.length(text) / leaf_chars)))
    return F.regexp_extract_all(
        text,
        F.format_string(r"(?s).{1,%d}+\p{M}*+", F.ceil(F.length(text) / num_leaves)),
        0,
    )


def _merge_leaves(encoder: Encoder, batch: pa.RecordBatch) -> pa.Array:
    merged_ids = []
    for row in batch.to_pylist():
        texts = (
            row["text"][start:end]
            for start, end in pairwise(accumulate(row["lengths"], initial=0))
        )
        chunks = list(
            map(
                EncodedChunk,
                texts,
                (
                    np.frombuffer(packed_ids, TOKEN_ID_DTYPE)
                    for packed_ids in row["ids"]
                ),
            )
        )
        merged_ids.append(merge_chunks(chunks, encoder.encode_one).ids.tobytes())
    return pa.array(merged_ids, pa.binary())


def _merge_chunk_pair(
    left: EncodedChunk, right: EncodedChunk, encode_one: Callable[[str], np.ndarray]
) -> EncodedChunk:
    """Merge two chunks by re-encoding a window spanning the tail of ``left`` and the head of ``right``.

    The tail shares its start with the window and its end with the left chunk, so comparing ids from both ends
    aligns all three sequences. Tokens on which they match are unaffected by both the window edge and the chunk
    boundary. In a run of one repeated character they may never match, and the window grows to cover both chunks.
    """
    context_chars = _INITIAL_WINDOW_CHARS
    while True:
        covers_left = context_chars >= len(left.text)
        covers_right = context_chars >= len(right.text)
        tail_ids = left.ids if covers_left else encode_one(left.text[-context_chars:])
        head_ids = right.ids if covers_right else encode_one(right.text[:context_chars])
        window_ids = encode_one(left.text[-context_chars:] + right.text[:context_chars])
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        left_overlap = (
            prefix_len
            + _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            - len(tail_ids)
        )
        right_overlap = (
            suffix_len + _common_prefix_length(head_ids, right.ids) - len(head_ids)
        )
        if (covers_left or left_overlap >= _MIN_MATCHING_TOKENS) and (
            covers_right or right_overlap >= _MIN_MATCHING_TOKENS
        ):
            leading_ids = left.ids[: len(left.ids) - len(tail_ids) + prefix_len]
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            return EncodedChunk(
                left.text + right.text,
                np.concatenate(
                    [leading_ids, boundary_ids, right.ids[len(head_ids) - suffix_len :]]
                ),
            )
        context_chars *= _WINDOW_GROWTH_FACTOR


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return int(mismatches[0]) if len(mismatches) else min_length
