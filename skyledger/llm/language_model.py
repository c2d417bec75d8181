"""Score documents with a leave-one-out n-gram model using stupid backoff (Brants et al., EMNLP 2007).

The plan is relational: explode the n-grams, count them in a hash-partitioned table, join the n-grams to that
table, and sum per document. One row per n-gram would shuffle many times the corpus size, so documents are grouped
into blocks, each block's n-grams are pre-aggregated, and those for the same partition are shuffled as one
compressed row. The same rows are both the build and probe side of the join. Because a block emits each n-gram
only once, even the most frequent word causes no partition skew.

The numbers of blocks and partitions both grow with the corpus, so at very large scale each row would hold very few
n-grams. In that case the aggregation is multi-level: intermediate groups (relays) each aggregate one hash range for
some thousand blocks and then act as a block for the next level. This keeps rows dense and group sizes bounded.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import hash_bucket
from skyledger.llm.arrays import (
    MAX_SLICE_BYTES,
    lengths_to_offsets,
    offsets_to_segment_ids,
    combine_hashes,
    find_run_starts,
    slice_batches,
)
from skyledger.llm.documents import select_texts
from skyledger.llm.words import WordBatch
from skyledger.scratch import materialize

_SCORES_SCHEMA = (
    "doc_id BIGINT, n_words BIGINT, log10_score DOUBLE, n_by_order ARRAY<BIGINT>"
)
_NGRAMS_SCHEMA = "partition BIGINT, block BIGINT, size BIGINT, ngrams BINARY"
_TOTALS_SCHEMA = "partition BIGINT, block BIGINT, size BIGINT, counts BINARY"
_CODEC = "zstd"
_KEY_BITS = 64


@dataclass(frozen=True)
class BackoffConfig:
    """Settings for a model of n-grams up to ``order`` words, with a ``backoff`` factor per dropped context word.

    N-grams are keyed by their 64-bit hash. A task needs about 150 bytes per word of ``block_words``, or 60 bytes
    per n-gram of ``partition_ngrams``; larger values shuffle fewer rows. A block or relay emits at most
    ``max_fan_out`` rows. These three settings affect only the execution plan, not the results.
    """

    order: int = 3
    backoff: float = 0.4
    block_words: int = 1_000_000
    partition_ngrams: int = 3_000_000
    max_fan_out: int = 8192

    def __post_init__(self) -> None:
        if self.order < 1 or self.max_fan_out < 2:
            raise ValueError("order must be at least 1, and max_fan_out at least 2")


def score_documents(
    documents: DataFrame,
    config: BackoffConfig = BackoffConfig(),
    training: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log10_score``, ``n_by_order`` and ``perplexity`` for each document.

    N-gram counts come from ``training``, such as a corpus of trusted text. If it is omitted, they come from
    ``documents`` with each document's own counts subtracted, since otherwise no n-gram would ever be unseen.

    Tokenization ignores case and punctuation. A word's score is the count of its longest matching n-gram divided
    by the count of that n-gram's context. An unseen word uses a count of 1 with one extra backoff step.
    ``n_by_order[n]`` is the number of words matched at length n.

    Null text or text with no words scores 0 and has null perplexity. Null ids are preserved, duplicate rows count
    as separate documents, and empty input returns no rows. If ``training`` is empty, every word is unseen.
    """
    scoring_blocks = _materialize_blocks(documents, config.block_words, parity=0)
    training_blocks = (
        scoring_blocks
        if training is None
        else _materialize_blocks(training, config.block_words, parity=1)
    )
    n_training_words = _count_words(training_blocks)
    n_total_words = (
        n_training_words
        if training is None
        else n_training_words + _count_words(scoring_blocks)
    )
    n_partitions = math.ceil(
        max(config.order * n_total_words, 1) / config.partition_ngrams
    )
    widths = _compute_range_widths(_KEY_BITS, n_partitions, config.max_fan_out)

    def explode_blocks(blocks: DataFrame, weight: int) -> DataFrame:
        return blocks.mapInArrow(
            partial(_explode_ngrams, config.order, widths[0], weight), _NGRAMS_SCHEMA
        )

    def score_block(block: pa.Table, found: pa.Table) -> pa.Table:
        return _score_block(config, n_training_words, holdout_weight, block, found)

    holdout_weight = int(training is None)
    ngrams = (
        explode_blocks(scoring_blocks, 1)
        if training is None
        else explode_blocks(scoring_blocks, 0).union(explode_blocks(training_blocks, 1))
    )
    totals = _aggregate_ngram_counts(ngrams, widths).where(F.col("block") % 2 == 0)
    scores = (
        scoring_blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )
    return scores.withColumn(
        "perplexity",
        F.pow(F.lit(10.0), F.try_divide(-F.col("log10_score"), F.col("n_words"))),
    )


def _materialize_blocks(
    documents: DataFrame, block_words: int, parity: int
) -> DataFrame:
    """Materialize documents as blocks, with even ids for blocks to score and odd ids for training-only blocks.

    The output is bucketed by block id so that the cogroup shuffles only the counts, never the text.
    """
    blocks = select_texts(documents).mapInArrow(
        partial(_build_blocks, block_words), "n_words BIGINT, documents BINARY"
    )
    return materialize(
        blocks.withColumn("block", 2 * F.monotonically_increasing_id() + parity),
        bucket_by="block",
    )


def _count_words(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def _compute_range_widths(
    key_bits: int, min_partitions: int, max_fan_out: int
) -> list[int]:
    """Return the range width over ``key >> 1`` for each aggregation level, ending in at least ``min_partitions``."""
    n_levels = next(depth for depth in count(1) if max_fan_out**depth >= min_partitions)
    fan_out = next(
        fan_out for fan_out in count(1) if fan_out**n_levels >= min_partitions
    )
    leaf_width = -(-(2 ** (key_bits - 1)) // fan_out**n_levels)
    return [leaf_width * fan_out**height for height in reversed(range(n_levels))]


def _aggregate_ngram_counts(ngrams: DataFrame, widths: list[int]) -> DataFrame:
    """Return the global n-gram counts for each row of ``ngrams``, whose key ranges have width ``widths[0]``."""
    if len(widths) == 1:
        return ngrams.groupBy("partition").applyInArrow(_count_and_join, _TOTALS_SCHEMA)
    # Use one relay per final partition in the range, so that a relay holds no more n-grams than a partition.
    n_relays = widths[0] // widths[-1]
    by_relay = ngrams.withColumn(
        "relay", F.col("partition") * n_relays + hash_bucket(n_relays, "block")
    ).groupBy("relay")
    partial_counts = by_relay.applyInArrow(
        lambda rows: _forward_counts(widths[1], rows), _NGRAMS_SCHEMA
    )
    return by_relay.cogroup(
        _aggregate_ngram_counts(partial_counts, widths[1:]).groupBy("block")
    ).applyInArrow(_propagate_totals_back, _TOTALS_SCHEMA)


def _build_blocks(
    block_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize consecutive documents and pack them into one compressed row per block."""
    pending, n_words = [], 0
    for batch in slice_batches(batches, "text", min(block_words, MAX_SLICE_BYTES)):
        words = WordBatch.terms(batch["text"])
        pending.append(
            pa.record_batch({"doc_id": batch["doc_id"], "text": words.joined()})
        )
        n_words += len(words)
        if n_words + sum(map(len, pending)) >= block_words:
            yield _serialize_documents(pending, n_words)
            pending, n_words = [], 0
    if pending:
        yield _serialize_documents(pending, n_words)


def _explode_ngrams(
    order: int, width: int, weight: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct n-grams and their counts. A ``weight`` of 0 makes them probe-only."""
    for batch in batches:
        for block_id, payload in zip(batch["block"], batch["documents"], strict=True):
            words = WordBatch.between_spaces(_deserialize_documents(payload)["text"])
            keys, counts = _count_unique_keys(
                [keys for keys, _ in _iter_ngrams(words, order)]
            )
            counts *= weight
            yield _partition_by_key_range(block_id, keys, counts, width)


def _partition_by_key_range(
    block_id: pa.Scalar, keys: np.ndarray, counts: np.ndarray, width: int
) -> pa.RecordBatch:
    partition_ids = (keys >> 1) // width
    starts = find_run_starts(partition_ids)
    payloads = [
        _compress_columns(
            np.diff(keys[start:end], prepend=np.uint64(0)), counts[start:end]
        )
        for start, end in pairwise([*starts, len(keys)])
    ]
    return pa.record_batch(
        {
            "partition": partition_ids[starts].astype(np.int64),
            "block": pa.repeat(block_id, len(payloads)),
            "size": np.diff(starts, append=len(keys)),
            "ngrams": pa.array(payloads, pa.binary()),
        }
    )


class _CountTable:
    """Sorted distinct n-gram ``keys`` and their summed ``counts``, aggregated from compressed rows."""

    def __init__(self, rows: pa.Table):
        self._senders = rows.select(["partition", "block", "size"])
        self._bounds = list(
            pairwise(lengths_to_offsets(rows["size"].to_numpy()).tolist())
        )
        keys, counts = (np.empty(self._bounds[-1][1], np.uint64) for _ in range(2))
        for (start, end), payload in zip(self._bounds, rows["ngrams"], strict=True):
            deltas, counts[start:end] = _decompress_columns(payload, 2, end - start)
            np.cumsum(deltas, out=keys[start:end])
        self._order = np.argsort(keys)
        self._sorted_keys = keys = keys[self._order]
        self._starts = find_run_starts(keys)
        self.counts = np.add.reduceat(counts[self._order], self._starts)

    @property
    def keys(self) -> np.ndarray:
        return self._sorted_keys[self._starts]

    def join(self, totals: np.ndarray) -> pa.Table:
        """Join per-key ``totals`` back to the input rows, preserving each row's n-gram order."""
        joined = np.empty(len(self._order), np.uint64)
        joined[self._order] = np.repeat(
            totals, np.diff(self._starts, append=len(joined))
        )
        payloads = pa.array(
            [_compress_columns(joined[start:end]) for start, end in self._bounds],
            pa.binary(),
        )
        return self._senders.append_column("counts", payloads)


def _count_and_join(rows: pa.Table) -> pa.Table:
    table = _CountTable(rows)
    return table.join(table.counts)


def _forward_counts(width: int, rows: pa.Table) -> pa.Table:
    table = _CountTable(rows)
    return pa.table(
        _partition_by_key_range(rows["relay"][0], table.keys, table.counts, width)
    )


def _propagate_totals_back(rows: pa.Table, found: pa.Table) -> pa.Table:
    return _CountTable(rows).join(_collect_totals_in_key_order(found))


def _collect_totals_in_key_order(found: pa.Table) -> np.ndarray:
    """Decompress the global counts for one block or relay and concatenate them in key order."""
    found = found.sort_by("partition")
    chunks = (
        _decompress_columns(payload, 1, size.as_py())[0]
        for payload, size in zip(found["counts"], found["size"], strict=True)
    )
    return np.concatenate([np.empty(0, np.uint64), *chunks])


def _score_block(
    config: BackoffConfig,
    n_training_words: int,
    holdout_weight: int,
    block: pa.Table,
    found: pa.Table,
) -> pa.Table:
    documents = _deserialize_documents(block["documents"][0])
    words = WordBatch.between_spaces(documents["text"])
    doc_indices = offsets_to_segment_ids(words.offsets)
    # Unigrams have an empty context, whose count is the total number of words in the other documents.
    context_counts = np.maximum(n_training_words - holdout_weight * words.counts, 1)[
        doc_indices
    ]
    ratio = 1 / context_counts
    matched_order = np.zeros(len(words), np.int8)
    for length, counts in enumerate(
        _leave_one_out_counts(words, doc_indices, config.order, holdout_weight, found),
        start=1,
    ):
        seen = np.flatnonzero((counts > 0) & (context_counts > 0))
        ratio[seen], matched_order[seen] = counts[seen] / context_counts[seen], length
        context_counts = np.roll(counts, 1)
    max_order = np.minimum(
        np.arange(len(words)) - words.offsets[doc_indices] + 1, config.order
    )
    log_scores = np.log10(ratio) + (max_order - matched_order) * math.log10(
        config.backoff
    )
    n_bins = config.order + 1
    n_by_order = np.bincount(
        doc_indices * n_bins + matched_order, minlength=len(documents) * n_bins
    )
    return pa.table(
        {
            "doc_id": documents["doc_id"],
            "n_words": words.counts,
            "log10_score": np.bincount(
                doc_indices, log_scores, minlength=len(documents)
            ).astype(np.float64),
            "n_by_order": pa.ListArray.from_arrays(
                np.arange(len(documents) + 1) * n_bins, n_by_order
            ),
        }
    )


def _leave_one_out_counts(
    words: WordBatch,
    doc_indices: np.ndarray,
    order: int,
    holdout_weight: int,
    found: pa.Table,
) -> Iterator[np.ndarray]:
    """For each n-gram length, yield how often the n-gram ending at each word occurs in the other documents."""
    ngrams = list(_iter_ngrams(words, order))
    unique_keys, _ = _count_unique_keys([keys for keys, _ in ngrams])
    totals = _collect_totals_in_key_order(found).view(np.int64)
    for keys, end_positions in ngrams:
        # A stable sort keeps an n-gram's occurrences within a document contiguous.
        sort_order = np.argsort(keys, kind="stable")
        keys, end_positions = keys[sort_order], end_positions[sort_order]
        starts = find_run_starts(keys, doc_indices[end_positions])
        in_doc_counts = np.diff(starts, append=len(keys))
        counts = np.zeros(len(words), np.int64)
        counts[end_positions] = np.repeat(
            totals[np.searchsorted(unique_keys, keys[starts])]
            - holdout_weight * in_doc_counts,
            in_doc_counts,
        )
        yield counts


def _iter_ngrams(
    words: WordBatch, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the keys and last-word positions of n-grams that do not cross document boundaries."""
    hashes = rolling_hashes = words.hashes()
    for length in range(1, order + 1):
        if length > 1:
            rolling_hashes = combine_hashes(rolling_hashes[:-1], hashes[length - 1 :])
        _, starts = words.windows(length)
        yield rolling_hashes[starts], (starts + length - 1).astype(np.int32)


def _count_unique_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    merged = np.concatenate(keys)
    merged.sort()
    starts = find_run_starts(merged)
    return merged[starts], np.diff(starts, append=len(merged))


def _compress_columns(*columns: np.ndarray) -> bytes:
    """Compress integer columns by byte plane, so that leading zero bytes take almost no space.

    Each plane gets its own frame; otherwise the random low bytes would degrade entropy coding of the high bytes.
    """
    planes = np.concatenate(
        [column.astype("<u8").view(np.uint8).reshape(-1, 8).T for column in columns]
    )
    return b"".join(
        pa.compress(plane.tobytes(), _CODEC, asbytes=True) for plane in planes
    )


def _decompress_columns(payload: pa.Scalar, n_columns: int, size: int) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload.as_buffer(), 8 * n_columns * size, _CODEC), np.uint8
    )
    return (
        planes.reshape(n_columns, 8, size)
        .transpose(0, 2, 1)
        .copy()
        .view("<u8")
        .reshape(n_columns, size)
    )


def _serialize_documents(batches: list[pa.RecordBatch], n_words: int) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec(_CODEC, 3), use_threads=False)
    with pa.ipc.new_stream(sink, batches[0].schema, options=options) as writer:
        writer.write_batch(pa.concat_batches(batches))
    return pa.record_batch(
        {"n_words": [n_words], "documents": [sink.getvalue().to_pybytes()]}
    )


def _deserialize_documents(payload: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
