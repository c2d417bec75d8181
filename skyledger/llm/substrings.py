"""Substring deduplication: use recompression to remove long passages that appear in an earlier document.

1. Recompression assigns each window of words a high-level symbol, shared by identical windows. Adjacent windows
   with the same symbol form a segment (``stretches`` in column names), giving about one row per 17 words.
2. Segments whose symbol occurs in only one document are filtered out, since they cannot contain duplicates.
3. A segment that exactly matches one in an earlier document is marked as a duplicate in full.
4. Windows are compared individually only for segments that share a symbol but differ in content.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.arrays import (
    interval_coverage_mask,
    concat_ranges,
    find_run_starts,
    window_hashes,
)
from skyledger.llm.documents import select_keyed_texts, map_slices
from skyledger.llm.recompression import MAX_LEVELS, window_symbols
from skyledger.llm.words import WordBatch
from skyledger.operators import skew
from skyledger.scratch import materialize

WINDOW_WORDS = 50
LEVELS = 4

_KEY_SCHEMA = "doc_id BIGINT, text_hash INT"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS, levels: int = LEVELS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the remaining words joined by single spaces.

    A word is removed if it lies in a window of ``window_words`` consecutive words that also appears in a document
    with a smaller ID. Repeats within a document, or between rows with the same ID, are kept. Rows with a null ID
    are excluded from matching and keep all their words. Null text has no words, duplicate rows produce duplicate
    results, and empty input produces empty output. Passages are compared by their symbol and a 64-bit hash of
    their words. ``levels`` affects only performance: higher-level symbols match by chance less often, but cover
    fewer windows.
    """
    if window_words < 1 or not 0 <= levels <= MAX_LEVELS:
        raise ValueError(
            f"window_words must be positive, and levels between 0 and {MAX_LEVELS}"
        )
    texts = select_keyed_texts(documents)
    segments = map_slices(
        texts.where(F.col("key.doc_id").isNotNull()),
        "text",
        partial(_extract_segments, window_words, levels),
        f"{_KEY_SCHEMA}, symbol BIGINT, digest BIGINT, start INT, windows INT",
    )
    shared_segments = _find_shared_segments(materialize(segments))
    is_duplicate = F.col("doc_id") > F.col("first_doc_id")
    windows = map_slices(
        _join_segments(
            texts, shared_segments.where(~is_duplicate & F.col("varied")), "inner"
        ),
        "text",
        partial(_expand_windows, window_words),
        f"{_KEY_SCHEMA}, symbol BIGINT, digest BIGINT, start INT, salts INT",
    )
    columns = ["doc_id", "text_hash", "start", "windows"]
    duplicates = (
        shared_segments.where(is_duplicate)
        .select(columns)
        .union(_find_repeated_windows(windows).select(columns))
    )
    # Nothing is materialized between the two joins with the texts, so that both reuse the same shuffle.
    return map_slices(
        _join_segments(texts, duplicates, "left"),
        "text",
        partial(_remove_windows, window_words),
        "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING",
    )


def _find_shared_segments(segments: DataFrame) -> DataFrame:
    """Return the segments whose symbol occurs in multiple documents.

    Adds ``varied`` (whether the symbol's segments differ in content), ``salts`` (the symbol's number of salt
    buckets) and ``first_doc_id`` (the smallest ID of a document with an identical segment).
    """
    symbol_stats = segments.groupBy("symbol").agg(
        _has_multiple_values("doc_id").alias("shared"),
        _has_multiple_values("digest").alias("varied"),
        F.ceil(F.count("*") / skew.HOT_KEY_ROWS).cast("int").alias("salts"),
    )
    symbol_stats = materialize(symbol_stats.where("shared").drop("shared"))
    shared_segments = materialize(
        skew.skew_aware_join(segments, symbol_stats, ["symbol"], spread_by="doc_id")
    )
    first_occurrences = shared_segments.groupBy("symbol", "digest", "salts").agg(
        F.min("doc_id").alias("first_doc_id")
    )
    return materialize(_join_salted(shared_segments, first_occurrences))


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    first_occurrences = windows.groupBy("symbol", "digest", "salts").agg(
        F.min("doc_id").alias("first_doc_id"),
        _has_multiple_values("doc_id").alias("shared"),
    )
    duplicates = _join_salted(windows, first_occurrences.where("shared")).where(
        F.col("doc_id") > F.col("first_doc_id")
    )
    return duplicates.withColumn("windows", F.lit(1))


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


def _join_salted(df: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    salted = df.withColumn("salt", F.pmod(F.hash("doc_id", "start"), F.col("salts")))
    replicated = first_occurrences.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    ).drop("salts")
    return salted.join(replicated.hint("merge"), ["symbol", "digest", "salt"]).drop(
        "salt"
    )


def _join_segments(texts: DataFrame, segments: DataFrame, how: str) -> DataFrame:
    """Join each text to its segments, collected into a ``stretches`` array whose size is bounded by the word count."""
    fields = [
        name
        for name in ("start", "windows", "symbol", "salts")
        if name in segments.columns
    ]
    key = F.struct("doc_id", "text_hash").alias("key")
    segments_by_doc = segments.groupBy(key).agg(
        F.collect_set(F.struct(*fields)).alias("stretches")
    )
    return texts.join(segments_by_doc.hint("merge"), "key", how)


def _extract_segments(width: int, levels: int, batch: pa.RecordBatch) -> list:
    words = WordBatch.between_spaces(batch["text"])
    hashes = words.hashes()
    row_indices, window_starts = words.windows(width)
    symbols = window_symbols(hashes, width, levels)[window_starts]
    segment_starts = find_run_starts(row_indices, symbols)
    digests = np.add.reduceat(
        window_hashes(hashes, width)[window_starts], segment_starts
    )
    return [
        *batch["key"].take(row_indices[segment_starts]).flatten(),
        symbols[segment_starts].view(np.int64),
        digests.view(np.int64),
        window_starts[segment_starts] - words.offsets[row_indices[segment_starts]],
        np.diff(segment_starts, append=len(window_starts)),
    ]


def _expand_windows(width: int, batch: pa.RecordBatch) -> list:
    words = WordBatch.between_spaces(batch["text"])
    starts, window_counts, symbols, salts = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    row_indices = np.repeat(
        pc.list_parent_indices(batch["stretches"]).to_numpy(), window_counts
    )
    starts = concat_ranges(starts, window_counts)
    digests = window_hashes(words.hashes(), width)[
        words.offsets[row_indices] + starts
    ].view(np.int64)
    return [
        *batch["key"].take(row_indices).flatten(),
        np.repeat(symbols, window_counts),
        digests,
        starts,
        np.repeat(salts, window_counts),
    ]


def _remove_windows(width: int, batch: pa.RecordBatch) -> list:
    words = WordBatch.between_spaces(batch["text"])
    starts, window_counts = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    first_word = (
        words.offsets[pc.list_parent_indices(batch["stretches"]).to_numpy()] + starts
    )
    remaining_words = words.where(
        ~interval_coverage_mask(
            first_word, first_word + window_counts + width - 1, len(words)
        )
    )
    return [
        batch["key"].field("doc_id"),
        words.counts,
        words.counts - remaining_words.counts,
        remaining_words.joined(),
    ]
