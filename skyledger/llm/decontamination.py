"""Detect benchmark contamination in training text: BM25 retrieval per passage, then a question/answer overlap check.

Case, whitespace and punctuation are ignored. Index terms are word bigrams, and index entries are chunks of items
half as long as a passage, so that each chunk fits entirely within one of the overlapping passages.
Question and answer are indexed separately, unless they are so short that a match may need words from both.
The index is broadcast, so documents are checked map-side, in one pass and without a join.
An index too large for one broadcast is sharded, and the matches from each additional shard are joined back.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import hash_bucket
from skyledger.llm.arrays import (
    interval_coverage_mask,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from skyledger.llm.documents import (
    clean_text,
    document_key,
    map_slices,
    make_sliced_udf,
    exclude_documents,
)
from skyledger.llm.sharing import broadcast_with_code
from skyledger.llm.wand import InvertedIndex, bm25_weights
from skyledger.llm.words import WordBatch
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

_MATCH_METRICS = ("score", "question_overlap", "answer_overlap")
_MATCHES_SCHEMA = "ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE, question_overlap: DOUBLE, answer_overlap: DOUBLE>>"
_POSTINGS_SCHEMA = (
    "item BIGINT, piece BIGINT, length BIGINT, least BIGINT, term BIGINT, n BIGINT"
)
_ITEM_FIELDS = ("question", "answer")
_OVERLAP_NGRAM_SIZE = 3


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds for contamination detection.

    A passage retrieves an item chunk if it reaches ``min_score`` of the chunk's BM25 score against itself, or the
    minimum score of a valid match if that is lower. The question or the answer then matches if ``min_overlap`` of
    its words are covered by trigrams that also occur around the passage. The matching fields must overlap that text
    by at least ``min_words`` words, or by all words of a shorter item. An exact run of ``run_words`` words from the
    item is a match regardless of the overlap ratio.
    ``shard_words``, the size of one broadcast index shard, affects only the number of passes over the corpus.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_words: int = 8
    piece_terms: int = 64
    shard_words: int = 500_000
    run_words: int = 32


def detect_contamination(
    documents_df: DataFrame, items_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and the ``matches`` in ``items_df`` (``item_id``, ``question``, ``answer``).

    A match holds the item id, its best score and the question and answer overlaps (null for a field with no words).
    All matches are returned, including ties, sorted by id. Null and empty texts never match, nor do items with fewer
    than two words. Duplicate items count once, duplicate documents each get a result row, and null ids are passed
    through. If there are no items, no document is contaminated. Texts and items are never truncated.
    """
    shards = _broadcast_shards(items_df, search)
    matches_df = documents_df.select(
        document_key(documents_df).alias("key"),
        _matches(next(shards), search).alias("matches"),
    )
    if shard_dfs := _materialize_matches(documents_df, shards, search):
        extra_df = materialize(
            reduce(DataFrame.union, shard_dfs)
            .groupBy("key")
            .agg(F.collect_set("match").alias("more"))
        )
        # Rows with the same key are identical in every column, so only the partition id can serve as a salt.
        joined_df = skew_aware_join(
            materialize(matches_df),
            extra_df,
            ["key"],
            spread_by=F.spark_partition_id(),
            how="left",
        )
        matches_df = joined_df.withColumn(
            "matches", F.concat("matches", F.coalesce("more", F.array()))
        )
    sorted_matches = F.sort_array(F.array_distinct("matches")).alias("matches")
    return matches_df.select(
        "key.doc_id", (F.size("matches") > 0).alias("contaminated"), sorted_matches
    )


def drop_contaminated(
    documents_df: DataFrame, items_df: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``detect_contamination`` would flag, preserving all columns."""
    shards = _broadcast_shards(items_df, search)
    filtered_df = documents_df.where(F.size(_matches(next(shards), search)) == 0)
    shard_dfs = _materialize_matches(documents_df, shards, search)
    return (
        exclude_documents(filtered_df, reduce(DataFrame.union, shard_dfs))
        if shard_dfs
        else filtered_df
    )


def build_completion_items(benchmark_df: DataFrame) -> DataFrame:
    """Split each benchmark ``text`` into a question (the first two thirds of its words) and an answer (the rest)."""
    words = F.regexp_extract_all(clean_text(F.col("text")), F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * 2 / 3).cast("int")
    return benchmark_df.select(
        "item_id",
        F.array_join(F.slice(words, 1, question_length), " ").alias("question"),
        F.array_join(F.slice(words, question_length + 1, F.size(words)), " ").alias(
            "answer"
        ),
    )


@dataclass(frozen=True)
class _IndexShard:
    index: InvertedIndex
    item_of_entry: np.ndarray
    items: pa.RecordBatch


def _matches(shard: Broadcast, search: SearchConfig) -> Column:
    """Return a column of the items in one shard that match the row's ``text``."""
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a downstream filter.
    return make_sliced_udf(
        partial(_find_matches, shard, search), _MATCHES_SCHEMA
    ).asNondeterministic()(clean_text(F.col("text")))


def _materialize_matches(
    documents_df: DataFrame, shards: Iterator[Broadcast], search: SearchConfig
) -> list[DataFrame]:
    """Materialize a DataFrame of document ``key`` and ``match`` per shard. Executors hold one shard at a time."""
    key = document_key(documents_df).alias("key")
    shard_dfs = []
    for shard in shards:
        matches_df = documents_df.select(key, _matches(shard, search).alias("matches"))
        shard_dfs.append(
            materialize(matches_df.select("key", F.explode("matches").alias("match")))
        )
        shard.unpersist()
    return shard_dfs


def _broadcast_shards(items_df: DataFrame, search: SearchConfig) -> Iterator[Broadcast]:
    """Yield the index as one or more broadcast shards. BM25 statistics are global, so sharding does not affect scores."""
    texts_df = items_df.select(
        F.col("item_id").cast("long"),
        *(clean_text(F.col(field)).alias(field) for field in _ITEM_FIELDS),
    )
    hashed_df = map_slices(
        texts_df,
        "question",
        _hash_words,
        "item_id BIGINT, question ARRAY<BIGINT>, answer ARRAY<BIGINT>",
    )
    distinct_df = hashed_df.where(F.size(F.concat(*_ITEM_FIELDS)) > 1).distinct()
    items_df = materialize(
        distinct_df.withColumn("item", F.monotonically_increasing_id())
    )
    postings_df = materialize(
        _build_sections(items_df, search).mapInArrow(
            partial(_build_postings, search), _POSTINGS_SCHEMA
        )
    )
    n_terms, n_entries = postings_df.agg(
        F.sum("n"), F.round(F.sum(F.col("n") / F.col("length")))
    ).first()
    n_terms, n_entries = n_terms or 1, n_entries or 1
    postings_df = skew_aware_join(
        postings_df,
        materialize(postings_df.groupBy("term").count()),
        ["term"],
        spread_by="item",
    )
    n_shards = math.ceil(n_terms / search.shard_words)
    for shard_id in range(n_shards):
        in_shard = hash_bucket(n_shards, "item") == shard_id
        shard_items = items_df.where(in_shard).toArrow().sort_by("item")
        shard = _build_shard(
            shard_items,
            postings_df.where(in_shard).toArrow(),
            n_entries,
            n_terms / n_entries,
            search,
        )
        yield broadcast_with_code(items_df.sparkSession, shard)


def _build_sections(items_df: DataFrame, search: SearchConfig) -> DataFrame:
    """Split items into sections to index, each with its ``words`` and the minimum term count of a match (``least``)."""

    def build_section(section_id: int, words: Column, min_terms: Column) -> Column:
        return F.struct(
            F.lit(section_id).alias("section"),
            words.alias("words"),
            min_terms.alias("least"),
        )

    def min_term_count(n_words: Column) -> Column:
        """Assume the worst case: the words match as minimum-length n-grams, each with one bigram fewer than words."""
        return n_words - F.ceil(n_words / _OVERLAP_NGRAM_SIZE)

    all_words = F.concat(*_ITEM_FIELDS)
    min_words = F.lit(search.min_words)
    required_words = [
        F.ceil(search.min_overlap * F.size(field)) for field in _ITEM_FIELDS
    ]
    combined = F.array(
        build_section(
            0, all_words, min_term_count(F.least(F.size(all_words), min_words))
        )
    )
    sections = (
        build_section(
            i, F.col(field), min_term_count(F.greatest(required_words[i], min_words))
        )
        for i, field in enumerate(_ITEM_FIELDS)
    )
    per_field = F.filter(
        F.array(*sections),
        lambda section: F.size(section["words"]) >= max(search.min_words, 2),
    )
    is_short = (F.greatest(*required_words) < min_words) | (F.size(per_field) == 0)
    return items_df.select(
        "item", F.inline(F.when(is_short, combined).otherwise(per_field))
    )


def _build_shard(
    items: pa.Table,
    postings: pa.Table,
    n_entries: int,
    mean_length: float,
    search: SearchConfig,
) -> _IndexShard:
    columns = {name: postings[name].to_numpy() for name in postings.column_names}
    item_idx = np.searchsorted(items["item"].to_numpy(), columns["item"])
    chunk_keys, entry_ids = np.unique(
        item_idx << 32 | columns["piece"], return_inverse=True
    )
    weights = bm25_weights(
        columns["n"], columns["length"], columns["count"], n_entries, mean_length
    )
    item_batch = pa.record_batch(
        {name: items[name].combine_chunks() for name in ("item_id", *_ITEM_FIELDS)}
    )
    min_scores = _compute_min_scores(entry_ids, weights, columns["n"], columns["least"])
    threshold_scales = min_scores / np.maximum(min_scores, search.min_score)
    return _IndexShard(
        InvertedIndex(
            columns["term"].view(np.uint64), entry_ids, weights, threshold_scales
        ),
        chunk_keys >> 32,
        item_batch,
    )


def _compute_min_scores(
    entry_ids: np.ndarray,
    weights: np.ndarray,
    term_freqs: np.ndarray,
    min_terms: np.ndarray,
) -> np.ndarray:
    """Compute each entry's normalized score for a passage that contains only its ``min_terms`` lowest-weight terms."""
    unit_weights = weights / term_freqs
    order = np.lexsort((unit_weights, entry_ids))
    order = np.repeat(order, term_freqs[order])
    lengths = np.bincount(entry_ids[order])
    is_included = concat_ranges(np.zeros_like(lengths), lengths) < min_terms[order]
    return np.bincount(
        entry_ids[order], unit_weights[order] * is_included
    ) / np.bincount(entry_ids[order], unit_weights[order])


def _hash_words(batch: pa.RecordBatch) -> list:
    word_batches = (WordBatch.terms(batch[field]) for field in _ITEM_FIELDS)
    return [
        batch["item_id"],
        *(
            pa.ListArray.from_arrays(words.offsets, words.hashes().view(np.int64))
            for words in word_batches
        ),
    ]


def _build_postings(
    search: SearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each section's terms into equal-length chunks and compute term frequencies per chunk.

    Every valid match contains at least ``least`` terms of some chunk.
    """
    # An exact run may span two chunks, or extend into a field that is too short to have an index entry.
    min_run_terms = min(
        (search.run_words - 1) // 2, search.run_words - search.min_words
    )
    for batch in batches:
        sizes = batch["words"].value_lengths().to_numpy().astype(np.int64)
        row_idx = offsets_to_segment_ids(lengths_to_offsets(sizes - 1))
        positions = concat_ranges(np.zeros_like(sizes), sizes - 1)
        n_terms = sizes[row_idx] - 1
        chunk_ids = positions * -(-n_terms // search.piece_terms) // n_terms
        _, entry_ids, lengths = np.unique(
            row_idx << 32 | chunk_ids, return_inverse=True, return_counts=True
        )
        bigrams = window_hashes(batch["words"].flatten().to_numpy().view(np.uint64), 2)
        min_overlap_terms = -(
            -batch["least"].to_numpy()[row_idx] * lengths[entry_ids] // n_terms
        )
        columns = {
            "item": batch["item"].take(row_idx),
            "piece": chunk_ids * len(_ITEM_FIELDS)
            + batch["section"].to_numpy()[row_idx],
            "length": lengths[entry_ids],
            "least": np.maximum(np.minimum(min_overlap_terms, min_run_terms), 1),
            "term": bigrams[lengths_to_offsets(sizes)[row_idx] + positions].view(
                np.int64
            ),
        }
        term_counts = (
            pa.table(columns)
            .group_by(list(columns), use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from term_counts.rename_columns([*columns, "n"]).to_batches()


def _find_matches(shared: Broadcast, search: SearchConfig, texts: pa.Array) -> pa.Array:
    """Retrieve candidates for every passage, verify them, and keep the best match per text and item."""
    shard = shared.value
    words = WordBatch.terms(texts)
    hashes = words.hashes()
    best_matches: dict[tuple[int, int], tuple] = {}
    for start, entry_id, score in _retrieve(shard.index, words.offsets, hashes, search):
        text_idx, item_idx = int(
            np.searchsorted(words.offsets, start, "right")
        ) - 1, int(shard.item_of_entry[entry_id])
        field_hashes = [
            shard.items[field][item_idx].values.to_numpy().view(np.uint64)
            for field in _ITEM_FIELDS
        ]
        item_length = sum(map(len, field_hashes))
        end = start + 2 * search.piece_terms
        context = hashes[
            max(start - item_length, words.offsets[text_idx]) : min(
                end + item_length, words.offsets[text_idx + 1]
            )
        ]
        overlap_counts = [
            (_count_overlapping_words(field, context), len(field))
            for field in field_hashes
        ]
        n_matched = sum(
            n for n, length in overlap_counts if n >= search.min_overlap * length
        )
        if n_matched >= min(search.min_words, item_length) or _has_common_ngram(
            np.concatenate(field_hashes), context, search.run_words
        ):
            overlaps = (n / length if length else None for n, length in overlap_counts)
            best_matches[text_idx, item_idx] = max(
                best_matches.get((text_idx, item_idx), ()), (score, *overlaps)
            )
    pairs = sorted(best_matches)
    text_idx, item_idx = np.array(pairs, np.int64).reshape(-1, 2).T
    metrics = (
        pa.array([best_matches[pair][i] for pair in pairs], pa.float64())
        for i in range(len(_MATCH_METRICS))
    )
    matches = pa.StructArray.from_arrays(
        [shard.items["item_id"].take(item_idx), *metrics], ["item_id", *_MATCH_METRICS]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
    )


def _retrieve(
    index: InvertedIndex, offsets: np.ndarray, hashes: np.ndarray, search: SearchConfig
) -> list[tuple]:
    """Query the index with every passage, keyed by start offset. Passages overlap by half, so most terms are in two."""
    positions, list_ids = index.find_lists(window_hashes(hashes, 2))
    text_idx = np.searchsorted(offsets, positions, "right") - 1
    in_same_text = positions + 1 < offsets[text_idx + 1]
    positions = positions[in_same_text]
    list_ids = list_ids[in_same_text]
    text_starts = offsets[text_idx[in_same_text]]
    passage_starts = positions - (positions - text_starts) % search.piece_terms
    query_ids = np.concatenate(
        [passage_starts, np.maximum(passage_starts - search.piece_terms, text_starts)]
    )
    return index.search(query_ids, np.tile(list_ids, 2), search.min_score)


def _has_common_ngram(
    item_hashes: np.ndarray, context: np.ndarray, ngram_size: int
) -> bool:
    return not set(window_hashes(item_hashes, ngram_size).tolist()).isdisjoint(
        window_hashes(context, ngram_size).tolist()
    )


def _count_overlapping_words(word_hashes: np.ndarray, context: np.ndarray) -> int:
    """Count the words in ``word_hashes`` that are covered by an n-gram that also occurs in ``context``."""
    ngram_size = min(_OVERLAP_NGRAM_SIZE, len(word_hashes))
    if not ngram_size:
        return 0
    context_ngrams = set(window_hashes(context, ngram_size).tolist())
    starts = np.flatnonzero(
        [
            ngram in context_ngrams
            for ngram in window_hashes(word_hashes, ngram_size).tolist()
        ]
    )
    return int(
        interval_coverage_mask(starts, starts + ngram_size, len(word_hashes)).sum()
    )
