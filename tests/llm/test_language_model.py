"""Test n-gram scores against a recursive reference implementation of Stupid Backoff."""

import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex

from skyledger.llm import language_model
from skyledger.llm.language_model import BackoffConfig, score_documents
from skyledger.llm.words import WordBatch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import get_query_plan, collect_sorted_rows


def compute_reference_scores(rows, config):
    tokenized_docs = [
        regex.findall(r"[漢字]|[\p{L}\p{M}\p{N}]+", (text or "").lower())
        for _, text in rows
    ]
    orders = range(1, config.order + 1)
    counts_per_doc = [
        Counter(
            tuple(words[i : i + n]) for n in orders for i in range(len(words) - n + 1)
        )
        for words in tokenized_docs
    ]
    corpus_counts = sum(counts_per_doc, Counter())
    n_corpus_words = sum(map(len, tokenized_docs))

    def score_ngram(ngram, doc_counts, n_other_words):
        if not ngram:
            return 1 / n_other_words
        if corpus_counts[ngram] == doc_counts[ngram]:
            return config.backoff * score_ngram(ngram[1:], doc_counts, n_other_words)
        return (corpus_counts[ngram] - doc_counts[ngram]) / (
            corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            if ngram[1:]
            else n_other_words
        )

    for (doc_id, _), words, doc_counts in zip(
        rows, tokenized_docs, counts_per_doc, strict=True
    ):
        ngrams = (
            tuple(words[max(end - config.order, 0) : end])
            for end in range(1, len(words) + 1)
        )
        n_other_words = max(n_corpus_words - len(words), 1)
        yield doc_id, len(words), sum(
            math.log10(score_ngram(ngram, doc_counts, n_other_words))
            for ngram in ngrams
        )


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(),
        BackoffConfig(order=5, block_words=300, partition_ngrams=9000),
        BackoffConfig(order=1),
    ],
)
def test_handles_edge_case_rows_across_block_and_partition_sizes(spark, model):
    rows = [
        (doc_id, generate_text(doc_id % 25, 10 + 3 * doc_id)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS

    actual = collect_sorted_rows(score_documents(make_documents_df(spark, rows), model))

    expected = sort_nulls_last(compute_reference_scores(rows, model))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])
    assert all(
        sum(by_order) == n and (perplexity is None) == (n == 0)
        for _, n, _, by_order, perplexity in actual
    )


@pytest.mark.parametrize(("max_fan_out", "hops"), [(5, 2), (3, 3)])
def test_multi_hop_shuffle_preserves_scores(spark, max_fan_out, hops):
    rows = [
        (doc_id, generate_text(doc_id % 25, 10 + 3 * doc_id)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS[:-2]
    config = BackoffConfig(
        block_words=200, partition_ngrams=500, max_fan_out=max_fan_out
    )

    scores_df = score_documents(make_documents_df(spark, rows), config)

    assert (
        scores_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("FlatMapCoGroupsInArrow")
        == hops
    )
    assert "NestedLoop" not in get_query_plan(scores_df)
    expected = sort_nulls_last(compute_reference_scores(rows, config))
    assert [row[2] for row in collect_sorted_rows(scores_df)] == pytest.approx(
        [row[2] for row in expected]
    )


@pytest.mark.parametrize(
    ("partitions", "hops"), [(1, 1), (8192, 1), (8193, 2), (20_000_000, 2), (10**9, 3)]
)
def test_range_widths_respect_max_fan_out(partitions, hops):
    widths = language_model._compute_range_widths(64, partitions, 8192)

    assert len(widths) == hops
    assert all(
        -(-wider // narrower) <= 8192 for wider, narrower in pairwise([2**63, *widths])
    )
    assert -(-(2**63) // widths[-1]) >= partitions


@pytest.mark.parametrize(
    "model",
    [
        BackoffConfig(),
        BackoffConfig(block_words=200, partition_ngrams=500, max_fan_out=5),
    ],
)
def test_scores_against_separate_training_corpus(spark, model):
    training_rows = [
        (doc_id, generate_text(doc_id, 80)) for doc_id in range(12)
    ] + EDGE_CASE_ROWS[:4]
    rows = [
        (doc_id, generate_text(doc_id + 8, 60)) for doc_id in range(8)
    ] + EDGE_CASE_ROWS[:-2]

    actual = collect_sorted_rows(
        score_documents(
            make_documents_df(spark, rows),
            model,
            make_documents_df(spark, training_rows),
        )
    )

    expected = sort_nulls_last(
        next(compute_reference_scores([row, *training_rows], model)) for row in rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])


def test_words_with_colliding_hash_prefixes_are_counted_separately(spark):
    words = [f"w{i}" for i in range(500_000)]
    hash_prefixes = WordBatch.between_spaces(pa.array(words)).hashes() >> 32
    order = np.argsort(hash_prefixes)
    collision_index = np.flatnonzero(np.diff(hash_prefixes[order]) == 0)[0]

    scores_df = score_documents(
        make_documents_df(
            spark,
            [
                (1, words[order[collision_index]]),
                (2, words[order[collision_index + 1]]),
            ],
        )
    )

    assert collect_sorted_rows(scores_df, "doc_id", "n_by_order") == [
        (1, [1, 0, 0, 0]),
        (2, [1, 0, 0, 0]),
    ]


def test_only_ngrams_and_their_counts_are_shuffled(spark):
    plan = get_query_plan(
        score_documents(make_documents_df(spark, [(1, "one two"), (2, "one two")]))
    )

    exchanges = [node for node in plan.split("\n\n") if "hashpartitioning" in node]
    assert len(exchanges) == 2
    assert not any("documents#" in node for node in exchanges)


def test_key_compression_is_lossless_and_near_entropy_bound():
    deltas = np.random.default_rng(1).exponential(2**43, 14_000).astype(np.uint64)

    compressed = language_model._compress_columns(deltas, np.ones_like(deltas))

    assert language_model._decompress_columns(
        pa.scalar(compressed), 2, len(deltas)
    ).tolist() == [deltas.tolist(), [1] * len(deltas)]
    assert 8 * len(compressed) / len(deltas) < 43 + math.log2(math.e) + 0.5


def test_handles_empty_training_corpus(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "one two"), (2, "one two")]),
        training=make_documents_df(spark, []),
    )

    assert collect_sorted_rows(scores_df, "doc_id", "n_by_order") == [
        (1, [2, 0, 0, 0]),
        (2, [2, 0, 0, 0]),
    ]


def test_shuffled_words_have_higher_perplexity(spark):
    words = generate_text(1, 200).split()
    rows = enumerate(
        [
            " ".join(words),
            " ".join(words),
            " ".join(random.Random(1).sample(words, len(words))),
        ]
    )

    (_, original_perplexity), _, (_, shuffled_perplexity) = collect_sorted_rows(
        score_documents(make_documents_df(spark, rows)), "doc_id", "perplexity"
    )

    assert 50 * original_perplexity < shuffled_perplexity


def test_handles_empty_input_and_null_text(spark):
    assert score_documents(make_documents_df(spark, [])).isEmpty()
    assert collect_sorted_rows(
        score_documents(make_documents_df(spark, [(1, None)]))
    ) == [(1, 0, 0.0, [0, 0, 0, 0], None)]
