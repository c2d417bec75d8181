"""Test repeated passage removal against a brute-force reference that indexes every word window."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import recompression
from skyledger.llm.arrays import find_run_starts, mix64
from skyledger.llm.substrings import remove_repeated_passages
from skyledger.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
    tokenize_words,
)
from tests.support import get_query_plan, collect_sorted_rows


def compute_reference_removal(rows, width):
    def enumerate_windows(words):
        return enumerate(
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id_by_window |= {
            window: doc_id for _, window in enumerate_windows(tokenize_words(text))
        }
    for doc_id, text in rows:
        words = tokenize_words(text)
        duplicate_starts = [
            start
            for start, window in enumerate_windows(words)
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        yield doc_id, len(words), len(removed_positions), " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )


def generate_overlapping_documents(count):
    """Yield documents built from slices of a few shared sources, including single-word runs and periodic sequences."""
    rng = random.Random(count)
    sources = [
        generate_text(1, 300).split(),
        generate_text(904, 70).split(),
        ["la"] * 200,
        ["a", "b", "c"] * 60,
    ]
    sources.append(rng.choices("xy", k=300))
    for doc_id in rng.sample(range(800), count):
        words = []
        for source in rng.choices(sources, k=rng.randint(1, 3)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.choice([20, 49, 50, 51, 120])] + [
                f"own{doc_id}"
            ] * (doc_id % 2)
        yield doc_id, rng.choice([" ", "\n", " \t "]).join(words)


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=120), st.integers(1, 50), st.integers(0, 6))
def test_window_symbol_is_independent_of_context(words, width, levels):
    hashes = mix64(np.array(words, np.uint64))
    windows = (hashes[start : start + width] for start in range(len(words) - width + 1))

    isolated_symbols = [
        recompression.window_symbols(window, width, levels).item() for window in windows
    ]

    assert (
        recompression.window_symbols(hashes, width, levels).tolist() == isolated_symbols
    )


def test_symbols_reach_top_level_form_few_runs_and_ignore_chunk_size(monkeypatch):
    hashes = mix64(np.arange(20_000, dtype=np.uint64))
    symbols = recompression.window_symbols(hashes, 50, 4)
    monkeypatch.setattr(recompression, "_CHUNK_WORDS", 777)

    assert np.array_equal(recompression.window_symbols(hashes, 50, 4), symbols)
    assert (symbols >> 60 == 4).mean() > 0.9
    assert len(find_run_starts(symbols)) < len(hashes) / 14


def test_handles_edge_case_rows_and_shuffles_text_once(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *generate_overlapping_documents(150),
        (950, generate_text(908, 40_000)),
        (951, generate_text(905, 70)),
        (951, generate_text(905, 70)),
    ]

    result_df = remove_repeated_passages(materialize(make_documents_df(spark, rows)))

    assert sort_nulls_last(map(tuple, result_df.collect())) == sort_nulls_last(
        compute_reference_removal(rows, 50)
    )
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("text:string>") == 1
    assert "NestedLoop" not in get_query_plan(result_df)


@pytest.mark.usefixtures("as_if_large")
def test_salting_hot_symbols_preserves_results(spark):
    rows = list(generate_overlapping_documents(60))

    assert collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows), 9, levels=1)
    ) == sort_nulls_last(compute_reference_removal(rows, 9))


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
