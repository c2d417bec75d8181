"""Test quality counts against a Python reference, and per-group thresholds. All low-quality text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import quality, quantile_sketch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
    tokenize_words,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows


def compute_reference_counts(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


@pytest.mark.usefixtures("as_if_large")
def test_counts_match_reference_on_edge_case_rows(spark):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(["a ", "a ", "é# ", "\n", "\r\n", " \n"], k=n)))
        for n in range(200)
    ]

    quality_df = quality.assess_quality(make_documents_df(spark, rows))

    actual = collect_sorted_rows(
        quality_df, "doc_id", *quality.COUNT_COLUMNS[:5], "base_failed", "kept"
    )
    assert [row[:-1] for row in actual] == sort_nulls_last(
        (doc_id, *compute_reference_counts(text)) for doc_id, text in rows
    )
    assert not any(base_failed and kept for *_, base_failed, kept in actual)


def test_thresholds_adapt_per_group(spark):
    def generate_pipe_delimited_text(seed):
        return generate_text(seed, 100).replace(" ", " | ")

    valid_rows = [(n, generate_text(n, 100), "en", "books") for n in range(500)]
    valid_rows += [
        (1000 + n, generate_pipe_delimited_text(n), "xx", None) for n in range(120)
    ]
    valid_rows.append(
        (2000, generate_pipe_delimited_text(0), "xx", "too small to count")
    )
    invalid_text_by_rule = {
        "symbols": generate_pipe_delimited_text(1),
        "capitals": generate_text(2, 100).upper(),
        "stutters": " ".join(
            word for word in generate_text(3, 40).split() for _ in range(3)
        ),
        "word_length": " ".join(word * 5 for word in generate_text(4, 100).split()),
        "punctuation": generate_text(5, 100).replace(" ", "?! "),
        "duplicate_lines": "".join(
            f"{generate_text(n, 12)}\nhome\nback\ntop\n" for n in range(20)
        ),
    }
    documents_df = make_documents_df(
        spark,
        valid_rows
        + [
            (-1 - n, text, "en", "books")
            for n, text in enumerate(invalid_text_by_rule.values())
        ],
    )

    rejected_rows = collect_sorted_rows(
        quality.assess_quality(documents_df).where("NOT kept"), "doc_id", "broken_rules"
    )
    filtered_df = quality.drop_low_quality(documents_df)

    assert all(
        rule in failed_rules
        for rule, (_, failed_rules) in zip(
            invalid_text_by_rule, reversed(rejected_rows), strict=True
        )
    )
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        documents_df.columns,
        [row[:1] for row in valid_rows],
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df)


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(3).lognormal(size=5000)
    values_df = make_df(
        spark,
        [("all", n % 7, value) for n, value in enumerate(values)],
        "one STRING, part INT, v DOUBLE",
    )

    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, ["one", "part"], "v"), ["one"]
    )

    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["one"], low=0.01, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.01, 0.5, 0.99], method="inverted_cdf")
    assert list(estimates[1:]) == pytest.approx(
        [5000, *exact], rel=quantile_sketch.RELATIVE_ERROR
    )


def test_handles_empty_input(spark):
    assert quality.assess_quality(make_documents_df(spark, [])).isEmpty()
