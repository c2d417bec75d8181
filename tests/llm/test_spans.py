"""Tests for span matching and redaction."""

import re
from itertools import accumulate

from pyspark.sql import functions as F

from skyledger.llm.spans import SPANS_SCHEMA, match_spans, redact, prefix_sums
from tests.support import make_df


def test_computes_prefix_sums(spark):
    arrays = [list(range(1, size + 1)) for size in (0, 1, 2, 3, 4, 5, 1000)]
    sums_df = make_df(spark, [(values,) for values in arrays], "own ARRAY<INT>").select(
        prefix_sums(F.col("own"))
    )

    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_redact_merges_overlapping_and_adjacent_spans(spark):
    cases = [
        ("😀bcdefgh\ufeffj", [(1, 5), (2, 3), (5, 6), (7, 8)], "😀#g#\ufeffj"),
        ("abc", [(0, 3)], "#"),
        ("abc", [], "abc"),
        (None, [], None),
    ]
    rows = [(text, [("any", *span) for span in spans]) for text, spans, _ in cases]

    redacted_df = make_df(spark, rows, f"text STRING, spans {SPANS_SCHEMA}").select(
        redact(F.col("text"), F.col("spans"), "#")
    )

    assert [row[0] for row in redacted_df.collect()] == [
        expected for *_, expected in cases
    ]


def test_redacts_text_with_many_matches(spark):
    text = "é12 😀 345," * 60_000
    spans = match_spans(
        F.col("text"), "[0-9]+", "number", lambda match: F.length(match) > 2
    )

    actual = (
        make_df(spark, [(text,)], "text STRING")
        .select(redact(F.col("text"), spans, "#"))
        .first()[0]
    )

    assert actual == re.sub("345", "#", text)
