"""Column expressions for spans: arrays of (kind, start, end), with zero-based code point offsets and an exclusive end.

All expressions use only built-in functions and run in near-linear time regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.evaluation import let

SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
REDACTION_MARKER = "[REDACTED]"

_UTF32_BOM = b"\x00\x00\xfe\xff"


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with a Hillis-Steele scan, doubling the stride each step."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    return let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int")), arr, scan_step
        ),
    )


def match_spans(
    text: Column,
    pattern: str,
    kind: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of ``pattern``, optionally filtered by ``predicate`` on their text."""

    def build_spans(matches: Column, keep_mask: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(F.lit(kind), end - F.length(match), end),
        )
        filtered_spans = F.filter(
            spans.cast(SPANS_SCHEMA), lambda _, index: keep_mask[index]
        )
        return F.when(F.array_contains(keep_mask, True), filtered_spans).otherwise(
            F.array().cast(SPANS_SCHEMA)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.transform(matches, predicate or (lambda _: F.lit(True))),
            lambda keep_mask: build_spans(matches, keep_mask),
        ),
    )


def redact(text: Column, spans: Column, marker: str = REDACTION_MARKER) -> Column:
    """Replace each contiguous range covered by spans with one ``marker``. Text without spans is unchanged."""

    def replace_spans(span_array: Column, utf32: Column) -> Column:
        # With starts and ends sorted independently, the uncovered text lies exactly between each end and the next start.
        gap_starts = F.array_prepend(F.sort_array(span_array["end"]), 0)
        gap_ends = F.array_append(
            F.sort_array(span_array["start"]), (F.octet_length(utf32) / 4).cast("int")
        )
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: F.struct(start.alias("at"), (end - start).alias("n")),
        )
        retained_gaps = F.filter(
            gaps,
            lambda gap, index: (gap["n"] > 0)
            | (index == 0)
            | (index == F.size(span_array)),
        )
        fragments = F.transform(
            retained_gaps,
            lambda gap: F.substring(utf32, gap["at"] * 4 + 1, gap["n"] * 4),
        )
        decoded = F.transform(
            fragments,
            lambda fragment: F.decode(F.concat(F.lit(_UTF32_BOM), fragment), "UTF-32"),
        )
        return F.array_join(decoded, marker)

    # A fixed-width encoding allows constant-time indexing, whereas UTF-8 would be rescanned from the start for each span.
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    return let(
        spans,
        lambda arr: F.when(
            F.size(arr) > 0, let(utf32_text, lambda utf32: replace_spans(arr, utf32))
        ).otherwise(text),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        ),
        ",",
    )


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")
