"""Quality rules with thresholds derived from the corpus, since typical values vary by language and source.

Metrics are computed for every document, each signal is summarized in a quantile sketch per language and source,
and the Tukey fences derived from each group's quartiles are joined back. A group with too few documents falls back
to the merged sketch of its language, or of the whole corpus.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm import quantile_sketch
from skyledger.llm.arrays import (
    count_per_segment,
    interval_coverage_mask,
    lengths_to_offsets,
    combine_hashes,
    to_byte_buffer,
    window_hashes,
)
from skyledger.llm.documents import clean_text, make_sliced_udf
from skyledger.llm.words import WordBatch
from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "#*$%&|<>"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_punctuation",
    "n_stutters",
)

# The word count at which a ratio's sampling variance equals the true variance between documents.
_NOISY_WORDS = 100
_SYMBOL, _PUNCTUATION, _CAPITAL, _CONTINUATION = range(1, 5)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is a floor on the interquartile range (IQR) for low-variance groups."""

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def value(self, counts: Column) -> Column:
        return counts[self.numerator] / F.greatest(counts[self.denominator], F.lit(1))


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", 0.025),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.12),
    QualitySignal("capitals", "n_capitals", "word_chars", 0.05),
    QualitySignal("punctuation", "n_punctuation", "word_chars", 0.03),
    QualitySignal("stutters", "n_stutters", "n_words", 0.04),
)


@dataclass(frozen=True)
class TukeyFences:
    """Outlier bounds ``width`` IQRs beyond the quartiles, computed for groups of at least ``min_documents``."""

    width: float = 4.0
    min_documents: int = 100


def assess_quality(
    documents: DataFrame, fences: TukeyFences = TukeyFences()
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``broken_rules`` for each document.

    A document fails the base checks if it is too short or too repetitive. It also fails if any signal is outside
    its group's fences; a value exactly on a fence passes. Null or empty text has no words and fails. A null
    ``lang`` or ``source`` is a valid group key. Duplicate rows are each counted and get the same result, and empty
    input returns no rows. Metrics are computed over the full text.
    """
    metrics = materialize(compute_metrics(documents, F.col("doc_id").cast("long")))
    assessed = apply_quality_rules(
        metrics, thresholds(build_signal_sketches(metrics), fences)
    )
    return assessed.select("doc_id", "counts.*", "base_failed", "kept", "broken_rules")


def drop_low_quality(
    documents: DataFrame, fences: TukeyFences = TukeyFences()
) -> DataFrame:
    """Return the full rows that pass ``assess_quality``. Metrics are computed twice to avoid shuffling the text."""
    limits = thresholds(build_signal_sketches(compute_metrics(documents)), fences)
    return (
        apply_quality_rules(
            compute_metrics(documents, F.struct("*").alias("row")), limits
        )
        .where("kept")
        .select("row.*")
    )


def compute_metrics(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return ``passthrough_cols``, the ``group`` key and the ``counts`` struct for each document."""
    counts_udf = make_sliced_udf(
        _compute_text_counts, ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS)
    )
    # Marked non-deterministic only to stop filter pushdown from duplicating the UDF call.
    counts = counts_udf.asNondeterministic()(clean_text(F.col("text")))
    group = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return documents.select(
        *passthrough_cols, group.alias("group"), counts.alias("counts")
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``signal``. Sketches from separate batches can be unioned."""
    values = F.array(*(signal.value(F.col("counts")) for signal in QUALITY_SIGNALS))
    exploded = metrics.select("group", F.posexplode(values).alias("signal", "value"))
    return quantile_sketch.build_sketches(exploded, ["group", "signal"], "value")


def thresholds(sketches: DataFrame, fences: TukeyFences = TukeyFences()) -> DataFrame:
    """Return the ``limits`` for each ``group``, in signal order: both quartiles and the ``margin`` beyond them.

    Each group rolls up into three scopes, the prefixes of its key: corpus, language, and language plus source.
    The most specific scope with enough documents is used.
    """
    scopes = F.array(*(F.slice("group", 1, size) for size in range(3)))
    scoped_sketches = materialize(sketches).withColumn("scope", F.explode(scopes))
    key_cols = ["scope", "signal"]
    quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(scoped_sketches, key_cols), key_cols, low=0.25, high=0.75
    )
    min_iqr = F.lit([signal.least_spread for signal in QUALITY_SIGNALS])[
        F.col("signal")
    ]
    margin = fences.width * F.greatest(F.col("high") - F.col("low"), min_iqr)
    limits = (
        quartiles.where(
            (F.col("count") >= fences.min_documents) | (F.size("scope") == 0)
        )
        .groupBy("scope")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("signal", "low", "high", margin.alias("margin"))
                )
            ).alias("limits")
        )
    )
    candidate_limits = skew_aware_join(
        scoped_sketches.select("group", "scope").distinct(),
        materialize(limits),
        ["scope"],
        spread_by="group",
    )
    return candidate_limits.groupBy("group").agg(
        F.max_by("limits", F.size("scope")).alias("limits")
    )


def apply_quality_rules(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept``. ``broken_rules`` is empty for groups without limits."""
    counts = F.col("counts")
    n_words = counts["n_words"]
    noise_factor = F.sqrt(1 + _NOISY_WORDS / F.greatest(n_words, F.lit(1)))

    def flag_violation(index: int, signal: QualitySignal) -> Column:
        value = signal.value(counts)
        limit = F.col("limits")[index]
        excess = (
            F.greatest(value - limit["high"], limit["low"] - value)
            if signal.two_sided
            else value - limit["high"]
        )
        return F.when(excess > limit["margin"] * noise_factor, signal.name)

    base_failed = (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )
    broken_rules = F.array_compact(
        F.array(
            *(
                flag_violation(*indexed_signal)
                for indexed_signal in enumerate(QUALITY_SIGNALS)
            )
        )
    )
    # Salt skewed groups by partition id, since their rows may be identical or contain unhashable columns.
    return (
        skew_aware_join(
            metrics,
            materialize(limits),
            ["group"],
            spread_by=F.spark_partition_id(),
            how="left",
        )
        .withColumns({"base_failed": base_failed, "broken_rules": broken_rules})
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .drop("limits")
    )


def _compute_text_counts(texts: pa.Array) -> pa.StructArray:
    words = WordBatch.between_spaces(texts)
    hashes = words.hashes()
    data, offsets = to_byte_buffer(texts)
    byte_classes = _build_byte_class_table().take(data)
    n_symbols, n_punctuation, n_capitals, n_continuation_bytes = (
        count_per_segment(byte_classes == byte_class, offsets)
        for byte_class in (_SYMBOL, _PUNCTUATION, _CAPITAL, _CONTINUATION)
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    bigram_doc_indices, bigram_starts = words.windows(2)
    counts = {
        "n_words": words.counts,
        "word_chars": np.diff(
            lengths_to_offsets(words.ends - words.starts)[words.offsets]
        )
        - n_continuation_bytes,
        "n_symbols": n_symbols,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words, hashes),
        "n_lines": n_lines,
        "n_capitals": n_capitals,
        "n_punctuation": n_punctuation,
        "n_stutters": np.bincount(
            bigram_doc_indices[hashes[bigram_starts] == hashes[bigram_starts + 1]],
            minlength=len(texts),
        ),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNT_COLUMNS], COUNT_COLUMNS
    )


def _build_byte_class_table() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[list(string.punctuation.encode())] = _PUNCTUATION
    classes[list(SYMBOLS.encode())] = _SYMBOL
    classes[list(string.ascii_uppercase.encode())] = _CAPITAL
    classes[0x80:0xC0] = _CONTINUATION
    return classes


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    doc_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    distinct_line_doc_indices = np.unique(doc_indices << 32 | line_ids) >> 32
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        distinct_line_doc_indices, minlength=len(texts)
    )


def _count_repeat_words(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by a ``REPEAT_WINDOW``-word n-gram that occurs more than once in it."""
    doc_indices, starts = words.windows(REPEAT_WINDOW)
    keys = combine_hashes(
        window_hashes(hashes, REPEAT_WINDOW)[starts], doc_indices.astype(np.uint64)
    )
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    return count_per_segment(
        interval_coverage_mask(
            repeat_starts, repeat_starts + REPEAT_WINDOW, len(words)
        ),
        words.offsets,
    )
