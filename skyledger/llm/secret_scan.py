"""Credential detection: regex patterns for known formats, and randomness tests for unknown ones.

Uses only built-in functions and never shuffles the text. The first pass builds a histogram of grades (bucketed
p-values) over all distinct candidate tokens. The Benjamini-Hochberg procedure then derives a cutoff for each
encoding and length bucket, and a second pass applies the cutoffs. Buckets with many key-like non-secrets get a
stricter cutoff without reducing recall in the others. Duplicate tokens do not affect the cutoffs.
"""

from dataclasses import dataclass
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.evaluation import let
from skyledger.llm import randomness
from skyledger.llm.documents import clean_text, select_texts
from skyledger.llm.spans import REDACTION_MARKER, SPANS_SCHEMA, match_spans, redact

PATTERN_KINDS = ("assign", "access", "hex")
RANDOM_KIND = "random"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_KEY_PATTERN = "[0-9a-f]{16,}"
# Characters are listed explicitly because the JVM uses a lookup table for them but tests ranges sequentially.
CANDIDATE_PATTERN = f"[{ascii_letters}{digits}+/_-]{{16,}}"

# P-values are rounded up to log-scale buckets (grades), so their histogram has a bounded number of rows.
_GRADES_PER_DECADE = 20
_MAX_GRADE = 400


@dataclass(frozen=True)
class FdrConfig:
    """Thresholds for flagging tokens as random.

    ``false_discovery_rate`` bounds the fraction of flagged tokens that are actually non-random.

    A token that fails the randomness tests at ``rejection_level`` is never flagged, regardless of length, and is
    excluded from the cutoff computation. A token whose non-random p-value is at most ``acceptance_level`` is
    always flagged, so a large number of identifiers cannot mask a key. When keys are very rare, this takes
    precedence over the false discovery rate.
    """

    false_discovery_rate: float = 0.05
    rejection_level: float = 1e-6
    acceptance_level: float = 1e-4


def find_secrets(documents: DataFrame, config: FdrConfig = FdrConfig()) -> DataFrame:
    """Return each document's ``doc_id``, the ``spans`` of its secrets and its ``redacted`` text.

    Spans are sorted by start, then by kind: assign, access, hex, random. Spans of different kinds may overlap.
    An assignment's span runs from its keyword to the end of its value. Null text is treated as empty and has no
    spans. Null IDs are preserved, duplicate rows produce duplicate results, and empty input produces empty
    output. Texts and tokens are never truncated.
    """
    texts = select_texts(documents)
    with_spans = texts.withColumn(
        "spans",
        secret_spans(F.col("text"), compute_grade_cutoffs(documents, config), config),
    )
    return with_spans.select(
        "doc_id", "spans", redact(F.col("text"), F.col("spans")).alias("redacted")
    )


def redact_secrets(
    documents: DataFrame,
    config: FdrConfig = FdrConfig(),
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, preserving all rows and columns. Null text stays null."""
    grade_cutoffs = compute_grade_cutoffs(documents, config)
    spans = let(
        clean_text(F.col("text")),
        lambda text: secret_spans(text, grade_cutoffs, config),
    )
    return documents.withColumn("text", redact(F.col("text"), spans, marker))


def compute_grade_cutoffs(
    documents: DataFrame, config: FdrConfig = FdrConfig()
) -> dict[str, int]:
    """Return the minimum significant grade for each token family that has at least one significant token.

    A family is an encoding plus a half-octave length bucket, so there are at most a few hundred.
    """
    tokens = F.regexp_extract_all(
        clean_text(F.col("text")), F.lit(CANDIDATE_PATTERN), 0
    )
    # Use an outer explode: for a regular one, the optimizer adds a filter that evaluates the expression again.
    scored_tokens = documents.select(
        F.inline_outer(F.transform(tokens, lambda token: _score_token(token, config)))
    )
    grade_counts = (
        scored_tokens.where(F.col("grade").isNotNull())
        .distinct()
        .groupBy("family", "grade")
        .count()
    )
    family_window = Window.partitionBy("family")
    cumulative_fraction = F.sum("count").over(
        family_window.orderBy(F.desc("grade"))
    ) / F.sum("count").over(family_window)
    p_threshold = F.greatest(
        config.false_discovery_rate * cumulative_fraction,
        F.lit(config.acceptance_level),
    )
    significant = grade_counts.withColumn(
        "needed", F.ceil(-_GRADES_PER_DECADE * F.log10(p_threshold))
    ).where("grade >= needed")
    return dict(significant.groupBy("family").agg(F.min("needed")).collect())


def secret_spans(
    text: Column, grade_cutoffs: dict[str, int], config: FdrConfig = FdrConfig()
) -> Column:
    """Return the spans of all secrets in a non-null text, using the cutoffs from ``compute_grade_cutoffs``."""
    cutoff_map = F.map_from_arrays(
        F.lit(list(grade_cutoffs)).cast("ARRAY<STRING>"),
        F.lit(list(grade_cutoffs.values())).cast("ARRAY<INT>"),
    )

    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_significant(token: Column) -> Column:
        return let(
            _score_token(token, config),
            lambda score: score["grade"]
            >= F.try_element_at(cutoff_map, score["family"]),
        )

    def with_prefilter(may_match: Column, matched_spans: Column) -> Column:
        return F.when(may_match, matched_spans).otherwise(F.array().cast(SPANS_SCHEMA))

    spans = F.concat(
        with_prefilter(
            text.contains("=") | text.contains(":"),
            match_spans(text, ASSIGNMENT_PATTERN, "assign", has_long_value),
        ),
        with_prefilter(
            text.contains("AKIA"), match_spans(text, ACCESS_KEY_PATTERN, "access")
        ),
        match_spans(text, HEX_KEY_PATTERN, "hex"),
        match_spans(text, CANDIDATE_PATTERN, RANDOM_KIND, is_significant),
    )
    # The sort is stable, so spans with the same start stay ordered by kind.
    return F.array_sort(spans, lambda left, right: left["start"] - right["start"])


def _score_token(token: Column, config: FdrConfig) -> Column:
    """Return a struct of the token's ``hash``, ``family`` and ``grade``, or null if it matches no encoding.

    A higher grade means the token is less likely to be human-written. The grade is null if the token fails the
    randomness tests.
    """

    def compute_grade(encoding: Column, statistic: Column) -> Column:
        raw_grade = F.floor(
            -_GRADES_PER_DECADE
            * F.log10(
                randomness.p_value_non_random(token, encoding, statistic) + 1e-300
            )
        )
        is_random = randomness.p_value_random(statistic) >= config.rejection_level
        return F.when(is_random, F.least(raw_grade, F.lit(_MAX_GRADE))).cast("int")

    def build_score(encoding: Column) -> Column:
        family = F.concat_ws(
            ":", encoding, F.floor(2 * F.log2(F.octet_length(token)) + 1e-9)
        )
        grade = let(
            randomness.fisher_statistic(token, encoding),
            lambda statistic: compute_grade(encoding, statistic),
        )
        fields = (
            F.xxhash64(token).alias("hash"),
            family.alias("family"),
            grade.alias("grade"),
        )
        return F.when(encoding.isNotNull(), F.struct(*fields))

    return let(randomness.infer_encoding(token), build_score)
