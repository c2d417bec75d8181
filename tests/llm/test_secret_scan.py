"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import randomness
from skyledger.llm.secret_scan import (
    compute_grade_cutoffs,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_nulls_last
from tests.support import make_df, get_query_plan, collect_sorted_rows

IDENTIFIER_WORDS = "get user account email address create table partition reader writer stream batch default context".split()


def key(rng, encoding, length):
    return "".join(rng.choices(randomness.ENCODINGS[encoding], k=length))


def generate_identifier(rng, n_words=6):
    return rng.choice(["", "_", "/"]).join(
        map(str.title, rng.choices(IDENTIFIER_WORDS, k=n_words))
    ) + str(rng.randrange(9))


def plain_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_secret_patterns_match_reference(spark):
    rng = random.Random(5)
    fragments = [
        *"=: \"'😀\nſ",
        "token",
        "API_key",
        "Secret=",
        "AKIA",
        "X7" * 4,
        "0a1b2c3d",
        "tokén",
        "passwd: ",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]

    actual = collect_sorted_rows(
        find_secrets(make_documents_df(spark, enumerate(texts))), "doc_id", "spans"
    )

    pattern_spans = [
        [tuple(span) for span in spans if span.kind != "random"] for _, spans in actual
    ]
    assert pattern_spans == list(map(plain_spans, texts))
    assert {span.kind for _, spans in actual for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_distinguishes_random_keys_from_identifiers(spark):
    rng = random.Random(7)
    keys = [
        key(rng, encoding, rng.choice([32, 40, 64]))
        for encoding in randomness.ENCODINGS
        for _ in range(100)
    ]
    tokens = keys + [generate_identifier(rng, rng.randint(3, 9)) for _ in range(1500)]

    rows = find_secrets(
        make_documents_df(spark, enumerate(f"é {token}." for token in tokens))
    ).collect()

    flagged_ids = [
        row.doc_id
        for row in rows
        if ("random", 2, 2 + len(tokens[row.doc_id])) in map(tuple, row.spans)
    ]
    true_positives = sum(doc_id < len(keys) for doc_id in flagged_ids)
    assert true_positives > 0.9 * len(keys)
    assert true_positives > 0.95 * len(flagged_ids)


def test_checks_randomness_over_full_length_of_long_token(spark):
    blob = key(random.Random(1), "base64", 300_000)

    result_df = find_secrets(
        make_documents_df(
            spark, [(1, blob), (2, blob[:-9000] + "".join(sorted(blob[-9000:])))]
        )
    )

    assert [
        ("random", 0, 300_000) in map(tuple, spans)
        for _, spans in collect_sorted_rows(result_df, "doc_id", "spans")
    ] == [True, False]


def test_key_like_identifiers_raise_cutoff_only_for_their_token_family(spark):
    rng = random.Random(9)
    keys = [key(rng, "base62", length) for length in (24, 70) for _ in range(60)]
    identifiers = [
        re.sub("[_/]", "", generate_identifier(rng, 9))[:24] for _ in range(2000)
    ]

    baseline_cutoffs, mixed_cutoffs = (
        compute_grade_cutoffs(make_documents_df(spark, enumerate(tokens)))
        for tokens in (keys, keys + identifiers)
    )

    assert mixed_cutoffs.get("base62:9", 1000) > baseline_cutoffs["base62:9"]
    assert mixed_cutoffs["base62:12"] == baseline_cutoffs["base62:12"]


def generate_short_keys(rng):
    return [
        key(rng, "base62", length)
        for length in (16, 20, 24, 32, 40)
        for _ in range(100)
    ]


def get_redaction_mask(spark, tokens):
    redacted_df = redact_secrets(
        make_documents_df(spark, enumerate(tokens)), marker="#"
    )
    return np.array(
        [text == "#" for _, text in collect_sorted_rows(redacted_df, "doc_id", "text")]
    )


@pytest.mark.parametrize(
    "name",
    ["getUserAccountName2", "CreateDefaultPartitionReader7", "kJOIN_TYPE_LEFT_OUTER"],
)
def test_frequent_identifier_does_not_reduce_key_recall(spark, name):
    keys = generate_short_keys(random.Random(13))

    baseline_mask, skewed_mask = (
        get_redaction_mask(spark, keys + [name] * copies)
        for copies in (1, len(keys) // 2)
    )

    assert (skewed_mask[: len(keys)] == baseline_mask[: len(keys)]).all()
    assert skewed_mask[: len(keys)].reshape(5, -1).mean(axis=1).min() >= 0.95
    assert not skewed_mask[len(keys) :].any()


def test_detects_short_keys_among_many_distinct_identifiers(spark):
    rng = random.Random(15)
    keys = generate_short_keys(rng)
    identifiers = [
        re.sub("[_/]", "", generate_identifier(rng, 12))[: rng.choice([20, 24, 32])]
        for _ in range(20_000)
    ]

    is_redacted = get_redaction_mask(spark, keys + identifiers)

    assert is_redacted[: len(keys)].reshape(5, -1).mean(axis=1).min() >= 0.9
    assert is_redacted[len(keys) :].sum() <= 0.05 * is_redacted.sum()


def test_rejected_tokens_do_not_affect_cutoffs(spark):
    keys = generate_short_keys(random.Random(17))
    padded_tokens = [f"Aa{i:020}" for i in range(2000)]

    baseline_cutoffs, mixed_cutoffs = (
        compute_grade_cutoffs(make_documents_df(spark, enumerate(tokens)))
        for tokens in (keys, keys + padded_tokens)
    )

    assert mixed_cutoffs == baseline_cutoffs


def test_randomness_tests_are_calibrated_and_detect_target_patterns(spark):
    rng = random.Random(11)
    non_random_tokens = [
        "05Az" * 15,
        "aeiou" * 12,
        "".join(sorted(key(rng, "base62", 60))),
    ]
    tokens_df = make_df(
        spark,
        [
            (token,)
            for token in non_random_tokens
            + [key(rng, "base62", 60) for _ in range(800)]
        ],
        "t STRING",
    )

    p_values = np.array(
        [
            row[0]
            for row in tokens_df.select(
                randomness.p_values(F.col("t"), F.lit("base62"))
            ).collect()
        ]
    )

    assert max(p_values[0, 0], p_values[1, 1], p_values[2, 2], p_values[2, 3]) < 1e-6
    assert (p_values[3:] < 0.1).mean(axis=0) == pytest.approx(0.1, abs=0.04)


def test_handles_edge_case_rows_without_python_udf_or_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, (1, "é" * 200_000 + " token = 'made-up-value-1'")]
    documents_df = make_documents_df(spark, rows)

    secrets_df, redacted_df = find_secrets(documents_df), redact_secrets(
        documents_df, marker="#"
    )

    assert [
        (doc_id, tuple(*spans))
        for doc_id, spans in collect_sorted_rows(secrets_df, "doc_id", "spans")
        if spans
    ] == [(1, ("assign", 200_001, 200_025))]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_nulls_last(
        [*EDGE_CASE_ROWS, (1, "é" * 200_000 + " #'")]
    )
    assert (secrets_df.count(), redacted_df.columns) == (
        len(rows),
        documents_df.columns,
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_query_plan(secrets_df) + get_query_plan(redacted_df),
    )
    assert find_secrets(make_documents_df(spark, [])).isEmpty()
