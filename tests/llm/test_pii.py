"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import pii
from skyledger.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from skyledger.llm.pii_candidates import (
    PREFILTER_PATTERN,
    find_candidate_spans,
    find_strict_spans,
)
from skyledger.llm.pii_examples import generate_synthetic_examples
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, sort_nulls_last
from tests.support import get_query_plan, collect_sorted_rows

FUZZ_FRAGMENTS = [
    *"a@.+ -_(0é:",
    "1.2",
    "255.",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+49 30",
    "b.c",
    " dot ",
    "[at]",
]
FUZZ_TEXT_STRATEGY = st.lists(st.sampled_from(FUZZ_FRAGMENTS), max_size=25).map("".join)


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit(generate_synthetic_examples(spark))


def plain_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit << i % 2, 10))
                for i, digit in enumerate(extract_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (
            "email",
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        (
            "card",
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(value),
        ),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(FUZZ_TEXT_STRATEGY)
def test_linear_time_patterns_match_reference_and_prefilter_has_no_false_negatives(
    text,
):
    assert list(find_strict_spans(text)) == plain_spans(text)
    assert re.search(PREFILTER_PATTERN, text) or not [
        *find_strict_spans(text),
        *find_candidate_spans(text),
    ]


def test_precision_and_recall_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, first_seed=10**6).collect()
    true_spans = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }

    rows = pii.find_personal_data(
        make_documents_df(spark, enumerate(example.text for example in examples)), model
    ).collect()

    detected_spans = {
        (row.doc_id, *span[:3]): span.certain for row in rows for span in row.spans
    }
    classifier_spans = {span for span, certain in detected_spans.items() if not certain}
    assert len(classifier_spans) > len(true_spans) / 2
    assert len(classifier_spans & true_spans) > 0.97 * len(classifier_spans)
    assert len(true_spans & detected_spans.keys()) > 0.97 * len(true_spans)


def test_redacts_ambiguous_matches_by_context_and_standard_formats_always(spark, model):
    cases = {
        "😀 Please call 4155550132 today.": "😀 Please call # today.",
        "Your order 4155550132 left on 2024-03-15.": "Your order 4155550132 left on 2024-03-15.",
        "Ask jo [at] example [dot] org or jo@example.org.": "Ask # or #.",
        "We met at example.org in 1998.": "We met at example.org in 1998.",
        "Version 192.0.2.1 talks to 2001:db8::7 only.": "Version # talks to # only.",
        "Pay with 3782 822463 10005 or ring (415) 555-0132.": "Pay with # or ring #.",
    }

    result_df = pii.find_personal_data(
        make_documents_df(spark, enumerate(cases)), model
    )

    assert [
        text.replace("[REDACTED]", "#")
        for _, text in collect_sorted_rows(result_df, "doc_id", "redacted")
    ] == [*cases.values()]
    assert "Exchange" not in get_query_plan(result_df)


def test_handles_edge_case_rows(spark, model):
    long_prefix = "a" * 200_000 + "@ " + "7" * 200_000 + " "
    result_df = pii.find_personal_data(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (1, long_prefix + "jo@example.org")]
        ),
        model,
    )

    expected = [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS] + [
        (1, long_prefix + "[REDACTED]")
    ]
    assert collect_sorted_rows(result_df, "doc_id", "redacted") == sort_nulls_last(
        expected
    )
    assert pii.find_personal_data(make_documents_df(spark, []), model).isEmpty()


def test_fit_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="true and false"):
        pii.fit(generate_synthetic_examples(spark, 0))


def test_boosted_trees_learn_xor_and_platt_scaling_recovers_coefficients():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 3))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > -0.5)
    noisy_labels = rng.random(6000) < sigmoid(2 * features[:, 2] - 1)

    assert (
        (BoostedTrees.fit(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.95
    assert fit_platt_scaling(features[:, 2], noisy_labels) == pytest.approx(
        [2, -1], abs=0.15
    )
