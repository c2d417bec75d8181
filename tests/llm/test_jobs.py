"""Test the jobs on the sample tables against SQL or pure Python reference implementations."""

from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from skyledger.llm import definitions, jobs
from skyledger.llm.encoder import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.llm import test_pii, test_secret_scan
from tests.support import assert_same_rows, collect_sorted_rows


def table(data_dir, name, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=[*columns]
        ).to_pylist()
    ]


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(sorted(table(sample_dir, "documents", "doc_id", "text")))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (jobs.backoff_scores, definitions.BACKOFF_SCORES_SQL),
    ],
    ids=["repeated_passages", "backoff_scores"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    with duckdb.connect(config={"threads": 4}) as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )

        assert_same_rows(
            job(spark, sample_dir).toArrow(), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("job", "plain_spans", "kinds"),
    [
        (jobs.personal_data, test_pii.plain_spans, ["email", "ip", "card", "phone"]),
        (jobs.secrets, test_secret_scan.plain_spans, ["assign", "access", "hex"]),
    ],
)
def test_span_reports_match_reference_and_ignore_plain_prose(
    spark, sample_dir, texts, job, plain_spans, kinds
):
    report_df = job(spark, sample_dir)

    assert report_df.columns == [
        "doc_id",
        *(f"n_{kind}" for kind in kinds),
        "base_sha256",
        "spans",
    ]
    for (*actual, reported_spans), (doc_id, text) in zip(
        collect_sorted_rows(report_df), texts.items(), strict=True
    ):
        expected_spans = [":".join(map(str, span)) for span in plain_spans(text)]
        counts = Counter(span.partition(":")[0] for span in expected_spans)
        assert actual == [
            doc_id,
            *(counts[kind] for kind in kinds),
            sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert set(expected_spans) <= set(reported_spans.split(","))
        assert any(map(str.isdigit, text)) or not reported_spans


def test_flags_exactly_the_documents_containing_benchmark_text(
    spark, sample_dir, texts
):
    def normalize(text):
        return "".join(filter(str.isalpha, text.casefold()))

    items = [normalize(text) for (text,) in table(sample_dir, "benchmark", "text")]

    actual = collect_sorted_rows(
        jobs.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
    )

    assert actual == [
        (doc_id, any(map(normalize(text).__contains__, items)))
        for doc_id, text in texts.items()
    ]


def test_adaptive_quality_filter_agrees_with_labels(spark, sample_dir):
    predictions = dict(
        collect_sorted_rows(
            jobs.quality_verdicts(spark, sample_dir).where("NOT base_failed"),
            "doc_id",
            "kept",
        )
    )

    confusion_matrix = Counter(
        (label, predictions[doc_id])
        for doc_id, label in table(sample_dir, "labels", "doc_id", "quality")
        if doc_id in predictions
    )

    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_fingerprints_are_hex_and_near_duplicates_share_group(spark, sample_dir):
    _, hex_fingerprints, groups = zip(
        *collect_sorted_rows(jobs.near_duplicates(spark, sample_dir)), strict=True
    )

    fingerprints = np.array([int(value, 16) for value in hex_fingerprints], np.uint64)
    assert hex_fingerprints == tuple(f"{value:016x}" for value in fingerprints)
    assert all(
        groups[a] == groups[b]
        for a, b in np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
        )
    )


def test_token_digests_match_reference_tokenizer(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_TOKENIZER))

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(np.array(ids, TOKEN_ID_DTYPE)).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    assert collect_sorted_rows(jobs.token_round_trip(spark, sample_dir)) == [
        (doc_id, *compute_digests(text)) for doc_id, text in texts.items()
    ]
