"""Compare incremental token counts after edits with a full re-encode of the edited text."""

import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.token_counts import apply_edits, count_tokens
from skyledger.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows

EDITS_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, replacement: STRING>>"
FUZZ_FRAGMENTS = [
    *"  \n\n\t'sé😀7.\xa0\u0301<",
    "ll",
    " the",
    " word",
    "<|endoftext|>",
    generate_text(1, 30),
]


def make_token_counter(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_incremental_counts_match_full_encode_after_random_edits(spark, tokenizer_file):
    rng = random.Random(4)
    token_count = make_token_counter(tokenizer_file)
    texts = [
        "".join(rng.choices(FUZZ_FRAGMENTS, k=rng.randrange(120))) for _ in range(200)
    ]
    counts_df = count_tokens(make_documents_df(spark, enumerate(texts)), tokenizer_file)

    for _ in range(2):
        counts_before, edits = [token_count(text) for text in texts], [
            [] for _ in texts
        ]
        for doc_id in rng.choices(range(len(texts)), k=2500):
            start = rng.randint(0, len(texts[doc_id]))
            end = start + rng.choice([0, 0, 1, 2, 9, 300])
            replacement = "".join(rng.sample(FUZZ_FRAGMENTS, rng.randrange(4)))
            edits[doc_id].append((start, end, replacement))
            texts[doc_id] = texts[doc_id][:start] + replacement + texts[doc_id][end:]
        edits_df = make_df(
            spark, enumerate(edits), f"doc_id BIGINT, edits {EDITS_SCHEMA}"
        )
        counts_df = materialize(
            apply_edits(counts_df.join(edits_df, "doc_id"), tokenizer_file)
        )

        expected = [
            (doc_id, text, counts_before[doc_id], token_count(text))
            for doc_id, text in enumerate(texts)
        ]
        assert (
            collect_sorted_rows(
                counts_df, "doc_id", "text", "n_tokens_before", "n_tokens"
            )
            == expected
        )


def test_handles_edge_case_rows_and_edits(spark, tokenizer_file):
    edits_json = """[{"start": -5, "replacement": "A "}, null, {"end": 3, "replacement": "ignored"},
                {"start": 1, "end": 2}, {"start": 999999999, "end": 0, "replacement": " Z"}]"""
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    token_count = make_token_counter(tokenizer_file)

    counts_df = count_tokens(
        documents_df.withColumn("mine", F.from_json(F.lit(edits_json), EDITS_SCHEMA)),
        tokenizer_file,
        edits="mine",
    )

    actual = collect_sorted_rows(
        counts_df, "doc_id", "n_tokens_before", "n_tokens", "reencoded_chars"
    )
    assert [row[:3] for row in actual] == sort_nulls_last(
        (doc_id, token_count(text), token_count(f"A{text or ''} Z"))
        for doc_id, text in EDGE_CASE_ROWS
    )
    assert next(row[3] for row in actual if row[0] == 908) < 600
    assert "Exchange" not in get_query_plan(counts_df)
    assert count_tokens(make_documents_df(spark, []), tokenizer_file).isEmpty()
