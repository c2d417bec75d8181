"""Test retrieval against brute-force scoring, and detection of benchmark leaks injected into synthetic text."""

from dataclasses import replace

import numpy as np
import pytest

from skyledger.llm.decontamination import (
    SearchConfig,
    build_completion_items,
    detect_contamination,
    drop_contaminated,
)
from skyledger.llm.wand import FULL_SCORE, InvertedIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_nulls_last,
    generate_text,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows

BENCHMARK_ITEMS_SCHEMA = "item_id BIGINT, question STRING, answer STRING"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.6])
def test_block_max_wand_finds_all_scores_above_threshold(threshold):
    rng = np.random.default_rng(2)
    frequency = 1 / np.arange(1, 201) ** 0.8
    weights = (rng.random((700, 200)) < frequency) * rng.random((700, 200))
    query_mask = rng.random((300, 200)) < 2 * frequency
    entries, terms = np.nonzero(weights)
    index = InvertedIndex(
        terms.astype(np.uint64) << 50, entries, weights[entries, terms]
    )
    queries, query_terms = np.nonzero(query_mask)
    positions, posting_lists = index.find_lists(query_terms.astype(np.uint64) << 50)

    hits = index.search(queries[positions], posting_lists, threshold)

    scores = (
        query_mask
        @ np.ceil(FULL_SCORE * weights / weights.sum(axis=1, keepdims=True)).T
    )
    matching_pairs = np.argwhere(scores >= round(threshold * FULL_SCORE))
    expected = [
        (query, entry, min(scores[query, entry] / FULL_SCORE, 1))
        for query, entry in matching_pairs
    ]
    assert sorted(hits) == expected != []


def test_detects_leaks_despite_position_formatting_and_edits(spark):
    items = [
        (n, generate_text(n, 12 + 9 * n), generate_text(499 - n, 6)) for n in range(20)
    ]
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    edited_text = " ".join(
        "changed" if i % 9 == 4 else word
        for i, word in enumerate(item_texts[5].split())
    )
    rows = [
        (n, f"{generate_text(100 + n, 7 * n)} {text} {generate_text(200, n)}")
        for n, text in enumerate(item_texts)
    ]
    rows += [
        (20, item_texts[3].upper().replace(" ", "!!\n")),
        (21, f"{generate_text(21, 30_000)} {edited_text}".split(" ", 400)[-1]),
        (22, f"{items[4][1]} {generate_text(300, 50)}"),
        (23, f"{item_texts[1]} {generate_text(301, 300)} {item_texts[2]}"),
        (24, f"{generate_text(302, 50)} {items[6][2]}"),
        (25, " ".join(sorted(item_texts[7].split()))),
        *((n, generate_text(1000 + n, 400)) for n in range(30, 130)),
    ]
    documents_df = make_documents_df(spark, rows)
    benchmark_df = make_df(spark, items, BENCHMARK_ITEMS_SCHEMA)

    matches_by_doc = dict(
        collect_sorted_rows(
            detect_contamination(documents_df, benchmark_df).where("contaminated"),
            "doc_id",
            "matches",
        )
    )

    expected = {n: [n] for n in range(20)} | {20: [3], 21: [5], 22: [4], 23: [1, 2]}
    assert {
        doc_id: [match.item_id for match in matches]
        for doc_id, matches in matches_by_doc.items()
    } == expected
    assert [tuple(matches_by_doc[doc_id][0])[2:] for doc_id in (19, 22)] == [
        (1, 1),
        (1, 0),
    ]
    sharded_df = detect_contamination(
        documents_df, benchmark_df, replace(SearchConfig(), shard_words=900)
    ).where("contaminated")
    assert dict(collect_sorted_rows(sharded_df, "doc_id", "matches")) == matches_by_doc


def find_leaked_item_ids(spark, excerpts, items):
    rows = [
        (
            n,
            f"{generate_text(700 + n, 11 * n)} before {text} after {generate_text(800, 40)}",
        )
        for n, text in enumerate(excerpts)
    ]
    result_df = detect_contamination(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_ITEMS_SCHEMA)
    )
    return [
        ids for _, ids in collect_sorted_rows(result_df, "doc_id", "matches.item_id")
    ]


def test_detects_answer_without_question(spark):
    sizes = [(14, 8), (16, 8), (40, 19), (60, 8), (125, 9), (700, 12)]
    items = [
        (n, generate_text(n, question_len), generate_text(50 + n, answer_len))
        for n, (question_len, answer_len) in enumerate(sizes)
    ]

    assert find_leaked_item_ids(spark, [answer for *_, answer in items], items) == [
        [n] for n in range(len(items))
    ]


def test_detects_half_of_question_regardless_of_term_frequency(spark):
    shared_prefix = generate_text(1, 12)
    items = [
        (n, f"{shared_prefix} {generate_text(10 + n, 12)}", generate_text(50 + n, 5))
        for n in range(20)
    ]

    assert find_leaked_item_ids(
        spark, [shared_prefix, generate_text(1, 11)], items
    ) == [list(range(20)), []]


def test_detects_long_exact_match_regardless_of_overlap_ratio(spark):
    words = generate_text(1, 1000).split()
    items = [(1, " ".join(words[:667]), " ".join(words[667:]))]
    excerpts = [
        words[100:400],
        *(words[start : start + 32] for start in range(0, 968, 13)),
    ]

    leaked_ids = find_leaked_item_ids(
        spark, map(" ".join, [words[100:131], *excerpts]), items
    )

    assert leaked_ids == [[], *[[1]] * len(excerpts)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(shard_words=20)], ids=["whole", "sharded"]
)
def test_handles_edge_case_rows(spark, search):
    item_rows = [
        (1, generate_text(905, 30)),
        (1, generate_text(905, 30)),
        (None, generate_text(904, 30)),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    benchmark_df = build_completion_items(
        make_df(spark, item_rows, "item_id BIGINT, text STRING")
    )

    decontaminated_df = drop_contaminated(documents_df, benchmark_df, search)

    assert decontaminated_df.columns == documents_df.columns
    contaminated_texts = (generate_text(904, 70), generate_text(905, 70))
    assert collect_sorted_rows(decontaminated_df, "doc_id", "text") == sort_nulls_last(
        row for row in EDGE_CASE_ROWS if row[1] not in contaminated_texts
    )


@pytest.mark.usefixtures("as_if_large")
def test_filters_many_contaminated_documents_in_single_pass(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id % 2, 40)) for doc_id in range(20)]
    )
    benchmark_df = make_df(
        spark, [(1, generate_text(1, 20), None)], BENCHMARK_ITEMS_SCHEMA
    )

    decontaminated_df = drop_contaminated(documents_df, benchmark_df)
    unflagged_df = detect_contamination(documents_df, benchmark_df).where(
        "NOT contaminated"
    )

    for result_df in (decontaminated_df, unflagged_df):
        assert collect_sorted_rows(result_df, "doc_id") == [
            (doc_id,) for doc_id in range(0, 20, 2)
        ]
        assert "Exchange" not in get_query_plan(result_df)
        assert get_query_plan(result_df).count(") ArrowEvalPython") == 1


@pytest.mark.usefixtures("as_if_large")
def test_duplicate_rows_get_matches_from_all_shards(spark):
    items = [(n, generate_text(n, 20), None) for n in range(6)]
    documents_df = make_documents_df(
        spark,
        [(None, " ".join(question for _, question, _ in items))] * 30 + [(1, None)],
    )

    result_df = detect_contamination(
        documents_df,
        make_df(spark, items, BENCHMARK_ITEMS_SCHEMA),
        SearchConfig(shard_words=60),
    )

    assert collect_sorted_rows(result_df, "doc_id", "matches.item_id") == [
        (1, []),
        *[(None, list(range(6)))] * 30,
    ]


def test_handles_empty_inputs(spark):
    result_df = detect_contamination(
        make_documents_df(spark, EDGE_CASE_ROWS),
        make_df(spark, [], BENCHMARK_ITEMS_SCHEMA),
    )

    assert collect_sorted_rows(result_df, "contaminated", "matches") == [
        (False, [])
    ] * len(EDGE_CASE_ROWS)
    assert detect_contamination(
        make_documents_df(spark, []),
        make_df(spark, [(1, generate_text(1, 20), None)], BENCHMARK_ITEMS_SCHEMA),
    ).isEmpty()
