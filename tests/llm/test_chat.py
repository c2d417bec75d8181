"""Tests for conversation snapshot deduplication and ChatML formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from skyledger.llm.chat import format_conversations
from skyledger.scratch import materialize
from tests.support import make_df, collect_sorted_rows


def make_chat_log_df(spark, rows):
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("slot", "part", "position", "length", "n_copies")
    }
    return make_df(
        spark, rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
    ).withColumns(conflicting_columns)


def format_chatml(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_only_maximal_conversations_across_parts(spark):
    rng = random.Random(3)
    conversations = {
        conv_id: [
            (("user", "assistant")[turn % 2], rng.choice("aab"))
            for turn in range(rng.randint(1, 8))
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, conv_id + 3 * turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    expected = [
        (
            conv_id,
            start // 3,
            list(conversations.values()).count(turns),
            format_chatml(turns[start : start + 3]),
        )
        for conv_id, turns in conversations.items()
        if not any(
            other[: len(turns)] == turns and (other != turns or other_id < conv_id)
            for other_id, other in conversations.items()
        )
        for start in range(0, len(turns), 3)
    ]

    result_df = format_conversations(
        make_chat_log_df(spark, rng.sample(rows * 2, 2 * len(rows))), part_turns=3
    )

    assert 20 < len({row[0] for row in expected}) < 100
    assert (
        collect_sorted_rows(result_df, "conv_id", "part", "n_copies", "text")
        == expected
    )


def test_formats_edge_case_rows_and_marks_training_spans(spark):
    long_text = "é😀 " * 100_000
    rows = [
        (1, None, "assistant", long_text),
        (1, 0, "assistant", "no <|im_end|> here"),
        (1, 0, "user", None),
        (1, 5, None, ""),
        (None, 0, "user", "lost"),
    ]

    (result,) = format_conversations(make_chat_log_df(spark, rows)).collect()

    answers = ["no < |im_end|> here", long_text]
    assert result.text == format_chatml(
        [
            ("user", ""),
            ("assistant", answers[0]),
            ("unknown", ""),
            ("assistant", answers[1]),
        ]
    )
    assert [result.text[span.start : span.end] for span in result.trained_spans] == [
        f"{a}<|im_end|>" for a in answers
    ]


@pytest.mark.parametrize("part_turns", [2, 4, 1024])
def test_deduplicates_repeated_rows_and_snapshots_ending_on_part_boundary(
    spark, part_turns
):
    turns = [("user", "a"), ("assistant", "b"), ("user", "c"), ("assistant", "d")]
    rows = [
        (length, turn, *message)
        for length in (1, 2, 3, 4)
        for turn, message in enumerate(turns[:length])
    ]

    result_df = format_conversations(
        make_chat_log_df(spark, rows + [(9, 0, "user", "again")] * 500),
        part_turns=part_turns,
    )

    expected = [
        (4, start // part_turns, format_chatml(turns[start : start + part_turns]))
        for start in range(0, 4, part_turns)
    ]
    assert collect_sorted_rows(result_df, "conv_id", "part", "text") == [
        *expected,
        (9, 0, format_chatml([("user", "again")])),
    ]


def test_aggregated_turns_are_not_reshuffled(spark):
    result_df = format_conversations(
        materialize(
            make_chat_log_df(
                spark, [(conv_id, 0, "user", str(conv_id)) for conv_id in range(9)]
            )
        )
    )

    assert len(result_df.collect()) == 9
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("Exchange hashpartitioning") == 2


def test_handles_empty_input(spark):
    assert format_conversations(make_chat_log_df(spark, [])).isEmpty()
