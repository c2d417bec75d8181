"""End-to-end CLI tests with Parquet input and output. All text, email addresses, passwords and turns are synthetic."""

import pytest
from pyspark.errors import AnalysisException

from skyledger.llm import cli
from skyledger.llm.encoder import resolve_tokenizer_path
from skyledger.llm.jobs import BYTE_TOKENIZER
from tests.llm.support import make_documents_df, generate_text
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a helper that runs a command in the test session and reads its output from ``tmp_path/<command>``."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command, source, *options):
        cli.main([command, f"{tmp_path}/{source}", f"{tmp_path}/{command}", *options])
        return spark.read.parquet(f"{tmp_path}/{command}")

    return run_command


def test_commands_chain_into_pipeline(spark, tmp_path, run):
    unique_text = generate_text(4, 400)
    tokenizer_args = ["--tokenizer", resolve_tokenizer_path(BYTE_TOKENIZER)]
    sensitive_text = f"{unique_text} jo@example.org password=made-up-for-this-test {generate_text(1, 60)}"
    rows = [
        (0, "short"),
        (1, generate_text(1, 150)),
        (2, generate_text(1, 150)),
        (3, generate_text(3, 150)),
        (4, sensitive_text),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/raw")
    make_df(
        spark, [(1, generate_text(3, 30))], "item_id BIGINT, text STRING"
    ).write.parquet(f"{tmp_path}/items")

    run("filter_quality", "raw")
    run("drop_near_duplicates", "filter_quality")
    run("decontaminate", "drop_near_duplicates", "--benchmark", f"{tmp_path}/items")
    run("cut_repeats", "decontaminate")
    run("redact_personal_data", "cut_repeats")
    clean_df = run("redact_secrets", "redact_personal_data")
    encoded_df, token_counts_df = (
        run(command, "redact_secrets", *tokenizer_args)
        for command in ("encode", "count_tokens")
    )
    scores_df = run("score", "redact_secrets", "--training", f"{tmp_path}/raw")

    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        rows[1],
        (4, f"{unique_text} [REDACTED] [REDACTED]"),
    ]
    assert collect_sorted_rows(encoded_df, "doc_id", "n_tokens") == collect_sorted_rows(
        token_counts_df, "doc_id", "n_tokens"
    )
    assert [
        n_unseen
        for _, (n_unseen, *_) in collect_sorted_rows(scores_df, "doc_id", "n_by_order")
    ] == [0, 2]


def test_does_not_overwrite_existing_output(spark, tmp_path, run):
    chat_log_df = make_df(
        spark,
        [(1, 0, "user", "Hi")],
        "conv_id BIGINT, turn INT, role STRING, text STRING",
    )
    chat_log_df.write.parquet(f"{tmp_path}/log")

    assert collect_sorted_rows(run("format_chat", "log"), "text") == [
        ("<|im_start|>user\nHi<|im_end|>\n",)
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("format_chat", "log")


def test_encode_requires_tokenizer(run):
    with pytest.raises(SystemExit, match="2"):
        run("encode", "raw")
