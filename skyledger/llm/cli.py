"""Apply one operator to a Parquet table of documents or chat turns and write the result to a new directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.llm import (
    bpe,
    chat,
    decontamination,
    language_model,
    pii,
    quality,
    secret_scan,
    simhash,
    substrings,
    token_counts,
)
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.scratch import cleaning_up
from skyledger.session import build_session


def filter_quality(rows: DataFrame) -> DataFrame:
    """Keep documents that meet the quality thresholds for their language and source."""
    return quality.drop_low_quality(rows)


def drop_near_duplicates(rows: DataFrame) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(rows)


def cut_repeats(rows: DataFrame) -> DataFrame:
    """Remove long passages that already appear in an earlier document."""
    return substrings.remove_repeated_passages(rows)


def decontaminate(rows: DataFrame, benchmark: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    items_df = rows.sparkSession.read.parquet(benchmark)
    if not {"question", "answer"} <= set(items_df.columns):
        items_df = decontamination.build_completion_items(items_df)
    return decontamination.drop_contaminated(rows, items_df)


def redact_personal_data(rows: DataFrame, labelled: str | None = None) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with a placeholder, and list their spans."""
    spark = rows.sparkSession
    model = pii.fit(
        spark.read.parquet(labelled) if labelled else generate_synthetic_examples(spark)
    )
    return pii.find_personal_data(rows, model).withColumnRenamed("redacted", "text")


def redact_secrets(rows: DataFrame) -> DataFrame:
    """Replace credentials with a placeholder."""
    return secret_scan.redact_secrets(rows)


def score(rows: DataFrame, training: str | None = None) -> DataFrame:
    """Compute each document's perplexity."""
    return language_model.score_documents(
        rows, training=rows.sparkSession.read.parquet(training) if training else None
    )


def encode(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each text as token ids."""
    return bpe.encode(rows, tokenizer)


def count_tokens(rows: DataFrame, tokenizer: str) -> DataFrame:
    """Count each document's tokens, and store the tree used to recount them incrementally after edits."""
    return token_counts.count_tokens(rows, tokenizer)


def format_chat(rows: DataFrame) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one."""
    return chat.format_conversations(rows)


COMMANDS = (
    filter_quality,
    drop_near_duplicates,
    cut_repeats,
    decontaminate,
    redact_personal_data,
    redact_secrets,
    score,
    encode,
    count_tokens,
    format_chat,
)

_OPTION_HELP = {
    "benchmark": "a table of item_id with question and answer, or with text",
    "labelled": "a table of text and true spans to learn from, in place of invented examples",
    "training": "a table of documents to count n-grams in, in place of the input",
    "tokenizer": "a file of the tokenizers library",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command, input_path, output_path = (
        options.pop(name) for name in ("command", "input", "output")
    )
    spark = build_session(f"skyledger-{command.__name__}")
    with cleaning_up():
        command(spark.read.parquet(input_path), **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a Parquet file or folder")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option in list(inspect.signature(command).parameters.values())[1:]:
            subparser.add_argument(
                f"--{option.name}",
                required=option.default is not None,
                help=_OPTION_HELP[option.name],
            )
    return parser
