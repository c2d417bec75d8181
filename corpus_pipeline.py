"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory. Every stage except the last preserves the document schema.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.filesystem import FileSystem
from skyledger.llm import bpe, decontamination, quality, secret_scan, simhash
from skyledger.llm.encoder import resolve_tokenizer_path
from skyledger.llm.jobs import WORD_TOKENIZER, read_table, token_digests
from skyledger.llm.spans import REDACTION_MARKER
from skyledger.scratch import cleaning_up, new_scratch_path, new_run_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group.
    """
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates: the one with the smallest id, even if that row is repeated.

    Null and empty texts count as duplicates of each other.
    """
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows of documents that contain an item from the benchmark table. Null and empty texts are kept."""
    benchmark_items = decontamination.build_completion_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark_items)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a marker and update ``n_chars``. Rows without secrets are unchanged; none are dropped."""
    n_chars = F.when(
        F.col("text").contains(REDACTION_MARKER), F.length("text")
    ).otherwise(F.col("n_chars"))
    return secret_scan.redact_secrets(docs).withColumn("n_chars", n_chars)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token ``ids``, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens.
    """
    encoded_df = bpe.encode(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), round_trip=True
    )
    return encoded_df.select("doc_id", "n_tokens", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output as Parquet.

    Output is written to ``output_dir``, or by default to a new directory in shared scratch space. A
    ``<stage>.json`` manifest records each completed stage. Rerunning with the same ``output_dir`` skips those
    stages, so use a new one if the documents have changed. Raises ``ValueError`` if ``output_dir`` was used for
    a different data directory. A stage's intermediate tables are deleted as soon as its output is written.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, output_root)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        manifest_path = f"{output_root}/{name}.json"
        if not fs.exists(manifest_path):
            stage_dir = new_run_path(spark, f"{output_root}/{name}", name)
            with cleaning_up():
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
            fs.publish_text(
                manifest_path, json.dumps({"source": str(sf_dir), "result": stage_dir})
            )
        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["source"] != str(sf_dir):
            raise ValueError(
                f"{output_root} holds the results for {manifest['source']}, not for {sf_dir}"
            )
        docs = spark.read.parquet(manifest["result"])
    return docs
