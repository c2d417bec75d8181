"""Jobs that apply each operator to a data directory, which stores every table as ``<name>.parquet``.

The jobs report on every row. Instead of texts, spans and ids, they return counts and SHA-256 digests, which are
cheap to store and to compare between runs. Call the operators directly to get the full output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
)
from skyledger.llm.encoder import resolve_tokenizer_path
from skyledger.llm.pii_candidates import PII_KINDS
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.llm.spans import count_spans_of_kind, format_spans

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one as ChatML, with the spans to train on."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the standard-format matches, plus all spans."""
    pii_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents"),
        pii.fit(generate_synthetic_examples(spark)),
    )
    return _build_span_report(
        pii_df.withColumn("base", F.filter("spans", lambda span: span["certain"])),
        PII_KINDS,
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of the known-pattern matches, plus all spans."""
    secrets_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    pattern_spans = F.filter(
        "spans", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return _build_span_report(
        secrets_df.withColumn("base", pattern_spans), secret_scan.PATTERN_KINDS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag contaminated documents and list the benchmark items they match."""
    items_df = decontamination.build_completion_items(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.detect_contamination(
        read_table(spark, data_dir, "documents"), items_df
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it meets the thresholds for its language and source."""
    quality_df = quality.assess_quality(read_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "broken_rules"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are removed from each document as duplicates of earlier ones, with a digest of the rest."""
    deduplicated_df = substrings.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the decoded text."""
    documents_df = read_table(spark, data_dir, "documents")
    decoded_df = bpe.encode(
        documents_df,
        tokenizer_file or resolve_tokenizer_path(WORD_TOKENIZER),
        round_trip=True,
    )
    return decoded_df.select("doc_id", "n_tokens", *token_digests())


def token_digests() -> list[Column]:
    return [
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram backoff model built from all other documents (leave-one-out)."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"))


def _build_span_report(spans_df: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    base_spans = F.col("base")
    return spans_df.select(
        "doc_id",
        *(count_spans_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
