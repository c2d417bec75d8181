"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row spans counts count group kept ids tree edits fingerprint leader limits text_hash n_words _salt"

_SYLLABLES = (
    "an",
    "bel",
    "co",
    "der",
    "é",
    "fin",
    "ga",
    "hö",
    "is",
    "lu",
    "mar",
    "ne",
    "or",
    "the",
    "vi",
)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


# Nulls, blank strings, duplicate rows, one id with two texts, characters of every UTF-8 length and very long texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\v\f\r "),
    (903, "one"),
    (None, generate_text(904, 70)),
    (None, None),
    (905, generate_text(905, 70)),
    (905, generate_text(905, 70)),
    (905, generate_text(906, 70)),
    (-907, "\ufeffÉTÉ\xa0été 😀 漢字 e\u0301 \x00 İß x\r\n" * 9),
    (908, generate_text(908, 40_000)),
    (909, "x" * 70_000),
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows, adding ``CONFLICTING_COLUMNS``."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return make_df(spark, padded_rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS.split()}
    )


def sort_nulls_last(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: tuple((value is None, value) for value in row))
