"""Shared helpers for document operators.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators select only the columns they need,
so extra columns never cause name collisions. A null text is treated as empty. Ids may be null or duplicated:
results are joined back on both id and text, and every input row produces one output row.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.arrays import iter_slice_bounds, slice_batches
from skyledger.operators.skew import broadcast_if_small
from skyledger.scratch import materialize


def clean_text(text: Column) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def document_key(documents_df: DataFrame) -> Column:
    """Build a non-null join key that is equal only for rows with the same id and text hash."""
    return F.struct(
        documents_df["doc_id"].cast("long").alias("doc_id"),
        F.hash(documents_df["text"].cast("string")).alias("text_hash"),
    )


def select_texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        F.col("doc_id").cast("long"), clean_text(F.col("text")).alias("text")
    )


def select_keyed_texts(documents_df: DataFrame) -> DataFrame:
    return documents_df.select(
        document_key(documents_df).alias("key"), clean_text(F.col("text")).alias("text")
    )


def exclude_documents(documents_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the documents whose ``key`` is in ``excluded_df``, preserving all columns."""
    keys_df = materialize(excluded_df.select("key").distinct())
    return documents_df.join(
        broadcast_if_small(keys_df),
        document_key(documents_df) == keys_df["key"],
        "left_anti",
    )


def map_slices(
    df: DataFrame, column: str, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to Arrow batches sliced to bound the size of ``column``. It must return the columns of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column):
            yield pa.record_batch(func(batch), schema=arrow_schema)

    return df.mapInArrow(run, schema)


def make_sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded slices of a string or binary column."""

    @F.arrow_udf(return_type)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for start, end in iter_slice_bounds(values):
                yield func(values[start:end])

    return run
