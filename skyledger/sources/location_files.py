"""Parse hand-edited location lists: JSON arrays of objects with city, country, latitude, longitude and timezone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.evaluation import with_pushdown_barrier, first_non_null
from skyledger.functions.strict_json import parse_document, token_number, token_text
from skyledger.schemas import LOCATION_LIST

FIELDS = ("city", "country", "latitude", "longitude", "timezone")

_NUMERIC_FIELDS = ("latitude", "longitude")
_ENTRY_SCHEMA = ", ".join(f"{name}: VARIANT" for name in FIELDS)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``file_id`` (a hash of the path), ``file_name`` and ``body``."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
        )
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into typed ``entries``, with a ``reason`` if rejected. Any invalid entry rejects the file."""
    typed_entries = F.transform(
        parse_document(F.col("body"), _ENTRY_SCHEMA, in_array=True), _cast_entry
    )
    first_error = first_non_null(F.transform("entries", _entry_error_message))
    return files_df.select(
        "file_id", "file_name", with_pushdown_barrier(typed_entries).alias("entries")
    ).withColumn(
        "reason",
        F.when(F.col("entries").isNull(), "not a JSON array of objects").otherwise(
            first_error
        ),
    )


def explode_file_entries(validated_df: DataFrame) -> DataFrame:
    """Explode accepted files to one row per entry (1-based ``position``); a rejected file gets one at position 0."""
    is_accepted = F.col("reason").isNull()
    entries = F.when(is_accepted, F.col("entries")).otherwise(F.array(F.lit(None)))
    return validated_df.select(
        "file_id", is_accepted.alias("accepted"), F.posexplode(entries)
    ).select(
        "file_id",
        F.when(F.col("accepted"), F.col("pos") + 1).otherwise(0).alias("position"),
        "accepted",
        "col.*",
    )


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    return validated_df.where(F.col("reason").isNotNull()).select(
        "file_id", "file_name", "reason"
    )


def read_location_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the location list at ``path``. Raises ``ValueError`` if it fails validation.

    ``path`` is a single JSON file or, for lists too large for one task, a table whose name ends in ``.parquet``.
    """
    if path.rstrip("/").endswith(".parquet"):
        entries_df = spark.read.schema(LOCATION_LIST).parquet(path)
        if not entries_df.where(
            F.array_contains(F.array(*map(F.isnull, entries_df.columns)), True)
        ).isEmpty():
            raise ValueError(f"{path} is not a location list: an entry lacks a field")
        return entries_df
    validated_df = validate_files(read_files(spark, path))
    validation_results = validated_df.select("reason").take(2)
    if len(validation_results) != 1:
        raise ValueError(f"{path} must be exactly one file, and not an empty one")
    if validation_results[0].reason:
        raise ValueError(
            f"{path} is not a location list: {validation_results[0].reason}"
        )
    return explode_file_entries(validated_df).select(
        F.col("position").cast("long").alias("entry_no"), *FIELDS
    )


def _cast_entry(entry: Column) -> Column:
    return F.struct(
        *(
            (token_number if name in _NUMERIC_FIELDS else token_text)(
                entry[name]
            ).alias(name)
            for name in FIELDS
        )
    )


def _entry_error_message(entry: Column, index: Column) -> Column:
    first_null_field = F.coalesce(
        *(F.when(entry[name].isNull(), name) for name in FIELDS)
    )
    return F.concat(
        F.lit("entry "), index + 1, F.lit(" has no usable "), first_null_field
    )
