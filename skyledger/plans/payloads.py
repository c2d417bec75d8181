"""Jobs that process raw weather service responses. Payloads that landed more than once are deduplicated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.payloads import (
    VALID,
    deduplicate_payloads,
    filter_valid_payloads,
    parse_raw_payloads,
    explode_to_long,
    variable_array_columns,
)
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import new_run_path
from skyledger.sources.inputs import read_input

_VALIDATION_COLUMNS = ("verdict", "bad_variable", "found_length", "expected_length")


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid payloads as typed records with one array column per variable."""
    return filter_valid_payloads(_read_parsed_payloads(spark, data_dir)).select(
        "payload_id",
        *PLACE_KEY,
        "latitude",
        "longitude",
        "timezone",
        "days",
        *variable_array_columns()
    )


def validate_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each payload and write it with its raw body to the ``shelf=valid`` or ``shelf=quarantine`` partition."""
    run_path = new_run_path(spark, output_dir, "validated-payloads")
    payloads = deduplicate_payloads(read_input(spark, data_dir, "weather_payloads"))
    validated = parse_raw_payloads(payloads).select(
        *payloads.columns, *_VALIDATION_COLUMNS
    )
    partition_value = F.when(F.col("verdict") == VALID, "valid").otherwise("quarantine")
    validated.withColumn("shelf", partition_value).sortWithinPartitions(
        "shelf"
    ).write.partitionBy("shelf").parquet(run_path)
    return (
        spark.read.schema(validated.schema)
        .parquet(run_path)
        .select("payload_id", *PLACE_KEY, *_VALIDATION_COLUMNS)
    )


def payloads_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the valid payloads to one row per day and variable, including null values."""
    return explode_to_long(
        filter_valid_payloads(_read_parsed_payloads(spark, data_dir)),
        "payload_id",
        *PLACE_KEY
    ).select("payload_id", "position", "variable", *PLACE_KEY, "date", "value")


def _read_parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_raw_payloads(
        deduplicate_payloads(read_input(spark, data_dir, "weather_payloads"))
    )
