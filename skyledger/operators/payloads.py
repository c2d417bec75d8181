"""Parsing of the weather service's JSON responses into long-format measurements.

A body contains ``latitude``, ``longitude``, ``timezone`` and a ``daily`` object with a ``time`` array of dates
and one parallel array per variable. The location is always identified from the request, never from the body.
An invalid body is flagged in the ``verdict`` column instead of raising, so it cannot block other payloads.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, VariantType

from skyledger.functions.evaluation import with_pushdown_barrier, first_non_null, let
from skyledger.functions.strict_json import (
    replace_nan_with_placeholder,
    parse_document,
    token_number,
    token_numbers,
    token_text,
)
from skyledger.variables import STANDARD_CODES

# Payload-level validation statuses, stored in the ``verdict`` column.
FETCH_ERROR = "fetch_error"
MALFORMED = "malformed"
LENGTH_MISMATCH = "length_mismatch"
VALID = "valid"

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def deduplicate_payloads(payloads_df: DataFrame) -> DataFrame:
    """Deduplicate redelivered payloads by ``payload_id``."""
    return payloads_df.dropDuplicates(["payload_id"])


def parse_raw_payloads(payloads_df: DataFrame) -> DataFrame:
    """Parse each body into typed columns and add its validation status as ``verdict``.

    The columns are ``latitude``, ``longitude``, ``timezone``, ``days`` and ``arrays``, which holds the values of
    the standard variables in ``STANDARD_CODES`` order. They are meaningful only for valid payloads. For a length
    mismatch, ``bad_variable``, ``found_length`` and ``expected_length`` describe the first array whose length
    differs from that of ``days``.
    """

    def check_array_length(values: Column, index: Column) -> Column:
        details = F.struct(
            F.get(F.lit(list(STANDARD_CODES)), index).alias("bad_variable"),
            F.size(values).alias("found_length"),
            F.size("days").alias("expected_length"),
        )
        return F.when(F.size(values) != F.size("days"), details)

    has_missing_fields = F.exists("arrays", lambda values: values.isNull())
    for name in ("latitude", "longitude", "timezone", "days"):
        has_missing_fields |= F.col(name).isNull()
    error_status = F.when(F.col("error").isNotNull(), FETCH_ERROR).when(
        has_missing_fields, MALFORMED
    )
    status = F.coalesce(
        error_status,
        F.when(F.col("_mismatch").isNull(), VALID).otherwise(LENGTH_MISMATCH),
    )
    return (
        payloads_df.withColumn(
            "_body", with_pushdown_barrier(_parse_body(F.col("body")))
        )
        .select(*payloads_df.columns, "_body.*")
        .withColumn(
            "_mismatch",
            F.when(
                error_status.isNull(),
                first_non_null(F.transform("arrays", check_array_length)),
            ),
        )
        .select("*", status.alias("verdict"), "_mismatch.*")
        .drop("_mismatch")
    )


def filter_valid_payloads(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(F.col("verdict") == VALID)


def variable_array_columns() -> list[Column]:
    """Split a parsed payload's ``arrays`` into one column per standard variable code."""
    return [
        F.get("arrays", index).alias(code) for index, code in enumerate(STANDARD_CODES)
    ]


def explode_days(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode to one row per 1-based array ``position``, with its ``date`` and one column per standard code."""
    return (
        parsed_df.select(
            *passthrough_cols, F.col("days").alias("date"), *variable_array_columns()
        )
        .select(*passthrough_cols, F.posexplode(F.arrays_zip("date", *STANDARD_CODES)))
        .select(*passthrough_cols, (F.col("pos") + 1).alias("position"), "col.*")
    )


def explode_to_long(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Unpivot to one row per ``position`` and ``variable``, with ``date`` and ``value``. Null values are kept."""
    return explode_days(parsed_df, *passthrough_cols).unpivot(
        [*passthrough_cols, "position", "date"],
        list(STANDARD_CODES),
        "variable",
        "value",
    )


def extract_extra_arrays(body: Column, codes: Sequence[str]) -> Column:
    """Extract the ``daily`` arrays named in ``codes``, with their elements as VARIANT values.

    Codes may contain any character and may differ only in case, so the parsed fields are accessed by position.
    """
    daily_schema = StructType(
        [StructField(code, ArrayType(VariantType())) for code in codes]
    )
    positional_schema = StructType(
        [
            StructField(f"_{index}", ArrayType(VariantType()))
            for index in range(len(codes))
        ]
    )
    fields = F.from_json(body, StructType([StructField("daily", daily_schema)]))[
        "daily"
    ].cast(positional_schema)
    return let(
        fields,
        lambda parsed: F.array(*(parsed[name] for name in positional_schema.names)),
    )


def _parse_body(body: Column) -> Column:
    """Parse numbers as DOUBLE, falling back to VARIANT only for the rare body where that fails."""

    def flatten_document(document: Column) -> Column:
        daily = document["daily"]
        fields = F.struct(
            document["latitude"].alias("latitude"),
            document["longitude"].alias("longitude"),
            token_text(document["timezone"]).alias("timezone"),
            _parse_iso_dates(daily["time"]).alias("days"),
            F.array(*(daily[code] for code in STANDARD_CODES)).alias("arrays"),
        )
        return F.when(daily.isNotNull(), fields)

    def cast_numeric_fields(fields: Column) -> Column:
        return (
            fields.withField("latitude", token_number(fields["latitude"]))
            .withField("longitude", token_number(fields["longitude"]))
            .withField("arrays", F.transform(fields["arrays"], token_numbers))
        )

    parsed_as_double = let(
        parse_document(body, _build_body_schema("DOUBLE")), flatten_document
    )
    parsed_as_variant = let(
        parse_document(
            replace_nan_with_placeholder(body), _build_body_schema("VARIANT")
        ),
        flatten_document,
    )
    return F.coalesce(parsed_as_double, let(parsed_as_variant, cast_numeric_fields))


def _build_body_schema(numeric_type: str) -> str:
    array_fields = ", ".join(
        f"{code}: ARRAY<{numeric_type}>" for code in STANDARD_CODES
    )
    daily_type = f"STRUCT<time: ARRAY<STRING>, {array_fields}>"
    return f"latitude: {numeric_type}, longitude: {numeric_type}, timezone: VARIANT, daily: {daily_type}"


def _parse_iso_dates(date_strings: Column) -> Column:
    """Parse an array of strings into dates. Return null unless every element is a valid YYYY-MM-DD date."""
    dates = F.transform(
        date_strings,
        lambda text: F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")),
    )
    return let(
        dates,
        lambda parsed: F.when(F.forall(parsed, lambda day: day.isNotNull()), parsed),
    )
