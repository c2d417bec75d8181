"""Strict JSON parsing that rejects malformed input ``from_json`` would accept. Runs entirely in the JVM."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.evaluation import let

_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Random nonce that input cannot predict. Used in the envelope's field names and as the placeholder for a bare NaN.
_NAN_NONCE = str(10**29 + secrets.randbelow(10**29))
_NAN_PLACEHOLDER = f" {_NAN_NONCE} "


def parse_document(text: Column, fields: str, *, in_array: bool = False) -> Column:
    """Parse ``text`` as exactly one JSON object with ``fields``, or one array of them; return null on any error.

    By default, ``from_json`` ignores trailing content after the first value and returns partial results for
    malformed input. Wrapping the text in a two-element array, followed by a sentinel, detects both cases.
    """
    element_schema = f"STRUCT<{fields}, seal{_NAN_NONCE}: BOOLEAN>"
    sentinel = f'{{"seal{_NAN_NONCE}":true}}'
    if in_array:
        element_schema = f"ARRAY<{element_schema}>"
        sentinel = f"[{sentinel}]"
    envelope = F.from_json(
        F.concat(F.lit(f'{{"pair{_NAN_NONCE}":['), text, F.lit(f",{sentinel}]}}")),
        f"pair{_NAN_NONCE} ARRAY<{element_schema}>, corrupt STRING",
        {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": "corrupt",
        },
    )

    def unwrap_envelope(parsed: Column) -> Column:
        pair = parsed[f"pair{_NAN_NONCE}"]
        parsed_sentinel = F.get(F.get(pair, 1), 0) if in_array else F.get(pair, 1)
        return F.when(
            parsed_sentinel[f"seal{_NAN_NONCE}"] & parsed["corrupt"].isNull(),
            F.get(pair, 0),
        )

    return let(envelope, unwrap_envelope)


def replace_nan_with_placeholder(text: Column) -> Column:
    """Replace every NaN with a placeholder, which ``token_number`` and ``token_text`` convert back.

    The parser's ``allowNonNumericNumbers`` option is unsuitable because it also accepts infinities.
    """
    return F.replace(text, F.lit("NaN"), F.lit(_NAN_PLACEHOLDER))


def token_number(token: Column) -> Column:
    """Extract a quoted or unquoted number from a JSON VARIANT value; return null for any other value."""

    def parse_number(text: Column) -> Column:
        is_number = text.rlike(_DECIMAL_PATTERN) | (
            F.schema_of_variant(token) == "DOUBLE"
        )
        return F.when(text == _NAN_NONCE, float("nan")).when(
            is_number, text.try_cast("double")
        )

    return let(token.try_cast("string"), parse_number)


def token_numbers(tokens: Column) -> Column:
    """Convert an array of JSON VARIANT values to numbers; return null if any non-null element is not numeric."""

    def validate(numbers: Column) -> Column:
        unparsed = F.zip_with(
            tokens,
            numbers,
            lambda token, number: F.when(number.isNull(), token.try_cast("string")),
        )
        return F.when(F.forall(unparsed, lambda text: text.isNull()), numbers)

    return let(F.transform(tokens, token_number), validate)


def token_text(token: Column) -> Column:
    """Extract a string from a JSON VARIANT value; return null for any other value."""
    text = F.replace(token.cast("string"), F.lit(_NAN_PLACEHOLDER), F.lit("NaN"))
    return F.when(F.schema_of_variant(token) == "STRING", text)
