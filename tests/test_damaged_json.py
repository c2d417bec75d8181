"""Fuzz tests comparing Spark validation with Python's JSON parser on randomly corrupted synthetic documents."""

import json
import random
import re
from datetime import date

from skyledger import schemas
from skyledger.operators import payloads
from skyledger.sources import location_files
from skyledger.variables import STANDARD_CODES
from tests.support import (
    make_response_body,
    make_df,
    make_payload_row,
    collect_sorted_rows,
)

FUZZ_FRAGMENTS = [
    *'{}[],:"\\ \n\t0-.e+xé',
    "null",
    "true",
    "NaN",
    '"1"',
    "[]",
    "{}",
    "//",
    "",
]


def generate_corrupted_texts(originals, count):
    rng = random.Random(13)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.choice(
                [0, len(text), *(match.end() for match in re.finditer(r"[\W\d]", text))]
            )
            text = (
                text[:start]
                + rng.choice(FUZZ_FRAGMENTS)
                + text[start + rng.choice([0, 0, 1, 1, 3, 5]) :]
            )
        yield text


def is_number(value):
    if isinstance(value, str):
        return re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", value) is not None
    return type(value) in (int, float)


def get_expected_status(text):
    try:
        document = json.loads(text)
        days, *arrays = (document["daily"][name] for name in ("time", *STANDARD_CODES))
        well_formed = (
            is_number(document["latitude"])
            and is_number(document["longitude"])
            and isinstance(document["timezone"], str)
            and all(isinstance(array, list) for array in (days, *arrays))
            and all(date.fromisoformat(day).isoformat() == day for day in days)
            and all(
                value is None or is_number(value) for array in arrays for value in array
            )
        )
    except (ValueError, KeyError, TypeError):
        well_formed = False
    if not well_formed:
        return "malformed"
    return (
        "valid"
        if all(len(array) == len(days) for array in arrays)
        else "length_mismatch"
    )


def is_location_list(text):
    try:
        entries = json.loads(text, parse_constant=int)
        return isinstance(entries, list) and all(
            (
                is_number(entry[name])
                if name.endswith("itude")
                else isinstance(entry[name], str)
            )
            for entry in entries
            for name in location_files.FIELDS
        )
    except (ValueError, KeyError, TypeError):
        return False


def test_payload_validation_matches_python_parser(spark):
    days = ["2024-02-28", "2024-02-29"]
    texts = list(
        generate_corrupted_texts(
            [
                make_response_body(days, 12.5, fog={"a": [1, {"b": "c"}]}),
                make_response_body(days, None, rain_sum=["1.5", -3]),
            ],
            6000,
        )
    )
    rows = [
        make_payload_row(payload_id, "A", text) for payload_id, text in enumerate(texts)
    ]

    actual = collect_sorted_rows(
        payloads.parse_raw_payloads(make_df(spark, rows, schemas.WEATHER_PAYLOADS)),
        "body",
        "verdict",
    )

    assert {status for _, status in actual} == {"valid", "malformed", "length_mismatch"}
    assert [
        (text, status) for text, status in actual if status != get_expected_status(text)
    ] == []


def test_location_file_validation_matches_python_parser(spark):
    entry = {
        "city": "São",
        "country": "A",
        "latitude": 1.5,
        "longitude": "-2",
        "timezone": "UTC",
        "note": [{"a": 1}],
    }
    texts = list(
        generate_corrupted_texts(
            [json.dumps([entry, entry]), json.dumps([entry], indent=1), "[]"], 6000
        )
    )
    files_df = make_df(
        spark,
        [(file_id, text, text) for file_id, text in enumerate(texts)],
        schemas.LOCATION_FILES,
    )

    actual = collect_sorted_rows(
        location_files.validate_files(files_df), "file_name", "reason"
    )

    assert [
        (text, reason)
        for text, reason in actual
        if (reason is None) != is_location_list(text)
    ] == []
