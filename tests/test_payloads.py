"""Tests for payload parsing, validation and reshaping. All response bodies, including malformed ones, are synthetic."""

import json
import math
from datetime import date

import pytest

from skyledger import schemas
from skyledger.operators import payloads
from skyledger.plans.payloads import validate_payloads
from skyledger.variables import STANDARD_CODES
from tests.support import (
    make_response_body,
    make_date_range,
    make_df,
    make_payload_row,
    get_query_plan,
    collect_sorted_rows,
    write_data_dir,
)

DAYS = make_date_range(date(2024, 1, 1), 2)
VALID_BODY = make_response_body(DAYS)

VALIDATION_CASES = {
    "plain": (VALID_BODY, "valid"),
    "white space around": (f"\n {VALID_BODY}\t", "valid"),
    "reordered, with extra fields": (
        json.dumps({"x": [{}]} | dict(reversed(json.loads(VALID_BODY).items()))),
        "valid",
    ),
    "empty arrays": (make_response_body([]), "valid"),
    "null values": (make_response_body(DAYS, None), "valid"),
    "quoted numbers": (make_response_body(DAYS, "-1.5"), "valid"),
    "quoted coordinate": (VALID_BODY.replace("1.5", '"1.5"'), "valid"),
    "bare NaN": (make_response_body(DAYS, math.nan), "valid"),
    "repeated day": (make_response_body([DAYS[0], DAYS[0]]), "valid"),
    "day outside the calendar": (make_response_body(["1500-03-01"]), "valid"),
    "short array": (make_response_body(DAYS, rain_sum=[1]), "length_mismatch"),
    "long array": (make_response_body(DAYS, rain_sum=[1, 2, 3]), "length_mismatch"),
    "null body": (None, "malformed"),
    "blank": (" ", "malformed"),
    "HTML": ("<html>Back soon</html>", "malformed"),
    "cut off": (VALID_BODY[:-1], "malformed"),
    "trailing text": (VALID_BODY + " OK", "malformed"),
    "two objects": (f"{VALID_BODY},{VALID_BODY}", "malformed"),
    "stray closing brackets": (VALID_BODY + "]}", "malformed"),
    "inside an array": (f"[{VALID_BODY}]", "malformed"),
    "broken extra field": ('{"x": tru, ' + VALID_BODY[1:], "malformed"),
    "single quotes": (VALID_BODY.replace('"', "'"), "malformed"),
    "missing array": (VALID_BODY.replace("rain_sum", "Rain_Sum"), "malformed"),
    "null array": (make_response_body(DAYS, rain_sum=None), "malformed"),
    "number as time zone": (VALID_BODY.replace('"UTC"', "0"), "malformed"),
    "null day": (make_response_body([None]), "malformed"),
    "impossible day": (make_response_body(["2024-02-30"]), "malformed"),
    "month as day": (make_response_body(["2024-01"]), "malformed"),
    "day with a line break": (make_response_body(["2024-01-01\n"]), "malformed"),
    "word as value": (make_response_body(DAYS, "wet"), "malformed"),
    "quoted NaN": (make_response_body(DAYS, "NaN"), "malformed"),
    "NaN in two pairs of quotes": (make_response_body(DAYS, '"NaN"'), "malformed"),
    "negative NaN": (make_response_body(DAYS, 7).replace("7", "-NaN"), "malformed"),
    "bare infinity": (make_response_body(DAYS, math.inf), "malformed"),
    "bare INF": (make_response_body(DAYS, 7).replace("7", "+INF"), "malformed"),
    "infinity in an extra field": (
        make_response_body(DAYS, math.nan, fog=[-math.inf]),
        "malformed",
    ),
    "opening another field": (VALID_BODY + '],"x":[', "malformed"),
    "closing an outer object": (VALID_BODY + '],"closed":true} junk', "malformed"),
    "followed by a null": (VALID_BODY + ",null", "malformed"),
    "number with a suffix": (make_response_body(DAYS, "1.5d"), "malformed"),
    "boolean as value": (make_response_body(DAYS, True), "malformed"),
    "word in a short array": (make_response_body(DAYS, rain_sum=["wet"]), "malformed"),
}


def parse_bodies(spark, *bodies):
    rows = [
        make_payload_row(payload_id, "Velmar", body)
        for payload_id, body in enumerate(bodies)
    ]
    return payloads.parse_raw_payloads(make_df(spark, rows, schemas.WEATHER_PAYLOADS))


@pytest.fixture(scope="module")
def verdicts(spark):
    parsed_df = parse_bodies(spark, *(body for body, _ in VALIDATION_CASES.values()))
    return {
        list(VALIDATION_CASES)[payload_id]: verdict
        for payload_id, verdict in collect_sorted_rows(
            parsed_df, "payload_id", "verdict"
        )
    }


@pytest.mark.parametrize("case", VALIDATION_CASES)
def test_payload_validation_verdict(verdicts, case):
    assert verdicts[case] == VALIDATION_CASES[case][1]


def test_nan_is_parsed_as_number_only_outside_strings(spark):
    (parsed_row,) = parse_bodies(
        spark,
        make_response_body(DAYS, rain_sum=[math.nan, "0.1"]).replace("UTC", "NaNjing"),
    ).collect()

    assert (parsed_row.timezone, str(parsed_row.arrays[5])) == ("NaNjing", "[nan, 0.1]")


def test_each_run_writes_invalid_payloads_to_its_own_quarantine_partition(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path / "in",
        weather_payloads=[
            make_payload_row(1, "A", VALID_BODY),
            make_payload_row(2, "A", "{"),
        ],
    )

    for _ in range(2):
        validate_payloads(spark, data_dir, str(tmp_path / "out"))

    for partition, expected_row in (
        ("valid", (1, VALID_BODY)),
        ("quarantine", (2, "{")),
    ):
        partition_dirs = (tmp_path / "out").glob(f"run-*/shelf={partition}")
        assert [
            collect_sorted_rows(spark.read.parquet(str(path)), "payload_id", "body")
            for path in partition_dirs
        ] == [[expected_row]] * 2


def test_fetch_error_takes_precedence_over_body_validation(spark):
    rows = [
        make_payload_row(1, "Velmar", make_response_body(DAYS, rain_sum=[1]), error="")
    ]
    parsed_df = payloads.parse_raw_payloads(
        make_df(spark, rows, schemas.WEATHER_PAYLOADS)
    )

    assert collect_sorted_rows(parsed_df, "verdict", "bad_variable") == [
        ("fetch_error", None)
    ]


def test_reports_first_length_mismatch_in_variable_order(spark):
    parsed_df = parse_bodies(
        spark,
        make_response_body(DAYS, sunshine_duration=[], temperature_2m_min=[1, 2, 3]),
    )

    assert collect_sorted_rows(
        parsed_df, "bad_variable", "found_length", "expected_length"
    ) == [("temperature_2m_min", 3, 2)]


def test_explode_to_long_covers_all_days_and_variables_and_preserves_nulls(spark):
    long_df = payloads.explode_to_long(
        parse_bodies(spark, make_response_body(DAYS, None, rain_sum=[0, "2.5"])), "city"
    )

    assert collect_sorted_rows(long_df, "date", "variable") == [
        (day, code) for day in DAYS for code in sorted(STANDARD_CODES)
    ]
    assert collect_sorted_rows(long_df.dropna(), "city", "position", "value") == [
        ("Velmar", 1, 0.0),
        ("Velmar", 2, 2.5),
    ]


def test_filtering_on_verdict_does_not_reparse_json(spark, sample_dir):
    parsed_df = payloads.parse_raw_payloads(
        spark.read.parquet(f"{sample_dir}/weather_payloads.parquet")
    )

    assert (
        get_query_plan(payloads.filter_valid_payloads(parsed_df)).count("from_json")
        == get_query_plan(parsed_df).count("from_json")
        == 2
    )
