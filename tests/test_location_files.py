"""Tests for reading location lists. All files, including the malformed ones, are synthetic."""

import json

import pytest

from skyledger.plans.fetching import read_location_files
from skyledger.sources.location_files import read_location_list
from tests.support import (
    make_location_entry,
    get_single_run_dir,
    collect_sorted_rows,
    write_data_dir,
)

SAMPLE_LOCATION = {
    "city": "São Velmar",
    "country": "Arvo",
    "latitude": -23.5,
    "longitude": "-46",
    "timezone": "UTC",
}


def test_preserves_entry_order_and_duplicates(spark, tmp_path):
    path = tmp_path / "locations.json"
    cities = ["São Velmar", "Aby", "São Velmar"]
    path.write_text(
        json.dumps(
            [SAMPLE_LOCATION | {"city": city} for city in cities],
            indent=2,
            ensure_ascii=False,
        ),
        "utf-8",
    )

    assert collect_sorted_rows(read_location_list(spark, str(path))) == [
        (entry_no, city, "Arvo", -23.5, -46.0, "UTC")
        for entry_no, city in enumerate(cities, 1)
    ]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (
            json.dumps(
                [SAMPLE_LOCATION, SAMPLE_LOCATION | {"latitude": "north"}]
            ).encode(),
            "entry 2 has no usable latitude",
        ),
        (
            json.dumps([SAMPLE_LOCATION | {"city": 7}]).encode(),
            "entry 1 has no usable city",
        ),
        (json.dumps(SAMPLE_LOCATION).encode(), "not a JSON array"),
        (
            json.dumps([SAMPLE_LOCATION], ensure_ascii=False).encode("latin-1"),
            "not a JSON array",
        ),
        ((json.dumps([SAMPLE_LOCATION]) + '],"x":[').encode(), "not a JSON array"),
        (
            json.dumps([SAMPLE_LOCATION | {"latitude": '"NaN"'}]).encode(),
            "entry 1 has no usable latitude",
        ),
        (b"", "exactly one file"),
    ],
)
def test_rejects_invalid_file_with_reason(spark, tmp_path, content, reason):
    path = tmp_path / "locations.json"
    path.write_bytes(content)

    with pytest.raises(ValueError, match=reason):
        read_location_list(spark, str(path))


def test_reads_and_validates_parquet_location_list(spark, tmp_path):
    valid_dir = write_data_dir(
        tmp_path / "good", location_list=[make_location_entry(7, "A")]
    )
    invalid_dir = write_data_dir(
        tmp_path / "bad", location_list=[make_location_entry(7, None)]
    )

    assert collect_sorted_rows(
        read_location_list(spark, f"{valid_dir}/location_list.parquet")
    ) == [make_location_entry(7, "A")]
    with pytest.raises(ValueError, match="lacks a field"):
        read_location_list(spark, f"{invalid_dir}/location_list.parquet")


def test_job_reports_each_rejected_file(spark, tmp_path):
    files = [
        (1, "good.json", json.dumps([SAMPLE_LOCATION])),
        (2, "bad.json", json.dumps([{}])),
    ]

    read_location_files(
        spark,
        write_data_dir(tmp_path / "in", location_files=files),
        str(tmp_path / "out"),
    )

    assert collect_sorted_rows(
        spark.read.json(str(get_single_run_dir(tmp_path / "out")))
    ) == [(2, "bad.json", "entry 1 has no usable city")]
