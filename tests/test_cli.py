"""End-to-end CLI tests, from an empty directory to a saved result. All payloads are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.cli import main
from skyledger.jobs import JOBS
from tests.support import (
    NOON,
    make_arrow_table,
    make_response_body,
    make_date_range,
    make_payload_row,
    collect_sorted_rows,
)

DATES = make_date_range(date(2024, 1, 1), 8)


@pytest.fixture
def locations(tmp_path):
    path = tmp_path / "locations.json"
    common_fields = {
        "country": "Arvo",
        "latitude": 1,
        "longitude": 2,
        "timezone": "UTC",
    }
    path.write_text(json.dumps([{"city": city} | common_fields for city in ("A", "B")]))
    return path


def run_cli(*args):
    return main([str(arg) for arg in args])


def write_rows(directory, schema, *rows):
    directory.mkdir()
    pq.write_table(make_arrow_table(rows, schema), directory / "rows.parquet")
    return directory


def test_end_to_end_from_init_to_city_stats(spark, tmp_path, locations, capsys):
    root = tmp_path / "warehouse"
    recorded_attempt = (
        1,
        "A",
        "Arvo",
        DATES[0],
        DATES[-1],
        NOON,
        9,
        200,
        make_response_body(DATES, 2.0),
    )
    source_args = [
        "--locations",
        locations,
        "--recording",
        write_rows(tmp_path / "tries", schemas.FETCH_ATTEMPTS, recorded_attempt),
    ]

    assert run_cli("init", root) == 0
    assert (
        run_cli(
            "ingest",
            root,
            *source_args,
            "--since",
            DATES[0],
            "--until",
            DATES[-1],
            "--cities",
            "a"
        )
        == 0
    )
    assert run_cli("refresh", root, *source_args, "--as-of", DATES[-1]) == 3
    assert (
        "failed: B, Arvo (gave up after 5 tries: no answer)" in capsys.readouterr().out
    )
    assert run_cli("compact", root) == 0
    filter_args = ["--variables", "rain_sum", "--since", DATES[5]]
    assert (
        run_cli(
            "run",
            "city_stats",
            root,
            *filter_args,
            "--save",
            tmp_path / "out",
            "--format",
            "json"
        )
        == 0
    )

    assert collect_sorted_rows(
        spark.read.json(str(tmp_path / "out")), "city", "avg_value", "row_count"
    ) == [("A", 2.0, 3)]


@pytest.mark.parametrize("command", [("ingest", "--payloads"), ("follow", "--landing")])
def test_loads_payloads_from_landing_dir(warehouse, tmp_path, locations, command):
    landing_dir = write_rows(
        tmp_path / "landing",
        schemas.WEATHER_PAYLOADS,
        make_payload_row(1, "B", make_response_body(DATES)),
    )

    assert (
        run_cli(
            command[0],
            warehouse.root,
            "--locations",
            locations,
            command[1],
            landing_dir,
        )
        == 0
    )
    assert warehouse.facts.read().count() == 80


def test_exit_codes_for_invalid_ingest_arguments(warehouse, tmp_path, locations):
    source_args = ["--locations", locations, "--service-url", "https://weather.invalid"]

    assert (
        run_cli(
            "ingest",
            warehouse.root,
            *source_args,
            "--since",
            DATES[1],
            "--until",
            DATES[0]
        )
        == 2
    )
    assert run_cli("ingest", warehouse.root, *source_args, "--cities", "Nowhere") == 1
    assert run_cli("ingest", tmp_path / "mistyped", *source_args) == 1


def test_every_job_has_help(capsys):
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            run_cli("run", name, "--help")
        assert name in capsys.readouterr().out
