"""A small dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the locations and the deliberately malformed JSON.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from skyledger.variables import STANDARD_CODES
from tests.support import (
    NOON,
    VARIABLE_ROWS,
    make_response_body,
    make_date_range,
    make_location_entry,
    make_fact_row,
    location,
    make_payload_row,
    write_data_dir,
)

NAN, INF = math.nan, math.inf
WEEK = (date(2024, 12, 29), date(2025, 1, 5))
SERVICE_WEEK = (date(2025, 2, 1), date(2025, 2, 8))

LOCATIONS = [
    location(1, "São Velmar", "Arvo", 10, 20),
    location(2, "Sa\u0303o Velmar", "Arvo", 10, 20),
    location(3, "SÃO VELMAR ", "Belm", 10.05, 20),
    location(4, "New Tarwick", "Belm", 10.1, 20.05),
    location(5, "New Tarwick", "Arvo", 10.2, 20.1),
    location(6, "new tarwick", "Öskum", -16.5, 179.99),
    location(7, "Kiyozume", "Öskum", -16.5, -179.99),
    location(8, "Rökkvavik", "Öskum", -16.5, 180),
    location(9, "Sybrane", "Arvo", -16.5, -180),
    location(10, "Polheim", "Arvo", 90, 0),
    location(11, "Polheim, East", "Arvo", 90, 120),
    location(12, "Мирноград", "Belm", 89.95, -60),
    location(-3, "Swapped", "Belm", 120, 10),
    location(20, "Bjørnø", "Belm", 0, 0),
]
PLACES = [row[1:3] for row in LOCATIONS] + [("Newcomer", "Arvo"), ("Unlisted", "Arvo")]


def write_edge_case_data(folder: Path) -> str:
    rng = random.Random(7)
    return write_data_dir(
        folder,
        dim_location=LOCATIONS,
        dim_variable=[row for row in VARIABLE_ROWS if row[1] != "snowfall_sum"]
        + [(21, "Zeal", "Zeal", "", "mood", "x")],
        fact_weather_daily=_generate_facts(rng),
        variable_catalog=_build_catalog(),
        location_files=[
            (i, f"list-{i}.json", text) for i, text in enumerate(_make_location_files())
        ],
        location_list=_make_location_entries(),
        weather_payloads=_make_payload_rows(rng),
        measurement_log=_make_log_rows(rng),
        fetch_attempts=_make_attempt_rows(rng),
        dashboard_requests=_make_request_rows(rng),
    )


def _random_value(rng: random.Random, exotic: bool) -> float | None:
    edge_values = [None, 0.0, -0.0, 90_000.0] + ([NAN, INF, -INF] if exotic else [])
    return rng.choice(edge_values) if rng.random() < 0.06 else rng.randint(-8, 70) / 2


def _generate_facts(rng: random.Random) -> list[tuple]:
    days = (
        make_date_range(date(2022, 12, 20), 25)
        + make_date_range(date(2023, 11, 1), 280)
        + make_date_range(date(2024, 12, 20), 14)
    )
    boundary_days = [
        date(2014, 12, 31),
        date(2015, 1, 1),
        date(2030, 12, 31),
        date(2031, 1, 1),
    ]
    facts = [
        make_fact_row(
            location_id,
            day,
            code,
            _random_value(rng, exotic=location_id in (2, 7) and day.month == 3),
        )
        for location_id in (1, 2, 4, 5, 6, 7, -3, 22)
        for day in days + boundary_days
        for code in STANDARD_CODES
        if rng.random() < (0.5 if location_id == 6 else 0.95)
    ]
    facts += [
        make_fact_row(8, day, code, None)
        for day in days[:40]
        for code in STANDARD_CODES[:3]
    ]
    facts += [
        make_fact_row(location_id, day, code, 0.1)
        for location_id in (9, 10)
        for day in days[30:90]
        for code in STANDARD_CODES[:5]
    ]
    facts += [
        make_fact_row(12, day, STANDARD_CODES[0], float(day.day // 5 * day.month))
        for day in days
    ]
    invalid_date_ids = (20240230, 20241301, 20240100, 0, -20240101, 2024010199999)
    return (
        facts
        + [(1, date_id, 1, 5.0, NOON) for date_id in invalid_date_ids]
        + [(1, 20240101, 23, 5.0, NOON)]
    )


def _build_catalog() -> list[tuple]:
    codes = [
        "rain_sum",
        "gust.max `x`",
        "Rain_Sum",
        "snowfall_sum",
        "humidity",
        "Humidity",
        "humidity",
        "time",
    ]
    return [
        (50 - i, code, f"Name {i}", "u", "other", None) for i, code in enumerate(codes)
    ]


def _make_location_files() -> list[str]:
    valid_entry = {
        "city": 'São "V"',
        "country": "Arvo",
        "latitude": 1,
        "longitude": "-2.50",
        "timezone": "UTC",
    }
    overrides = [
        {"note": {"a": [1]}},
        {"city": 5},
        {"city": None},
        {"country": ["Arvo"]},
        {"latitude": "1 N"},
        {"latitude": True},
        {"latitude": NAN},
        {"latitude": "NaN"},
        {"longitude": ""},
        {"longitude": 1e3},
        {"timezone": ""},
    ]
    text = json.dumps([valid_entry, valid_entry], indent=2)
    structure_variants = [
        "[]",
        " [ ] ",
        "",
        "null",
        "[null]",
        "[[]]",
        "[1]",
        json.dumps(valid_entry),
        text[:-4],
        text[:-1] + ",]",
    ]
    text_variants = [
        text + " x",
        text + text,
        text + "\n",
        text.replace('"UTC"', "'UTC'"),
        text.replace("city", "City"),
    ]
    return (
        [json.dumps([valid_entry, valid_entry | override]) for override in overrides]
        + structure_variants
        + text_variants
    )


def _make_location_entries() -> list[tuple]:
    listed_places = PLACES[:2] + PLACES[3:-1]
    entries = [
        make_location_entry(10 * i, *place, 1.234565, -1.234565)
        for i, place in enumerate(listed_places)
    ]
    return [
        *entries,
        make_location_entry(-5, "Newcomer", "Arvo", 5.0),
        make_location_entry(999, "Kiyozume", "Öskum", -179.99, -16.5),
    ]


def _make_response_bodies(rng: random.Random, start_date: date) -> list[str | None]:
    days = make_date_range(start_date, 3)
    fill_value = rng.randint(0, 99) / 2

    def make_body(dates=days, **arrays) -> str:
        return make_response_body(
            dates, fill_value, **{"snowfall_sum": [None] * len(dates)} | arrays
        )

    valid_body = make_body()
    invalid_dates = (
        None,
        "2024-02-30",
        "2024-12",
        "2024-1-5",
        "2024-01-05T00",
        20240105,
    )
    latitudes = ('"latitude": "1.5"', '"Latitude": 1.5', '"latitude": "x"')
    return [
        *[valid_body] * 6,
        make_body(
            rain_sum=["1.5", None, 0],
            humidity=[1, "2", None],
            Humidity=[7, 8, 9],
            Rain_Sum=[1, 2],
        ),
        make_body(
            rain_sum=[NAN, 1e2, -0.0],
            humidity=[1, "wet", 3],
            **{"gust.max `x`": [4, 5, NAN]},
        ),
        make_body(humidity="[1, 2, 3]", Humidity={"a": 1}, Rain_Sum=[3, 2, 1]),
        make_body(
            [days[0], days[1], days[0]],
            rain_sum=[1, 2, 3],
            temperature_2m_max=[4, 5, None],
        ),
        make_body([]),
        make_body([date(2014, 12, 31), *days[1:]], humidity=[1, 2, 3]),
        make_response_body(
            [date(2031, 1, 1), days[0]], None, rain_sum=[None, fill_value]
        ),
        make_body(snowfall_sum=[1, 2, 3]),
        *(
            make_body(rain_sum=array)
            for array in (
                [1],
                [1, 2, 3, 4],
                None,
                5,
                [1, "NaN", 2],
                [1, True, 2],
                [[1], 2, 3],
            )
        ),
        make_body(sunshine_duration=[], temperature_2m_min=[1]),
        *(make_body([days[0], day, days[2]]) for day in invalid_dates),
        *(valid_body.replace('"UTC"', zone) for zone in ("5", "null", "'UTC'", '""')),
        *(valid_body.replace('"latitude": 1.5', text) for text in latitudes),
        *(
            None,
            "",
            "null",
            "{}",
            "<html></html>",
            f"[{valid_body}]",
            f" {valid_body}\n",
            valid_body[:-9],
            valid_body + "x",
            valid_body * 2,
        ),
        valid_body[:-1] + ",}",
    ]


def _make_payload_rows(rng: random.Random) -> list[tuple]:
    periods = [
        WEEK,
        WEEK,
        (date(2024, 1, 1), date(2024, 12, 30)),
        (date(2019, 12, 30), date(2020, 1, 4)),
        WEEK[::-1],
    ]
    rows = []
    for i in range(400):
        bodies = _make_response_bodies(rng, WEEK[0] + timedelta(days=rng.randint(0, 4)))
        city, country = rng.choice(PLACES + PLACES[:1] * 6)
        rows.append(
            make_payload_row(
                3 * i - 20,
                city,
                bodies[i % len(bodies)],
                error=rng.choice([None] * 18 + ["timeout", ""]),
                period=rng.choice(periods),
                fetched_at=datetime(2025, 1, 8, tzinfo=UTC)
                + timedelta(hours=6 * rng.randint(-6, 6)),
                country=country,
                run_id=rng.randint(1, 150),
            )
        )
    return _add_duplicate_rows(rng, rows)


def _make_log_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for batch_id in range(160):
        place = rng.choice(PLACES + PLACES[:1] * 8)
        fetched_at = datetime(2025, 1, 25, tzinfo=UTC) + timedelta(
            hours=12 * rng.randint(-6, 6)
        )
        for _ in range(25):
            common_days = [
                date(2024, 3, 5),
                date(2024, 12, 31),
                date(2025, 1, 24),
                date(2025, 1, 26),
            ]
            day = rng.choice(common_days * 60 + [date(1970, 1, 1), date(2031, 1, 1)])
            code = rng.choice(
                list(STANDARD_CODES[:3]) * 80 + ["Rain_Sum", "snowfall_sum"]
            )
            value = rng.choice([None, 0.0, -0.0, 1.0, 1.0, 1.0, -50.0, 1e5, NAN, INF])
            rows.append(
                (7 * len(rows) - 100, batch_id, *place, day, code, value, fetched_at)
            )
    return _add_duplicate_rows(rng, rows)


def _make_attempt_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for attempt_id in range(150):
        period = rng.choice([SERVICE_WEEK, SERVICE_WEEK, WEEK, WEEK[::-1]])
        status = rng.choice([200, 200, 204, 299, 301, 429, 429, 500, None, None])
        sent_at = datetime(2025, 2, 8, tzinfo=UTC) + timedelta(
            minutes=5 * rng.randint(0, 90)
        )
        body = rng.choice(
            _make_response_bodies(rng, rng.choice([SERVICE_WEEK[0], WEEK[0]]))[:18]
        )
        rows.append(
            (
                attempt_id,
                *rng.choice(PLACES),
                *period,
                sent_at,
                rng.choice([None, 40, 900]),
                status,
                body,
            )
        )
    return _add_duplicate_rows(rng, rows)


def _make_request_rows(rng: random.Random) -> list[tuple]:
    cities = [
        None,
        [],
        [None],
        ["SÃO VELMAR", "são velmar"],
        ["New Tarwick", None, "Kiyozume"],
        ["Rökkvavik"],
    ]
    cities += [["Sao Velmar", " Kiyozume"], ["Sybrane", "Polheim", "Rökkvavik"]]
    codes = [
        None,
        [],
        [None, "rain_sum"],
        ["temperature_2m_mean"] * 2,
        list(STANDARD_CODES[:2]),
    ]
    codes += [["RAIN_SUM"], ["Zeal"]]
    starts = [
        None,
        date(1900, 1, 1),
        date(2023, 12, 31),
        date(2024, 2, 1),
        date(2024, 3, 10),
        date(2024, 8, 20),
    ]
    ends = [
        None,
        date(9999, 12, 31),
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(2024, 12, 10),
    ]
    resolutions = [None, "daily", "monthly", "monthly", "monthly", "Monthly", "weekly"]
    filters = [
        [rng.choice(options) for options in (cities, codes, starts, ends, resolutions)]
        for _ in range(110)
    ]
    return [(37 * i - 500, NOON, *rng.choice(filters)) for i in range(140)]


def _add_duplicate_rows(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows
