"""Tests for constraint checks, using tables that violate even the invariants other jobs assume."""

import json
from datetime import date

from skyledger import schemas
from skyledger.operators import constraints
from tests.support import (
    VARIABLE_ROWS,
    make_location_entry,
    make_fact_row,
    make_df,
    location,
    make_star,
    collect_sorted_rows,
    write,
)

DAY = date(2024, 1, 1)


def test_reports_every_violating_key_with_its_rule(spark):
    star = make_star(
        spark,
        [location(1, "A"), location(1, "B"), location(2, "B"), location(3, None)],
        [make_fact_row(1, DAY, "rain_sum", None)] * 3 + [(9, 20240230, 99, 1.0, None)],
        [*VARIABLE_ROWS, (50, *VARIABLE_ROWS[0][1:])],
    )
    log_rows = [
        write(1, "B", DAY, "rain_sum", 1.0),
        write(2, "b", DAY, "rain_sum", None),
    ]
    log_df = make_df(spark, log_rows, schemas.MEASUREMENT_LOG)
    location_list_df = make_df(
        spark,
        [make_location_entry(1, "A"), make_location_entry(2, "A", latitude=None)],
        schemas.LOCATION_LIST,
    )
    checks = constraints.build_data_checks(
        star, log_df, location_list_df
    ) + constraints.build_dimension_checks(star)

    violations = collect_sorted_rows(constraints.find_all_violations(checks))

    invalid_fact_key = [9, 20240230, 99]
    assert [
        (table_name, rule, list(json.loads(key).values()), count)
        for table_name, rule, key, count in violations
    ] == [
        ("dim_location", "not_null", [3], 1),
        ("dim_location", "unique", ["B", "Arvo"], 1),
        ("dim_location", "unique", [1], 1),
        ("dim_variable", "unique", ["temperature_2m_max"], 1),
        ("fact_weather_daily", "date", invalid_fact_key, 1),
        ("fact_weather_daily", "location", invalid_fact_key, 1),
        ("fact_weather_daily", "not_null", invalid_fact_key, 1),
        ("fact_weather_daily", "unique", [1, 20240101, 6], 2),
        ("fact_weather_daily", "variable", invalid_fact_key, 1),
        ("location_list", "not_null", ["A", "Arvo"], 1),
        ("location_list", "unique", ["A", "Arvo"], 1),
        ("measurement_log", "location", ["b", "Arvo", "2024-01-01", "rain_sum"], 1),
    ]
