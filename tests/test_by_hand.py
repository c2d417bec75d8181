"""Check each analysis job against hand-computed results on a small synthetic dataset."""

from datetime import date, timedelta

import pytest

from skyledger.jobs import JOBS
from skyledger.operators import skew
from skyledger.variables import MAX_TEMPERATURE, MIN_TEMPERATURE, PRECIPITATION
from tests.support import (
    NOON,
    VARIABLE_ROWS,
    make_response_body,
    make_date_range,
    make_location_entry,
    make_fact_row,
    location,
    make_payload_row,
    get_query_plan,
    collect_sorted_rows,
    write,
    write_data_dir,
)

# 1 January 2024 is a Monday. Location 1 has no maximum temperature on the 5th and the 6th.
JAN_DATES = [None, *make_date_range(date(2024, 1, 1), 9)]
MAX_TEMPERATURE_BY_DAY = {1: 10.0, 2: 31.0, 3: 33.0, 4: 32.0, 7: 14.0}
LOCATION_FILTER = f"location_id = 1 AND variable = '{MAX_TEMPERATURE}'"
JANUARY_FILTER = f"month = '2024-01-01' AND variable = '{MAX_TEMPERATURE}'"

# Job name -> (job options, result filter, columns to compare, expected rows).
CASES = {
    "monthly_normals": (
        {},
        LOCATION_FILTER,
        "years readings mean_value median_value",
        [(2, 6, 23.0, 24.5)],
    ),
    "daily_anomalies": (
        {},
        f"{LOCATION_FILTER} AND value = 33",
        "normal anomaly",
        [(23.0, 10.0)],
    ),
    "heat_waves": (
        {"percentile": 50},
        "true",
        "days threshold peak_date",
        [(3, 18.0, JAN_DATES[3])],
    ),
    "annual_climate_indices": (
        {},
        "location_id = 1 AND year = 2024",
        "frost_days hot_days wet_days longest_dry_spell heating_degree_days",
        [(1, 3, 1, 2, None)],
    ),
    "record_days": (
        {},
        LOCATION_FILTER,
        "kind value previous_value still_stands",
        [
            ("high", 31.0, 18.0, False),
            ("high", 33.0, 31.0, True),
            ("low", 10.0, 18.0, True),
        ],
    ),
    "variable_correlations": (
        {},
        "correlation > 0.999999",
        "variable_a variable_b days",
        [(MAX_TEMPERATURE, MIN_TEMPERATURE, 3)],
    ),
    "calendar_rollup": (
        {},
        f"{LOCATION_FILTER} AND period IN ('2024-Q1', 'all')",
        "level readings sum_value",
        [("all", 6, 138.0), ("quarter", 5, 120.0)],
    ),
    "compare_periods": (
        {},
        LOCATION_FILTER,
        "difference base_rank current_rank",
        [(6.0, 1, 2)],
    ),
    "compare_countries": (
        {},
        JANUARY_FILTER,
        "country country_mean difference_to_all",
        [("Arvo", 27.0, 7.0), ("Brel", 6.0, -14.0)],
    ),
    "year_over_year": (
        {},
        f"{JANUARY_FILTER} AND location_id = 1",
        "month_change year_change",
        [(None, 6.0)],
    ),
    "monthly_top_locations": (
        {"places": 1},
        JANUARY_FILTER,
        "side location_id",
        [("highest", 2), ("lowest", 3)],
    ),
    "weekday_profile": (
        {},
        f"country = 'Arvo' AND day_name = 'Monday' AND variable = '{MAX_TEMPERATURE}'",
        "readings mean_value difference",
        [(2, 20.0, 20 - 168 / 7)],
    ),
    "rolling_series": (
        {},
        f"{LOCATION_FILTER} AND value = 14",
        "mean_7 days_7 year_to_date",
        [(24.0, 5, 120.0)],
    ),
    "downsample_series": (
        {"buckets": 1},
        LOCATION_FILTER,
        "value",
        [(10.0,), (14.0,), (18.0,), (33.0,)],
    ),
    "fill_short_gaps": (
        {},
        "source = 'interpolated'",
        "date value",
        [(JAN_DATES[5], 26.0), (JAN_DATES[6], 20.0)],
    ),
    "coverage_report": (
        {},
        LOCATION_FILTER,
        "readings missing_days longest_gap days_behind",
        [(6, 336, 334, 0)],
    ),
    "plan_gap_refetch": (
        {"since": JAN_DATES[1], "until": JAN_DATES[9]},
        "location_id = 1",
        "start_date end_date",
        [(JAN_DATES[5], JAN_DATES[6]), (JAN_DATES[8], JAN_DATES[9])],
    ),
    "plan_failed_refetch": (
        {},
        "true",
        "start_date end_date",
        [(JAN_DATES[1], JAN_DATES[2]), (JAN_DATES[6], JAN_DATES[9])],
    ),
    "plausibility_audit": (
        {},
        "true",
        "rule found bound",
        [("min_above_max", 34.0, 33.0), ("negative_precipitation_sum", -1.0, 0.0)],
    ),
    "ambiguous_city_names": (
        {},
        "true",
        "location_id same_folded same_exact",
        [(1, 2, 1), (2, 2, 1)],
    ),
    "merge_duplicate_locations": (
        {},
        "candidates > 1 OR location_id <> 1",
        "location_id value former_location_id candidates",
        [(1, 10.0, 1, 2), (3, 6.0, 3, 1)],
    ),
    "preview_location_changes": ({}, "true", "location_id looks_swapped", [(3, True)]),
    "audit_payload_days": (
        {},
        "true",
        "requested_days missing_days stray_days repeated_days",
        [(3, 2, 1, 1)],
    ),
    "unmatched_request_cities": (
        {},
        "true",
        "name requests suggestion",
        [("tor ", 1, "Tor")],
    ),
    "revision_history": (
        {},
        "true",
        "version value writes",
        [(1, 1.0, 2), (2, 4.0, 1), (3, 1.0, 1)],
    ),
    "snapshot_as_of": (
        {"moment": NOON + timedelta(seconds=4)},
        "true",
        "value_then value_now",
        [(4.0, 1.0)],
    ),
    "revisions_by_age": (
        {},
        "true",
        "age_days writes first_values changes max_abs_change",
        [(2, 4, 1, 2, 3.0)],
    ),
    "answer_stats_requests": (
        {},
        "true",
        "min_value avg_value row_count",
        [(31.0, 32.0, 3)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("by-hand"),
        dim_location=[
            location(1, "São"),
            location(2, "sao "),
            location(3, "Tor", "Brel", 10, 50),
        ],
        dim_variable=VARIABLE_ROWS,
        fact_weather_daily=[
            make_fact_row(1, date(2023, 1, 31), MAX_TEMPERATURE, 18.0),
            *(
                make_fact_row(1, JAN_DATES[day], MAX_TEMPERATURE, value)
                for day, value in MAX_TEMPERATURE_BY_DAY.items()
            ),
            *(
                make_fact_row(
                    1,
                    JAN_DATES[day],
                    MIN_TEMPERATURE,
                    2 * MAX_TEMPERATURE_BY_DAY[day] - 32,
                )
                for day in (1, 2, 3)
            ),
            *(
                make_fact_row(1, JAN_DATES[day], PRECIPITATION, value)
                for day, value in enumerate([0.0, 5.0, 0.5, -1.0], start=1)
            ),
            make_fact_row(2, JAN_DATES[1], MAX_TEMPERATURE, 30.0),
            make_fact_row(3, JAN_DATES[1], MAX_TEMPERATURE, 6.0),
        ],
        location_list=[
            make_location_entry(1, "São"),
            make_location_entry(2, "Tor", "Brel", 50.0, 10.0),
        ],
        weather_payloads=[
            make_payload_row(
                1, "São", None, error="timeout", period=(JAN_DATES[1], JAN_DATES[9])
            ),
            make_payload_row(
                2,
                "São",
                make_response_body([JAN_DATES[3], JAN_DATES[3], JAN_DATES[8]]),
                period=(JAN_DATES[3], JAN_DATES[5]),
            ),
        ],
        measurement_log=[
            write(seq, "São", date(2024, 12, 31), PRECIPITATION, value)
            for seq, value in enumerate([None, 1.0, 1.0, 4.0, None, 1.0])
        ],
        dashboard_requests=[
            (
                1,
                NOON,
                ["SÃO", "Tor "],
                [MAX_TEMPERATURE],
                JAN_DATES[2],
                JAN_DATES[6],
                None,
            )
        ],
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(spark, data_dir, name):
    options, row_filter, columns, expected = CASES[name]

    assert (
        collect_sorted_rows(
            JOBS[name](spark, data_dir, **options).where(row_filter), *columns.split()
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_stats_requests_push_filters_down_to_facts_and_avoid_collect_list(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)

    plan = get_query_plan(JOBS["answer_stats_requests"](spark, data_dir))

    assert all(
        predicate in plan
        for predicate in (
            "EqualTo(variable_id,1)",
            "(date_id,20240102)",
            "(date_id,20240106)",
        )
    )
    assert "collect_list" not in plan
