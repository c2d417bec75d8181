"""Tests for setting up the calendar, variable and location dimensions."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import DateRange, ReversedRangeError
from skyledger.plans import setup
from skyledger.sources.warehouse import Warehouse
from skyledger.variables import STANDARD_CODES
from tests.support import (
    NOON,
    make_location_entry,
    make_df,
    location,
    make_star,
    collect_sorted_rows,
    write_data_dir,
)


def store_location_entries(warehouse, *entries, now=NOON):
    setup.store_locations(
        warehouse, make_df(warehouse.spark, entries, schemas.LOCATION_LIST), now
    )


def test_new_warehouse_has_calendar_and_standard_variables(warehouse):
    dates_df = warehouse.dates.read()

    assert (dates_df.count(), dates_df.where("is_weekend").count()) == (5844, 1670)
    assert collect_sorted_rows(dates_df.where("date_id = 20240107")) == [
        (20240107, date(2024, 1, 7), 2024, 1, 1, "January", 7, 0, "Sunday", True)
    ]
    assert collect_sorted_rows(
        warehouse.variables.read(), "variable_id", "code"
    ) == list(enumerate(STANDARD_CODES, 1))


def test_warehouse_setup_is_idempotent(warehouse):
    dirs_before = [table.folders() for table in warehouse.tables]

    setup.set_up_warehouse(warehouse)

    assert [table.folders() for table in warehouse.tables] == dirs_before


def test_extend_calendar_adds_only_missing_dates(warehouse):
    warehouse.extend_calendar(DateRange(date(2031, 1, 5), date(2031, 1, 10)))

    assert warehouse.calendar == DateRange(date(2015, 1, 1), date(2031, 1, 10))
    assert (
        warehouse.dates.read().count()
        == warehouse.dates.read().distinct().count()
        == 5854
    )


def test_build_calendar_rejects_reversed_date_range(spark, empty_dir):
    with pytest.raises(ReversedRangeError):
        setup.build_calendar(spark, empty_dir, date(2024, 1, 2), date(2024, 1, 1))


def test_location_upsert_preserves_ids_and_applies_latest_entry(warehouse):
    store_location_entries(
        warehouse, make_location_entry(1, "B"), make_location_entry(2, "A")
    )
    store_location_entries(
        warehouse,
        make_location_entry(1, "a"),
        make_location_entry(2, "A", latitude=1.0),
        make_location_entry(3, "A", latitude=2.0),
        now=NOON + timedelta(1),
    )

    locations_df = warehouse.locations.read().withColumn(
        "is_old", F.col("created_at") == NOON
    )
    assert collect_sorted_rows(
        locations_df, "location_id", "city", "latitude", "is_old"
    ) == [
        (1, "B", 0, True),
        (2, "A", 2, True),
        (3, "a", 0, False),
    ]


def test_location_upsert_skips_write_when_unchanged(warehouse):
    store_location_entries(warehouse, make_location_entry(1, "A", latitude=1.234567))
    dirs_before = warehouse.locations.folders()

    store_location_entries(warehouse, make_location_entry(1, "A", latitude=1.234567))

    assert warehouse.locations.folders() == dirs_before


def test_coordinates_round_half_away_from_zero(warehouse):
    store_location_entries(
        warehouse, make_location_entry(1, "A", latitude=1.000005, longitude=-179.999995)
    )

    assert collect_sorted_rows(warehouse.locations.read(), "latitude", "longitude") == [
        (Decimal("1.00001"), Decimal("-180"))
    ]


@pytest.mark.parametrize("latitude", [999.999995, -1e9, math.nan, math.inf])
def test_invalid_entry_fails_upsert_even_if_superseded(warehouse, latitude):
    with pytest.raises(ValueError, match="entry 2"):
        store_location_entries(
            warehouse,
            make_location_entry(1, "B"),
            make_location_entry(2, "A", latitude=latitude),
            make_location_entry(3, "A"),
        )

    assert warehouse.locations.read().isEmpty()


def test_new_surrogate_keys_do_not_collide_with_orphaned_fact_keys(spark, tmp_path):
    star = make_star(spark, [location(1, "A")], [(40, 20240101, 70, 1.0, NOON)])
    warehouse = Warehouse.take_over(star, str(tmp_path))

    store_location_entries(warehouse, make_location_entry(1, "B"))
    setup.store_variables(
        warehouse,
        make_df(spark, [(1, "fog", "Fog", "h", "sky", None)], schemas.VARIABLE_CATALOG),
    )

    assert collect_sorted_rows(warehouse.locations.read(), "location_id", "city") == [
        (1, "A"),
        (41, "B"),
    ]
    assert warehouse.dimensions().variable_ids("fog") == {"fog": 71}


def test_upsert_job_reports_action_for_each_location(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        dim_location=[
            location(7, "Kept", latitude=1),
            location(3, "Listed", latitude=1),
        ],
        location_list=[
            make_location_entry(9, "New A"),
            make_location_entry(5, "Listed"),
            make_location_entry(2, "New B"),
            make_location_entry(11, "New B", latitude=4.0),
        ],
    )

    assert collect_sorted_rows(
        setup.upsert_locations(spark, data_dir),
        "location_id",
        "city",
        "latitude",
        "action",
    ) == [
        (3, "Listed", 0, "updated"),
        (7, "Kept", 1, "kept"),
        (8, "New B", 4, "inserted"),
        (9, "New A", 0, "inserted"),
    ]
