"""Denormalized and pivoted exports of the star schema for analysts and reporting tools."""

from pyspark.sql import DataFrame

from skyledger.operators.star import Star
from skyledger.schemas import PLACE_KEY
from skyledger.variables import STANDARD_CODES


def denormalize_measurements(star: Star) -> DataFrame:
    """Join every fact to its location, date and variable dimension attributes."""
    location_cols = ("latitude", "longitude", "timezone")
    variable_cols = ("variable_name", "unit", "category")
    date_cols = ("year", "quarter", "is_weekend")
    return (
        star.dated_facts(*date_cols, "loaded_at")
        .transform(star.with_location, *PLACE_KEY, *location_cols)
        .transform(star.with_variable, *variable_cols)
        .select(
            *PLACE_KEY,
            "date",
            "variable",
            *variable_cols,
            *location_cols,
            *date_cols,
            "value",
            "loaded_at"
        )
    )


def pivot_daily_measurements(star: Star) -> DataFrame:
    """Pivot facts to one row per location and date, with one column per standard variable."""
    return (
        star.side_by_side(star.dated_facts(), {code: code for code in STANDARD_CODES})
        .transform(star.with_location, *PLACE_KEY)
        .select("location_id", "date", *PLACE_KEY, *STANDARD_CODES)
    )
