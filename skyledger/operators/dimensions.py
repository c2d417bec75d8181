"""Build and merge the date, variable and location dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    DateRange,
    date_id,
    day_name,
    day_of_week,
    is_weekend,
)
from skyledger.functions.text import matches_any
from skyledger.operators.ordering import add_row_number
from skyledger.schemas import PLACE_KEY
from skyledger.variables import DESCRIPTIONS, STANDARD_VARIABLES

_LOCATION_ATTRIBUTES = ("latitude", "longitude", "timezone")
_VARIABLE_ATTRIBUTES = ("name", "unit", "category", "description")


def build_date_dimension(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Build the date dimension with one row per day in ``date_range``."""
    day = F.date_add(F.lit(date_range.start), F.col("id").cast("int"))
    return spark.range(0, date_range.days, numPartitions=1).select(
        date_id(day).alias("date_id"),
        day.alias("date"),
        F.year(day).cast("short").alias("year"),
        F.quarter(day).cast("short").alias("quarter"),
        F.month(day).cast("short").alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).cast("short").alias("day"),
        day_of_week(day).alias("day_of_week"),
        day_name(day).alias("day_name"),
        is_weekend(day).alias("is_weekend"),
    )


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of the standard variables, the default for warehouses without their own."""
    records = (
        variable._asdict() | {"description": DESCRIPTIONS[variable.code]}
        for variable in STANDARD_VARIABLES
    )
    entries = [
        F.struct(*(F.lit(value).alias(field) for field, value in record.items()))
        for record in records
    ]
    return (
        spark.range(0, 1, numPartitions=1)
        .select(F.posexplode(F.array(*entries)))
        .select((F.col("pos") + 1).cast("long").alias("entry_no"), "col.*")
    )


def merge_variables(
    existing: DataFrame, catalog: DataFrame, reserved_id: int
) -> DataFrame | None:
    """Return the variable dimension with the catalog's new codes inserted, or None if there are none.

    Existing rows are never updated. Each new code takes its attributes from its first entry. IDs are assigned
    in that order, starting above all existing IDs and ``reserved_id``.
    """
    new_entries = catalog.join(existing, "code", "left_anti")
    if new_entries.isEmpty():
        return None
    max_id = existing.agg(F.greatest(F.max("variable_id"), F.lit(reserved_id))).first()[
        0
    ]
    first_entries = new_entries.groupBy("code").agg(
        F.min(F.struct("entry_no", *_VARIABLE_ATTRIBUTES)).alias("first")
    )
    inserts = _assign_surrogate_keys(
        first_entries.select("code", "first.*"), "variable_id", max_id
    )
    return existing.unionByName(inserts.drop("entry_no"))


def select_locations(entries: DataFrame, cities: Sequence[str] = ()) -> DataFrame:
    """Filter entries to the given cities, ignoring case, or return all entries if ``cities`` is empty.

    Unknown names are ignored as long as at least one name matches.
    """
    if not cities:
        return entries
    selected = entries.where(matches_any(F.col("city"), cities))
    if selected.isEmpty():
        raise ValueError(
            f"No listed location is in any of these cities: {', '.join(cities)}"
        )
    return selected


def deduplicate_location_entries(entries: DataFrame) -> DataFrame:
    """Return one row per place with its first ``entry_no`` and its last entry's attributes in ``listed``.

    Coordinates are rounded to the five stored decimals, with ties away from zero. ``unfit_entry`` is the
    place's first entry, if any, whose coordinates are null or overflow the dimension's decimal type.
    """
    latitude, longitude = (
        F.col(name).try_cast("decimal(8,5)") for name in ("latitude", "longitude")
    )
    attributes = F.struct(
        latitude.alias("latitude"), longitude.alias("longitude"), "timezone"
    )
    return entries.groupBy(*PLACE_KEY).agg(
        F.min("entry_no").alias("entry_no"),
        F.max_by(attributes, "entry_no").alias("listed"),
        F.min(F.when(latitude.isNull() | longitude.isNull(), F.col("entry_no"))).alias(
            "unfit_entry"
        ),
    )


def merge_locations(
    existing: DataFrame, entries: DataFrame, reserved_id: int, now: datetime
) -> DataFrame | None:
    """Upsert ``entries`` into the location dimension and return the result, or None if nothing changes.

    Each place takes its coordinates and time zone from its last entry. Existing places keep their ID and
    creation time. New places get IDs in order of first appearance, starting above all existing IDs and
    ``reserved_id``. Raises ``ValueError`` if any entry's coordinates do not fit the dimension's decimal type.
    """
    joined = existing.join(
        deduplicate_location_entries(entries), list(PLACE_KEY), "full"
    )
    is_new = F.col("location_id").isNull()
    summary = joined.agg(
        F.min("unfit_entry").alias("unfit_entry"),
        F.greatest(F.max("location_id"), F.lit(reserved_id)).alias("highest_id"),
        F.count_if(is_new).alias("new"),
        F.count_if(
            ~is_new & (F.col("listed") != F.struct(*_LOCATION_ATTRIBUTES))
        ).alias("changed"),
    ).first()
    if summary.unfit_entry is not None:
        raise ValueError(
            f"The coordinates of list entry {summary.unfit_entry} cannot be stored"
        )
    if not (summary.new or summary.changed):
        return None
    updated_cols = (
        F.coalesce(f"listed.{name}", name).alias(name) for name in _LOCATION_ATTRIBUTES
    )
    merged = joined.where(~is_new).select(
        "location_id", *PLACE_KEY, *updated_cols, "created_at"
    )
    if not summary.new:
        return merged
    inserts = _assign_surrogate_keys(
        joined.where(is_new).select("entry_no", *PLACE_KEY, "listed.*"),
        "location_id",
        summary.highest_id,
    )
    return merged.unionByName(
        inserts.drop("entry_no").withColumn("created_at", F.lit(now))
    )


def _assign_surrogate_keys(df: DataFrame, key_col: str, max_id: int) -> DataFrame:
    return add_row_number(df, ["entry_no"], name=key_col).withColumn(
        key_col, F.col(key_col) + max_id
    )
