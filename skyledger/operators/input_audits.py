"""Data quality checks for likely input errors that a load or the dashboard would silently accept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geo
from skyledger.functions.text import normalize_text
from skyledger.operators.dimensions import deduplicate_location_entries
from skyledger.schemas import PLACE_KEY, REQUEST_KEY

# Coordinates count as swapped if exchanging them puts the location within this distance of its stored position.
SWAP_TOLERANCE_M = 1_000


def find_location_changes(stored_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    """Return the stored locations whose coordinates or time zone would be overwritten by ``entries_df``.

    ``moved_m`` is null if the old or new coordinates are invalid. ``looks_swapped`` flags rows where
    latitude and longitude appear to have been swapped.
    """
    attribute_cols = ("latitude", "longitude", "timezone")
    old_lat, old_lon, new_lat, new_lon = (
        F.col(f"{prefix}_{name}")
        for prefix in ("old", "new")
        for name in ("latitude", "longitude")
    )

    def distance_from_old_m(lat: Column, lon: Column) -> Column:
        both_valid = geo.is_valid_coordinate(
            old_lat, old_lon
        ) & geo.is_valid_coordinate(lat, lon)
        return F.when(
            both_valid,
            geo.distance_m(
                geo.to_cartesian(old_lat, old_lon), geo.to_cartesian(lat, lon)
            ),
        )

    def is_within_tolerance(distance_m: Column) -> Column:
        return F.coalesce(distance_m <= SWAP_TOLERANCE_M, F.lit(False))

    return (
        stored_df.join(deduplicate_location_entries(entries_df), list(PLACE_KEY))
        .where(F.col("listed") != F.struct(*attribute_cols))
        .select(
            "location_id",
            *PLACE_KEY,
            *(F.col(name).alias(f"old_{name}") for name in attribute_cols),
            *(F.col("listed")[name].alias(f"new_{name}") for name in attribute_cols),
        )
        .withColumn("moved_m", distance_from_old_m(new_lat, new_lon))
        .withColumn(
            "looks_swapped",
            is_within_tolerance(distance_from_old_m(new_lon, new_lat))
            & ~is_within_tolerance(F.col("moved_m")),
        )
    )


def find_day_mismatches(valid_payloads_df: DataFrame) -> DataFrame:
    """Return valid payloads whose days differ from the request, counting missing, out-of-range and duplicate days."""
    distinct_days = F.array_distinct("days")
    in_range_count = F.size(
        F.filter(
            distinct_days,
            lambda day: day.between(F.col("start_date"), F.col("end_date")),
        )
    )
    requested_count = F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0))
    mismatch_counts = {
        "missing_days": requested_count - in_range_count,
        "stray_days": F.size(distinct_days) - in_range_count,
        "repeated_days": F.size("days") - F.size(distinct_days),
    }
    return (
        valid_payloads_df.withColumns(
            {"requested_days": requested_count, **mismatch_counts}
        )
        .select("payload_id", *REQUEST_KEY, "requested_days", *mismatch_counts)
        .where(F.greatest(*mismatch_counts) > 0)
        .distinct()
    )


def find_unmatched_cities(requests_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Return lower-cased city names from dashboard requests that match no location, with their ``requests`` count.

    ``suggestion`` is the first stored city that differs only in accents or surrounding spaces, if any.
    """
    requested_names = F.array_distinct(
        F.array_compact(F.transform("locations", lambda city: F.lower(city)))
    )
    cities_df = locations_df.select("city").distinct()
    suggestions_df = cities_df.groupBy(
        normalize_text(F.col("city")).alias("folded_name")
    ).agg(F.min("city").alias("suggestion"))
    return (
        requests_df.select(F.explode(requested_names).alias("name"), "requested_at")
        .groupBy("name")
        .agg(
            F.count("*").alias("requests"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .join(cities_df, F.col("name") == F.lower("city"), "left_anti")
        .withColumn("folded_name", normalize_text(F.col("name")))
        .join(suggestions_df, "folded_name", "left")
        .drop("folded_name")
    )
