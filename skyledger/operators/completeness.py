"""Completeness checks that find gaps in the warehouse and the date ranges to backfill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import DateRange
from skyledger.operators import runs
from skyledger.operators.ordering import get_latest_per_key
from skyledger.operators.payloads import VALID
from skyledger.operators.star import FactFilter, Star
from skyledger.schemas import PLACE_KEY, REQUEST_KEY, SERIES_KEY
from skyledger.scratch import materialize


def compute_coverage(star: Star) -> DataFrame:
    """Compute completeness and freshness for every location and variable, including series with no readings.

    ``missing_days`` and ``longest_gap`` only cover gaps between the first and last reading. ``days_behind`` is
    the lag between the series' last reading and the latest reading in the warehouse.
    """
    series_coverage = materialize(
        runs.collapse_days_to_ranges(
            star.of_known_variables(star.readings()), SERIES_KEY
        )
        .withColumn("gap", runs.gap_before_range(SERIES_KEY))
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(runs.range_length_days()).alias("readings"),
            F.min("start_date").alias("first_date"),
            F.max("end_date").alias("last_date"),
            F.coalesce(F.sum("gap"), F.lit(0)).cast("int").alias("missing_days"),
            F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap"),
        )
        .transform(star.with_location)
    )
    latest_date = series_coverage.agg(F.max("last_date")).scalar()
    return (
        star.with_every_variable(
            star.locations.select("location_id"), spread_by="location_id"
        )
        .join(
            series_coverage.withColumn(
                "days_behind", F.datediff(latest_date, "last_date")
            ),
            list(SERIES_KEY),
            "left",
        )
        .fillna(0, ["readings"])
        .transform(star.with_variable)
    )


def find_missing_ranges(star: Star, period: DateRange) -> DataFrame:
    """Return the maximal date ranges within ``period`` in which a location has no value for any variable."""
    facts = star.select(FactFilter(start=period.start, end=period.end)).dated_facts()
    covered_ranges = runs.collapse_days_to_ranges(
        facts.where(F.col("value").isNotNull()), ["location_id"]
    )
    # Add a sentinel range just after the period so trailing gaps and locations without data need no special case.
    sentinel_ranges = runs.to_single_day_ranges(
        star.locations.select(
            "location_id", F.date_add(F.lit(period.end), 1).alias("date")
        )
    )
    previous_end = F.lag("end_date").over(
        Window.partitionBy("location_id").orderBy("start_date")
    )
    return (
        covered_ranges.unionByName(sentinel_ranges.drop("date"))
        .select(
            "location_id",
            F.coalesce(F.date_add(previous_end, 1), F.lit(period.start)).alias(
                "start_date"
            ),
            F.date_sub("start_date", 1).alias("end_date"),
        )
        .withColumn("days", runs.range_length_days())
        .where(F.col("days") > 0)
        .transform(star.with_location, *PLACE_KEY)
    )


def find_failed_ranges(parsed_payloads: DataFrame) -> DataFrame:
    """Return the maximal date ranges for which a place's latest payload failed.

    Requests are deduplicated before being exploded into days, and each day is reduced to its latest
    payload before the shuffle, so frequently fetched places do not cause skew.
    """
    fetches = parsed_payloads.select(
        *REQUEST_KEY, "payload_id", (F.col("verdict") != VALID).alias("failed")
    )
    latest_requests = get_latest_per_key(
        fetches.where(F.col("start_date") <= F.col("end_date")),
        REQUEST_KEY,
        "payload_id",
    )
    requested_days = latest_requests.withColumn(
        "date", F.explode(F.sequence("start_date", "end_date"))
    ).drop("start_date", "end_date")
    failed_days = get_latest_per_key(
        requested_days, [*PLACE_KEY, "date"], "payload_id"
    ).where("failed")
    return runs.merge_adjacent_ranges(
        runs.to_single_day_ranges(failed_days),
        PLACE_KEY,
        F.max("payload_id").alias("last_failed_payload_id"),
    )
