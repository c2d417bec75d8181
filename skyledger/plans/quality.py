"""Data quality checks on stored and incoming data, and refetch plans for missing data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.dates import DateRange
from skyledger.operators import (
    audits,
    completeness,
    constraints,
    input_audits,
    payloads,
)
from skyledger.plans.loading import HISTORY_START
from skyledger.sources.inputs import read_dimensions, read_input, read_star
from skyledger.sources.table import publish


def check_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count key, foreign key and not-null constraint violations in the facts and the pending loads.

    All violating keys, including those in the dimensions, are written to the ``violations`` table in ``output_dir``.
    """
    star = read_star(spark, data_dir)
    measurement_log, location_list = (
        read_input(spark, data_dir, name)
        for name in ("measurement_log", "location_list")
    )
    checks = constraints.build_data_checks(star, measurement_log, location_list)
    violations = constraints.find_all_violations(
        checks + constraints.build_dimension_checks(star)
    )
    return constraints.summarize_violations(
        checks, publish(violations, "violations", output_dir)
    )


def plausibility_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored days whose values are physically impossible or contradict each other."""
    return audits.find_implausible_days(read_star(spark, data_dir))


def ambiguous_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations that the dashboard merges or confuses because their names are identical or nearly so."""
    return audits.find_ambiguous_names(read_star(spark, data_dir))


def preview_location_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the location upsert, which overwrites coordinates in place, to show what would move and how far."""
    stored_locations = read_dimensions(spark, data_dir).locations
    return input_audits.find_location_changes(
        stored_locations, read_input(spark, data_dir, "location_list")
    )


def audit_payload_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid payloads whose days differ from the requested range. Loads do not check for this."""
    parsed = payloads.parse_raw_payloads(
        read_input(spark, data_dir, "weather_payloads")
    )
    return input_audits.find_day_mismatches(payloads.filter_valid_payloads(parsed))


def unmatched_request_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities in dashboard requests that match no location, such as misspellings or locations worth adding."""
    locations = read_dimensions(spark, data_dir).locations
    return input_audits.find_unmatched_cities(
        read_input(spark, data_dir, "dashboard_requests"), locations
    )


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data completeness and freshness per location and variable."""
    return completeness.compute_coverage(read_star(spark, data_dir))


def plan_gap_refetch(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    until: date = date(2024, 12, 31),
) -> DataFrame:
    """Return the fewest date ranges to refetch so that every location has data for every day of the period."""
    return completeness.find_missing_ranges(
        read_star(spark, data_dir), DateRange(since, until)
    )


def plan_failed_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges to refetch because their most recent fetch failed."""
    return completeness.find_failed_ranges(
        payloads.parse_raw_payloads(read_input(spark, data_dir, "weather_payloads"))
    )
