"""Jobs that derive revision history and load metrics from the measurement log."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import revisions, sketches
from skyledger.sources.inputs import read_input
from skyledger.sources.table import publish


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every version of each measurement with its validity interval, preserving values that upserts overwrite."""
    return publish(
        revisions.build_version_history(_read_measurement_log(spark, data_dir)),
        "revision_history",
        output_dir,
    )


def snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 25, tzinfo=UTC),
) -> DataFrame:
    """Return the logged values as of ``moment`` alongside the current values, to explain why a report changed."""
    return revisions.get_snapshot_as_of(_read_measurement_log(spark, data_dir), moment)


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and revised values by age, to help size the daily job's lookback window."""
    return revisions.count_changes_by_age(_read_measurement_log(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct locations and facts loaded, to measure how many writes repeat a key."""
    return sketches.distinct_keys(_read_measurement_log(spark, data_dir))


def approx_most_fetched(
    spark: SparkSession, data_dir: str, min_percent: int = 2
) -> DataFrame:
    """Find locations with a disproportionate share of the load, e.g. those fetched repeatedly by mistake."""
    return sketches.frequent_places(_read_measurement_log(spark, data_dir), min_percent)


def _read_measurement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "measurement_log")
