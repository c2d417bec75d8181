"""Jobs that export warehouse data for analysts. A rerun overwrites the export in a single commit."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import exports
from skyledger.sources.inputs import read_star
from skyledger.sources.table import publish


def export_flat_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalized table of all facts with their location, date and variable attributes."""
    return publish(
        exports.denormalize_measurements(read_star(spark, data_dir)),
        "flat_measurements",
        output_dir,
    )


def wide_daily_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a pivoted table with one row per location and day, and a column for each standard variable."""
    return publish(
        exports.pivot_daily_measurements(read_star(spark, data_dir)),
        "wide_daily",
        output_dir,
    )
