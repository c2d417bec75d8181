"""Warehouse initialization and dimension maintenance. Every step is idempotent."""

from collections.abc import Callable
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import CALENDAR_RANGE, DateRange
from skyledger.operators import catalogs, dimensions
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import new_scratch_path
from skyledger.sources.inputs import (
    copy_warehouse,
    read_dimensions,
    read_input,
    read_star,
)
from skyledger.sources.table import Table
from skyledger.sources.warehouse import Warehouse


def set_up_warehouse(
    warehouse: Warehouse,
    catalog: DataFrame | None = None,
    span: DateRange = CALENDAR_RANGE,
) -> None:
    """Create missing tables and populate the date and variable dimensions, using the standard catalog by default."""
    for table in warehouse.star_tables:
        table.create()
    warehouse.extend_calendar(span)
    store_variables(
        warehouse,
        (
            dimensions.build_standard_catalog(warehouse.spark)
            if catalog is None
            else catalog
        ),
    )


def store_variables(warehouse: Warehouse, catalog: DataFrame) -> None:
    """Insert new catalog codes into the variable dimension. Existing variables are never updated."""
    reserved_id = warehouse.reserved_id("variable_id")
    warehouse.variables.update(
        lambda existing_df: dimensions.merge_variables(
            existing_df, catalog, reserved_id
        )
    )


def store_locations(warehouse: Warehouse, entries: DataFrame, now: datetime) -> None:
    """Upsert locations on an exact city and country match. Skips the write if nothing changed (the usual case)."""
    reserved_id = warehouse.reserved_id("location_id")
    warehouse.locations.update(
        lambda existing_df: dimensions.merge_locations(
            existing_df, entries, reserved_id, now
        )
    )


def init_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the existing tables into a new warehouse and initialize it.

    Setup runs twice to demonstrate that it is idempotent. Returns each table's row count before
    setup and after each run.
    """
    catalog = read_input(spark, data_dir, "variable_catalog")
    warehouse = copy_warehouse(spark, data_dir, output_dir)
    count_dfs = [_count_table_rows(warehouse, "rows_before")]
    for count_column in ("rows_after_first", "rows_after_second"):
        set_up_warehouse(warehouse, catalog)
        count_dfs.append(_count_table_rows(warehouse, count_column))
    return reduce(lambda left, right: left.join(right, "table_name"), count_dfs)


def build_calendar(
    spark: SparkSession,
    data_dir: str,
    start: date = CALENDAR_RANGE.start,
    end: date = CALENDAR_RANGE.end,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the date dimension and return it with the fact row count for each date."""
    span = DateRange(start, end)
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "calendar"))
    warehouse.extend_calendar(span)
    daily_counts_df = (
        read_star(spark, data_dir)
        .facts.groupBy("date_id")
        .agg(F.count("*").alias("fact_rows"))
    )
    return (
        warehouse.dates.read()
        .join(daily_counts_df, "date_id", "left")
        .fillna(0, ["fact_rows"])
    )


def seed_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new catalog codes into a copy of the variable dimension and flag them with ``is_new``."""
    existing_df = read_dimensions(spark, data_dir).variables
    warehouse = _copy_dimension(
        existing_df, lambda target: target.variables, output_dir
    )
    store_variables(warehouse, read_input(spark, data_dir, "variable_catalog"))
    existing_codes_df = existing_df.select("code", F.lit(False).alias("is_new"))
    return (
        warehouse.variables.read()
        .join(existing_codes_df, "code", "left")
        .fillna(True, ["is_new"])
    )


def upsert_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the location list into a copy of the dimension and report each row's outcome in ``action``."""
    existing_df = read_dimensions(spark, data_dir).locations
    entries = read_input(spark, data_dir, "location_list")
    warehouse = _copy_dimension(
        existing_df, lambda target: target.locations, output_dir
    )
    store_locations(warehouse, entries, datetime.now(UTC))
    action = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("listed"), "updated")
        .otherwise("kept")
    )
    return (
        warehouse.locations.read()
        .join(
            existing_df.select("location_id", F.lit(True).alias("stored")),
            "location_id",
            "left",
        )
        .join(
            entries.select(*PLACE_KEY).distinct().withColumn("listed", F.lit(True)),
            list(PLACE_KEY),
            "left",
        )
        .withColumn("action", action)
        .drop("stored", "listed")
    )


def warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location, variable and measurement row counts as a post-load check."""
    return catalogs.count_rows(read_star(spark, data_dir))


def _copy_dimension(
    rows: DataFrame, get_table: Callable[[Warehouse], Table], output_dir: str | None
) -> Warehouse:
    spark = rows.sparkSession
    warehouse = Warehouse(spark, output_dir or new_scratch_path(spark, "dimension"))
    if not get_table(warehouse).exists:
        get_table(warehouse).overwrite(rows)
    return warehouse


def _count_table_rows(warehouse: Warehouse, count_column: str) -> DataFrame:
    """Count the rows in each table's current snapshot. Data files are immutable, so lazy evaluation is safe."""
    count_dfs = (
        table.read().agg(
            F.lit(table.spec.name).alias("table_name"), F.count("*").alias(count_column)
        )
        for table in warehouse.star_tables
    )
    return reduce(DataFrame.unionByName, count_dfs)
