"""Readers for a data directory that stores each input table as ``<name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.star import Dimensions, Star
from skyledger.schemas import INPUT_TABLES
from skyledger.scratch import new_scratch_path
from skyledger.sources.table import Table
from skyledger.sources.warehouse import FACTS, Warehouse


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(INPUT_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    """Read the dimensions from ``data_dir``, which contains either a warehouse or plain Parquet tables."""
    if _contains_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).dimensions()
    return Dimensions(
        locations=read_input(spark, data_dir, "dim_location"),
        variables=read_input(spark, data_dir, "dim_variable"),
    )


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from ``data_dir``, which contains either a warehouse or plain Parquet tables."""
    if _contains_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).star()
    return Star(
        facts=read_input(spark, data_dir, "fact_weather_daily"),
        locations=read_input(spark, data_dir, "dim_location"),
        variables=read_input(spark, data_dir, "dim_variable"),
    )


def copy_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> Warehouse:
    """Create a working copy of the star schema in ``data_dir``, reusing any existing copy in ``output_dir``."""
    return Warehouse.take_over(
        read_star(spark, data_dir), output_dir or new_scratch_path(spark, "warehouse")
    )


def _contains_warehouse(spark: SparkSession, path: str) -> bool:
    return Table(spark, path, FACTS).exists
