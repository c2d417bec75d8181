"""Geospatial jobs that detect misplaced, duplicated or moved locations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import spatial
from skyledger.operators.neighbours import (
    LevelShiftConfig,
    compute_neighbour_agreement,
    find_level_shifts,
)
from skyledger.sources.inputs import read_dimensions, read_star


def neighbour_agreement(
    spark: SparkSession, data_dir: str, neighbours: int = 3, within_m: int = 50_000
) -> DataFrame:
    """Compare each location's temperatures with its nearest neighbours' to detect misplaced or duplicate locations."""
    return compute_neighbour_agreement(read_star(spark, data_dir), neighbours, within_m)


def location_groups(
    spark: SparkSession, data_dir: str, link_m: int = 10_000
) -> DataFrame:
    """Group nearby locations so that near-duplicates and suburbs count as one region."""
    return spatial.group_linked_locations(
        read_dimensions(spark, data_dir).locations, link_m
    )


def detect_level_shifts(
    spark: SparkSession,
    data_dir: str,
    min_shift_c: float = LevelShiftConfig.min_shift_c,
) -> DataFrame:
    """Detect persistent level shifts in a location's temperatures, e.g. after its coordinates were overwritten."""
    return find_level_shifts(
        read_star(spark, data_dir), LevelShiftConfig(min_shift_c=min_shift_c)
    )
