"""Dashboard statistics: per-city aggregates, KPIs and city rankings.

Cities are grouped by name only, so locations with the same name are merged. Counts include null values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import round_for_comparison, descending_sort_key
from skyledger.functions.text import alphabetical_sort_keys
from skyledger.operators.ordering import add_row_number
from skyledger.operators.star import Star
from skyledger.schemas import SERIES_KEY


def partial_aggregates() -> list[Column]:
    """Return partial aggregates of ``value`` that can be merged later without rescanning the rows."""
    return [
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("value").alias("sum_value"),
        F.count("value").alias("value_count"),
        F.count("*").alias("row_count"),
    ]


def single_row_aggregates(value: Column) -> list[Column]:
    """Return the partial aggregate columns for a single row."""
    value_columns = [
        value.alias(name) for name in ("min_value", "max_value", "sum_value")
    ]
    return [
        *value_columns,
        value.isNotNull().cast("long").alias("value_count"),
        F.lit(1).cast("long").alias("row_count"),
    ]


def merge_partial_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates to a coarser grain."""
    sums = [
        F.sum(name).alias(name) for name in ("sum_value", "value_count", "row_count")
    ]
    return [
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *sums,
    ]


def finalize_mean() -> Column:
    return F.try_divide("sum_value", "value_count")


def finalize_statistics() -> list[Column]:
    """Return the final min, max, mean and row count columns from partial aggregates."""
    return [
        F.col("min_value"),
        F.col("max_value"),
        finalize_mean().alias("avg_value"),
        F.col("row_count"),
    ]


def compute_monthly_statistics(dated_facts: DataFrame) -> DataFrame:
    """Compute statistics per series and month."""
    return (
        dated_facts.groupBy(*SERIES_KEY, "month")
        .agg(*partial_aggregates())
        .select(*SERIES_KEY, "month", *finalize_statistics())
    )


def city_statistics(star: Star) -> DataFrame:
    """Compute statistics per city name and variable, and add the variable's labels."""
    return (
        star.dated_facts()
        .groupBy(*SERIES_KEY)
        .agg(*partial_aggregates())
        .transform(star.with_location, "city")
        .groupBy("city", "variable_id")
        .agg(*merge_partial_aggregates())
        .select("city", "variable_id", *finalize_statistics())
        .transform(star.with_variable, "variable_name", "unit")
    )


def add_display_position(city_stats: DataFrame) -> DataFrame:
    """Add a ``position`` row number, ordered alphabetically by city and then by variable code."""
    return add_row_number(city_stats, [*alphabetical_sort_keys("city"), "variable"])


def kpi_extremes() -> list[Column]:
    """Return aggregates over city statistics for the min, the max and their cities, breaking ties alphabetically."""

    def first_city_by(sort_key: Column) -> Column:
        return F.min_by(
            "city",
            F.when(
                F.col("avg_value").isNotNull(),
                F.struct(sort_key, *alphabetical_sort_keys("city")),
            ),
        )

    return [
        F.min("min_value").alias("min_value"),
        first_city_by(F.col("min_value")).alias("min_city"),
        F.max("max_value").alias("max_value"),
        first_city_by(descending_sort_key(F.col("max_value"))).alias("max_city"),
    ]


def kpi_weighted_mean() -> Column:
    """Return an aggregate over city statistics that averages the city means, weighted by row count."""
    weight = F.when(F.col("avg_value").isNotNull(), F.col("row_count"))
    return F.try_divide(F.sum(F.col("avg_value") * weight), F.sum(weight)).alias(
        "mean_value"
    )


def compute_kpis(city_stats: DataFrame) -> DataFrame:
    """Compute the KPIs for each variable, excluding cities with a null mean."""
    totals = [F.sum("row_count").alias("measurements"), F.count("*").alias("cities")]
    return (
        city_stats.where(F.col("avg_value").isNotNull())
        .groupBy("variable", "unit")
        .agg(*kpi_extremes(), kpi_weighted_mean(), *totals)
    )


def rank_by_mean(city_stats: DataFrame) -> DataFrame:
    """Assign each city a ``position`` per variable by descending mean, breaking ties alphabetically."""
    means = city_stats.where(F.col("avg_value").isNotNull()).select(
        "variable", "city", "unit", "avg_value"
    )
    return add_row_number(
        means,
        [
            round_for_comparison(F.col("avg_value")).desc(),
            *alphabetical_sort_keys("city"),
        ],
        within=["variable"],
    )
