"""Comparisons of readings across periods, countries and weekdays.

Every operator pre-aggregates the readings to a few rows per series before joining, ranking or rolling up.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import DateRange, day_name, is_weekend
from skyledger.functions.numbers import round_for_comparison
from skyledger.operators import stats
from skyledger.operators.ordering import rank_descending
from skyledger.operators.star import FactFilter, Star
from skyledger.schemas import PLACE_KEY, SERIES_KEY


def compute_monthly_means(star: Star) -> DataFrame:
    """Compute the ``mean_value`` and the number of ``days`` with readings per series and month."""
    return (
        star.readings()
        .groupBy(*SERIES_KEY, "month")
        .agg(F.count("*").alias("days"), F.avg("value").alias("mean_value"))
    )


def calendar_rollup(star: Star) -> DataFrame:
    """Roll up each series by month, quarter, year and all time. Statistics at every level describe daily readings."""
    patterns = {
        "month": "yyyy-MM",
        "quarter": "yyyy-'Q'Q",
        "year": "yyyy",
        "all": "'all'",
    }
    periods = [
        F.struct(
            F.date_format("month", pattern).alias("period"), F.lit(level).alias("level")
        )
        for level, pattern in patterns.items()
    ]
    return (
        star.readings()
        .groupBy(*SERIES_KEY, "month")
        .agg(*stats.partial_aggregates())
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*SERIES_KEY, "period", "level")
        .agg(*stats.merge_partial_aggregates())
        .select(
            *SERIES_KEY,
            "period",
            "level",
            F.col("value_count").alias("readings"),
            "min_value",
            "max_value",
            "sum_value",
            stats.finalize_mean().alias("avg_value"),
        )
        .transform(star.with_variable)
    )


def compare_periods(star: Star, base: DateRange, current: DateRange) -> DataFrame:
    """Compare each series' mean and its rank among locations between two periods, which may overlap."""
    periods = {"base": base, "current": current}
    date_filter = FactFilter(
        start=min(base.start, current.start), end=max(base.end, current.end)
    )
    matching_periods = F.array(
        *(
            F.when(date_range.contains(F.col("date")), name)
            for name, date_range in periods.items()
        )
    )
    means = (
        star.select(date_filter)
        .readings()
        .withColumn("period", F.explode(matching_periods))
        .where(F.col("period").isNotNull())
        .groupBy(*SERIES_KEY, "period")
        .agg(F.count("*").alias("days"), F.avg("value").alias("mean"))
        .withColumn("score", round_for_comparison(F.col("mean")))
    )
    pivot_aggs = [
        F.max(F.when(F.col("period") == name, F.col(measure))).alias(
            f"{name}_{measure}"
        )
        for measure in ("days", "mean", "rank")
        for name in periods
    ]
    day_count_cols = ["base_days", "current_days"]
    difference = (F.col("current_mean") - F.col("base_mean")).alias("difference")
    return (
        rank_descending(means, "score", ["variable_id", "period"], "location_id")
        .groupBy(*SERIES_KEY)
        .agg(*pivot_aggs)
        .fillna(0, day_count_cols)
        .select(
            *SERIES_KEY,
            *day_count_cols,
            "base_mean",
            "current_mean",
            difference,
            "base_rank",
            "current_rank",
        )
        .transform(star.with_variable)
    )


def compare_countries(star: Star) -> DataFrame:
    """Compare each country's monthly mean with the mean of all locations, weighting locations equally."""
    month_window = Window.partitionBy("variable_id", "month")
    overall_mean = F.sum("sum_of_means").over(month_window) / F.sum("locations").over(
        month_window
    )
    return (
        star.with_location(compute_monthly_means(star), "country")
        .groupBy("country", "variable_id", "month")
        .agg(
            F.count("*").alias("locations"),
            F.sum("days").alias("readings"),
            F.avg("mean_value").alias("country_mean"),
            F.min("mean_value").alias("lowest_mean"),
            F.max("mean_value").alias("highest_mean"),
            F.sum("mean_value").alias("sum_of_means"),
        )
        .withColumn("difference_to_all", F.col("country_mean") - overall_mean)
        .drop("sum_of_means")
        .transform(star.with_variable)
    )


def year_over_year(star: Star) -> DataFrame:
    """Return each monthly mean with its change from exactly one and exactly twelve months earlier."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("month_no")

    def compute_change(lag_months: int) -> Column:
        return F.col("mean_value") - F.max("mean_value").over(
            series_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        compute_monthly_means(star)
        .withColumn("month_no", F.year("month") * 12 + F.month("month"))
        .withColumns(
            {"month_change": compute_change(1), "year_change": compute_change(12)}
        )
        .drop("month_no")
        .transform(star.with_variable)
    )


def monthly_top_locations(star: Star, top_n: int) -> DataFrame:
    """Return the ``top_n`` highest and lowest means per variable and month; ties go to the lower ``location_id``.

    Spark pushes the limit down, so each task keeps only ``top_n`` rows per group before the shuffle.
    """
    score = round_for_comparison(F.col("mean_value"))
    sides = F.array(
        F.struct(F.lit("highest").alias("side"), (-score).alias("score")),
        F.struct(F.lit("lowest").alias("side"), score.alias("score")),
    )
    partition_cols = ("variable_id", "month", "side")
    return (
        star.with_location(compute_monthly_means(star), *PLACE_KEY)
        .select("*", F.inline(sides))
        .withColumn(
            "position",
            F.row_number().over(
                Window.partitionBy(*partition_cols).orderBy("score", "location_id")
            ),
        )
        .where(F.col("position") <= top_n)
        .select(
            *partition_cols, "position", "location_id", *PLACE_KEY, "mean_value", "days"
        )
        .transform(star.with_variable)
    )


def weekday_profile(star: Star) -> DataFrame:
    """Compute the mean per country, variable and day of week, and its ``difference`` from the mean over all days."""
    country_window = Window.partitionBy("country", "variable_id")
    mean = F.col("total") / F.col("readings")
    return (
        star.readings("day_of_week")
        .groupBy(*SERIES_KEY, "day_of_week")
        .agg(
            F.count("*").alias("readings"),
            F.sum("value").alias("total"),
            F.min("date").alias("date"),
        )
        .transform(star.with_location, "country")
        .groupBy("country", "variable_id", "day_of_week")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.min("date").alias("date"),
        )
        .select(
            "country",
            "variable_id",
            "day_of_week",
            day_name(F.col("date")).alias("day_name"),
            is_weekend(F.col("date")).alias("is_weekend"),
            "readings",
            mean.alias("mean_value"),
            (
                mean
                - F.sum("total").over(country_window)
                / F.sum("readings").over(country_window)
            ).alias("difference"),
        )
        .transform(star.with_variable)
    )
