"""Per-location climate statistics: normals, anomalies and extremes.

Groups and window partitions never span more than one location, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import descending_sort_key
from skyledger.operators import runs
from skyledger.operators.star import Star
from skyledger.schemas import SERIES_KEY
from skyledger.variables import (
    MAX_TEMPERATURE,
    MEAN_TEMPERATURE,
    MIN_TEMPERATURE,
    PRECIPITATION,
    WET_DAY_THRESHOLD_MM,
)

FROST_THRESHOLD_C = 0.0
HOT_DAY_THRESHOLD_C = 30.0
DEGREE_DAY_BASE_C = 18.0
MIN_CORRELATION_DAYS = 3


def monthly_normals(star: Star) -> DataFrame:
    """Compute the mean, sample standard deviation and exact median per series and calendar month across all years."""
    return (
        star.readings("month_of_year", "year")
        .groupBy(*SERIES_KEY, "month_of_year")
        .agg(
            F.size(F.collect_set("year")).alias("years"),
            F.count("*").alias("readings"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.median("value").alias("median_value"),
        )
        .transform(star.with_variable)
    )


def compute_anomalies(star: Star) -> DataFrame:
    """Compute each reading's anomaly and z-score relative to its series' mean for that calendar month."""
    month_window = Window.partitionBy(*SERIES_KEY, "month_of_year")
    normal = F.avg("value").over(month_window)
    anomaly = F.col("value") - normal
    has_variance = F.min("value").over(month_window) < F.max("value").over(month_window)
    z_score = F.when(
        has_variance, F.try_divide(anomaly, F.stddev_samp("value").over(month_window))
    )
    return (
        star.readings("month_of_year")
        .select(
            *SERIES_KEY,
            "date",
            "value",
            normal.alias("normal"),
            anomaly.alias("anomaly"),
            z_score.alias("z_score")
        )
        .transform(star.with_variable)
    )


def heat_waves(star: Star, percentile: int, min_days: int) -> DataFrame:
    """Find runs of at least ``min_days`` days with a maximum temperature above the location's ``percentile``."""
    location_window = Window.partitionBy("location_id")
    rank = F.row_number().over(location_window.orderBy("value"))
    reaches_percentile = rank * 100 >= F.count("*").over(location_window) * percentile
    hot_days = (
        star.readings(codes=[MAX_TEMPERATURE])
        .withColumn("candidate", F.when(reaches_percentile, F.col("value")))
        .withColumn("threshold", F.min("candidate").over(location_window))
        .where(F.col("value") > F.col("threshold"))
    )
    return runs.merge_adjacent_ranges(
        runs.to_single_day_ranges(hot_days),
        ["location_id"],
        F.max("threshold").alias("threshold"),
        F.max("value").alias("peak_value"),
        F.min_by("date", F.struct(descending_sort_key(F.col("value")), "date")).alias(
            "peak_date"
        ),
    ).where(F.col("days") >= min_days)


def compute_annual_indices(star: Star) -> DataFrame:
    """Compute frost, hot and wet days, precipitation, longest dry spell and degree days per location and year.

    An index is null for years with no readings of its variable.
    """
    value = F.col("value")
    group_key = ["location_id", "year"]

    def sum_for_variable(code: str, amount: Column) -> Column:
        return F.sum(F.when(star.is_variable(code), amount))

    def count_days(code: str, condition: Column) -> Column:
        return sum_for_variable(code, condition.cast("int")).cast("int")

    totals = (
        star.of_known_variables(star.readings("year"))
        .groupBy(*group_key)
        .agg(
            count_days(MIN_TEMPERATURE, value < FROST_THRESHOLD_C).alias("frost_days"),
            count_days(MAX_TEMPERATURE, value >= HOT_DAY_THRESHOLD_C).alias("hot_days"),
            sum_for_variable(PRECIPITATION, value).alias("precipitation_total"),
            count_days(PRECIPITATION, value >= WET_DAY_THRESHOLD_MM).alias("wet_days"),
            sum_for_variable(
                MEAN_TEMPERATURE, F.greatest(DEGREE_DAY_BASE_C - value, F.lit(0.0))
            ).alias("heating_degree_days"),
            sum_for_variable(
                MEAN_TEMPERATURE, F.greatest(value - DEGREE_DAY_BASE_C, F.lit(0.0))
            ).alias("cooling_degree_days"),
        )
    )
    dry_days = star.readings("year", codes=[PRECIPITATION]).where(
        value < WET_DAY_THRESHOLD_MM
    )
    dry_spells = (
        runs.merge_adjacent_ranges(
            runs.collapse_days_to_ranges(dry_days, group_key), group_key
        )
        .groupBy(*group_key)
        .agg(F.max("days").alias("spell"))
    )
    return totals.join(dry_spells, group_key, "left").select(
        "location_id",
        F.col("year").cast("int"),
        "frost_days",
        "hot_days",
        "precipitation_total",
        "wet_days",
        F.when(F.col("wet_days").isNotNull(), F.coalesce("spell", F.lit(0))).alias(
            "longest_dry_spell"
        ),
        "heating_degree_days",
        "cooling_degree_days",
    )


def record_days(star: Star) -> DataFrame:
    """Return readings strictly above or below all earlier ones in their series, with the previous record."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    preceding_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.col("value")
    # The first reading is not reported as a record, but it is the baseline for both highs and lows.
    record_kinds = F.array(
        F.when(
            F.coalesce(value > F.max(value).over(preceding_window), F.lit(True)), "high"
        ),
        F.when(
            F.coalesce(value < F.min(value).over(preceding_window), F.lit(True)), "low"
        ),
    )
    record_window = Window.partitionBy(*SERIES_KEY, "kind").orderBy("date")
    return (
        star.readings()
        .withColumn("kinds", record_kinds)
        .select(*SERIES_KEY, "date", F.explode("kinds").alias("kind"), "value")
        .where(F.col("kind").isNotNull())
        .withColumns(
            {
                "previous_value": F.lag("value").over(record_window),
                "previous_date": F.lag("date").over(record_window),
                "still_stands": F.lead("date").over(record_window).isNull(),
            }
        )
        .where(F.col("previous_date").isNotNull())
        .transform(star.with_variable)
    )


def compute_correlations(star: Star) -> DataFrame:
    """Compute the Pearson correlation per location and variable pair, over the days on which both have readings.

    Each day has few readings, so they are paired within one row. Pairs are partially aggregated before the shuffle.
    """
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    codes = star.variables.select("variable_id", "code")
    sorted_pair = F.least("code_a", "code_b").alias("variable_a"), F.greatest(
        "code_a", "code_b"
    ).alias("variable_b")
    return (
        star.readings()
        .groupBy("location_id", "date")
        .agg(F.collect_list(F.struct("variable_id", "value")).alias("day"))
        .select("location_id", "day", F.inline("day").alias("id_a", "a"))
        .select("location_id", "id_a", "a", F.inline("day").alias("id_b", "b"))
        .where(F.col("id_a") < F.col("id_b"))
        .groupBy("location_id", "id_a", "id_b")
        .agg(
            F.count("*").alias("days"), F.when(both_vary, pearson).alias("correlation")
        )
        .where(F.col("days") >= MIN_CORRELATION_DAYS)
        .join(codes.toDF("id_a", "code_a"), "id_a")
        .join(codes.toDF("id_b", "code_b"), "id_b")
        .select("location_id", *sorted_pair, "days", "correlation")
    )
