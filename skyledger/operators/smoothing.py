"""Smoothing, downsampling and gap filling of daily series for charts and models.

Each operator shuffles once, by series. The calendar bounds the length of a series, so no window can be skewed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.packing import estimate_task_count
from skyledger.operators.star import Star
from skyledger.schemas import SERIES_KEY

TRAILING_DAYS = (7, 30)


def add_rolling_metrics(star: Star) -> DataFrame:
    """Add trailing means (over calendar days rather than rows) and a year-to-date sum to each reading."""
    day_window = Window.partitionBy(*SERIES_KEY).orderBy("day_no")
    rolling_columns = {}
    for days in TRAILING_DAYS:
        frame = day_window.rangeBetween(1 - days, 0)
        rolling_columns[f"mean_{days}"] = F.avg("value").over(frame)
        rolling_columns[f"days_{days}"] = F.count("*").over(frame).cast("int")
    ytd_window = (
        Window.partitionBy(*SERIES_KEY, "year")
        .orderBy("day_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        star.readings("year")
        .withColumn("day_no", F.unix_date("date"))
        .withColumns(
            {**rolling_columns, "year_to_date": F.sum("value").over(ytd_window)}
        )
        .drop("month", "year", "day_no")
        .transform(star.with_variable)
    )


def downsample(star: Star, num_buckets: int) -> DataFrame:
    """Split each series into equal-count buckets and keep each bucket's min and max, plus the series' endpoints.

    Ties resolve to the earliest point for the minimum and the latest for the maximum. The partition count scales
    with the number of facts to keep each task's two sorts small.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    bucket_window = Window.partitionBy(*SERIES_KEY, "bucket").orderBy("value", "date")
    index, count = F.col("index"), F.col("count")
    is_extreme = (
        F.lag("date").over(bucket_window).isNull()
        | F.lead("date").over(bucket_window).isNull()
    )
    return (
        star.readings()
        .drop("month")
        .repartition(estimate_task_count(star.facts, star.facts.count()), *SERIES_KEY)
        .withColumns(
            {
                "index": F.row_number().over(series_window.orderBy("date")) - 1,
                "count": F.count("*").over(series_window),
            }
        )
        .withColumn(
            "bucket", F.floor(index.cast("long") * num_buckets / count).cast("int")
        )
        .withColumn("kept", is_extreme | (index == 0) | (index == count - 1))
        .where("kept")
        .select(*SERIES_KEY, "date", "value", "bucket")
        .transform(star.with_variable)
    )


def fill_gaps(star: Star, category: str, max_gap_days: int) -> DataFrame:
    """Return one row per day from each series' first reading to its last, for the variables in ``category``.

    Gaps of up to ``max_gap_days`` days are linearly interpolated; longer gaps stay null.
    """
    date_window = Window.partitionBy(*SERIES_KEY).orderBy("date")
    value = F.col("value")
    step = F.col("step")
    steps = F.col("steps")
    can_interpolate = steps <= max_gap_days + 1
    return (
        star.readings()
        .join(
            star.variables.where(F.col("category") == category),
            "variable_id",
            "left_semi",
        )
        .withColumns(
            {
                "steps": F.coalesce(
                    F.datediff(F.lead("date").over(date_window), "date"), F.lit(1)
                ),
                "rise": F.lead("value").over(date_window) - value,
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), steps - 1)))
        .select(
            *SERIES_KEY,
            F.date_add("date", step).alias("date"),
            F.when(step == 0, value)
            .when(can_interpolate, value + F.col("rise") * step / steps)
            .alias("value"),
            F.when(step == 0, "measured")
            .when(can_interpolate, "interpolated")
            .otherwise("missing")
            .alias("source"),
        )
        .transform(star.with_variable)
    )
