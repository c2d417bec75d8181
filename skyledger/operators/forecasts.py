"""Feature engineering and models for forecasting and for estimating one variable from others.

Forecast features use only days before the target date, so later examples can serve as a test set without leakage.
"""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import is_finite
from skyledger.operators.star import Star
from skyledger.variables import (
    APPARENT_TEMPERATURE,
    MAX_TEMPERATURE,
    MEAN_TEMPERATURE,
    MIN_TEMPERATURE,
    PRECIPITATION,
    RADIATION,
    WET_DAY_THRESHOLD_MM,
    WIND_SPEED,
)

TEMPERATURE_FEATURES = (
    "previous",
    "previous_max",
    "previous_min",
    "previous_precipitation",
    "recent_mean",
)
APPARENT_FEATURES = ("temperature", "wind", "radiation")

RECENT_DAYS = 14

# Prior strength: with this many days of history, a location's wet-day rate has the same weight as the global rate.
WET_PRIOR_DAYS = 100
UNINFORMED_PROBABILITY = 0.5


def build_temperature_examples(star: Star) -> DataFrame:
    """Build examples with the daily mean temperature as ``actual``, and lag-1 readings and a rolling mean as features."""
    lag_features = {
        "previous": MEAN_TEMPERATURE,
        "previous_max": MAX_TEMPERATURE,
        "previous_min": MIN_TEMPERATURE,
        "previous_precipitation": PRECIPITATION,
    }
    recent_mean = F.avg("previous").over(
        _location_day_window().rangeBetween(1 - RECENT_DAYS, 0)
    )
    return (
        star.side_by_side(star.readings(), lag_features)
        .select(
            "location_id",
            F.date_add("date", 1).alias("date"),
            *lag_features,
            recent_mean.alias("recent_mean"),
            _next_day_value(F.col("previous")).alias("actual"),
        )
        .dropna()
    )


def build_apparent_temperature_examples(star: Star) -> DataFrame:
    """Return days that have temperature, wind and radiation, with the apparent temperature as ``actual`` if stored."""
    feature_codes = dict(
        zip(APPARENT_FEATURES, (MEAN_TEMPERATURE, WIND_SPEED, RADIATION), strict=True)
    )
    daily_df = star.side_by_side(
        star.readings(), {**feature_codes, "actual": APPARENT_TEMPERATURE}
    )
    return daily_df.dropna(subset=list(APPARENT_FEATURES))


def build_wet_day_examples(star: Star) -> DataFrame:
    """Return ``wet`` and ``wet_before`` flags for each pair of consecutive days with precipitation readings."""
    is_wet = F.col("value") >= WET_DAY_THRESHOLD_MM
    return (
        star.readings(codes=[PRECIPITATION])
        .withColumns({"wet_before": is_wet, "wet": _next_day_value(is_wet)})
        .select("location_id", F.date_add("date", 1).alias("date"), "wet_before", "wet")
        .dropna()
    )


def fit_linear(train_df: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a least-squares model of ``actual``. With no training data, the model predicts the first feature."""
    if train_df.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {features[0]} AS prediction FROM __THIS__"
                )
            ]
        )
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(labelCol="actual")]).fit(
        train_df
    )


def predict_linear(
    model: PipelineModel, examples_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a finite ``prediction`` column, falling back to the first feature on overflow."""
    prediction = F.col("prediction")
    finite_prediction = F.when(is_finite(prediction), prediction).otherwise(
        F.col(features[0])
    )
    return model.transform(examples_df).select(
        *examples_df.columns, finite_prediction.alias("prediction")
    )


def fit_wet_days(train_df: DataFrame) -> DataFrame:
    """Fit a two-state Markov chain per location, as counts of ``days`` and ``wet_days`` for each previous state."""
    counts = [F.count("*").alias("days"), F.count_if("wet").alias("wet_days")]
    return train_df.groupBy("location_id", "wet_before").agg(*counts)


def predict_wet_days(model_df: DataFrame, examples_df: DataFrame) -> DataFrame:
    """Add the ``baseline`` (the wet-day rate across all locations) and the location's ``probability``.

    The probability is the location's own rate shrunk towards the baseline. Less history means more shrinkage.
    """
    baseline_df = model_df.groupBy("wet_before").agg(
        (F.sum("wet_days") / F.sum("days")).alias("baseline")
    )
    smoothed_rate = (F.col("wet_days") + WET_PRIOR_DAYS * F.col("baseline")) / (
        F.col("days") + WET_PRIOR_DAYS
    )
    return (
        examples_df.join(F.broadcast(baseline_df), "wet_before", "left")
        .fillna(UNINFORMED_PROBABILITY, ["baseline"])
        .join(model_df, ["location_id", "wet_before"], "left")
        .select(
            *examples_df.columns,
            F.coalesce(smoothed_rate, "baseline").alias("probability"),
            "baseline",
        )
    )


def mean_squared_error(prediction_col: str, label_col: str) -> Column:
    """Return the MSE as an aggregate expression. For a probability and a boolean label, this is the Brier score."""
    return F.avg(F.pow(F.col(prediction_col) - F.col(label_col).cast("double"), 2))


def _location_day_window():
    return Window.partitionBy("location_id").orderBy(F.unix_date("date"))


def _next_day_value(value: Column) -> Column:
    """Return the location's value on the next calendar day, or null if that day has no row."""
    return F.when(
        F.datediff(F.lead("date").over(_location_day_window()), "date") == 1,
        F.lead(value).over(_location_day_window()),
    )
