"""Jobs that fit models to the stored readings.

Forecast jobs train on the days before ``test_from`` and are evaluated on the rest. They save ``model`` and
``errors.json`` to a new directory under ``output_dir``, and reload the saved model to make predictions.
"""

import json
import logging
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.filesystem import FileSystem
from skyledger.operators import forecasts, trends, zones
from skyledger.operators.forecasts import mean_squared_error
from skyledger.operators.star import FactFilter
from skyledger.scratch import materialize, new_run_path, write_and_read
from skyledger.sources.inputs import read_star

logger = logging.getLogger(__name__)


def seasonal_trend_model(
    spark: SparkSession, data_dir: str, min_readings: int = 600
) -> DataFrame:
    """Fit each location's yearly temperature cycle and its warming or cooling trend."""
    return trends.fit_seasonal_trends(read_star(spark, data_dir), min_readings)


def coverage_adjusted_means(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute means that are comparable across a country's locations even if their data covers different months."""
    return trends.compute_adjusted_means(read_star(spark, data_dir), iterations)


def forecast_next_day_temperature(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast each day's mean temperature from the preceding days."""
    run_path = new_run_path(spark, output_dir, "temperature-forecast")
    examples = materialize(
        forecasts.build_temperature_examples(read_star(spark, data_dir))
    )
    predictions = _train_and_score(
        examples, F.col("date") < test_from, forecasts.TEMPERATURE_FEATURES, run_path
    )
    _log_test_errors(
        predictions,
        run_path,
        model_rmse=F.sqrt(mean_squared_error("prediction", "actual")),
        previous_day_rmse=F.sqrt(mean_squared_error("previous", "actual")),
    )
    return predictions.select(
        "location_id",
        "date",
        "previous",
        "actual",
        F.col("prediction").alias("predicted"),
    )


def forecast_wet_day(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 10, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the probability of a wet day from the location and whether the previous day was wet."""
    run_path = new_run_path(spark, output_dir, "wet-day-forecast")
    star = read_star(spark, data_dir)
    last_training_day = test_from - timedelta(days=1)
    training_examples = forecasts.build_wet_day_examples(
        star.select(FactFilter(end=last_training_day))
    )
    model = write_and_read(
        forecasts.fit_wet_days(training_examples), f"{run_path}/model"
    )
    predictions = forecasts.predict_wet_days(
        model,
        forecasts.build_wet_day_examples(
            star.select(FactFilter(start=last_training_day))
        ),
    )
    _log_test_errors(
        predictions,
        run_path,
        model_brier_score=mean_squared_error("probability", "wet"),
        baseline_brier_score=mean_squared_error("baseline", "wet"),
    )
    return predictions.drop("baseline")


def estimate_apparent_temperature(
    spark: SparkSession,
    data_dir: str,
    test_from: date = date(2024, 12, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Estimate missing apparent temperatures from temperature, wind and radiation.

    The estimates, including those for the test days, are written to ``estimates`` and never to the fact table.
    """
    run_path = new_run_path(spark, output_dir, "apparent-temperature")
    examples = materialize(
        forecasts.build_apparent_temperature_examples(read_star(spark, data_dir))
    )
    is_training = (F.col("date") < test_from) & F.col("actual").isNotNull()
    predictions = _train_and_score(
        examples, is_training, forecasts.APPARENT_FEATURES, run_path
    )
    estimates = write_and_read(
        predictions.select(
            "location_id", "date", "actual", F.col("prediction").alias("estimated")
        ),
        f"{run_path}/estimates",
    )
    _log_test_errors(
        estimates.dropna(),
        run_path,
        model_rmse=F.sqrt(mean_squared_error("estimated", "actual")),
    )
    return estimates


def climate_zones(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    zone_count: int = 5,
    min_readings: int = 300,
    output_dir: str | None = None,
) -> DataFrame:
    """Cluster locations by one year's temperature and precipitation, and write the centroids to ``output_dir``."""
    star = read_star(spark, data_dir).select(
        FactFilter(start=date(year, 1, 1), end=date(year, 12, 31))
    )
    zone_assignments = zones.assign_zones(
        zones.build_climate_features(star, min_readings), zone_count
    )
    zones.compute_zone_centroids(zone_assignments).write.parquet(
        new_run_path(spark, output_dir, "climate-zones")
    )
    return zone_assignments


def _train_and_score(
    examples: DataFrame, is_training: Column, features: Sequence[str], run_path: str
) -> DataFrame:
    forecasts.fit_linear(examples.where(is_training), features).save(
        f"{run_path}/model"
    )
    return forecasts.predict_linear(
        PipelineModel.load(f"{run_path}/model"), examples.where(~is_training), features
    )


def _log_test_errors(predictions: DataFrame, run_path: str, **errors: Column) -> None:
    metrics = predictions.agg(
        F.count("*").alias("examples"),
        *(error.alias(name) for name, error in errors.items()),
    )
    metrics_json = json.dumps(metrics.first().asDict())
    FileSystem(predictions.sparkSession, run_path).publish_text(
        f"{run_path}/errors.json", metrics_json
    )
    logger.info("Test errors of %s/model: %s", run_path, metrics_json)
