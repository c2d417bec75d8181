"""Streaming jobs over the measurement log. A measurement's current value is the one with the highest ``seq``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import date_id, month_partition
from skyledger.functions.numbers import is_finite
from skyledger.operators import stats
from skyledger.operators.measurements import drop_missing, last_writes
from skyledger.operators.skew import candidates, flag_candidates
from skyledger.operators.star import Star
from skyledger.schemas import MEASUREMENT_KEY, PLACE_KEY, SERIES_KEY
from skyledger.scratch import new_scratch_path
from skyledger.sources.inputs import read_input, read_star
from skyledger.sources.table import Partition, Table, TableSpec
from skyledger.sources.warehouse import estimate_bucket_count
from skyledger.streaming.job import StreamJob


def _month_id() -> Column:
    return month_partition(date_id(F.col("date")))


# All tables are bucketed by city and variable, so each derived bucket depends only on the same bucket of its
# source table, and the writes of a hot city are spread across buckets.
CURRENT_VALUES = TableSpec(
    "current_values",
    """city STRING, country STRING, date DATE, variable_code STRING, value DOUBLE, seq BIGINT,
    fetched_at TIMESTAMP""",
    key=MEASUREMENT_KEY,
    version=["seq"],
    partition_by={"month_id": _month_id},
    bucket_by=["city", "variable_code"],
    cluster_by=PLACE_KEY,
)

MONTHLY_AGGREGATES = TableSpec(
    "monthly_tallies",
    """city STRING, variable_code STRING, month DATE, min_value DOUBLE, max_value DOUBLE, sum_value DOUBLE,
    value_count BIGINT, row_count BIGINT, last_date DATE""",
    key=["city", "variable_code", "month"],
    bucket_by=["city", "variable_code"],
)

CITY_STATISTICS = TableSpec(
    "city_statistics",
    """city STRING, variable_code STRING, min_value DOUBLE, max_value DOUBLE, avg_value DOUBLE,
    row_count BIGINT, last_date DATE""",
    key=["city", "variable_code"],
    bucket_by=["city", "variable_code"],
)

RECORD_EXTREMES = TableSpec(
    "records",
    """city STRING, country STRING, variable_code STRING, location_id BIGINT, record_low DOUBLE,
    record_high DOUBLE, stored_readings BIGINT""",
    key=[*PLACE_KEY, "variable_code"],
    bucket_by=["city", "variable_code"],
)

OPEN_ALERTS = TableSpec(
    "open_alerts",
    """location_id BIGINT, date DATE, variable STRING, kind STRING, value DOUBLE, record_value DOUBLE,
    stored_readings BIGINT, city STRING""",
    key=["location_id", "date", "variable"],
    partition_by={"month_id": _month_id},
    bucket_by=["city", "variable"],
)


class CurrentValues(StreamJob):
    """Maintains the latest value of every measurement in ``current``. Nulls never overwrite a stored value."""

    input_schema = schemas.MEASUREMENT_LOG

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self.current = Table(spark, folder, CURRENT_VALUES, buckets)

    def process(self, batch: DataFrame) -> None:
        self._merge(drop_missing(batch))

    def _merge(self, updates: DataFrame) -> set[Partition]:
        return self.current.upsert(last_writes(updates.drop("batch_id"))).partitions


class LiveCityStatistics(CurrentValues):
    """Maintains ``statistics`` of the finite current values per city name and variable.

    A correction may remove a minimum or maximum, so statistics cannot be updated with deltas. Instead, each batch
    recomputes the partial aggregates of the affected city-months and merges them into those cities' statistics.
    Affected keys are matched by hash to avoid a shuffle, so a few false positives may be harmlessly recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder, buckets)
        self.tallies = Table(spark, folder, MONTHLY_AGGREGATES, self.current.buckets)
        self.statistics = Table(spark, folder, CITY_STATISTICS, self.current.buckets)

    def process(self, batch: DataFrame) -> None:
        partitions = self._merge(batch.where(is_finite(F.col("value"))))
        monthly_aggregates = (
            candidates(self.current.scan(partitions), _select_city_months(batch))
            .groupBy("city", "variable_code", F.trunc("date", "month").alias("month"))
            .agg(*stats.partial_aggregates(), F.max("date").alias("last_date"))
        )
        buckets = self.tallies.upsert(monthly_aggregates).partitions
        statistics = (
            candidates(self.tallies.scan(buckets), batch.select("city"))
            .groupBy("city", "variable_code")
            .agg(
                *stats.merge_partial_aggregates(), F.max("last_date").alias("last_date")
            )
            .select("city", "variable_code", *stats.finalize_statistics(), "last_date")
        )
        self.statistics.upsert(statistics)


class RecordAlerts(CurrentValues):
    """Maintains ``alerts`` for the finite current values that break their series' record high or low.

    The record extremes are computed from ``star`` when the job is first created, and then stay fixed. Each batch
    recomputes the alerts of the affected city-months, which retracts any alert invalidated by a correction.
    Affected keys are matched by hash to avoid a shuffle, so a few false positives may be harmlessly recomputed.
    """

    def __init__(self, star: Star, folder: str, buckets: int = 1):
        super().__init__(star.facts.sparkSession, folder, buckets)
        self.records = Table(self.spark, folder, RECORD_EXTREMES, self.current.buckets)
        self.alerts = Table(self.spark, folder, OPEN_ALERTS, self.current.buckets)
        if not self.records.exists:
            self.records.overwrite(_compute_record_extremes(star))

    def process(self, batch: DataFrame) -> None:
        partitions = self._merge(batch.where(is_finite(F.col("value"))))
        affected_keys = _select_city_months(batch)
        extremes = self.records.read({(bucket,) for _, bucket in partitions})
        recomputed = _find_record_breaking_values(
            candidates(self.current.scan(partitions), affected_keys), extremes
        )
        unchanged = (
            flag_candidates(self.alerts.scan(partitions), affected_keys, "redone")
            .where(~F.col("redone"))
            .drop("redone")
        )
        self.alerts.overwrite(
            unchanged.unionByName(recomputed.select(*unchanged.columns)), partitions
        )


def stream_latest_measurements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into a table with the current value of every measurement."""
    log = read_input(spark, data_dir, "measurement_log")
    job = CurrentValues(
        spark,
        output_dir or new_scratch_path(spark, "current-values"),
        estimate_bucket_count(log.count()),
    )
    job.replay(log, "fetched_at")
    return job.current.read()


def stream_city_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into per-city statistics that account for corrected values."""
    log = read_input(spark, data_dir, "measurement_log")
    job = LiveCityStatistics(
        spark,
        output_dir or new_scratch_path(spark, "city-statistics"),
        estimate_bucket_count(log.count()),
    )
    job.replay(log, "fetched_at")
    return job.statistics.read()


def stream_record_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the log into a table of the current values that break their location's record high or low."""
    log = read_input(spark, data_dir, "measurement_log")
    folder = output_dir or new_scratch_path(spark, "record-alerts")
    job = RecordAlerts(
        read_star(spark, data_dir), folder, estimate_bucket_count(log.count())
    )
    job.replay(log, "fetched_at")
    return job.alerts.read().drop("city")


def _select_city_months(batch: DataFrame) -> DataFrame:
    return batch.select("city", _month_id().alias("month_id"))


def _compute_record_extremes(star: Star) -> DataFrame:
    return (
        star.readings()
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("value").alias("record_low"),
            F.max("value").alias("record_high"),
            F.count("*").alias("stored_readings"),
        )
        .transform(star.with_location, *PLACE_KEY)
        .transform(star.with_variable)
        .withColumnRenamed("variable", "variable_code")
    )


def _find_record_breaking_values(current: DataFrame, extremes: DataFrame) -> DataFrame:
    is_high = F.col("value") > F.col("record_high")
    return (
        current.join(extremes, [*PLACE_KEY, "variable_code"])
        .where(is_high | (F.col("value") < F.col("record_low")))
        .withColumns(
            {
                "variable": F.col("variable_code"),
                "kind": F.when(is_high, "high").otherwise("low"),
                "record_value": F.when(is_high, F.col("record_high")).otherwise(
                    F.col("record_low")
                ),
            }
        )
    )
