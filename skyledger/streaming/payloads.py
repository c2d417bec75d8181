"""Streaming jobs that route and monitor incoming weather service payloads."""

from collections.abc import Collection
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import to_utc_date
from skyledger.operators.payloads import (
    FETCH_ERROR,
    VALID,
    deduplicate_payloads,
    parse_raw_payloads,
)
from skyledger.operators.skew import broadcast_if_small, skew_aware_join
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import new_scratch_path, staged
from skyledger.sources.inputs import read_input
from skyledger.sources.table import MAX_LAYERS, Partition, Table, TableSpec
from skyledger.sources.warehouse import FETCH_DAY_PARTITIONING, estimate_bucket_count
from skyledger.streaming.job import StreamJob

FAILURE_ALERT_THRESHOLD = 3


def _build_payload_table_spec(name: str) -> TableSpec:
    return TableSpec(
        name,
        f"{schemas.WEATHER_PAYLOADS}, verdict STRING",
        partition_by=FETCH_DAY_PARTITIONING,
    )


RECENT_FETCHES = TableSpec(
    "recent_fetches",
    "city STRING, country STRING, payload_id BIGINT, fetched_at TIMESTAMP, good BOOLEAN",
    key=[*PLACE_KEY, "payload_id"],
    bucket_by=PLACE_KEY,
)

LOCATION_HEALTH = TableSpec(
    "location_health",
    """city STRING, country STRING, last_good_payload_id BIGINT, last_good_at TIMESTAMP,
    failures_in_a_row BIGINT, failing_since TIMESTAMP, alert BOOLEAN""",
    key=PLACE_KEY,
    bucket_by=PLACE_KEY,
)


class PayloadRouter(StreamJob):
    """Writes each payload exactly once, to ``accepted`` if it is valid and to ``quarantine`` otherwise.

    Duplicates of a payload share its fetch time, so deduplication only reads that day's partition.
    """

    input_schema = schemas.WEATHER_PAYLOADS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.accepted = Table(spark, folder, _build_payload_table_spec("accepted"))
        self.quarantine = Table(spark, folder, _build_payload_table_spec("quarantine"))

    def process(self, batch: DataFrame) -> None:
        verdict = F.when(
            F.col("verdict").isin(VALID, FETCH_ERROR), F.col("verdict")
        ).otherwise("invalid")
        is_valid = F.col("verdict") == VALID
        with staged(
            parse_raw_payloads(deduplicate_payloads(batch)).select(
                *batch.columns, verdict.alias("verdict")
            )
        ) as classified:
            partitions = self.accepted.partitions_of(classified)
            for table, condition in (
                (self.accepted, is_valid),
                (self.quarantine, ~is_valid),
            ):
                table.append(
                    classified.where(condition).join(
                        table.read(partitions), "payload_id", "left_anti"
                    )
                )

    def inventory(self) -> DataFrame:
        """Count the stored payloads, distinct locations and body bytes per fetch day and verdict."""
        return (
            self.accepted.read()
            .unionByName(self.quarantine.read())
            .groupBy(to_utc_date(F.col("fetched_at")).alias("fetch_day"), "verdict")
            .agg(
                F.count("*").alias("payloads"),
                F.count_distinct(*PLACE_KEY).alias("locations"),
                F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
            )
        )


class FailureTracker(StreamJob):
    """Tracks each location's consecutive fetch failures in ``health``.

    A late-arriving valid payload can split a failure streak at any point, so failures are stored as individual rows.
    Those before a location's last valid payload are obsolete, and are pruned about as often as their bucket would be
    compacted anyway. Between prunes, a batch only writes rows for its own locations.
    """

    input_schema = schemas.WEATHER_PAYLOADS

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 1):
        super().__init__(spark, folder)
        self.recent = Table(spark, folder, RECENT_FETCHES, buckets)
        self.health = Table(spark, folder, LOCATION_HEALTH, buckets)
        self._batches = count(1)

    def process(self, batch: DataFrame) -> None:
        is_valid = (F.col("verdict") == VALID).alias("good")
        upserted = self.recent.upsert(
            parse_raw_payloads(batch)
            .select(*PLACE_KEY, "payload_id", "fetched_at", is_valid)
            .distinct()
        )
        locations = broadcast_if_small(upserted.read().select(*PLACE_KEY).distinct())
        self.health.upsert(
            _compute_location_health(
                _filter_since_last_success(
                    self.recent.scan(upserted.partitions, matching=locations)
                )
            )
        )
        if next(self._batches) % (MAX_LAYERS - 1) == 0:
            self.prune(upserted.partitions)

    def prune(self, partitions: Collection[Partition] | None = None) -> None:
        self.recent.update(_filter_since_last_success, partitions)


def stream_land_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream each payload exactly once into the accepted or quarantine table, and return summary counts."""
    job = PayloadRouter(spark, output_dir or new_scratch_path(spark, "landed-payloads"))
    job.replay(read_input(spark, data_dir, "weather_payloads"), "fetched_at")
    return job.inventory()


def stream_failing_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the payloads to detect locations with consecutive fetch failures."""
    payloads = read_input(spark, data_dir, "weather_payloads")
    folder = output_dir or new_scratch_path(spark, "failing-locations")
    job = FailureTracker(
        spark, folder, estimate_bucket_count(payloads.count(), months=1)
    )
    job.replay(payloads, "fetched_at")
    return job.health.read()


def _filter_since_last_success(fetches: DataFrame) -> DataFrame:
    last_success = (
        fetches.where("good")
        .groupBy(*PLACE_KEY)
        .agg(F.max("payload_id").alias("last_good"))
    )
    return (
        skew_aware_join(
            fetches, last_success, PLACE_KEY, spread_by="payload_id", how="left"
        )
        .where(
            F.col("last_good").isNull() | (F.col("payload_id") >= F.col("last_good"))
        )
        .drop("last_good")
    )


def _compute_location_health(recent_fetches: DataFrame) -> DataFrame:
    success_id = F.when(F.col("good"), F.col("payload_id"))
    failure_id = F.when(~F.col("good"), F.col("payload_id"))
    return recent_fetches.groupBy(*PLACE_KEY).agg(
        F.max(success_id).alias("last_good_payload_id"),
        F.max_by("fetched_at", success_id).alias("last_good_at"),
        F.count(failure_id).alias("failures_in_a_row"),
        F.min_by("fetched_at", failure_id).alias("failing_since"),
        (F.count(failure_id) >= FAILURE_ALERT_THRESHOLD).alias("alert"),
    )
