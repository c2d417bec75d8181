"""Weather service health metrics, computed from the stream of HTTP request attempts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import date_id, to_utc_date
from skyledger.operators.skew import broadcast_if_small
from skyledger.scratch import new_scratch_path
from skyledger.sources.inputs import read_input
from skyledger.sources.service import is_success
from skyledger.sources.table import Table, TableSpec
from skyledger.streaming.job import StreamJob

WINDOW_DURATION = "10 minutes"
TOO_MANY_REQUESTS = 429

_DAY_PARTITIONING = {"day_id": lambda: date_id(to_utc_date(F.col("window_start")))}

SEEN_ATTEMPTS = TableSpec(
    "seen_tries",
    "window_start TIMESTAMP, attempt_id BIGINT, http_status INT, elapsed_ms INT",
    key=["window_start", "attempt_id"],
    partition_by=_DAY_PARTITIONING,
)

HEALTH_WINDOWS = TableSpec(
    "health_windows",
    """window_start TIMESTAMP, attempts BIGINT, succeeded BIGINT, rate_limited BIGINT, no_answer BIGINT,
    other_errors BIGINT, mean_elapsed_ms DOUBLE, max_elapsed_ms INT""",
    key=["window_start"],
    partition_by=_DAY_PARTITIONING,
)


class ServiceHealthMonitor(StreamJob):
    """Maintains deduplicated attempt counts, error counts and response times per time window in ``windows``.

    Attempts are stored in a table partitioned by day, from which each batch recomputes the affected windows. Late
    attempts are therefore always counted, unless ``max_lateness`` (such as "3 days") closes windows with a watermark.
    """

    input_schema = schemas.FETCH_ATTEMPTS

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self.max_lateness = max_lateness
        self.tries = Table(spark, folder, SEEN_ATTEMPTS)
        self.windows = Table(spark, folder, HEALTH_WINDOWS)

    def transform(self, stream: DataFrame) -> DataFrame:
        attempts = stream.select("attempt_id", "sent_at", "http_status", "elapsed_ms")
        if not self.max_lateness:
            return attempts
        return attempts.withWatermark("sent_at", self.max_lateness).dropDuplicates(
            ["attempt_id", "sent_at"]
        )

    def process(self, batch: DataFrame) -> None:
        status = F.col("http_status")
        upserted = self.tries.upsert(
            batch.distinct().withColumn(
                "window_start", F.window("sent_at", WINDOW_DURATION)["start"]
            )
        )
        affected_windows = broadcast_if_small(
            upserted.read().select("window_start").distinct()
        )
        self.windows.upsert(
            self.tries.scan(upserted.partitions, matching=affected_windows)
            .groupBy("window_start")
            .agg(
                F.count("*").alias("attempts"),
                F.count_if(is_success(status)).alias("succeeded"),
                F.count_if(status == TOO_MANY_REQUESTS).alias("rate_limited"),
                F.count_if(status.isNull()).alias("no_answer"),
                F.count_if(~is_success(status) & (status != TOO_MANY_REQUESTS)).alias(
                    "other_errors"
                ),
                F.avg("elapsed_ms").alias("mean_elapsed_ms"),
                F.max("elapsed_ms").alias("max_elapsed_ms"),
            )
        )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the fetch attempts into ten-minute windows of rate-limited requests, other errors and response times."""
    job = ServiceHealthMonitor(
        spark, output_dir or new_scratch_path(spark, "service-health")
    )
    job.replay(read_input(spark, data_dir, "fetch_attempts"), "sent_at")
    return job.windows.read()
