"""Jobs that read location lists, call the weather service and land its raw responses."""

import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.dates import DateRange
from skyledger.operators.dimensions import select_locations
from skyledger.plans.loading import HISTORY_START
from skyledger.schemas import REQUEST_KEY
from skyledger.scratch import new_run_path, write_and_read
from skyledger.sources import location_files
from skyledger.sources.http_service import HttpService
from skyledger.sources.inputs import read_input
from skyledger.sources.service import (
    RecordedService,
    build_requests,
    fetch_waves,
    read_landed,
)

logger = logging.getLogger(__name__)


def read_location_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the entries of all hand-edited location lists, writing rejected files and reasons to ``output_dir``."""
    validated_files = location_files.validate_files(
        read_input(spark, data_dir, "location_files")
    )
    location_files.get_rejected_files(validated_files).write.json(
        new_run_path(spark, output_dir, "rejected-files")
    )
    return location_files.explode_file_entries(validated_files)


def plan_requests(
    spark: SparkSession,
    data_dir: str,
    since: date = HISTORY_START,
    until: date = date(2024, 12, 31),
    cities: Sequence[str] = (),
) -> DataFrame:
    """Return the requests that a run would send, with their parameters formatted for the service."""
    period = DateRange(since, until)
    requests = build_requests(
        select_locations(read_input(spark, data_dir, "location_list"), cities), period
    )
    return requests.withColumns(
        {name: F.col(name).cast("string") for name in ("start_date", "end_date")}
    )


def fetch_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay each recorded request with retries, and land its response body or error."""
    attempts = read_input(spark, data_dir, "fetch_attempts")
    responses = RecordedService(attempts).fetch(
        attempts.select(*REQUEST_KEY).distinct()
    )
    return write_and_read(responses, new_run_path(spark, output_dir, "payloads"))


def fetch_from_live_service(
    spark: SparkSession,
    data_dir: str,
    service_url: str,
    since: date = HISTORY_START,
    until: date | None = None,
    cities: Sequence[str] = (),
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch data for the listed locations from ``service_url``, and land the responses as raw payloads."""
    period = DateRange(since, until or date.today())
    requests = build_requests(
        select_locations(read_input(spark, data_dir, "location_list"), cities), period
    )
    run_path = new_run_path(spark, output_dir, "payloads")
    for batch_number, _ in enumerate(
        fetch_waves(HttpService(service_url), requests, datetime.now(UTC), run_path),
        start=1,
    ):
        logger.info("Landed wave %d", batch_number)
    return read_landed(spark, run_path)
