"""Tests for streaming jobs with late data, duplicate deliveries, restarts and batch retries. All data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from skyledger.streaming.measurements import (
    CurrentValues,
    LiveCityStatistics,
    RecordAlerts,
)
from skyledger.streaming.payloads import FailureTracker, PayloadRouter
from skyledger.streaming.service_health import ServiceHealthMonitor
from skyledger.variables import STANDARD_CODES
from tests.support import (
    NOON,
    make_arrow_table,
    make_response_body,
    make_fact_row,
    make_df,
    location,
    make_star,
    make_payload_row,
    collect_sorted_rows,
    write,
)

DAY = date(2024, 1, 31)
NEXT_DAY = date(2024, 2, 1)
DISTANT_PAST_DATE = date(1900, 1, 1)
RAIN_CODE = "rain_sum"


def write_landing_file(job, *rows):
    landing_dir = Path(job.folder) / "landing"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(rows, job.input_schema),
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
    )
    return str(landing_dir)


def ingest_batch(job, *rows):
    """Write one landing file, then resume the job from its checkpoint and process all available data."""
    job.catch_up(write_landing_file(job, *rows))


def ingest_batch_with_crash(job, *rows):
    """Like ``ingest_batch``, but crash after processing the batch and before Spark commits it, then restart."""
    landing_dir = write_landing_file(job, *rows)
    original_process = job.process

    def process_and_crash(batch_df):
        original_process(batch_df)
        raise RuntimeError("power cut")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(landing_dir)
    job.process = original_process
    job.catch_up(landing_dir)


def read_last_written_rows(table):
    """Return the rows from the table's most recent write."""
    return table.spark.read.parquet(table.folders()[-1].rpartition("/")[0])


def make_rain_payload(payload_id, value, city="A"):
    return make_payload_row(
        payload_id, city, make_response_body([DAY], None, rain_sum=[value])
    )


def make_failed_payload(payload_id, city="A"):
    return make_payload_row(payload_id, city, None, error="timeout")


def make_attempt_row(attempt_id, offset_minutes, status):
    return (
        attempt_id,
        "A",
        "Arvo",
        DAY,
        DAY,
        NOON + timedelta(minutes=offset_minutes),
        100,
        status,
        None,
    )


def test_each_payload_is_routed_exactly_once(spark, tmp_path):
    job = PayloadRouter(spark, str(tmp_path))

    ingest_batch_with_crash(
        job,
        make_rain_payload(1, 1.0),
        make_rain_payload(1, 1.0),
        make_failed_payload(2),
    )
    ingest_batch(
        job,
        make_rain_payload(1, 1.0),
        make_failed_payload(2),
        make_payload_row(3, "A", "{"),
    )

    assert collect_sorted_rows(job.accepted.read(), "payload_id") == [(1,)]
    assert collect_sorted_rows(job.quarantine.read(), "verdict", "body") == [
        ("fetch_error", None),
        ("invalid", "{"),
    ]


@pytest.mark.parametrize("buckets", [1, 3])
def test_late_success_splits_failure_streak(spark, tmp_path, buckets):
    job = FailureTracker(spark, str(tmp_path), buckets)
    columns = ("city", "last_good_payload_id", "failures_in_a_row", "alert")

    ingest_batch_with_crash(
        job,
        make_failed_payload(1),
        make_failed_payload(2),
        make_failed_payload(4),
        make_failed_payload(9, "B"),
    )
    assert collect_sorted_rows(job.health.read(), *columns) == [
        ("A", None, 3, True),
        ("B", None, 1, False),
    ]

    ingest_batch(
        job, make_rain_payload(3, 1.0), make_failed_payload(1), make_failed_payload(4)
    )
    assert collect_sorted_rows(job.health.read(), *columns) == [
        ("A", 3, 1, False),
        ("B", None, 1, False),
    ]
    assert collect_sorted_rows(read_last_written_rows(job.health), "city") == [("A",)]
    job.prune()
    assert job.recent.read().count() == 3


def test_current_value_is_non_null_write_with_highest_seq(spark, tmp_path):
    job = CurrentValues(spark, str(tmp_path))

    ingest_batch(
        job,
        write(5, "A", DAY, RAIN_CODE, 5.0),
        write(6, "A", DISTANT_PAST_DATE, RAIN_CODE, 6.0),
    )
    ingest_batch(
        job,
        write(4, "A", DAY, RAIN_CODE, 4.0),
        write(7, "A", DAY, RAIN_CODE, None),
        write(8, "A", DISTANT_PAST_DATE, RAIN_CODE, 0.0),
    )

    assert collect_sorted_rows(job.current.read(), "seq", "value") == [
        (5, 5.0),
        (8, 0.0),
    ]


def test_correction_removes_extreme_value_from_statistics(spark, tmp_path):
    job = LiveCityStatistics(spark, str(tmp_path), buckets=3)
    columns = ("city", "min_value", "max_value", "row_count", "last_date")

    ingest_batch(
        job,
        write(1, "A", DAY, RAIN_CODE, 99.0),
        write(2, "A", NEXT_DAY, RAIN_CODE, 2.0),
        write(3, "B", DAY, RAIN_CODE, 3.0),
    )
    assert collect_sorted_rows(job.statistics.read(), *columns) == [
        ("A", 2, 99, 2, NEXT_DAY),
        ("B", 3, 3, 1, DAY),
    ]

    ingest_batch_with_crash(job, write(4, "A", DAY, RAIN_CODE, 1.0))
    assert collect_sorted_rows(job.statistics.read(), *columns) == [
        ("A", 1, 2, 2, NEXT_DAY),
        ("B", 3, 3, 1, DAY),
    ]


def test_batch_writes_statistics_only_for_affected_city(spark, tmp_path):
    job = LiveCityStatistics(spark, str(tmp_path))

    for batch_rows in (
        [write(1, "A", DAY, RAIN_CODE, 1.0), write(2, "B", DAY, RAIN_CODE, 2.0)],
        [write(3, "B", DAY, RAIN_CODE, 3.0)],
    ):
        job.process(make_df(spark, batch_rows, job.input_schema))

    assert collect_sorted_rows(
        read_last_written_rows(job.statistics), "city", "max_value"
    ) == [("B", 3.0)]


def test_hot_city_is_distributed_across_same_buckets_in_every_table(spark, tmp_path):
    star = make_star(
        spark,
        [location(1, "A")],
        [make_fact_row(1, DAY, code, 1.0) for code in STANDARD_CODES],
    )
    stats_job = LiveCityStatistics(spark, f"{tmp_path}/live", 4)
    alerts_job = RecordAlerts(star, f"{tmp_path}/watch", 4)
    writes = [
        write(seq, "A", DAY, code, 2.0) for seq, code in enumerate(STANDARD_CODES)
    ]

    for job in (stats_job, alerts_job):
        job.process(make_df(spark, writes, job.input_schema))

    bucket_assignments = collect_sorted_rows(
        alerts_job.alerts.scan(), "variable", "bucket"
    )
    assert len(bucket_assignments) == len(STANDARD_CODES)
    assert len({bucket for _, bucket in bucket_assignments}) > 1
    for table in (
        stats_job.current,
        stats_job.tallies,
        stats_job.statistics,
        alerts_job.records,
    ):
        assert (
            collect_sorted_rows(table.scan(), "variable_code", "bucket")
            == bucket_assignments
        )


def test_stale_write_does_not_reopen_retracted_alert(spark, tmp_path):
    star = make_star(
        spark,
        [location(1, "A")],
        [
            make_fact_row(1, DAY, RAIN_CODE, 1.0),
            make_fact_row(1, NEXT_DAY, RAIN_CODE, 9.0),
        ],
    )
    job = RecordAlerts(star, str(tmp_path), buckets=3)

    ingest_batch(
        job,
        write(2, "A", DAY, RAIN_CODE, 50.0),
        write(3, "A", NEXT_DAY, RAIN_CODE, 0.0),
    )
    assert collect_sorted_rows(job.alerts.read(), "kind", "record_value") == [
        ("high", 9.0),
        ("low", 1.0),
    ]

    ingest_batch(job, write(4, "A", DAY, RAIN_CODE, 9.0))
    ingest_batch(job, write(1, "A", DAY, RAIN_CODE, 70.0))
    assert collect_sorted_rows(job.alerts.read(), "kind", "record_value") == [
        ("low", 1.0)
    ]


def test_batch_preserves_open_alerts_for_other_cities(spark, tmp_path):
    star = make_star(
        spark,
        [location(1, "A"), location(2, "B")],
        [make_fact_row(1, DAY, RAIN_CODE, 1.0), make_fact_row(2, DAY, RAIN_CODE, 1.0)],
    )
    job = RecordAlerts(star, str(tmp_path))

    ingest_batch(job, write(1, "A", DAY, RAIN_CODE, 2.0))
    ingest_batch_with_crash(job, write(2, "B", DAY, RAIN_CODE, 3.0))

    assert collect_sorted_rows(job.alerts.read(), "location_id", "value") == [
        (1, 2.0),
        (2, 3.0),
    ]


def test_late_attempt_is_counted_once_in_its_event_time_window(spark, tmp_path):
    job = ServiceHealthMonitor(spark, str(tmp_path))

    ingest_batch_with_crash(
        job,
        make_attempt_row(1, 0, 200),
        make_attempt_row(2, 9, 429),
        make_attempt_row(3, 10_000, None),
    )
    ingest_batch(job, make_attempt_row(2, 9, 429), make_attempt_row(4, 5, 500))

    count_columns = (
        "attempts",
        "succeeded",
        "rate_limited",
        "no_answer",
        "other_errors",
    )
    assert collect_sorted_rows(job.windows.read(), *count_columns) == [
        (1, 0, 0, 1, 0),
        (3, 1, 1, 0, 1),
    ]


def test_watermark_closes_old_windows(spark, tmp_path):
    job = ServiceHealthMonitor(spark, str(tmp_path), max_lateness="1 hour")

    ingest_batch(job, make_attempt_row(1, 0, 200), make_attempt_row(2, 600, 200))
    ingest_batch(job, make_attempt_row(3, 5, 200), make_attempt_row(4, 601, 200))

    assert [
        count
        for _, count in collect_sorted_rows(
            job.windows.read(), "window_start", "attempts"
        )
    ] == [1, 2]


def test_replay_delivers_each_row_once_across_multiple_batches(spark, tmp_path):
    job = CurrentValues(spark, str(tmp_path))
    batches = []
    job.process = lambda batch_df: batches.append(collect_sorted_rows(batch_df, "seq"))

    job.replay(
        make_df(
            spark,
            [write(seq, "A", DAY, RAIN_CODE, 1.0) for seq in range(30)],
            job.input_schema,
        ),
        "fetched_at",
    )

    assert len(batches) == 3
    assert sorted(row for batch in batches for row in batch) == [
        (seq,) for seq in range(30)
    ]
