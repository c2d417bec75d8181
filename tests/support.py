"""Helpers for building small inputs and comparing results."""

import io
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.operators.star import Star
from skyledger.variables import STANDARD_CODES, STANDARD_VARIABLES

NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
VARIABLE_IDS = {
    code: variable_id for variable_id, code in enumerate(STANDARD_CODES, start=1)
}
VARIABLE_ROWS = [
    (VARIABLE_IDS[variable.code], *variable, None) for variable in STANDARD_VARIABLES
]


def make_date_range(start_date: date, num_days: int) -> list[date]:
    return [start_date + timedelta(days=offset) for offset in range(num_days)]


def location(
    location_id: int,
    city: str,
    country: str = "Arvo",
    latitude: float = 0,
    longitude: float = 0,
) -> tuple:
    return (
        location_id,
        city,
        country,
        Decimal(f"{latitude:.5f}"),
        Decimal(f"{longitude:.5f}"),
        "UTC",
        NOON,
    )


def make_location_entry(
    entry_no: int,
    city: str,
    country: str = "Arvo",
    latitude: float = 0.0,
    longitude: float = 0.0,
) -> tuple:
    return entry_no, city, country, latitude, longitude, "UTC"


def make_fact_row(location_id: int, day: date, code: str, value: float | None) -> tuple:
    return location_id, int(day.strftime("%Y%m%d")), VARIABLE_IDS[code], value, NOON


def make_response_body(
    days: Sequence[Any], fill_value: Any = 1.0, **overrides: Any
) -> str:
    """Build an API response body, using ``fill_value`` for every standard variable not in ``overrides``."""
    time = [day.isoformat() if isinstance(day, date) else day for day in days]
    daily = (
        {"time": time}
        | {code: [fill_value] * len(days) for code in STANDARD_CODES}
        | overrides
    )
    return json.dumps(
        {"latitude": 1.5, "longitude": -2.25, "timezone": "UTC", "daily": daily}
    )


def make_payload_row(
    payload_id: int,
    city: str,
    body: str | None,
    error: str | None = None,
    period: tuple[date, date] = (date(2024, 1, 1), date(2024, 1, 31)),
    fetched_at: datetime = NOON,
    country: str = "Arvo",
    run_id: int = 1,
) -> tuple:
    return payload_id, run_id, city, country, *period, fetched_at, body, error


def write(
    seq: int,
    city: str,
    day: date,
    code: str,
    value: float | None,
    batch_id: int | None = None,
) -> tuple:
    """Build a measurement log row. ``batch_id`` defaults to ``seq``, so each row gets its own batch."""
    return (
        seq,
        seq if batch_id is None else batch_id,
        city,
        "Arvo",
        day,
        code,
        value,
        NOON + timedelta(seconds=seq),
    )


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_star(
    spark: SparkSession,
    locations: Iterable[tuple],
    facts: Iterable[tuple] = (),
    variables: Iterable[tuple] = VARIABLE_ROWS,
) -> Star:
    return Star(
        facts=make_df(spark, facts, schemas.FACT_WEATHER_DAILY),
        locations=make_df(spark, locations, schemas.DIM_LOCATION),
        variables=make_df(spark, variables, schemas.DIM_VARIABLE),
    )


def write_data_dir(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables not in ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def get_single_run_dir(output_dir: Path) -> Path:
    """Return the only run directory under ``output_dir``."""
    (run_dir,) = output_dir.glob("run-*")
    return run_dir


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return sorted(
        (tuple(row) for row in df.select(*columns or "*").collect()),
        key=_nulls_last_key,
    )


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def shuffles(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Yield shuffle write metrics for this thread's jobs. ``rows`` and ``bytes`` are set when the block exits."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    metrics = SimpleNamespace()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    metrics.rows = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )
    metrics.bytes = sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in stage_ids
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 4}) as connection:
        for name in schemas.INPUT_TABLES:
            connection.register("source", pq.read_table(f"{data_dir}/{name}.parquet"))
            connection.execute(f"CREATE TABLE {name} AS SELECT * FROM source")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for actual_row, expected_row in zip(
        _iter_sorted_rows(actual), _iter_sorted_rows(expected), strict=True
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _iter_sorted_rows(table: pa.Table) -> Iterable[tuple]:
    inexact_type_checks = (pa.types.is_floating, pa.types.is_nested)
    sort_columns = [
        column.name
        for column in table.schema
        if not any(check(column.type) for check in inexact_type_checks)
    ]
    sorted_table = table.sort_by([(name, "ascending") for name in sort_columns])
    return zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict) and isinstance(wanted, dict):
        return _is_close(list(found.items()), list(wanted.items()))
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted


def _nulls_last_key(row: tuple) -> tuple:
    return tuple((value is None, value) for value in row)
