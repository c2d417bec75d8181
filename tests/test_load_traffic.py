"""Check the shuffle volume of loading data and reading it back. All rows are synthetic."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from skyledger.operators import packing
from tests.support import (
    make_date_range,
    make_fact_row,
    location,
    settings,
    shuffles,
)

YEAR_DATES = make_date_range(date(2024, 1, 1), 366)
RAIN_CODE = "rain_sum"
LOCATION_IDS = range(37)
LOCATION_ROWS = [
    location(location_id, f"City {location_id}") for location_id in LOCATION_IDS
]
FACT_ROWS = [
    make_fact_row(location_id, day, RAIN_CODE, float(day.day))
    for location_id in LOCATION_IDS
    for day in YEAR_DATES
]
DENORMALIZED_ROWS = sorted(
    (f"City {location_id}", "Arvo", day, RAIN_CODE, float(day.day))
    for location_id in LOCATION_IDS
    for day in YEAR_DATES
)


def test_packed_batches_stay_full_with_many_partition_keys(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUFFER_ROWS", 200)
    monkeypatch.setattr(packing, "MAX_FAN_OUT", 6, raising=False)
    label = F.when(F.col("id") % 7 > 0, F.concat(F.lit("é"), F.col("id") % 7))
    columns = {
        "key": F.col("id") % 12_500,
        "slice": F.expr("nullif(id % 125, 0)"),
        "label": label,
    }
    input_df = spark.range(0, 25_000, numPartitions=2).withColumns(columns)
    keep_latest = packing.make_max_per_key_reduction(["key"], ["id"], with_ties=False)

    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ), shuffles(spark) as shuffle_metrics:
        actual = packing.repartition(
            input_df, 25_000, ["slice"], shrink=keep_latest, finish=keep_latest
        ).collect()

    assert shuffle_metrics.rows < 4000
    assert sorted(actual) == input_df.where(F.col("id") >= 12_500).collect()
