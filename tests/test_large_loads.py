"""Check shuffle volume, query plans and correctness of the large-input code paths. All rows are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.operators import packing, requests, skew, smoothing
from skyledger.sources import table as table_module
from skyledger.sources.table import Table, TableSpec
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming.measurements import (
    CurrentValues,
    LiveCityStatistics,
    RecordAlerts,
)
from tests.support import (
    NOON,
    make_date_range,
    make_fact_row,
    make_df,
    location,
    make_star,
    get_query_plan,
    collect_sorted_rows,
    shuffles,
    write,
)

DAY = date(2024, 1, 10)
YEAR_DATES = make_date_range(date(2024, 1, 1), 366)
RAIN_CODE = "rain_sum"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

READINGS_SPEC = TableSpec(
    "readings",
    "sensor BIGINT, tick BIGINT, seq BIGINT, label STRING",
    key=["sensor", "tick"],
    version=["seq"],
    partition_by={"half": lambda: F.col("tick") % 2},
    cluster_by=["sensor"],
)


@pytest.fixture
def packed(monkeypatch):
    monkeypatch.setattr(packing, "MIN_PACKED_ROWS", 1)
    monkeypatch.setattr(packing, "BUFFER_ROWS", 2000)


@pytest.fixture
def merged_at_once(monkeypatch):
    monkeypatch.setattr(table_module, "MAX_PATCH_ROWS", 0)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the query plan of the latest write to each table."""
    plans = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans[path.split("/")[-2]] = get_query_plan(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def readings(spark, num_sensors, seq, label):
    """Build a DataFrame with 100 rows per sensor."""
    key_columns = {"sensor": F.floor(F.col("id") / 100), "tick": F.col("id") % 100}
    return spark.range(0, 100 * num_sensors, numPartitions=2).withColumns(
        key_columns | {"seq": F.lit(seq), "label": F.lit(label)}
    )


def make_yearly_rain_star(spark, num_locations):
    facts = [
        make_fact_row(location_id, day, RAIN_CODE, float(day.day))
        for location_id in range(num_locations)
        for day in YEAR_DATES
    ]
    return make_star(
        spark,
        [
            location(location_id, f"City {location_id}")
            for location_id in range(num_locations)
        ],
        facts,
    )


@pytest.mark.usefixtures("merged_at_once")
def test_patch_merge_shuffles_only_candidate_rows(spark, tmp_path):
    table = Table(spark, str(tmp_path), READINGS_SPEC)
    table.overwrite(readings(spark, 200, 1, "old"))

    with shuffles(spark) as shuffle_metrics:
        table.upsert(readings(spark, 2, 2, "new"))

    assert shuffle_metrics.rows < 2000
    assert len(table.folders()) == 2
    assert collect_sorted_rows(table.read().groupBy("label").count()) == [
        ("new", 200),
        ("old", 19_800),
    ]
    assert spark.conf.get(MAX_FILE_WRITERS_KEY, None) is None


@pytest.mark.usefixtures("merged_at_once", "packed")
def test_merge_preserves_duplicates_and_null_keys_when_key_filter_is_saturated(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
    table = Table(spark, str(tmp_path), READINGS_SPEC)
    preserved_rows = [
        (900, 1, None, "copy"),
        (900, 1, None, "copy"),
        (None, 1, 9, None),
    ]
    table.overwrite(
        make_df(
            spark,
            [*preserved_rows, (1, 1, None, "old"), (1, 1, None, "old")],
            READINGS_SPEC.schema,
        )
    )

    table.upsert(
        readings(spark, 500, 2, "new")
        .drop("id")
        .union(make_df(spark, [(None, 1, 2, "new")], READINGS_SPEC.schema))
    )

    assert (
        collect_sorted_rows(table.read().where("label IS DISTINCT FROM 'new'"))
        == preserved_rows
    )
    assert table.read().count() == 50_001 + len(preserved_rows)


@pytest.mark.usefixtures("merged_at_once", "packed")
def test_replayed_upsert_keeps_newer_rows_and_uses_packed_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path), READINGS_SPEC)
    table.overwrite(readings(spark, 90, F.col("id") % 3, "old"))

    with shuffles(spark) as shuffle_metrics:
        upsert_result = table.upsert(readings(spark, 90, 1, "again"))

    assert shuffle_metrics.rows < 3000
    assert (upsert_result.lost, upsert_result.read().count()) == (3000, 6000)
    assert collect_sorted_rows(table.read().groupBy("seq", "label").count()) == [
        (1, "again", 6000),
        (2, "old", 3000),
    ]


def test_merging_accumulated_patches_does_not_shuffle_unaffected_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PATCH_ROWS", 250)
    table = Table(spark, str(tmp_path), READINGS_SPEC)
    table.overwrite(readings(spark, 200, 1, "old"))

    with shuffles(spark) as shuffle_metrics:
        table.upsert(readings(spark, 2, 2, "first"))
        table.upsert(readings(spark, 1, 3, "second"))

    assert shuffle_metrics.rows < 3000
    assert len(table.folders()) == 2
    assert collect_sorted_rows(table.read().groupBy("label").count()) == [
        ("first", 100),
        ("old", 19_800),
        ("second", 100),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_city_statistics_avoid_sort_merge_join_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    job = LiveCityStatistics(spark, str(tmp_path))

    job.process(
        make_df(
            spark,
            [write(1, "A", DAY, RAIN_CODE, 1.0), write(2, "B", DAY, RAIN_CODE, 2.0)],
            job.input_schema,
        )
    )

    assert (
        "SortMergeJoin"
        not in written_plans["monthly_tallies"] + written_plans["city_statistics"]
    )
    assert collect_sorted_rows(job.statistics.read(), "city", "max_value") == [
        ("A", 1.0),
        ("B", 2.0),
    ]


def test_alerts_avoid_sort_merge_join_and_duplicates_above_broadcast_threshold(
    spark, tmp_path, monkeypatch, written_plans
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "_FILTER_WORDS", 1)
    job = RecordAlerts(make_yearly_rain_star(spark, 2), str(tmp_path))

    for location_ids in ([0], range(1, 1000)):
        batch = [
            write(location_id, f"City {location_id}", DAY, RAIN_CODE, 99.0)
            for location_id in location_ids
        ]
        job.process(make_df(spark, batch, job.input_schema))

    assert "SortMergeJoin" not in written_plans["open_alerts"]
    assert collect_sorted_rows(job.alerts.read(), "location_id", "kind") == [
        (0, "high"),
        (1, "high"),
    ]


@pytest.mark.usefixtures("packed")
def test_warehouse_copy_uses_packed_shuffle(spark, tmp_path):
    star = make_yearly_rain_star(spark, 20)

    with shuffles(spark) as shuffle_metrics:
        warehouse = Warehouse.take_over(star, str(tmp_path), buckets=2)

    assert shuffle_metrics.rows < 1000
    assert collect_sorted_rows(
        warehouse.facts.read(), *star.facts.columns
    ) == collect_sorted_rows(star.facts)


@pytest.mark.usefixtures("merged_at_once")
def test_interrupted_merge_recovers_without_full_table_shuffle(spark, tmp_path):
    def fail_on_merge_commit(target_table):
        if len(target_table.folders()) > 2:
            raise RuntimeError("power cut")

    table = Table(spark, str(tmp_path), READINGS_SPEC)
    table.overwrite(readings(spark, 200, 1, "old"))
    with pytest.raises(RuntimeError, match="power cut"):
        Table(
            spark, str(tmp_path), READINGS_SPEC, before_commit=fail_on_merge_commit
        ).upsert(readings(spark, 2, 2, "first"))

    with shuffles(spark) as shuffle_metrics:
        table.upsert(readings(spark, 1, 3, "second"))

    assert shuffle_metrics.rows < 3000
    assert collect_sorted_rows(table.read().groupBy("label").count()) == [
        ("first", 100),
        ("old", 19_800),
        ("second", 100),
    ]


@pytest.mark.usefixtures("merged_at_once", "packed")
def test_large_measurement_batches_use_packed_shuffle(spark, tmp_path):
    job = CurrentValues(spark, str(tmp_path))
    log_rows = [
        write(seq, f"City {seq % 5}", DAY, f"code {seq % 3000}", float(seq))
        for seq in range(6000)
    ]

    with shuffles(spark) as shuffle_metrics:
        for batch in (log_rows[4000:], log_rows[:4000]):
            job.process(make_df(spark, batch, job.input_schema))

    assert shuffle_metrics.rows < 1000
    assert collect_sorted_rows(job.current.read(), "seq", "value") == [
        (seq, float(seq)) for seq in range(3000, 6000)
    ]


def test_downsample_partition_count_scales_with_fact_count(spark, monkeypatch):
    star = make_yearly_rain_star(spark, 37)
    expected = collect_sorted_rows(smoothing.downsample(star, 10))
    monkeypatch.setattr(packing, "ROWS_PER_TASK", len(YEAR_DATES))

    downsampled_df = smoothing.downsample(star, 10)

    assert (
        f", {max(37, spark.sparkContext.defaultParallelism)}), REPARTITION_BY_NUM"
        in get_query_plan(downsampled_df)
    )
    assert get_query_plan(downsampled_df).count("hashpartitioning") == 1
    assert collect_sorted_rows(downsampled_df) == expected


def test_statistics_responses_do_not_group_by_day_or_broadcast_selections(spark):
    requests_df = make_df(
        spark,
        [(1, NOON, ["City 1"], [RAIN_CODE], DAY, date(2024, 3, 2), None)],
        schemas.DASHBOARD_REQUESTS,
    )

    responses_df = requests.build_statistics_responses(
        requests_df, make_yearly_rain_star(spark, 2)
    )

    assert "SortMergeJoin" in get_query_plan(responses_df)
    assert not [
        line
        for line in get_query_plan(responses_df).splitlines()
        if line.startswith("Keys") and " day#" in line
    ]
    assert collect_sorted_rows(responses_df, "min_value", "max_value", "row_count") == [
        (1.0, 31.0, 22 + 29 + 2)
    ]


def test_packed_points_are_not_broadcast(spark):
    requests_df = make_df(
        spark,
        [(1, NOON, ["City 1"], [RAIN_CODE], DAY, DAY, "daily")],
        schemas.DASHBOARD_REQUESTS,
    )
    star = make_yearly_rain_star(spark, 2)

    chunks_df = requests.build_series_chunks(requests_df, star)

    (join_node,) = [
        node
        for node in get_query_plan(chunks_df).split("\n\n")
        if "Left keys" in node and " year#" in node
    ]
    assert "SortMergeJoin" in join_node
    assert collect_sorted_rows(
        requests.build_flat_responses(chunks_df, star), "date", "value"
    ) == [(DAY, 10.0)]
