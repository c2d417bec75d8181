"""Check that the join strategies for large, skewed data return the same results as a plain join."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from skyledger.jobs import JOBS
from skyledger.operators import components, requests, skew
from skyledger.scratch import materialize
from tests.support import (
    make_date_range,
    make_fact_row,
    location,
    make_star,
    get_query_plan,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def everything_is_large(monkeypatch, many_partitions):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)


@pytest.fixture
def visits(spark):
    """Return skewed data where a third of the rows share hot key 0 and the rest have unique keys."""
    return spark.range(6000).select(
        "id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    )


@pytest.fixture
def labels(spark):
    return spark.range(0, 9000, 2).select(
        F.col("id").alias("key"), F.hex("id").alias("label")
    )


@pytest.mark.usefixtures("everything_is_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(visits, labels, how):
    assert collect_sorted_rows(
        skew.skew_aware_join(visits, labels, ["key"], "id", how)
    ) == collect_sorted_rows(visits.join(labels, "key", how))


@pytest.mark.usefixtures("everything_is_large")
def test_hot_key_is_distributed_across_partitions(visits, labels):
    joined_df = skew.skew_aware_join(visits, labels, ["key"], "id", "left")

    partition_sizes = [
        count
        for _, count in collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]

    assert max(partition_sizes) < 6000 / 6


@pytest.mark.usefixtures("everything_is_large")
def test_high_degree_node_is_distributed_across_partitions(spark, monkeypatch):
    max_partition_sizes = []

    def materialize_spy(df):
        max_partition_sizes.append(
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
            or 0
        )
        return materialize(df)

    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    hub_id = (
        spark.range(6000).agg(F.min_by("id", F.xxhash64("id", F.lit(0)))).first()[0]
    )
    edges_df = spark.range(6000).select(
        F.col("id").alias("a"), F.lit(hub_id).cast("long").alias("b")
    )

    components_df = components.connected_components(
        materialize(edges_df.union(edges_df.select("b", "a")))
    )

    assert collect_sorted_rows(components_df) == [
        (node, hub_id) for node in range(6000)
    ]
    assert max(max_partition_sizes) < 6000 / 4


def test_hot_key_detection_ignores_unique_keys_near_threshold_and_flags_skewed_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 35)
    unique_df = spark.range(2_000_000)
    skewed_df = unique_df.select(
        F.when(F.col("id") % 10 == 0, 0).otherwise(F.col("id")).alias("id")
    )

    assert skew.build_hot_key_predicate(unique_df, ["id"]) is None
    assert (
        200_000
        <= skewed_df.where(skew.build_hot_key_predicate(skewed_df, ["id"])).count()
        < 200_100
    )


@pytest.mark.usefixtures("everything_is_large")
def test_join_planning_scans_left_side_once(spark, visits, labels):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    skew.skew_aware_join(
        visits.mapInArrow(count_rows, visits.schema), labels, ["key"], "id"
    )

    assert rows_read.value == 6000


@pytest.mark.usefixtures("many_partitions")
def test_lookup_table_is_broadcast_only_within_byte_size_limit(labels):
    wide_labels_df = labels.withColumn("label", F.repeat("label", 4000))
    all_keys_df = labels.select(F.col("key").alias("id"), "key")

    assert "BroadcastHashJoin" in get_query_plan(
        skew.skew_aware_join(all_keys_df, labels, ["key"], "id")
    )
    assert "BroadcastHashJoin" not in get_query_plan(
        skew.skew_aware_join(all_keys_df, wide_labels_df, ["key"], "id")
    )


@pytest.mark.usefixtures("many_partitions")
def test_join_with_few_keys_avoids_shuffling_large_table(visits, labels, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 100)
    few_keys_df = visits.where("key < 50")

    joined_df = skew.skew_aware_join(few_keys_df, labels, ["key"], "id", "left")

    assert "SortMergeJoin" not in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        few_keys_df.join(labels, "key", "left")
    )


@pytest.mark.usefixtures("many_partitions")
def test_aqe_splits_skewed_request_partition_for_hot_city(spark):
    start_date = date(2024, 1, 1)
    star = make_star(
        spark,
        [location(1, "Hot")],
        [
            make_fact_row(1, day, "rain_sum", 1.0)
            for day in make_date_range(start_date, 300)
        ],
    )
    requests_df = spark.range(20_000).select(
        F.col("id").alias("request_id"),
        F.lit(["Hot"]).alias("locations"),
        F.lit(["rain_sum"]).alias("variables"),
        F.lit(start_date).alias("start_date"),
        F.date_add(F.lit(start_date), (F.col("id") % 300).cast("int")).alias(
            "end_date"
        ),
    )
    small_partition_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }

    with settings(spark, small_partition_conf):
        responses_df = requests.build_statistics_responses(requests_df, star)
        rows = responses_df.collect()

    assert sorted((row.request_id, row.row_count) for row in rows) == [
        (n, n % 300 + 1) for n in range(20_000)
    ]
    assert "skew=true" in get_query_plan(responses_df)
