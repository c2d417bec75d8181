"""Check that the distributed ordering operators match the window functions they replace."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from skyledger.operators import ordering, runs, skew
from tests.support import make_date_range, make_df, get_query_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def scores(spark):
    """Return skewed data where one team has a third of the rows and half of all scores are tied."""
    id_col = F.col("id")
    return spark.range(3000).select(
        "id",
        F.when(id_col % 3 == 0, -1).otherwise(id_col % 40).alias("team"),
        F.when(id_col % 2 == 0, 0).otherwise(F.hash(id_col) % 500).alias("score"),
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_add_row_number_matches_window_function(scores, within):
    order_by = [F.desc("score"), "id"]
    expected_df = scores.withColumn(
        "position", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )

    assert collect_sorted_rows(
        ordering.add_row_number(scores, order_by, within)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("few_groups", "joins"), [(ordering.FEW_GROUPS, False), (5, True)]
)
def test_group_offsets_are_joined_only_above_group_threshold(
    scores, monkeypatch, few_groups, joins
):
    monkeypatch.setattr(ordering, "FEW_GROUPS", few_groups)
    expected_df = scores.withColumn(
        "position", F.row_number().over(Window.partitionBy("team").orderBy("id"))
    )

    numbered_df = ordering.add_row_number(scores, ["id"], ["team"])

    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)
    assert ("Join" in get_query_plan(numbered_df)) == joins


@pytest.mark.parametrize("broadcast_rows", [0, skew.BROADCAST_ROWS])
def test_rank_descending_handles_ties_across_partitions(
    scores, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 100)
    expected_df = scores.withColumn(
        "rank", F.rank().over(Window.partitionBy("team").orderBy(F.desc("score")))
    )

    assert collect_sorted_rows(
        ordering.rank_descending(scores, "score", ["team"], "id")
    ) == collect_sorted_rows(expected_df)


def test_only_hot_keys_use_distributed_ordering(scores, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 500)

    def flag_distributed_keys(df, key_order):
        return df.select(
            "team",
            F.lit(isinstance(key_order, ordering.DistributedKeyOrder)).alias("hot"),
        ).distinct()

    flagged_df = ordering.apply_ordered_by_key(
        scores, ["team"], "id", flag_distributed_keys
    )

    assert collect_sorted_rows(flagged_df) == [(-1, True)] + [
        (team, False) for team in range(40)
    ]


@pytest.mark.parametrize("first_day", [date(2023, 12, 1), date(1969, 6, 1)])
def test_bitmask_ranges_match_merged_single_day_ranges(spark, first_day):
    rng = random.Random(3)
    sample_rates = [0.05, 0.5, 0.99, 1.0]
    days = make_date_range(first_day, 500)
    rows = [
        (key, day)
        for key, sample_rate in enumerate(sample_rates)
        for day in days
        if rng.random() < sample_rate
    ]
    days_df = make_df(spark, rows, "key INT, date DATE")

    bitmask_ranges_df = runs.merge_adjacent_ranges(
        runs.collapse_days_to_ranges(days_df.union(days_df), ["key"]), ["key"]
    )

    assert collect_sorted_rows(bitmask_ranges_df) == collect_sorted_rows(
        runs.merge_adjacent_ranges(runs.to_single_day_ranges(days_df), ["key"])
    )
    assert collect_sorted_rows(
        bitmask_ranges_df.where("key = 3"), "start_date", "days"
    ) == [(first_day, 500)]
