"""Pairwise comparison of mean temperatures between neighbouring locations, whose weather is correlated."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.spatial import find_nearest_neighbours
from skyledger.operators.star import Star
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import materialize
from skyledger.variables import MEAN_TEMPERATURE

_PAIR_KEY = ("location_id", "neighbour_id")


@dataclass(frozen=True)
class LevelShiftConfig:
    """Thresholds for level shift detection.

    ``window_days`` counts days on which both locations have a reading. ``min_shift_c`` is set above the
    seasonal drift between two neighbours, which is about one degree. A day is smoothed out as a spike if it
    deviates by more than ``spike_c`` from the centred rolling median over ``spike_days`` days on either side.
    """

    neighbours: int = 6
    within_m: int = 50_000
    window_days: int = 30
    min_shift_c: float = 1.5
    min_standard_errors: float = 5.0
    spike_c: float = 5.0
    spike_days: int = 3
    same_event_days: int = 15


def compute_neighbour_agreement(
    star: Star, num_neighbours: int, max_distance_m: int
) -> DataFrame:
    """Return each location's nearest neighbours with their mean temperature difference on common days."""
    pairs_df = materialize(
        find_nearest_neighbours(star.locations, num_neighbours, max_distance_m)
    )
    pair_stats_df = (
        _compute_pair_differences(star, pairs_df)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("*").alias("common_days"),
            F.avg("difference").alias("mean_difference"),
            F.avg(F.abs("difference")).alias("mean_abs_difference"),
        )
    )
    return (
        pairs_df.join(pair_stats_df, list(_PAIR_KEY), "left")
        .select(
            *pairs_df.columns, "common_days", "mean_difference", "mean_abs_difference"
        )
        .fillna(0, ["common_days"])
    )


def find_level_shifts(star: Star, config: LevelShiftConfig) -> DataFrame:
    """Find the dates from which a location's temperatures are permanently offset by ``shift`` degrees.

    Uses pairwise homogenisation (Menne and Williams, 2009). A persistent step in the difference between
    two neighbours could come from either, so it is attributed to the one that shows it against most of
    its neighbours. ``confirmed`` is false if only one neighbour supports the shift.

    Detected shifts have the ``finding`` "shift". A location that could not be tested gets one row with a null date
    and the reason in ``finding``. A location with no rows was therefore tested and has no shift.
    """
    reading_counts_df = (
        star.readings(codes=[MEAN_TEMPERATURE]).groupBy("location_id").count()
    )
    testable_df = star.locations.join(
        reading_counts_df.where(F.col("count") >= 2 * config.window_days),
        "location_id",
        "left_semi",
    )
    testable_df = materialize(testable_df)
    pairs_df = materialize(
        find_nearest_neighbours(testable_df, config.neighbours, config.within_m)
    )
    breakpoints_df = materialize(
        _detect_pair_breakpoints(
            _compute_step_statistics(_compute_pair_differences(star, pairs_df), config),
            config,
        )
    )
    candidates_df = materialize(_find_shift_candidates(breakpoints_df, config))
    # Discard a candidate if its only supporting neighbour has a confirmed shift at about the same time.
    confirmed_df = (
        candidates_df.where("confirmed")
        .select("location_id", "date")
        .toDF("culprit", "culprit_date")
    )
    explained_by_neighbour = (
        ~F.col("confirmed")
        & (F.array_min("witnesses") == F.col("culprit"))
        & (F.abs(F.datediff("date", "culprit_date")) <= config.same_event_days)
    )
    shifts_df = candidates_df.join(
        confirmed_df, explained_by_neighbour, "left_anti"
    ).withColumn("finding", F.lit("shift"))
    prerequisites = {
        "too_few_readings": testable_df,
        "no_neighbour": pairs_df,
        "too_few_common_days": breakpoints_df,
    }
    findings_df = shifts_df.unionByName(
        _find_untested_locations(star.locations, prerequisites),
        allowMissingColumns=True,
    )
    return star.with_location(findings_df, *PLACE_KEY).select(
        "location_id",
        *PLACE_KEY,
        "finding",
        "date",
        "shift",
        "neighbours_compared",
        "neighbours_agreeing",
        "confirmed",
    )


def _find_untested_locations(
    locations_df: DataFrame, prerequisites: dict[str, DataFrame]
) -> DataFrame:
    """Return locations missing from any ``prerequisites`` table, with the first such table's key as ``finding``."""
    flags_df = locations_df.select("location_id")
    for reason, passed_df in prerequisites.items():
        flags_df = flags_df.join(
            passed_df.select("location_id", F.lit(True).alias(reason)).distinct(),
            "location_id",
            "left",
        )
    finding = F.coalesce(
        *(F.when(F.col(reason).isNull(), reason) for reason in prerequisites)
    )
    return flags_df.select("location_id", finding.alias("finding")).dropna()


def _compute_pair_differences(star: Star, pairs_df: DataFrame) -> DataFrame:
    """Compute the location's temperature minus its neighbour's for each pair and common ``date``.

    The neighbour join key includes the date, which avoids skew when one location is nearest to many others.
    """
    readings_df = star.readings(codes=[MEAN_TEMPERATURE]).select(
        "location_id", "date", "value"
    )
    neighbour_readings_df = readings_df.toDF("neighbour_id", "date", "their_value")
    return (
        readings_df.join(pairs_df.select(*_PAIR_KEY), "location_id")
        .join(neighbour_readings_df, ["neighbour_id", "date"])
        .select(
            *_PAIR_KEY,
            "date",
            (F.col("value") - F.col("their_value")).alias("difference"),
        )
    )


def _compute_step_statistics(
    differences_df: DataFrame, config: LevelShiftConfig
) -> DataFrame:
    """Compute the change in mean difference at each day that has a full window on both sides.

    ``step`` compares the two windows, and ``noise`` is its standard error. ``lasting`` compares the pair's last
    window with the window before the day. ``new`` compares the window after the day with the pair's first window.
    """
    window_size = config.window_days
    pair_window = Window.partitionBy(*_PAIR_KEY).orderBy("date")
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A rolling median preserves steps of any size and filters out spikes that last only a few days.
    nearby_values = (
        F.lead("difference", offset).over(pair_window)
        for offset in range(-config.spike_days, config.spike_days + 1)
    )
    rolling_median = F.get("nearby", F.shiftright(F.size("nearby"), 1))
    despiked = F.when(
        F.abs(F.col("difference") - rolling_median) > config.spike_c, rolling_median
    ).otherwise(F.col("difference"))
    level = F.col("level")
    mean_before = F.col("before")
    mean_after = F.col("after")
    running_total = F.col("total")
    # Estimate the variance from first differences so that the shift itself does not inflate it.
    variance = F.avg(F.col("change") * F.col("change")).over(unbounded_window) / 2
    return (
        differences_df.withColumn("nearby", F.array(*nearby_values))
        .withColumn("nearby", F.sort_array(F.array_compact("nearby")))
        .select(*_PAIR_KEY, "date", despiked.alias("level"))
        .withColumns(
            {
                "total": F.sum(level).over(
                    pair_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "change": level - F.lag(level).over(pair_window),
            }
        )
        .withColumn(
            "after",
            (
                F.lead(running_total, window_size - 1).over(pair_window)
                - running_total
                + level
            )
            / window_size,
        )
        .withColumn("before", F.lag(mean_after, window_size).over(pair_window))
        .select(
            *_PAIR_KEY,
            "date",
            (mean_after - mean_before).alias("step"),
            F.sqrt(2 * variance / window_size).alias("noise"),
            (
                F.last(mean_after, ignorenulls=True).over(unbounded_window)
                - mean_before
            ).alias("lasting"),
            (mean_after - F.first(mean_after).over(unbounded_window)).alias("new"),
        )
        .where(F.col("step").isNotNull())
    )


def _detect_pair_breakpoints(
    steps_df: DataFrame, config: LevelShiftConfig
) -> DataFrame:
    """Return each pair's tested date range and the breakpoints found in it, as ``breaks``.

    A breakpoint is the largest significant step within ``window_days``, provided the previous level neither
    returns later nor was itself a temporary deviation.
    """
    magnitude = F.abs("step")
    is_significant = magnitude >= F.greatest(
        F.lit(config.min_shift_c), config.min_standard_errors * F.col("noise")
    )
    is_persistent = F.least(F.abs("lasting"), F.abs("new")) >= magnitude / 2
    candidate = F.when(
        is_significant,
        F.struct(
            magnitude.alias("strength"), "date", "step", is_persistent.alias("for_good")
        ),
    )

    def is_breakpoint(current: Column) -> Column:
        def is_larger_nearby_step(other: Column) -> Column:
            return (
                F.abs(F.datediff(other["date"], current["date"])) <= config.window_days
            ) & (other > current)

        return current["for_good"] & ~F.exists("candidates", is_larger_nearby_step)

    return (
        steps_df.groupBy(*_PAIR_KEY)
        .agg(
            F.min("date").alias("tested_from"),
            F.max("date").alias("tested_to"),
            F.collect_list(candidate).alias("candidates"),
        )
        .select(
            *_PAIR_KEY,
            "tested_from",
            "tested_to",
            F.filter("candidates", is_breakpoint).alias("breaks"),
        )
    )


def _find_shift_candidates(
    breakpoints_df: DataFrame, config: LevelShiftConfig
) -> DataFrame:
    """Group a location's breakpoints into events and keep those supported by most neighbours tested on that date."""
    max_gap_days = config.same_event_days
    event_window = Window.partitionBy("location_id", "warmer").orderBy(
        "date", "neighbour_id"
    )
    is_new_event = F.coalesce(
        F.datediff("date", F.lag("date").over(event_window)) > max_gap_days, F.lit(True)
    )
    events_df = (
        breakpoints_df.select(*_PAIR_KEY, F.inline("breaks"))
        .withColumn("warmer", F.col("step") > 0)
        .withColumn("opens_event", is_new_event.cast("int"))
        .withColumn("event", F.sum("opens_event").over(event_window))
        .groupBy("location_id", "warmer", "event")
        .agg(
            F.date_from_unix_date(F.median(F.unix_date("date")).cast("int")).alias(
                "date"
            ),
            F.median("step").alias("shift"),
            F.collect_set("neighbour_id").alias("witnesses"),
        )
    )
    in_tested_range = F.col("date").between(F.col("tested_from"), F.col("tested_to"))
    return (
        events_df.join(breakpoints_df, "location_id")
        .where(in_tested_range | F.array_contains("witnesses", F.col("neighbour_id")))
        .groupBy("location_id", "date", "shift", "witnesses")
        .agg(
            F.count("*").cast("int").alias("neighbours_compared"),
            F.size("witnesses").alias("neighbours_agreeing"),
        )
        .where(F.col("neighbours_agreeing") * 2 > F.col("neighbours_compared"))
        .withColumn("confirmed", F.col("neighbours_agreeing") > 1)
    )
