"""Data quality audits for rows that satisfy key constraints but are implausible or ambiguous in the dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.dates import SECONDS_PER_DAY
from skyledger.functions.text import normalize_text
from skyledger.operators.skew import skew_aware_join
from skyledger.operators.star import Star
from skyledger.schemas import PLACE_KEY
from skyledger.scratch import materialize
from skyledger.variables import (
    MAX_TEMPERATURE,
    MEAN_TEMPERATURE,
    MIN_TEMPERATURE,
    PRECIPITATION,
    RAIN,
    SUNSHINE,
)

NON_NEGATIVE_CATEGORIES = ("precipitation", "wind", "radiation")


def find_implausible_days(star: Star) -> DataFrame:
    """Return one row per location, day and violated ``rule``, with the value ``found`` and the ``bound`` it crosses.

    Range checks on a single reading are pushed down to the scan. Only the rules that compare two readings
    need the variables pivoted into one row per location and day.
    """
    value = F.col("value")
    codes = (MAX_TEMPERATURE, MIN_TEMPERATURE, MEAN_TEMPERATURE, PRECIPITATION, RAIN)
    max_temp, min_temp, mean_temp, precipitation, rain = map(F.col, codes)
    consistency_violations = _explode_violations(
        star.side_by_side(star.readings(), {code: code for code in codes}),
        _build_rule_check(
            min_temp > max_temp, F.lit("min_above_max"), min_temp, max_temp
        ),
        _build_rule_check(
            mean_temp > max_temp, F.lit("mean_above_max"), mean_temp, max_temp
        ),
        _build_rule_check(
            mean_temp < min_temp, F.lit("mean_below_min"), mean_temp, min_temp
        ),
        _build_rule_check(
            rain > precipitation, F.lit("rain_above_total"), rain, precipitation
        ),
    )
    sunshine_exceeds_day = (F.col("variable") == SUNSHINE) & (value > SECONDS_PER_DAY)
    is_invalid_negative = F.col("category").isin(*NON_NEGATIVE_CATEGORIES) & (value < 0)
    range_violations = _explode_violations(
        star.with_variable(
            star.readings().where((value < 0) | (value > SECONDS_PER_DAY)), "category"
        ),
        _build_rule_check(
            sunshine_exceeds_day,
            F.lit("sunshine_above_day"),
            value,
            F.lit(float(SECONDS_PER_DAY)),
        ),
        _build_rule_check(
            is_invalid_negative,
            F.concat(F.lit("negative_"), "variable"),
            value,
            F.lit(0.0),
        ),
    )
    return consistency_violations.unionByName(range_violations)


def find_ambiguous_names(star: Star) -> DataFrame:
    """Return locations that share a city name, ignoring accents, case and surrounding spaces.

    ``same_lower`` counts the locations matched by the same city filter, and ``same_exact`` those whose
    statistics are merged. The windows run on one row per spelling, however many locations share it.
    """
    ambiguous_names = (
        star.locations.groupBy("city")
        .agg(F.count("*").alias("same_exact"))
        .withColumn("folded_name", normalize_text(F.col("city")))
        .withColumns(
            {
                "same_folded": F.sum("same_exact").over(
                    Window.partitionBy("folded_name")
                ),
                "same_lower": F.sum("same_exact").over(
                    Window.partitionBy(F.lower("city"))
                ),
            }
        )
        .where(F.col("same_folded") > 1)
    )
    fact_counts = star.facts.groupBy("location_id").agg(F.count("*").alias("fact_rows"))
    return (
        skew_aware_join(
            star.locations,
            materialize(ambiguous_names),
            ["city"],
            spread_by="location_id",
        )
        .join(fact_counts, "location_id", "left")
        .select(
            "location_id",
            *PLACE_KEY,
            "folded_name",
            "same_folded",
            "same_lower",
            "same_exact",
            "fact_rows"
        )
        .fillna(0, ["fact_rows"])
    )


def _build_rule_check(
    is_violated: Column, rule: Column, actual: Column, bound: Column
) -> Column:
    return F.struct(
        is_violated.alias("broken"),
        rule.alias("rule"),
        actual.alias("found"),
        bound.alias("bound"),
    )


def _explode_violations(df: DataFrame, *checks: Column) -> DataFrame:
    return (
        df.select("location_id", "date", F.inline(F.array(*checks)))
        .where("broken")
        .drop("broken")
    )
