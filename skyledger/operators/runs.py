"""Gaps-and-islands operations on runs of consecutive days."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_DAYS = 62


def collapse_days_to_ranges(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Collapse each key's ``date`` values into disjoint ranges from ``start_date`` to ``end_date``.

    Days are aggregated into one bitmask per block before the shuffle, which moves up to 62 times fewer rows
    than sorting them would. A run that crosses a block boundary is returned as multiple adjacent ranges.
    """
    epoch_day = F.unix_date("date")
    bit = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    masks = (
        df.select(*key, (epoch_day - bit).alias("block"), bit.alias("bit"))
        .groupBy(*key, "block")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask"))
    )
    run_starts = F.col("mask").bitwiseAND(F.bitwise_not(F.shiftleft("mask", 1)))
    shifted_mask = F.expr("shiftright(mask, bit)")
    trailing_ones = F.bit_count(shifted_mask.bitwiseXOR(shifted_mask + 1)) - 1
    start = F.date_from_unix_date(F.col("block") + F.col("bit"))
    return (
        masks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))))
        .where(F.getbit(run_starts, F.col("bit")) == 1)
        .select(
            *key,
            start.alias("start_date"),
            F.date_add(start, trailing_ones - 1).alias("end_date"),
        )
    )


def to_single_day_ranges(df: DataFrame) -> DataFrame:
    """Convert each row to a range that starts and ends on its ``date``."""
    return df.withColumns({"start_date": F.col("date"), "end_date": F.col("date")})


def range_length_days() -> Column:
    """Return the number of days in a range, including both endpoints."""
    return F.datediff("end_date", "start_date") + 1


def gap_before_range(key: Sequence[str]) -> Column:
    """Return the number of days between a range and the key's previous range, or null for the first."""
    return F.datediff("start_date", F.lag("end_date").over(_range_window(key))) - 1


def merge_adjacent_ranges(
    ranges: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge adjacent disjoint ranges into runs, each with its bounds, length in ``days`` and ``aggregates``."""
    cumulative_days = F.sum(range_length_days()).over(
        _range_window(key).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges.withColumn("_run", F.unix_date("end_date") - cumulative_days)
        .groupBy(*key, "_run")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum(range_length_days()).cast("int").alias("days"),
            *aggregates,
        )
        .drop("_run")
    )


def _range_window(key: Sequence[str]):
    return Window.partitionBy(*key).orderBy("start_date")
