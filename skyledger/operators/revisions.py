"""Revision history of logged measurements. Writes are ordered by ``seq``, not by timestamp."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import to_utc_date
from skyledger.functions.numbers import is_finite
from skyledger.operators.measurements import drop_missing
from skyledger.operators.ordering import WindowKeyOrder, apply_ordered_by_key
from skyledger.schemas import MEASUREMENT_KEY

MAX_AGE_DAYS = 30


def build_version_history(log: DataFrame) -> DataFrame:
    """Return every version of each measurement with its validity interval and write count (SCD Type 2).

    A write starts a new version if its value differs from the previous write, even if it matches an older version.
    """

    def build_versions(writes: DataFrame, order: WindowKeyOrder) -> DataFrame:
        writes = order.number(order.drop_copies(writes), "write_no")
        writes = order.count(
            order.beside(writes, "write_no", -1, previous="value"), "all_writes"
        )
        versions = order.number(
            writes.where(~F.col("value").eqNullSafe(F.col("previous"))), "version"
        )
        return order.beside(
            versions, "version", 1, valid_to="fetched_at", next_write_no="write_no"
        ).select(
            *MEASUREMENT_KEY,
            F.col("version").cast("int"),
            "value",
            F.col("seq").alias("first_seq"),
            F.col("fetched_at").alias("valid_from"),
            "valid_to",
            (
                F.coalesce("next_write_no", F.col("all_writes") + 1) - F.col("write_no")
            ).alias("writes"),
        )

    return apply_ordered_by_key(
        drop_missing(log).drop("batch_id"), MEASUREMENT_KEY, "seq", build_versions
    )


def get_snapshot_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each measurement's value at the ``as_of`` timestamp together with its current value."""
    seq_as_of = F.when(F.col("fetched_at") <= as_of, F.col("seq"))
    return (
        drop_missing(log)
        .groupBy(*MEASUREMENT_KEY)
        .agg(
            F.max_by("value", seq_as_of).alias("value_then"),
            F.max(seq_as_of).alias("seq_then"),
            F.max_by("value", "seq").alias("value_now"),
        )
        .where(F.col("seq_then").isNotNull())
        .withColumn("revised", F.col("value_then") != F.col("value_now"))
    )


def count_changes_by_age(log: DataFrame) -> DataFrame:
    """Count writes, initial values and changes per variable and age (days from measurement date to fetch).

    Ages are clamped to the range from -1 to ``MAX_AGE_DAYS + 1``.
    """

    def add_previous_value(writes: DataFrame, order: WindowKeyOrder) -> DataFrame:
        return order.beside(
            order.number(order.drop_copies(writes), "write_no"),
            "write_no",
            -1,
            previous="value",
        )

    finite_writes = log.where(is_finite(F.col("value"))).drop("batch_id")
    age = F.least(
        F.greatest(F.datediff(to_utc_date(F.col("fetched_at")), "date"), F.lit(-1)),
        F.lit(MAX_AGE_DAYS + 1),
    )
    abs_change = F.when(
        F.col("value") != F.col("previous"), F.abs(F.col("value") - F.col("previous"))
    )
    return (
        apply_ordered_by_key(finite_writes, MEASUREMENT_KEY, "seq", add_previous_value)
        .groupBy("variable_code", age.alias("age_days"))
        .agg(
            F.count("*").alias("writes"),
            F.count_if(F.col("previous").isNull()).alias("first_values"),
            F.count(abs_change).alias("changes"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )
