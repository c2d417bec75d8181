"""Mergeable quantile sketches stored as DataFrames: DDSketch (Masson, Rim and Lee, VLDB 2019).

A sketch counts values in logarithmically spaced buckets, so it has a few hundred rows regardless of the
input size. Merging sums the bucket counts, so the result does not depend on partitioning or retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
MIN_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key, as rows of the key, ``bucket`` and ``count``. Values are clamped up to ``MIN_VALUE``."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_VALUE))) / math.log(_BUCKET_GROWTH_FACTOR)
    )
    return df.groupBy(*key_cols, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``key_cols``, to roll up finer-grained groups or combine several batches."""
    return sketches.groupBy(*key_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, key_cols: Sequence[str], **quantiles: float
) -> DataFrame:
    """Return each sketch's total ``count`` and one column per named quantile, accurate to ``RELATIVE_ERROR``."""
    sketch_window = Window.partitionBy(*key_cols)
    cumulative_fraction = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(sketch_window)
    bucket_value = (
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = (
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*key_cols)
        .agg(F.sum("count").alias("count"), *estimates)
    )
