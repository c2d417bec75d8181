"""Column expressions for numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Check that the value is neither infinite nor NaN. Spark orders NaN above positive infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def round_for_comparison(mean: Column) -> Column:
    """Round away floating-point error caused by summation order, so that equal means compare equal."""
    return F.round(mean, COMPARISON_DECIMALS)


def descending_sort_key(value: Column) -> Column:
    """Return a key that sorts values in descending order, for use inside ``min_by`` and structs."""
    return F.struct((~F.isnan(value)).alias("is_number"), (-value).alias("negated"))


def hash_bucket(num_buckets: int, *columns: Column | str) -> Column:
    """Hash the key columns uniformly into buckets 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")
