"""Building blocks for long expressions, chiefly to keep a costly part from being evaluated twice."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def first_non_null(findings: Column) -> Column:
    """An array's first element that is not null."""
    return F.get(F.array_compact(findings), 0)


def with_pushdown_barrier(value: Column) -> Column:
    """``value`` as a column that later filters cannot duplicate.

    Filters are pushed through projections by copying the projected expressions, but not through a
    generator. A ``select`` can hold only one of these.
    """
    return F.explode(F.array(value))
