"""Query interface to the star schema: a narrow fact table, with dimensions joined as late as possible.

Queries aggregate and shuffle on ids, then join labels to the much smaller result. Only the date dimension has a
broadcast hint. The location dimension grows with the data, so Spark chooses its join strategy by size.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.dates import (
    CALENDAR_RANGE,
    FALLBACK_MONTH_PARTITION,
    DateRange,
)
from skyledger.functions.numbers import hash_bucket, is_finite
from skyledger.functions.text import matches_any
from skyledger.operators.dimensions import build_date_dimension
from skyledger.operators.load_order import LoadOrder
from skyledger.schemas import SERIES_KEY
from skyledger.variables import STANDARD_CODES

MAX_PUSHED_LOCATIONS = 200

_VARIABLE_SHARDS = 256


@dataclass(frozen=True)
class FactFilter:
    """Fact table filters. An empty list or a missing date applies no filter; a reversed range matches nothing."""

    cities: Sequence[str] = ()
    variables: Sequence[str] = ()
    start: date | None = None
    end: date | None = None


@dataclass(frozen=True, kw_only=True)
class Dimensions:
    """A warehouse's location and variable dimensions, and the date range of its calendar."""

    locations: DataFrame
    variables: DataFrame
    calendar: DateRange = CALENDAR_RANGE

    @cached_property
    def standard_ids(self) -> dict[str, int]:
        """The ids of the standard codes present in the variable dimension, keyed by code."""
        return self._look_up(STANDARD_CODES)

    def variable_ids(self, *codes: str) -> dict[str, int]:
        """Map ``codes`` to their ids, omitting unknown codes, without collecting the whole dimension."""
        ids_by_code = (
            self.standard_ids
            if set(codes) <= set(STANDARD_CODES)
            else self._look_up(codes)
        )
        return {code: ids_by_code[code] for code in codes if code in ids_by_code}

    def is_variable(self, *codes: str) -> Column:
        """Return a predicate on ``variable_id`` that uses literal ids, so it is pushed down to the Parquet scan."""
        return F.col("variable_id").isin(list(self.variable_ids(*codes).values()))

    def of_known_variables(self, df: DataFrame) -> DataFrame:
        return df.join(self.variables, "variable_id", "left_semi").select(*df.columns)

    def with_every_variable(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Cross join ``df`` with every ``variable_id``, using a sharded join that scales to any number of variables."""
        shards = F.explode(F.sequence(F.lit(0), F.lit(_VARIABLE_SHARDS - 1)))
        replicated = self.variables.select("variable_id", shards.alias("_shard"))
        sharded = df.withColumn("_shard", hash_bucket(_VARIABLE_SHARDS, spread_by))
        return sharded.join(replicated, "_shard").drop("_shard")

    def with_variable(self, df: DataFrame, *labels: str) -> DataFrame:
        """Replace ``variable_id`` with its code (``variable``) and ``labels``; drop rows with unknown variables."""
        variables = self.variables.withColumnsRenamed(
            {"code": "variable", "name": "variable_name"}
        )
        labelled = df.join(
            variables.select("variable_id", "variable", *labels), "variable_id"
        )
        id_index = df.columns.index("variable_id")
        return labelled.select(
            *df.columns[:id_index], "variable", *labels, *df.columns[id_index + 1 :]
        )

    def with_location(self, df: DataFrame, *labels: str) -> DataFrame:
        """Add columns from the location dimension; drop rows with unknown locations."""
        return df.join(self.locations.select("location_id", *labels), "location_id")

    def _look_up(self, codes: Sequence[str]) -> dict[str, int]:
        return dict(
            self.variables.where(F.col("code").isin(list(codes)))
            .select("code", "variable_id")
            .collect()
        )


@dataclass(frozen=True, kw_only=True)
class Star(Dimensions):
    """A fact table together with its dimensions.

    ``buckets`` is set if the facts include the warehouse's partition columns ``month_id`` and ``bucket``.
    ``load_order`` describes how to interpret their ``load_no``.
    """

    facts: DataFrame
    buckets: int | None = None
    load_order: LoadOrder = LoadOrder()

    def select(self, fact_filter: FactFilter) -> "Star":
        """Return a filtered star, translating each filter into a predicate on the fact table's own columns."""
        star = self
        if fact_filter.variables:
            star = replace(
                star, facts=star.facts.where(star.is_variable(*fact_filter.variables))
            )
        if fact_filter.cities:
            star = star._in_cities(fact_filter.cities)
        if fact_filter.start or fact_filter.end:
            star = star._between(
                fact_filter.start or date.min, fact_filter.end or date.max
            )
        return star

    def dated_facts(self, *columns: str) -> DataFrame:
        """Return the facts that match the date dimension, with ``date``, ``month`` (its first day) and ``value``.

        ``columns`` lists additional columns to select from the facts or the date dimension.
        """
        date_dim = build_date_dimension(
            self.facts.sparkSession, self.calendar
        ).withColumns(
            {"month_of_year": F.month("date"), "month": F.trunc("date", "month")}
        )
        joined = self.facts.join(F.broadcast(date_dim), "date_id")
        return joined.select(*SERIES_KEY, "date", "month", "value", *columns)

    def readings(self, *columns: str, codes: Iterable[str] | None = None) -> DataFrame:
        """Return the dated facts with a finite value, optionally filtered to the given variable ``codes``."""
        readings = self.dated_facts(*columns).where(is_finite(F.col("value")))
        return readings if codes is None else readings.where(self.is_variable(*codes))

    def side_by_side(self, facts: DataFrame, columns: dict[str, str]) -> DataFrame:
        """Pivot dated facts to one row per location and day; ``columns`` maps column names to codes."""
        aggs = [
            F.max(F.when(self.is_variable(code), F.col("value"))).alias(name)
            for name, code in columns.items()
        ]
        return (
            facts.where(self.is_variable(*columns.values()))
            .groupBy("location_id", "date")
            .agg(*aggs)
        )

    def _in_cities(self, cities: Sequence[str]) -> "Star":
        locations = self.locations.where(matches_any(F.col("city"), cities))
        ids = [
            row.location_id
            for row in locations.select("location_id").take(MAX_PUSHED_LOCATIONS + 1)
        ]
        if len(ids) > MAX_PUSHED_LOCATIONS:
            return replace(
                self,
                locations=locations,
                facts=self.facts.join(locations, "location_id", "semi"),
            )
        location_filter = F.col("location_id").isin(ids)
        facts = self.facts.where(location_filter)
        if self.buckets:
            buckets = [
                hash_bucket(self.buckets, F.lit(location_id).cast("long"))
                for location_id in ids
            ]
            facts = facts.where(F.col("bucket").isin(buckets))
        return replace(
            self, locations=self.locations.where(location_filter), facts=facts
        )

    def _between(self, start: date, end: date) -> "Star":
        start_id, end_id = (
            int(day.isoformat().replace("-", "")) for day in (start, end)
        )
        facts = self.facts.where(F.col("date_id").between(start_id, end_id))
        if self.buckets:
            month = F.col("month_id")
            facts = facts.where(
                month.between(start_id // 100, end_id // 100)
                | (month == FALLBACK_MONTH_PARTITION)
            )
        return replace(self, facts=facts)
