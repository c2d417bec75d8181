"""The warehouse: a directory holding the star schema and its load audit tables."""

import math
from collections.abc import Callable, Collection
from datetime import date, datetime
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.dates import (
    CALENDAR_RANGE,
    DateRange,
    date_id,
    month_partition,
    to_utc_date,
)
from skyledger.operators.dimensions import build_date_dimension
from skyledger.operators.load_order import LoadOrder
from skyledger.operators.star import Dimensions, Star
from skyledger.sources.table import Partition, Table, TableSpec

# About 250 MB of facts.
ROWS_PER_PARTITION = 100_000_000

# Duplicates of a payload share its fetch time, so an earlier duplicate can only be in the same day's partition.
FETCH_DAY_PARTITIONING = {
    "fetch_day_id": lambda: date_id(to_utc_date(F.col("fetched_at")))
}

LOCATIONS = TableSpec("dim_location", schemas.DIM_LOCATION)
DATES = TableSpec("dim_date", schemas.DIM_DATE)
VARIABLES = TableSpec("dim_variable", schemas.DIM_VARIABLE)

# ``load_no`` and ``seq`` define the write order, and are null for imported facts. A daily load touches only its
# month partitions, and a load of a few cities only their buckets. The key order lets scans skip other variables.
FACTS = TableSpec(
    "fact_weather_daily",
    f"{schemas.FACT_WEATHER_DAILY}, load_no INT, seq BIGINT",
    key=["variable_id", "location_id", "date_id"],
    version=["load_no", "seq"],
    partition_by={"month_id": lambda: month_partition(F.col("date_id"))},
    bucket_by=["location_id"],
    cluster_by=["location_id"],
)

MONTHLY_SUMMARY = TableSpec(
    "monthly_summary",
    """location_id BIGINT, variable_id BIGINT, month DATE, min_value DOUBLE, max_value DOUBLE,
    avg_value DOUBLE, row_count BIGINT, refreshed_at TIMESTAMP""",
    key=["variable_id", "location_id", "month"],
    partition_by={"month_id": lambda: month_partition(date_id(F.col("month")))},
    bucket_by=["location_id"],
    cluster_by=["location_id"],
)

# ``entry_no`` is set for responses from a service run, and ``list_no`` for streamed payloads.
PAYLOAD_OUTCOMES = TableSpec(
    "payload_outcomes",
    """payload_id BIGINT, run_id BIGINT, entry_no BIGINT, list_no INT, city STRING, country STRING, outcome STRING,
    reason STRING, collected BIGINT, upserted BIGINT, fetched_at TIMESTAMP, loaded_at TIMESTAMP""",
    key=["payload_id"],
    partition_by=FETCH_DAY_PARTITIONING,
)

REJECTED_BATCHES = TableSpec(
    "rejected_batches",
    "batch_id BIGINT, reason STRING, loaded_at TIMESTAMP",
    key=["batch_id"],
)


class FactWriteResult(NamedTuple):
    """Result of a fact upsert: ``stored`` rows, which ``read`` returns, and ``lost`` rows superseded by newer ones."""

    stored: int
    lost: int
    partitions: set[Partition]
    read: Callable[[], DataFrame]


def estimate_bucket_count(rows: int, months: int = 60) -> int:
    """Estimate the bucket count for a table expected to spread ``rows`` over monthly partitions."""
    return max(1, math.ceil(rows / months / ROWS_PER_PARTITION))


class Warehouse:
    """The tables under ``root``. See ``Table`` for ``buckets`` and ``before_commit``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int = 1,
        before_commit: Callable[[Table], None] | None = None,
    ):
        self.spark = spark
        self.root = root
        open_table = partial(Table, spark, root, before_commit=before_commit)
        self.locations = open_table(LOCATIONS)
        self.dates = open_table(DATES)
        self.variables = open_table(VARIABLES)
        self.facts = open_table(FACTS, buckets)
        self.monthly_summary = open_table(MONTHLY_SUMMARY, self.facts.buckets)
        self.payload_outcomes = open_table(PAYLOAD_OUTCOMES)
        self.rejected_batches = open_table(REJECTED_BATCHES)

    @classmethod
    def take_over(
        cls, star: Star, root: str, buckets: int | None = None
    ) -> "Warehouse":
        """Import every row of ``star`` into ``root``, unless already imported. The facts are committed last.

        The facts may reference ids that are missing from their dimensions. The maximum ids are recorded, so
        that a location or variable added later never reuses the id of such orphaned facts.
        """
        if Table(star.facts.sparkSession, root, FACTS).exists:
            return cls(star.facts.sparkSession, root)
        row_count, *max_ids = star.facts.agg(
            F.count("*"), *(F.max(key) for key in schemas.SERIES_KEY)
        ).first()
        warehouse = cls(
            star.facts.sparkSession, root, buckets or estimate_bucket_count(row_count)
        )
        if star.calendar != CALENDAR_RANGE:
            warehouse.extend_calendar(star.calendar)
        if not warehouse.locations.exists:
            warehouse.locations.overwrite(star.locations)
        if not warehouse.variables.exists:
            warehouse.variables.overwrite(star.variables)
        facts = star.facts.withColumns(
            {
                name: F.lit(None)
                for name in FACTS.version
                if name not in star.facts.columns
            }
        )
        highest_ids = dict(zip(schemas.SERIES_KEY, max_ids, strict=True))
        warehouse.facts.copy_from(
            facts, highest_ids=highest_ids, loads=star.load_order.loads
        )
        return warehouse

    @property
    def star_tables(self) -> list[Table]:
        return [self.locations, self.dates, self.variables, self.facts]

    @property
    def tables(self) -> list[Table]:
        return [
            *self.star_tables,
            self.monthly_summary,
            self.payload_outcomes,
            self.rejected_batches,
        ]

    @property
    def calendar(self) -> DateRange:
        """The date range of the date dimension, or the default range if it is not populated yet."""
        span = self.dates.properties.get("span")
        return DateRange(*map(date.fromisoformat, span)) if span else CALENDAR_RANGE

    def extend_calendar(self, span: DateRange) -> None:
        """Append the missing dates of ``span``, filling any gap to the stored range to keep the calendar contiguous."""
        if "span" in self.dates.properties:
            stored_span = self.calendar
            span = DateRange(
                min(span.start, stored_span.start), max(span.end, stored_span.end)
            )
            if span == stored_span:
                return
        missing_dates = build_date_dimension(self.spark, span).join(
            self.dates.read(), "date_id", "left_anti"
        )
        self.dates.append(
            missing_dates, span=[span.start.isoformat(), span.end.isoformat()]
        )

    def reserved_id(self, column: str) -> int:
        """Return the maximum ``location_id`` or ``variable_id`` among the imported facts, or 0."""
        return self.facts.properties.get("highest_ids", {}).get(column) or 0

    @property
    def load_order(self) -> LoadOrder:
        return LoadOrder.of(self.facts.properties.get("loads", ()))

    def store_facts(
        self,
        facts: DataFrame,
        source: str,
        highest_id: int | None,
        loaded_at: datetime,
        **properties: Any,
    ) -> FactWriteResult:
        """Upsert facts, versioned by the global load order. ``seq`` is an id from ``source``, up to ``highest_id``."""
        order = self.load_order.reaching(source, highest_id)
        versioned = facts.withColumns(
            {
                "load_no": order.load_no(source, F.col("seq")),
                "loaded_at": F.lit(loaded_at),
            }
        )
        result = self.facts.upsert(versioned, loads=order.loads, **properties)
        return FactWriteResult(
            result.read().count(), result.lost, result.partitions, result.read
        )

    def dimensions(self) -> Dimensions:
        return Dimensions(
            locations=self.locations.read(),
            variables=self.variables.read(),
            calendar=self.calendar,
        )

    def star(
        self,
        partitions: Collection[Partition] | None = None,
        matching: DataFrame | None = None,
    ) -> Star:
        """Return a snapshot of the star schema. The arguments filter the facts, as in ``Table.scan``."""
        # Open the facts first: loads commit them last, so the dimension rows of every visible fact are visible too.
        return Star(
            facts=self.facts.scan(partitions, matching),
            buckets=self.facts.buckets,
            load_order=self.load_order,
            locations=self.locations.read(),
            variables=self.variables.read(),
            calendar=self.calendar,
        )
