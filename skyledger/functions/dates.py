"""Date ranges and date keys. Dates are local calendar days; timestamps are truncated to dates in UTC."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
FALLBACK_MONTH_PARTITION = 0


class ReversedRangeError(ValueError):
    """Raised when a range's start is after its end."""


@dataclass(frozen=True)
class DateRange:
    """A range of dates from ``start`` to ``end``, inclusive."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ReversedRangeError(
                f"The range starts on {self.start}, after its end on {self.end}"
            )

    @classmethod
    def trailing(cls, as_of: date, lookback_days: int) -> "DateRange":
        """Return the range covering ``as_of`` and the preceding ``lookback_days`` days."""
        return cls(as_of - timedelta(days=lookback_days), as_of)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def contains(self, date_col: Column) -> Column:
        return date_col.between(self.start, self.end)


# The dates that a warehouse accepts, unless its date dimension has been extended.
CALENDAR_RANGE = DateRange(date(2015, 1, 1), date(2030, 12, 31))


def date_id(date_col: Column) -> Column:
    """Return the date as an integer key in YYYYMMDD format."""
    return (
        F.year(date_col).cast("long") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def month_partition(date_key: Column) -> Column:
    """Return the YYYYMM partition value of a ``date_id``.

    Malformed and out-of-range keys share a fallback partition, so bad data cannot create thousands of partitions.
    """
    year_month = F.floor(date_key / 100)
    is_valid = date_key.between(1900_01_01, 2099_12_31) & (year_month % 100).between(
        1, 12
    )
    return F.when(is_valid, year_month).otherwise(FALLBACK_MONTH_PARTITION).cast("int")


def day_of_week(date_col: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return (F.dayofweek(date_col) - 1).cast("short")


def day_name(date_col: Column) -> Column:
    return F.date_format(date_col, "EEEE")


def is_weekend(date_col: Column) -> Column:
    return day_of_week(date_col).isin(0, 6)


def to_utc_date(timestamp: Column) -> Column:
    """Return the timestamp's UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
