"""Global write ordering across sources with independent id sequences.

Within a source, writes are ordered by id regardless of arrival time. Across sources, the later load takes
precedence. The warehouse therefore numbers its loads and records each one's high-water mark (highest id). A write
belongs to the first load of its source whose mark covers its id, so replayed and late writes keep their original order.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql import functions as F

SOURCE_SERVICE = "service"
SOURCE_PAYLOADS = "payloads"
SOURCE_LOG = "log"


class Load(NamedTuple):
    source: str
    highest_id: int | None


@dataclass(frozen=True)
class LoadOrder:
    """The load history, numbered from 1. Consecutive runs from the same source count as one load."""

    loads: tuple[Load, ...] = ()

    @classmethod
    def of(cls, loads: Iterable[Sequence]) -> Self:
        return cls(tuple(Load(*load) for load in loads))

    def reaching(self, source: str, highest_id: int | None) -> Self:
        """Return the order after a run from ``source`` with ids up to ``highest_id`` (None if the run has no ids)."""
        if not self.loads or self.loads[-1].source != source:
            return type(self)((*self.loads, Load(source, highest_id)))
        high_water_mark = max(
            (
                mark
                for mark in (highest_id, self.loads[-1].highest_id)
                if mark is not None
            ),
            default=None,
        )
        return type(self)((*self.loads[:-1], Load(source, high_water_mark)))

    def load_no(self, source: str, write_id: Column) -> Column:
        """Return the load number of a write. ``write_id`` must not exceed the source's high-water mark."""
        high_water_marks: list[tuple[int, int]] = []
        for load_number, (load_source, highest_id) in enumerate(self.loads, start=1):
            if (
                load_source == source
                and highest_id is not None
                and (not high_water_marks or highest_id > high_water_marks[-1][0])
            ):
                high_water_marks.append((highest_id, load_number))
        return (
            _bisect_write_id(high_water_marks, write_id)
            if high_water_marks
            else F.lit(len(self.loads))
        )


def _bisect_write_id(
    high_water_marks: list[tuple[int, int]], write_id: Column
) -> Column:
    if len(high_water_marks) == 1:
        return F.lit(high_water_marks[0][1])
    left = high_water_marks[: len(high_water_marks) // 2]
    right = high_water_marks[len(high_water_marks) // 2 :]
    return F.when(write_id <= left[-1][0], _bisect_write_id(left, write_id)).otherwise(
        _bisect_write_id(right, write_id)
    )
