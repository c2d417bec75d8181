"""Row numbering, ranking and lead/lag for groups that may be too large for one task."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import hash_bucket
from skyledger.operators import packing
from skyledger.operators.skew import build_hot_key_predicate, skew_aware_join
from skyledger.scratch import materialize

FEW_GROUPS = 256

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def get_latest_per_key(
    rows: DataFrame,
    key: Sequence[str],
    version: str,
    bucket_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the row with the highest ``version`` for each key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so frequently updated keys are reduced map-side before the shuffle.
    ``bucket_by`` is a part of the key shared by a bounded number of keys. If it is given, the rows are counted first,
    and large inputs are deduplicated per buffer and shuffled as compressed Arrow batches.
    """
    if bucket_by and packing.should_pack(row_count := rows.count()):
        keep_latest = packing.make_max_per_key_reduction(
            key, [version], with_ties=False
        )
        bucketed_df = rows.withColumn(
            "_slice", hash_bucket(packing.estimate_slice_count(row_count), *bucket_by)
        )
        return packing.repartition(
            bucketed_df, row_count, ["_slice"], shrink=keep_latest, finish=keep_latest
        ).drop("_slice")
    value_cols = [column for column in rows.columns if column not in (*key, version)]
    latest_values = [F.max_by(column, version).alias(column) for column in value_cols]
    return (
        rows.groupBy(*key)
        .agg(F.max(version).alias(version), *latest_values)
        .select(*rows.columns)
    )


def add_row_number(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number``, but with a distributed sort.

    The ``within`` columns must not be null.
    """
    numbered_df = _add_global_row_number(rows, within, order)
    return numbered_df.select(
        *rows.columns, (F.col("_position") - F.col("_group_start") + 1).alias(name)
    )


def rank_descending(
    rows: DataFrame, score_col: str, within: Sequence[str], row_id_col: str
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group with a higher ``score_col``, which must not be null.

    Ties can be very large (e.g. zero snowfall), so the sort also uses ``row_id_col`` to spread them across tasks.
    """
    numbered_df = _add_global_row_number(rows, within, [F.desc(score_col), row_id_col])
    return _with_first_position(numbered_df, [*within, score_col], "_tie_start").select(
        *rows.columns, (F.col("_tie_start") - F.col("_group_start") + 1).alias("rank")
    )


def _add_global_row_number(
    rows: DataFrame, within: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add the global row number as ``_position``, and that of the group's first row as ``_group_start``.

    Rows are counted per range partition, and only those counts are collected to the driver. With few groups,
    the same counts give each group's start position. Otherwise the start positions are added with a join.
    """
    sorted_df = materialize(
        rows.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_index": F.monotonically_increasing_id(),
            }
        )
    )

    def count_by_partition(*group_cols: str) -> DataFrame:
        return sorted_df.groupBy("_slice", *group_cols).agg(
            F.count("*"), F.min("_index")
        )

    partition_stats = count_by_partition(*within).take(FEW_GROUPS + 1) if within else []
    has_many_groups = len(partition_stats) > FEW_GROUPS
    if has_many_groups or not within:
        partition_stats = count_by_partition().collect()
    offsets, group_starts, position = {}, {}, 1
    for partition_id, *group_values, row_count, first_index in sorted(
        partition_stats, key=lambda row: row[-1]
    ):
        offsets.setdefault(partition_id, position - first_index)
        group_starts.setdefault(repr(group_values), position)
        position += row_count
    partition_offsets = _long_array_literal(
        [
            offsets.get(partition_id)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    numbered_df = sorted_df.select(
        *rows.columns,
        (F.col("_index") + F.get(partition_offsets, F.col("_slice"))).alias(
            "_position"
        ),
    )
    if has_many_groups:
        return _with_first_position(numbered_df, within, "_group_start")
    preceding_starts = F.filter(
        _long_array_literal(list(group_starts.values())),
        lambda start: start <= F.col("_position"),
    )
    return numbered_df.withColumn(
        "_group_start", F.array_max(preceding_starts) if within else F.lit(1)
    )


def _long_array_literal(values: list[int | None]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "ARRAY<BIGINT>")


def _with_first_position(
    numbered_df: DataFrame, group_cols: Sequence[str], name: str
) -> DataFrame:
    first_positions_df = numbered_df.groupBy(*group_cols).agg(
        F.min("_position").alias(name)
    )
    return skew_aware_join(
        numbered_df, first_positions_df, group_cols, spread_by="_position"
    )


@dataclass(frozen=True)
class WindowKeyOrder:
    """Window operations partitioned by key and ordered by one column, for keys that fit in a single task.

    All operations share one shuffle and one sort. ``beside`` requires the row numbers added by ``number``.
    """

    key: Sequence[str]
    order: str

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        is_duplicate = (
            F.lag(self.order).over(self._window).eqNullSafe(F.col(self.order))
        )
        return (
            rows.withColumn("_repeated", is_duplicate)
            .where(~F.col("_repeated"))
            .drop("_repeated")
        )

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, F.row_number().over(self._window).cast("long"))

    def beside(
        self, rows: DataFrame, number: str, offset: int, **columns: str
    ) -> DataFrame:
        """Add ``columns`` (alias=source column) from the row ``offset`` rows ahead, or null if there is none."""
        return rows.withColumns(
            {
                alias: F.lead(source_col, offset).over(self._window)
                for alias, source_col in columns.items()
            }
        )

    def count(self, rows: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(
            name, F.count("*").over(self._window.rowsBetween(*_UNBOUNDED_FRAME))
        )

    @property
    def _window(self):
        return Window.partitionBy(*self.key).orderBy(self.order)


class DistributedKeyOrder(WindowKeyOrder):
    """The same operations for keys of any size, using distributed sorts and self-joins on the row number."""

    def drop_copies(self, rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates([*self.key, self.order])

    def number(self, rows: DataFrame, name: str) -> DataFrame:
        return add_row_number(rows, [self.order], self.key, name)

    def beside(
        self, rows: DataFrame, number: str, offset: int, **columns: str
    ) -> DataFrame:
        shifted_df = rows.select(
            *self.key,
            (F.col(number) - offset).alias(number),
            *(F.col(source_col).alias(alias) for alias, source_col in columns.items()),
        )
        return rows.join(shifted_df.hint("merge"), [*self.key, number], "left")

    def count(self, rows: DataFrame, name: str) -> DataFrame:
        counts_df = materialize(rows.groupBy(*self.key).agg(F.count("*").alias(name)))
        return skew_aware_join(rows, counts_df, self.key, spread_by=self.order)


def apply_ordered_by_key(
    rows: DataFrame,
    key: Sequence[str],
    order: str,
    transform_fn: Callable[[DataFrame, WindowKeyOrder], DataFrame],
) -> DataFrame:
    """Apply ``transform_fn`` using window functions for regular keys and distributed operations for hot keys."""
    is_hot = build_hot_key_predicate(rows, key)
    if is_hot is None:
        return transform_fn(rows, WindowKeyOrder(key, order))
    regular_keys_df = transform_fn(rows.where(~is_hot), WindowKeyOrder(key, order))
    return regular_keys_df.unionByName(
        transform_fn(rows.where(is_hot), DistributedKeyOrder(key, order))
    )
