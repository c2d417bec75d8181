"""Hot key detection and skew-aware joins.

Adaptive execution splits a skewed join only if both sides come directly from a shuffle. That excludes joining
an aggregate back to its input rows, and multiple joins on the same key; those use ``skew_aware_join``.
"""

import json
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.numbers import hash_bucket

HOT_KEY_ROWS = 100_000
BROADCAST_ROWS = 100_000
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

_KEY_SLOTS = 65_536
_COARSE_KEY_SLOTS = 4096
_HOT_SLOT_FACTOR = 4
_SALT_BUCKETS = 1024
_FILTER_WORDS = 2**20


def build_hot_key_predicate(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching all hot keys (with a few false positives), or None if no key is hot."""
    return _in_hot_slot(key, _count_rows_per_slot(rows, key))


def is_small(df: DataFrame) -> bool:
    """Check whether ``df`` can be broadcast, based on its actual rows rather than its compressed file size."""
    sizes = df.select(_row_bytes()).take(BROADCAST_ROWS + 1)
    return (
        len(sizes) <= BROADCAST_ROWS
        and sum(size for (size,) in sizes) <= BROADCAST_THRESHOLD_BYTES
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Like ``is_small``, but without the row limit, at the cost of a full scan. Suits many narrow rows."""
    return (df.agg(F.sum(_row_bytes())).first()[0] or 0) <= BROADCAST_THRESHOLD_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if ``df`` is small, and a sort-merge join hint otherwise."""
    return df.hint("broadcast" if is_small(df) else "merge")


def flag_candidates(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column that is true for all rows matching a row of ``keys``, with a few false positives.

    The keys are hashed into a bitmap of bounded size (a single-hash Bloom filter), which is broadcast regardless
    of the key count, so ``rows`` is not shuffled. Equal keys get equal flags, and nulls never match. Key types
    must be the same on both sides.
    """
    slot = hash_bucket(64 * _FILTER_WORDS, *keys.columns)
    word_index = F.shiftright(slot, 6)
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), slot % 64)
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_candidate = (
        F.col("_bits").isNotNull()
        & (F.col("_bits").bitwiseAND(bit_mask) != 0)
        & all_not_null(keys.columns)
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return joined.select(*rows.columns, is_candidate.alias(name))


def candidates(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to those flagged by ``flag_candidates``."""
    return (
        flag_candidates(rows, keys, "_candidate").where("_candidate").drop("_candidate")
    )


def all_not_null(columns: Sequence[str]) -> Column:
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def skew_aware_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``lookup_df`` that has few rows per key and is cheap to read.

    The lookup table is broadcast if it is small, or if the subset that ``rows`` needs is. Otherwise hot keys are
    salted by ``spread_by``, and only the lookup rows for those keys are replicated for every salt value. Key
    types must be the same on both sides, and ``how`` must be a join type that drops unmatched lookup rows.
    Choosing the strategy takes one pass over the keys of ``rows``, or none if the lookup table is small.
    """
    if is_small(lookup_df):
        return rows.join(F.broadcast(lookup_df), list(key), how)
    slot_counts = _count_rows_per_slot(rows, key)
    if len(slot_counts) <= _COARSE_KEY_SLOTS:
        lookup_df = lookup_df.where(_in_slots(key, slot_counts))
        if is_small(lookup_df):
            return rows.join(F.broadcast(lookup_df), list(key), how)
    is_hot = _in_hot_slot(key, slot_counts)
    if is_hot is None:
        return rows.join(lookup_df.hint("merge"), list(key), how)
    salted = rows.withColumn(
        "_salt", F.when(is_hot, hash_bucket(_SALT_BUCKETS, spread_by)).otherwise(0)
    )
    replicated = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, _SALT_BUCKETS - 1).otherwise(0))),
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def _row_bytes() -> Column:
    return F.octet_length(F.to_json(F.struct("*")))


def _count_rows_per_slot(rows: DataFrame, key: Sequence[str]) -> dict[int, int]:
    """Count the rows per non-empty hash slot. The fixed slot count keeps the shuffle and the collected result small."""
    slots, counts = (
        rows.groupBy(hash_bucket(_KEY_SLOTS, *key)).count().toArrow().columns
    )
    return dict(zip(slots.to_numpy().tolist(), counts.to_numpy().tolist(), strict=True))


def _in_hot_slot(key: Sequence[str], slot_counts: dict[int, int]) -> Column | None:
    threshold = max(
        HOT_KEY_ROWS, _HOT_SLOT_FACTOR * sum(slot_counts.values()) / _KEY_SLOTS
    )
    hot_slots = [slot for slot, count in slot_counts.items() if count > threshold]
    return _in_slots(key, hot_slots) if hot_slots else None


def _in_slots(key: Sequence[str], slots: Iterable[int]) -> Column:
    bitmap = [0] * (_KEY_SLOTS // 32)
    for slot in slots:
        bitmap[slot // 32] |= 1 << slot % 32
    row_slot = hash_bucket(_KEY_SLOTS, *key)
    return (
        F.getbit(
            F.from_json(F.lit(json.dumps(bitmap)), "ARRAY<BIGINT>")[
                F.shiftright(row_slot, 5)
            ],
            row_slot % 32,
        )
        == 1
    )
