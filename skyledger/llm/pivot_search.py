"""Find all pairs of 64-bit fingerprints within a given Hamming distance, using a pivot distance table.

By the triangle inequality, fingerprints within distance d differ by at most d in their distance to every
pivot. A pair is pruned if any pivot distance differs by more, and only the remaining candidates are compared.

The table also determines the partitioning. About half of the pivots are nested, each with two more bits set than
the previous one, so flipping a bit changes exactly one of the deltas between consecutive pivot distances.
If the deltas are split into d + 1 bands, close fingerprints must agree on at least one, which serves as the cell
key. Oversized cells are split recursively in the same way, using the deltas not yet in the key (the ``open`` mask).
"""

import random
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.skew import skew_aware_join
from skyledger.scratch import materialize

CELL_SIZE = 2048

_NUM_PIVOT_STEPS = 32
_NESTED_PIVOTS = tuple(4**i - 1 for i in range(_NUM_PIVOT_STEPS + 1))
_RANDOM_PIVOTS = tuple(random.Random(seed).getrandbits(64) for seed in range(31))
PIVOTS = _NESTED_PIVOTS + _RANDOM_PIVOTS


def build_pivot_table(fingerprints: DataFrame) -> DataFrame:
    """Return each ``fingerprint`` with its Hamming ``distances`` to the ``PIVOTS``. Fingerprints must be distinct."""
    distances = (
        F.bit_count(F.col("fingerprint").bitwiseXOR(_signed_long_literal(pivot))).cast(
            "byte"
        )
        for pivot in PIVOTS
    )
    return fingerprints.select("fingerprint", F.array(*distances).alias("distances"))


def find_close_pairs(
    pivot_table: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return all pairs ``a`` < ``b`` within ``max_distance`` bits. ``cell_size`` affects only the execution plan."""
    if not 0 <= max_distance < _NUM_PIVOT_STEPS:
        raise ValueError(f"max_distance must be between 0 and {_NUM_PIVOT_STEPS - 1}")
    members = _assign_cells(pivot_table, max_distance + 1, cell_size)
    cells = members.groupBy("cell").agg(
        F.collect_list(F.struct("fingerprint", "distances")).alias("members")
    )
    candidate_cells = cells.select("members").where(F.size("members") > 1)
    return candidate_cells.mapInArrow(
        partial(_sweep_cells, max_distance), "a BIGINT, b BIGINT"
    ).distinct()


def _assign_cells(pivot_table: DataFrame, n_bands: int, cell_size: int) -> DataFrame:
    """Assign rows to cells so that close fingerprints share at least one ``cell`` and no cell is oversized."""
    full_mask = 2**64 - 1
    pending = pivot_table.withColumns(
        {
            "steps": _pack_distance_deltas(F.col("distances")),
            "open": _signed_long_literal(full_mask),
            "cell": _signed_long_literal(0),
        }
    )
    masks, assigned_dfs = [full_mask], []
    while masks:
        child_masks = F.create_map(
            *(
                entry
                for mask in masks
                for entry in (_signed_long_literal(mask), _split_mask(mask, n_bands))
            )
        )
        members = pending.withColumn(
            "open", F.explode(child_masks[F.col("open")])
        ).withColumn(
            "cell",
            F.xxhash64(
                "cell", "open", F.col("steps").bitwiseAND(F.bitwise_not("open"))
            ),
        )
        oversized_cells = materialize(
            members.groupBy("cell", "open").count().where(F.col("count") > cell_size)
        )
        oversized_masks = [
            mask % 2**64
            for mask in oversized_cells.agg(F.collect_set("open")).first()[0]
        ]
        if not oversized_masks:
            assigned_dfs.append(members)
            break
        members = materialize(
            skew_aware_join(
                members,
                oversized_cells,
                ["cell", "open"],
                spread_by="fingerprint",
                how="left",
            )
        )
        can_split = F.col("count").isNotNull() & (F.bit_count("open") >= 2 * n_bands)
        assigned_dfs.append(_tile_oversized_cells(members.where(~can_split), cell_size))
        pending = members.where(can_split).drop("count")
        masks = [mask for mask in oversized_masks if mask.bit_count() >= 2 * n_bands]
    return reduce(
        DataFrame.unionByName,
        (df.select("cell", *pivot_table.columns) for df in assigned_dfs),
    )


def _pack_distance_deltas(distances: Column) -> Column:
    """Pack the deltas between consecutive nested-pivot distances (-2, 0 or 2) into two bits each."""
    deltas = (
        F.shiftright((distances[i] - distances[i + 1] + 2).cast("long"), 1)
        for i in range(_NUM_PIVOT_STEPS)
    )
    return reduce(
        lambda acc, delta: acc.bitwiseOR(delta), map(F.shiftleft, deltas, count(0, 2))
    )


def _split_mask(mask: int, n_bands: int) -> Column:
    """Split the deltas in ``mask`` into ``n_bands`` bands and return one mask per band, with that band cleared."""
    delta_masks = [3 << shift for shift in range(0, 64, 2) if mask >> shift & 1]
    return F.array(
        *(
            _signed_long_literal(mask - sum(delta_masks[band::n_bands]))
            for band in range(n_bands)
        )
    )


def _tile_oversized_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Hash-partition oversized cells that cannot be split further into blocks, with one new cell per block pair."""
    n_blocks = F.coalesce(F.ceil(2 * F.col("count") / cell_size), F.lit(1))
    block_id = F.pmod(F.xxhash64("fingerprint"), n_blocks)
    replicated = members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return replicated.withColumn(
        "cell",
        F.xxhash64("cell", F.least(block_id, "other"), F.greatest(block_id, "other")),
    )


def _sweep_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield close pairs per cell, sorting by distance to the last pivot and scanning a ``max_distance`` window."""
    for batch in batches:
        members = batch["members"].flatten()
        distances = (
            members.field("distances").flatten().to_numpy().reshape(-1, len(PIVOTS))
        )
        sort_keys = (
            pc.list_parent_indices(batch["members"]).to_numpy() * 256 + distances[:, -1]
        )
        order = np.argsort(sort_keys)
        fingerprints = members.field("fingerprint").to_numpy()[order]
        distances = distances[order]
        window_ends = np.searchsorted(
            sort_keys[order], sort_keys[order] + max_distance, "right"
        )
        left = np.arange(len(order))
        for lag in count(1):
            left = left[left + lag < window_ends[left]]
            if not len(left):
                break
            candidates = left[
                np.abs(distances[left] - distances[left + lag]).max(axis=1)
                <= max_distance
            ]
            a = fingerprints[candidates]
            b = fingerprints[candidates + lag]
            is_close = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            if is_close.any():
                yield pa.record_batch(
                    {"a": np.minimum(a, b)[is_close], "b": np.maximum(a, b)[is_close]}
                )


def _signed_long_literal(bits: int) -> Column:
    return F.lit(bits - (bits >> 63 << 64)).cast("long")
