"""Efficient shuffling of many narrow rows, with bounded task sizes.

In a shuffle, a row of a few numbers and strings takes several times its size in Parquet. Rows with the same
destination are therefore packed into one compressed Arrow batch. They are packed one buffer at a time, because
``collect_list`` would sort and spill a task's whole input. Batches get smaller as a buffer's fan-out grows,
so above a limit the rows are first shuffled into coarser buckets and repacked there.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructField, StructType

from skyledger.functions.numbers import hash_bucket

ROWS_PER_TASK = 1_000_000
BUFFER_ROWS = 250_000
# Below this row count, starting Python workers costs more than the smaller shuffle saves.
MIN_PACKED_ROWS = 2_000_000
# Above this many packed batches per buffer, their header overhead costs more than an extra shuffle.
MAX_FAN_OUT = 1200

_PACK_FIELD = StructField("_pack", BinaryType())

Reduction = Callable[[pa.Table], pa.Table]


def estimate_task_count(rows: DataFrame, count: int) -> int:
    """Return the number of tasks for ``count`` rows. Shuffle size in bytes is a poor predictor of their memory use."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(count / ROWS_PER_TASK),
    )


def estimate_slice_count(count: int) -> int:
    """Return the number of hash buckets for ``count`` rows, so that each task gets a few and batches stay large."""
    return math.ceil(count / BUFFER_ROWS)


def plan_shuffle_stages(count: int) -> list[int]:
    """Return the increasing bucket counts of the intermediate shuffles for ``count`` rows. Each divides the next."""
    num_slices, num_stages = estimate_slice_count(count), 1
    while MAX_FAN_OUT**num_stages < num_slices:
        num_stages += 1
    return [
        math.ceil(num_slices ** (1 / num_stages)) ** stage
        for stage in range(1, num_stages)
    ]


def should_pack(count: int) -> bool:
    return count >= MIN_PACKED_ROWS


def make_max_per_key_reduction(
    key: Sequence[str], order: Sequence[str], with_ties: bool
) -> Reduction:
    """Build a reduction that keeps each key's highest row by the ``order`` columns. Nulls rank lowest."""

    def keep_max_per_key(table: pa.Table) -> pa.Table:
        rank = np.zeros(len(table), np.uint64)
        for name in order:
            column_rank = (
                pc.rank(table[name].combine_chunks(), tiebreaker="dense").to_numpy()
                * table[name].is_valid().to_numpy()
            )
            rank = (
                pc.rank(
                    rank * (len(table) + 1) + column_rank, tiebreaker="dense"
                ).to_numpy()
                if rank.any()
                else column_rank
            )
        if not with_ties:
            rank = rank * len(table) + np.arange(len(table), dtype=np.uint64)
        ranked = pa.table(
            [*table.select(key).columns, np.arange(len(table)), rank],
            names=[*key, "_row", "_rank"],
        )
        groups = ranked.group_by(list(key), use_threads=False).aggregate(
            [("_row", "list"), ("_rank", "max")]
        )
        group_indices = groups["_row_list"].combine_chunks()
        row_indices = group_indices.values.to_numpy()
        max_rank = np.repeat(
            groups["_rank_max"].to_numpy(), group_indices.value_lengths().to_numpy()
        )
        return table.take(np.sort(row_indices[rank[row_indices] == max_rank]))

    return keep_max_per_key


def repartition(
    rows: DataFrame,
    count: int,
    partition_cols: Sequence[str],
    shrink: Reduction | None = None,
    finish: Reduction | None = None,
) -> DataFrame:
    """Repartition about ``count`` rows by ``partition_cols``, which should split them into buffer-sized slices.

    ``shrink`` is applied map-side to each buffer before the shuffle, and ``finish`` to each complete slice after it.
    """
    value_cols = [name for name in rows.columns if name not in partition_cols]
    buffer_rows = BUFFER_ROWS
    schema = StructType(
        [
            StructField(name, rows.schema[name].dataType)
            for name in (*value_cols, *partition_cols)
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def serialize_batch(batch: pa.RecordBatch) -> bytes:
        columns = [
            column.dictionary_encode() if pa.types.is_string(column.type) else column
            for column in batch.columns
        ]
        batch, sink = (
            pa.record_batch(columns, names=batch.schema.names),
            pa.BufferOutputStream(),
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def deserialize_batch(blob: pa.Scalar) -> pa.RecordBatch:
        batch = pa.ipc.open_stream(
            blob.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        columns = [
            (
                column.dictionary_decode()
                if pa.types.is_dictionary(column.type)
                else column
            )
            for column in batch.columns
        ]
        return pa.record_batch(columns, names=batch.schema.names)

    def pack_buffer(
        shuffle_key: list[str], batches: list[pa.RecordBatch]
    ) -> list[pa.RecordBatch]:
        buffer = pa.Table.from_batches(batches).combine_chunks()
        buffer = shrink(buffer) if shrink else buffer
        indexed = buffer.select(shuffle_key).append_column(
            "_row", pa.array(np.arange(len(buffer)))
        )
        groups = indexed.group_by(shuffle_key, use_threads=False).aggregate(
            [("_row", "list")]
        )
        group_indices = groups["_row_list"].combine_chunks()
        (grouped_batch,) = (
            buffer.drop_columns(shuffle_key)
            .take(group_indices.values)
            .combine_chunks()
            .to_batches()
        )
        blobs = [
            serialize_batch(grouped_batch[start:end])
            for start, end in pairwise(group_indices.offsets.to_pylist())
        ]
        return (
            groups.select(shuffle_key)
            .append_column("_pack", pa.array(blobs, pa.binary()))
            .combine_chunks()
            .to_batches()
        )

    def pack(
        shuffle_key: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_rows = [], 0
        for batch in batches:
            pending.append(batch)
            pending_rows += len(batch)
            if pending_rows >= buffer_rows:
                yield from pack_buffer(shuffle_key, pending)
                pending, pending_rows = [], 0
        if pending_rows:
            yield from pack_buffer(shuffle_key, pending)

    def repack(
        shuffle_key: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return pack(
            shuffle_key,
            (deserialize_batch(blob) for batch in batches for blob in batch["_pack"]),
        )

    def unpack(packed: pa.Table) -> pa.Table:
        table = pa.Table.from_batches(
            [deserialize_batch(blob) for blob in packed["_pack"]]
        )
        for name in partition_cols:
            table = table.append_column(name, pa.repeat(packed[name][0], len(table)))
        table = table.cast(arrow_schema).combine_chunks()
        return finish(table) if finish else table

    def pack_and_shuffle(
        df: DataFrame, pack_fn: Callable, shuffle_key: list[str]
    ) -> DataFrame:
        fields = [
            *(
                StructField(name, bucketed_df.schema[name].dataType)
                for name in shuffle_key
            ),
            _PACK_FIELD,
        ]
        return df.mapInArrow(
            partial(pack_fn, shuffle_key), StructType(fields)
        ).repartition(estimate_task_count(rows, count), *shuffle_key)

    stage_buckets = {
        f"_relay_{num_buckets}": hash_bucket(num_buckets, *partition_cols)
        for num_buckets in plan_shuffle_stages(count)
    }
    bucketed_df = rows.withColumns(stage_buckets)
    shuffle_keys = [*([name] for name in stage_buckets), list(partition_cols)]
    shuffled_df = pack_and_shuffle(bucketed_df, pack, shuffle_keys[0])
    for previous_key, shuffle_key in pairwise(shuffle_keys):
        shuffled_df = pack_and_shuffle(
            shuffled_df.sortWithinPartitions(*previous_key), repack, shuffle_key
        )
    return (
        shuffled_df.groupBy(*partition_cols)
        .applyInArrow(unpack, schema)
        .select(*rows.columns)
    )
