"""Upserts and atomic writes on plain Parquet.

Spark has no ``MERGE`` for Parquet, and its partition overwrite can lose rows in a crash. Each write therefore
goes to a new folder, and a small commit file then lists the partition folders that make up the table::

    _commits/0000000007.json
    write=7123456789/month_id=202401/bucket=0/part-....parquet

An interrupted write leaves only an unreferenced folder, and readers keep the snapshot they opened.
Upserts are merge-on-read: only inserted and updated rows are written, as a patch over the base files, and reads
drop superseded rows with a broadcast anti-join. Patches that grow too large to broadcast are compacted immediately,
shuffling only the base rows that may share a cluster with them. Data is never deleted; ``unused_folders`` lists
what a retention policy may remove.
"""

import json
import secrets
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.filesystem import FileSystem
from skyledger.functions.numbers import hash_bucket
from skyledger.operators import packing
from skyledger.operators.skew import candidates, flag_candidates, all_not_null
from skyledger.scratch import new_scratch_path, staged
from skyledger.session import unsorted_writes

MAX_LAYERS = 8
MAX_PATCH_ROWS = 1_000_000
_WRITE_IDS_PER_COMMIT = 10**9
_NO_VERSION = -(2**63)

Partition = tuple[int, ...]


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This write was not committed, so the job is safe to retry."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and physical layout.

    ``key`` is the primary key and the file sort order; a table without one is never deduplicated. On a key
    conflict, an upsert keeps the row with the higher ``version`` columns, and the latest write breaks ties.
    ``partition_by`` derives integer partition columns from a row, and ``bucket_by`` adds one that
    hashes the named columns. Rows with the same key must map to the same partition.
    ``cluster_by`` names key columns that define small groups of rows within a partition, usually written together.
    Large writes pack these groups for the shuffle.
    """

    name: str
    schema: str
    key: Sequence[str] = ()
    version: Sequence[str] = ()
    partition_by: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()


class UpsertResult(NamedTuple):
    """The input's partitions, the number of stale rows skipped (``lost``), and a reader for the written rows."""

    partitions: set[Partition]
    lost: int
    read: Callable[[], DataFrame]


@dataclass(frozen=True)
class _Commit:
    number: int
    buckets: int
    folders: list[str]
    properties: dict[str, Any]
    patch_rows: int = 0


class Table:
    """A Parquet table defined by ``spec`` and stored under ``root``.

    The first commit fixes the bucket count, after which ``buckets`` is ignored. ``before_commit`` runs once the
    data files are written; raising from it aborts the write, which lets a caller fence off a cancelled run.
    Keyword ``properties`` passed to a write are committed atomically with its rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        buckets: int = 1,
        before_commit: Callable[["Table"], None] | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._files = FileSystem(spark, root)
        self.path = self._files.qualified(f"{root}/{spec.name}")
        self._seen = _Commit(number=0, buckets=buckets, folders=[], properties={})
        self._before_commit = before_commit
        self._partition_columns = [
            *spec.partition_by,
            *(["bucket"] if spec.bucket_by else []),
        ]

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    @property
    def buckets(self) -> int:
        return self._latest().buckets

    @property
    def properties(self) -> dict[str, Any]:
        return self._latest().properties

    def folders(self) -> list[str]:
        """Return the folders in the current snapshot. After ``compact``, any Parquet reader can use them."""
        return [f"{self.path}/{folder}" for folder in self._latest().folders]

    def unused_folders(self) -> list[str]:
        """Return superseded or uncommitted folders. Running jobs may still depend on them."""
        return sorted(set(self._partition_folders("write=*")) - set(self.folders()))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions."""
        return self.scan(partitions).drop(*self._partition_columns)

    def scan(
        self,
        partitions: Collection[Partition] | None = None,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but include the partition columns to allow partition pruning.

        If given, ``matching`` holds key or partition columns and filters the result with a left semi join.
        """
        rows = self._current_rows(self._latest(), partitions)
        return (
            rows
            if matching is None
            else rows.join(matching, matching.columns, "left_semi")
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions that ``rows`` map to."""
        partitioned_df = self._with_partition_columns(rows, self.buckets)
        return {
            tuple(row)
            for row in partitioned_df.select(*self._partition_columns)
            .distinct()
            .collect()
        }

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.set_properties()

    def set_properties(self, **properties: Any) -> None:
        self._commit(self._latest(), [], [], properties)

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append ``rows`` to a table that has no key."""
        base = self._latest()
        self._commit(base, [], self._write(rows, base), properties)

    def upsert(self, rows: DataFrame, **properties: Any) -> UpsertResult:
        """Upsert ``rows``, which must be unique by key. Rows with a lower version than the existing row are skipped."""
        base = self._latest()
        min_version_aggs = [
            F.min(F.coalesce(name, F.lit(_NO_VERSION))).alias(name)
            for name in self.spec.version
        ]
        with staged(self._laid_out(rows, base)) as incoming_df:
            stats = self._survey(incoming_df, *min_version_aggs)
            sizes = {partition: row["_rows"] for partition, row in stats.items()}
            partitions = set(sizes)
            patched_partitions = partitions & set(map(_parse_partition, base.folders))
            newer_df = None
            if patched_partitions and self.spec.version:
                min_version = [
                    min(stats[partition][name] for partition in patched_partitions)
                    for name in self.spec.version
                ]
                newer_df = self._above(
                    self._current_rows(base, patched_partitions), min_version
                )
            if newer_df is not None and newer_df.count():
                added = self._save(self._unbeaten(incoming_df, newer_df), base)
                stale_count = sum(sizes.values()) - self._stored_rows(added).count()
            else:
                added, stale_count = (
                    self._save(self._arranged(incoming_df, sizes), base)
                    if sizes
                    else []
                ), 0
        self._commit(
            base,
            [],
            added,
            properties,
            sum(sizes[partition] for partition in patched_partitions) - stale_count,
        )
        if self._latest().patch_rows > MAX_PATCH_ROWS:
            self._merge_patches()
        else:
            self.compact(MAX_LAYERS)
        return UpsertResult(
            partitions,
            stale_count,
            lambda: self._stored_rows(added).drop("write", *self._partition_columns),
        )

    def overwrite(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        **properties: Any,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``."""
        base = self._latest()
        self._commit(
            base,
            _filter_folders_by_partition(base.folders, partitions),
            self._write(rows, base),
            properties,
        )

    def copy_from(self, source_df: DataFrame, **properties: Any) -> None:
        """Like ``overwrite``, for a source that is cheap to scan twice. Counting rows first reduces shuffle size."""
        base = self._latest()
        rows = self._laid_out(source_df, base)
        self._commit(
            base,
            base.folders,
            self._save(self._arranged(rows, self._sizes(rows)), base),
            properties,
        )

    def update(
        self,
        change: Callable[[DataFrame], DataFrame | None],
        partitions: Collection[Partition] | None = None,
    ) -> None:
        """Apply ``change`` to the whole table, or the given partitions, and overwrite them with the result.

        Nothing is written if ``change`` returns None.
        """
        base = self._latest()
        rows = change(
            self._current_rows(base, partitions).drop(*self._partition_columns)
        )
        if rows is not None:
            self._commit(
                base,
                _filter_folders_by_partition(base.folders, partitions),
                self._write(rows, base),
                {},
            )

    def compact(self, max_layers: int = 1) -> None:
        """Rewrite partitions with more than ``max_layers`` layers (one per write), so reading them is a plain scan."""
        if partitions := _find_partitions_to_compact(
            self._latest().folders, max_layers
        ):
            self.update(lambda rows: rows, partitions)

    def _latest(self) -> _Commit:
        """Return the latest commit. The commit log is listed once; later calls only probe for the next number."""
        number = self._seen.number
        if not number and (
            latest_path := self._files.last_match(f"{self.path}/_commits/*.json")
        ):
            number = int(latest_path.rpartition("/")[2].removesuffix(".json"))
        while self._files.exists(self._commit_path(number + 1)):
            number += 1
        if number > self._seen.number:
            self._seen = _Commit(
                **json.loads(self._files.read_text(self._commit_path(number)))
            )
        return self._seen

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number:010}.json"

    def _layers(self, folders: list[str]) -> tuple[list[str], list[str]]:
        """Split ``folders`` into base folders (the oldest per partition) and patches. Only keyed tables have patches."""
        oldest = {
            _parse_partition(folder): folder
            for folder in sorted(folders, key=_parse_write_id, reverse=True)
        }
        patch_folders = (
            sorted(set(folders) - set(oldest.values())) if self.spec.key else []
        )
        return sorted(set(folders) - set(patch_folders)), patch_folders

    def _current_rows(
        self, commit: _Commit, partitions: Collection[Partition] | None
    ) -> DataFrame:
        base_folders, patch_folders = self._layers(
            _filter_folders_by_partition(commit.folders, partitions)
        )
        base_df = self._stored_rows(base_folders)
        if not patch_folders:
            return base_df.drop("write")
        patch_df = self._stored_rows(patch_folders)
        key = list(self.spec.key)
        patch_keys_df = patch_df.select(key).hint(
            "broadcast" if commit.patch_rows <= MAX_PATCH_ROWS else "merge"
        )
        if _find_partitions_to_compact(patch_folders, 1):
            next_write_id = F.lead("write").over(
                Window.partitionBy(*key, *self._partition_columns).orderBy("write")
            )
            patch_df = (
                patch_df.withColumn("_later", next_write_id)
                .where(F.col("_later").isNull())
                .drop("_later")
            )
        return (
            base_df.join(patch_keys_df, key, "left_anti")
            .select(base_df.columns)
            .unionByName(patch_df)
            .drop("write")
        )

    def _above(self, existing_df: DataFrame, min_version: list[int]) -> DataFrame:
        """Filter to rows newer than ``min_version``. No others can supersede incoming rows, so the scan skips them."""
        is_newer = F.lit(False)
        for name, min_value in reversed(
            list(zip(self.spec.version, min_version, strict=True))
        ):
            is_newer = (F.col(name) > min_value) | (
                (F.col(name) == min_value) & is_newer
            )
        return existing_df.where(is_newer & all_not_null(self.spec.key))

    def _unbeaten(self, incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Drop incoming rows superseded by a higher existing version, then shuffle and sort the rest for writing."""
        existing_df = existing_df.select(
            *self._partition_columns, *self.spec.key, *self.spec.version
        )
        existing_df = candidates(existing_df, self._clusters(incoming_df)).withColumn(
            "_rival", F.lit(True)
        )
        union_df = incoming_df.unionByName(existing_df, allowMissingColumns=True)
        return (
            self._arranged(union_df, self._sizes(union_df), self.spec.version)
            .where(F.col("_rival").isNull())
            .drop("_rival")
        )

    def _merge_patches(self) -> None:
        """Compact the patched partitions. Rows outside the patched clusters are copied without a shuffle."""
        base = self._latest()
        folders = _filter_folders_by_partition(
            base.folders, _find_partitions_to_compact(base.folders, 1)
        )
        base_df, patch_df = map(self._stored_rows, self._layers(folders))
        flagged_df = flag_candidates(base_df, self._clusters(patch_df), "_near")
        is_candidate = F.col("_near") & all_not_null(self.spec.key)
        candidate_df, unaffected_df = (
            flagged_df.where(cond).drop("_near")
            for cond in (is_candidate, ~is_candidate)
        )
        union_df = candidate_df.unionByName(patch_df)
        merged_df = self._arranged(union_df, self._sizes(union_df), highest=["write"])
        with unsorted_writes(self.spark):
            added = self._save(unaffected_df.unionByName(merged_df).drop("write"), base)
        self._commit(base, folders, added, {})

    def _clusters(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self.spec.partition_by, *(self.spec.cluster_by or self.spec.key)
        )

    def _survey(self, rows: DataFrame, *aggregates: Column) -> dict[Partition, Row]:
        """Collect the row count (``_rows``) and any extra ``aggregates`` for each non-empty partition."""
        stats = (
            rows.groupBy(*self._partition_columns)
            .agg(F.count("*").alias("_rows"), *aggregates)
            .collect()
        )
        return {
            row[: len(self._partition_columns)]: row for row in stats if row["_rows"]
        }

    def _sizes(self, rows: DataFrame) -> dict[Partition, int]:
        return {
            partition: row["_rows"] for partition, row in self._survey(rows).items()
        }

    def _arranged(
        self,
        rows: DataFrame,
        sizes: Mapping[Partition, int],
        highest: Sequence[str] = (),
    ) -> DataFrame:
        """Shuffle and sort ``rows`` for writing. ``sizes`` holds the row count per partition, where known.

        If ``highest`` is given, keep only each key's top-ranked rows by those columns, including ties.
        """
        sort_columns = [*self._partition_columns, *self.spec.key]
        if self.spec.cluster_by and packing.should_pack(
            row_count := sum(sizes.values())
        ):
            reduction = (
                packing.make_max_per_key_reduction(
                    self.spec.key, highest, with_ties=True
                )
                if highest
                else None
            )
            salted_df = self._with_slices(rows, sizes)
            shuffle_key = [*self._partition_columns, "_slice"]
            return (
                packing.repartition(salted_df, row_count, shuffle_key, finish=reduction)
                .drop("_slice")
                .sortWithinPartitions(*sort_columns)
            )
        if highest:
            rank_key = F.struct(*highest)
            is_highest = rank_key == F.max(rank_key).over(
                Window.partitionBy(*sort_columns)
            )
            rows = rows.withColumn("_kept", is_highest).where("_kept").drop("_kept")
        # Rebalancing splits a large partition across tasks and, unlike range partitioning, needs no sampling pass.
        return rows.hint("rebalance", *self._partition_columns).sortWithinPartitions(
            *sort_columns
        )

    def _with_slices(
        self, rows: DataFrame, sizes: Mapping[Partition, int]
    ) -> DataFrame:
        """Add a ``_slice`` salt column that splits each partition roughly evenly while keeping clusters together."""
        slice_counts = [
            (*partition, packing.estimate_slice_count(size))
            for partition, size in sizes.items()
        ]
        if self._partition_columns:
            names = [*self._partition_columns, "_slices"]
            lookup = pa.table(
                [
                    pa.array(column, pa.int32())
                    for column in zip(*slice_counts, strict=True)
                ],
                names=names,
            )
            rows = rows.join(
                F.broadcast(self.spark.createDataFrame(lookup)),
                self._partition_columns,
                "left",
            )
        else:
            rows = rows.withColumn("_slices", F.lit(slice_counts[0][-1]))
        return rows.withColumn(
            "_slice", F.pmod(F.xxhash64(*self.spec.cluster_by), F.col("_slices"))
        ).drop("_slices")

    def _stored_rows(self, folders: list[str]) -> DataFrame:
        schema = ", ".join(
            [
                self.spec.schema,
                "write BIGINT",
                *(f"{name} INT" for name in self._partition_columns),
            ]
        )
        if not folders:
            return self.spark.sql(
                f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>)) LIMIT 0"
            )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _with_partition_columns(self, rows: DataFrame, buckets: int) -> DataFrame:
        columns = {
            name: build_expr().cast("int")
            for name, build_expr in self.spec.partition_by.items()
        }
        if self.spec.bucket_by:
            columns["bucket"] = hash_bucket(buckets, *self.spec.bucket_by)
        return rows.withColumns(columns)

    def _laid_out(self, rows: DataFrame, base: _Commit) -> DataFrame:
        typed_columns = [
            F.col(column.name).cast(column.dataType)
            for column in StructType.fromDDL(self.spec.schema)
        ]
        return self._with_partition_columns(rows.select(*typed_columns), base.buckets)

    def _write(self, rows: DataFrame, base: _Commit) -> list[str]:
        rows = self._laid_out(rows, base)
        if self.spec.key:
            rows = self._arranged(rows, sizes={})
        elif self._partition_columns:
            rows = rows.sortWithinPartitions(*self._partition_columns)
        return self._save(rows, base)

    def _save(self, rows: DataFrame, base: _Commit) -> list[str]:
        """Write ``rows`` under a write ID greater than any in ``base``, and return the new partition folders."""
        folder = f"write={(base.number + 1) * _WRITE_IDS_PER_COMMIT + secrets.randbelow(_WRITE_IDS_PER_COMMIT)}"
        rows.write.option("compression", "zstd").partitionBy(
            *self._partition_columns
        ).parquet(f"{self.path}/{folder}")
        return [
            path.removeprefix(f"{self.path}/")
            for path in self._partition_folders(folder)
        ]

    def _partition_folders(self, write_folder: str) -> list[str]:
        partition_globs = [f"{name}=*" for name in self._partition_columns]
        return self._files.glob("/".join([self.path, write_folder, *partition_globs]))

    def _commit(
        self,
        base: _Commit,
        removed: list[str],
        added: list[str],
        properties: dict[str, Any],
        patch_rows: int = 0,
    ) -> None:
        if self._before_commit:
            self._before_commit(self)
        folders = sorted(set(base.folders) - set(removed)) + added
        patch_rows = (
            base.patch_rows + patch_rows
            if _find_partitions_to_compact(folders, 1)
            else 0
        )
        commit = _Commit(
            base.number + 1,
            base.buckets,
            folders,
            base.properties | properties,
            patch_rows,
        )
        try:
            self._files.publish_text(
                self._commit_path(commit.number), json.dumps(asdict(commit))
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} changed during the write"
            ) from error


def publish(rows: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Overwrite table ``name`` under ``root`` (default: a new scratch folder) with ``rows`` and read it back."""
    spark = rows.sparkSession
    schema_ddl = ", ".join(f"{column} {data_type}" for column, data_type in rows.dtypes)
    table = Table(
        spark, root or new_scratch_path(spark, name), TableSpec(name, schema_ddl)
    )
    table.overwrite(rows)
    return table.read()


def _filter_folders_by_partition(
    folders: list[str], partitions: Collection[Partition] | None
) -> list[str]:
    if partitions is None:
        return folders
    return [folder for folder in folders if _parse_partition(folder) in partitions]


def _find_partitions_to_compact(folders: list[str], max_layers: int) -> set[Partition]:
    return {
        partition
        for partition, layers in Counter(map(_parse_partition, folders)).items()
        if layers > max_layers
    }


def _parse_partition(folder: str) -> Partition:
    return tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[1:])


def _parse_write_id(folder: str) -> int:
    return int(folder.split("/")[0].partition("=")[2])
