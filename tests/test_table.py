"""Tests for table commits, upserts and compaction."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.sources import table as table_module
from skyledger.sources.table import (
    MAX_LAYERS,
    ConcurrentWriteError,
    Table,
    TableSpec,
    publish,
)
from tests.support import make_df, get_query_plan, collect_sorted_rows

SPEC = TableSpec(
    "items",
    "id BIGINT, seq BIGINT, label STRING",
    key=["id"],
    version=["seq"],
    partition_by={"tens": lambda: F.floor(F.col("id") / 10)},
)


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, rows, SPEC.schema)


@pytest.fixture
def table(spark, tmp_path, items):
    seeded_table = Table(spark, str(tmp_path), SPEC)
    seeded_table.overwrite(
        items((1, None, "old"), (2, 5, "old"), (3, 5, "old"), (11, 5, "old"))
    )
    return seeded_table


def test_empty_table_has_declared_schema(spark, tmp_path):
    table = Table(spark, str(tmp_path), SPEC)
    assert not table.exists

    table.create()

    assert table.exists
    assert table.read().dtypes == [
        ("id", "bigint"),
        ("seq", "bigint"),
        ("label", "string"),
    ]
    assert table.read().isEmpty()


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_write(table, items):
    result = table.upsert(
        items((1, -9, "new"), (2, 5, "new"), (3, 4, "new"), (4, 1, "new"))
    )

    assert collect_sorted_rows(table.read(), "id", "label") == [
        (1, "new"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
        (11, "old"),
    ]
    assert result.partitions == {(0,)}
    assert (result.lost, collect_sorted_rows(result.read(), "id")) == (
        1,
        [(1,), (2,), (4,)],
    )


def test_compaction_preserves_rows_and_rewrites_only_multi_layer_partitions(
    spark, table, items
):
    untouched_folders = [
        folder for folder in table.folders() if folder.endswith("tens=1")
    ]
    table.upsert(items((2, 6, "new")))
    rows_before = collect_sorted_rows(table.read())

    table.compact()

    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(*table.folders()))
        == rows_before
    )
    assert "Exchange" not in get_query_plan(table.read())
    assert set(untouched_folders) < set(table.folders())
    assert len(table.unused_folders()) == 2


@pytest.mark.usefixtures("many_partitions")
def test_read_after_small_multi_partition_upsert_avoids_shuffle(table, items):
    table.upsert(items((2, 6, "new"), (11, 6, "new")))

    assert "hashpartitioning" not in get_query_plan(table.read())
    assert collect_sorted_rows(table.read(), "id", "label") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (11, "new"),
    ]


def test_patches_too_large_to_broadcast_are_compacted_immediately(
    table, items, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_PATCH_ROWS", 2)

    table.upsert(items((1, 6, "first"), (2, 6, "first"), (25, 6, "first")))
    assert len(table.folders()) == 4
    table.upsert(items((2, 7, "second")))

    assert len(table.folders()) == 3
    assert collect_sorted_rows(table.read().where("label <> 'old'"), "id", "label") == [
        (1, "first"),
        (2, "second"),
        (25, "first"),
    ]


def test_exceeding_max_layers_triggers_compaction(table, items):
    for seq in range(10, 10 + MAX_LAYERS):
        table.upsert(items((2, seq, "new")))

    assert len(table.folders()) == 2
    assert (2, 9 + MAX_LAYERS, "new") in collect_sorted_rows(table.read())


def test_reader_keeps_its_snapshot_after_overwrite(table, items):
    snapshot_df = table.read()

    table.overwrite(items((7, 7, "new")))

    assert (snapshot_df.count(), table.read().count()) == (4, 1)


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_label = F.when(F.col("id") < 30, "new").otherwise(
        F.raise_error("disk full")
    )

    with pytest.raises(PySparkException, match="disk full"):
        table.overwrite(
            spark.range(40).select(
                "id", F.lit(9).alias("seq"), failing_label.alias("label")
            )
        )

    assert collect_sorted_rows(table.read()) == rows_before


def test_task_retries_do_not_duplicate_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")
            yield batch

    source_df = spark.range(0, 120_000, numPartitions=4).mapInArrow(
        fail_on_first_attempt, "id BIGINT"
    )

    published_df = publish(source_df, "numbers", str(tmp_path))

    assert published_df.count() == published_df.distinct().count() == 120_000


def test_write_evaluates_input_once_and_sorts_each_file(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    table = Table(
        spark,
        str(tmp_path),
        TableSpec("numbers", "id BIGINT", key=["id"], bucket_by=["id"]),
        buckets=3,
    )

    table.overwrite(spark.range(1000, 0, -1, 4).mapInArrow(count_rows, "id BIGINT"))

    ids_per_file = [
        [row.id for row in spark.read.parquet(path).collect()]
        for path in table.read().inputFiles()
    ]
    assert row_counter.value == sum(map(len, ids_per_file)) == 1000
    assert len(ids_per_file) == 3
    assert all(ids == sorted(ids) for ids in ids_per_file)


def test_concurrent_write_rejects_later_commit(spark, tmp_path, table, items):
    slower_writer = Table(
        spark,
        str(tmp_path),
        SPEC,
        before_commit=lambda _: table.upsert(items((5, 1, "faster"))),
    )

    with pytest.raises(ConcurrentWriteError):
        slower_writer.upsert(items((6, 1, "slower")))

    assert collect_sorted_rows(table.read().where("label <> 'old'")) == [
        (5, 1, "faster")
    ]
    assert len(table.unused_folders()) == 1


def test_overwrite_with_empty_df_clears_partition(table, items):
    table.overwrite(items(), {(0,)})

    assert collect_sorted_rows(table.read(), "id") == [(11,)]


def test_bucket_count_is_immutable_after_first_commit(spark, tmp_path):
    spec = TableSpec("bucketed", "id BIGINT", key=["id"], bucket_by=["id"])
    Table(spark, str(tmp_path), spec, buckets=3).upsert(spark.range(50))
    reopened_table = Table(spark, str(tmp_path), spec, buckets=7)

    reopened_table.upsert(spark.range(50))

    assert (reopened_table.buckets, reopened_table.read().count()) == (3, 50)


def test_republishing_replaces_rows_without_deleting_files(spark, tmp_path):
    root = tmp_path / "with space"
    publish(spark.range(5), "numbers", str(root))
    files_before = set(root.rglob("*"))

    assert publish(spark.range(2), "numbers", str(root)).count() == 2
    assert files_before < set(root.rglob("*"))
