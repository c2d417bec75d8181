"""Tests for scratch storage and cleanup of intermediate results."""

from types import SimpleNamespace

import pytest

from skyledger.filesystem import FileSystem
from skyledger.scratch import cleaning_up, materialize, get_scratch_root, staged


def make_fake_cluster_session(**conf):
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        get_scratch_root(
            make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_fake_cluster_session())


def test_materialized_df_is_read_from_scratch_root(spark):
    input_files = materialize(spark.range(3)).inputFiles()

    assert input_files
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path for path in input_files
    )


def test_cleanup_removes_only_tables_created_in_context_even_on_error(spark):
    before_df = materialize(spark.range(1))
    with pytest.raises(KeyError), cleaning_up():
        path = materialize(before_df).inputFiles()[0]
        raise KeyError
    after_df = materialize(spark.range(2))

    assert not FileSystem(spark, path).exists(path)
    assert (before_df.count(), after_df.count()) == (1, 2)


def test_staged_files_are_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        path = staged_df.inputFiles()[0]
        assert staged_df.count() == 3

    assert not FileSystem(spark, path).exists(path)
