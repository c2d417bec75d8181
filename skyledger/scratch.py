"""Materialize intermediate results in shared scratch storage so they survive executor loss."""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skyledger.filesystem import FileSystem

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_BUCKET_LIMIT_SETTINGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.bucketing.maxBuckets",
)

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path in shared scratch storage."""
    return f"{get_scratch_root(spark)}/skyledger/{label}-{uuid4().hex}"


def new_run_path(spark: SparkSession, output_dir: str | None, label: str) -> str:
    """Return a unique output path for this run, so a job can be rerun with the same ``output_dir``.

    Directory names sort by run timestamp. Falls back to a scratch path if ``output_dir`` is None.
    """
    if output_dir is None:
        return new_scratch_path(spark, label)
    run_dir = f"{output_dir}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid4().hex[:8]}"
    logger.info("Writing %s to %s", label, run_dir)
    return run_dir


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, keeps non-deterministic results stable across task retries, and gives the
    optimizer accurate size statistics. The table persists unless it is created inside ``cleaning_up``.
    Grouping the result by the ``bucket_by`` column requires no shuffle.
    """
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        return cleanup_stack.enter_context(staged(rows, bucket_by))
    return write_and_read(rows, new_scratch_path(rows.sparkSession, "stage"), bucket_by)


@contextmanager
def cleaning_up() -> Iterator[None]:
    """On exit, delete the tables this thread materialized inside the block. Write out results before exiting."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def write_and_read(
    rows: DataFrame, path: str, bucket_by: str | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to ``path``, which must not exist yet, and read them back."""
    spark = rows.sparkSession
    if bucket_by is None:
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)
    # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
    table_name = f"skyledger_{uuid4().hex}"
    num_buckets = min(
        int(spark.conf.get(setting)) for setting in _BUCKET_LIMIT_SETTINGS
    )
    qualified_path = FileSystem(spark, path).qualified(path)
    rows.write.bucketBy(num_buckets, bucket_by).saveAsTable(
        table_name, format="parquet", path=qualified_path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def staged(rows: DataFrame, bucket_by: str | None = None) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table on exit so long-running jobs do not accumulate scratch files."""
    prefix = f"{get_scratch_root(rows.sparkSession)}/skyledger/stage"
    with FileSystem(rows.sparkSession, prefix).temporary_path(prefix) as staging_dir:
        yield write_and_read(rows, staging_dir, bucket_by)
