"""SparkSession configuration tuned for these jobs. The settings do not affect results."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A single city can dominate a load, so optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load plans on the order of a hundred small stages, and streaming replans them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 64
_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_lock = Lock()


def build_session(
    app_name: str = "skyledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master URL and cluster resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers so partitioned writes can skip the per-task sort.

    The setting is session-wide, so it is reference counted and unset by the last thread to exit. A
    user-configured value is never overridden.
    """
    with _unsorted_lock:
        owns_setting = (
            spark in _unsorted_writers
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_OPEN_FILES_SETTING)
