"""Broadcast instances of this package's classes to executors once instead of serializing them with every task."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValueWrapper:
    """Serializes an object with cloudpickle and unpickles as that object.

    Broadcasts use standard pickle, which would serialize the object's class by name only.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` using cloudpickle. Each Python worker caches its own copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))
