"""Broadcast models to executors that do not have this package installed."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, which Spark would otherwise pickle by reference."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
