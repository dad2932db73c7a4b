"""Broadcast models to executors that do not have this package installed."""

from functools import cached_property
from typing import Generic, TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


class BroadcastValue(Generic[T]):
    """A broadcast variable that also serialises the value's class definition.

    Spark's own broadcast pickles classes by reference. The value must be bounded in size.
    """

    def __init__(self, spark: SparkSession, value: T):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        """The broadcast value, unpickled once per task."""
        return cloudpickle.loads(self._pickled.value)
