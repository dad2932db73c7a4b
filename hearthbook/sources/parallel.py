"""Concurrent execution of small Spark jobs to improve cluster utilisation."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

R = TypeVar("R")


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], R]
) -> dict[str, R]:
    """Call ``func`` for each name in a thread pool and return the results keyed by name."""
    with ThreadPoolExecutor() as pool:
        # Wrap each call separately: threads that share a wrapper also share Spark's local
        # properties, and overwrite each other's execution ID.
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
