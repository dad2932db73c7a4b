"""Expression caching, to avoid rebuilding columns for every query and micro-batch."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

P = ParamSpec("P")
R = TypeVar("R")


def built_once(build: Callable[P, R]) -> Callable[P, R]:
    """Cache the function's results per Spark application.

    Each ``Column`` node costs about a millisecond of JVM calls, and the rules alone have hundreds.
    Arguments must be hashable, so pass column names rather than ``Column`` objects.
    """

    @lru_cache(maxsize=32)
    def build_cached(_: SparkContext, *args, **kwargs) -> R:
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> R:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
