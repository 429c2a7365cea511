"""Memoization of large column expressions."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext

Built = TypeVar("Built")


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize an expression builder, keyed by Spark context and arguments.

    Each expression node requires several JVM calls, which for the classification rules adds a
    third of a second to every job and micro-batch. Columns are immutable and not bound to a
    DataFrame, so they are safe to reuse.
    """

    @lru_cache(maxsize=32, typed=True)
    def cached_build(_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
