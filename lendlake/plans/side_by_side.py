"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in the caller's job group and return results in input order."""
    with ThreadPoolExecutor(_CONCURRENT_ACTIONS) as pool:
        # Each item needs its own wrapper: reusing one would share Spark's thread-local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
