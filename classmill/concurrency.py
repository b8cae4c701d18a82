"""Submit independent Spark actions concurrently to use otherwise idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Limit concurrency because every running fit caches its own copy of the training data.
MAX_CONCURRENT = 5


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> list:
    """Apply ``action`` to the items concurrently, preserving order. Jobs inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_CONCURRENT) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in the order given."""
    return map_concurrently(spark, lambda action: action(), actions)
