"""Helpers for running independent Spark jobs concurrently on the same cluster."""

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 12

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to every item in threads that inherit the caller's job group and tags.

    If retrieving a result raises an exception, or the caller is interrupted, the Spark jobs of the
    remaining items are cancelled.
    """
    sc = spark.sparkContext
    tag = f"courtcast-{uuid.uuid4().hex}"

    def run_tagged(item: Item) -> Result:
        sc.addJobTag(tag)
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap once per item: threads must not share one copy of Spark's local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            running = [future for future in futures if not future.cancel()]
            while wait(running, timeout=0.1).not_done:
                sc.cancelJobsWithTag(tag)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
