"""Concurrent execution of independent Spark actions, so stragglers in one do not block the rest."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run all ``actions`` to completion, then return their results or raise the first failure."""
    with ThreadPoolExecutor() as pool:
        # Each thread gets its own copy of the caller's job group, scheduler pool and context.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
