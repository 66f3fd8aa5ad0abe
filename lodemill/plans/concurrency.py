"""Concurrent submission of independent Spark jobs, so that small stages can use otherwise idle cores."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENCY_SETTING = "spark.lodemill.concurrentJobs"
_DEFAULT_CONCURRENCY = 8


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item and return the results in order. Jobs inherit the caller's job group and tags.

    Concurrency is capped by the session's :data:`CONCURRENCY_SETTING` and by ``max_workers``, if given.
    """
    session_limit = int(spark.conf.get(CONCURRENCY_SETTING, str(_DEFAULT_CONCURRENCY)))
    with ThreadPoolExecutor(min(session_limit, max_workers or session_limit)) as pool:
        # Each call gets its own copy of the thread-local properties, because Spark SQL stores its execution id there.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Any]) -> list[Any]:
    """Run independent callables concurrently and return their results in order."""
    return map_concurrently(spark, lambda func: func(), funcs)
