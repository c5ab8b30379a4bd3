"""Submit independent Spark actions concurrently so that small jobs don't leave the cluster underutilised."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor, wait
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_THREADS = 12


def start(spark: SparkSession, action: Callable[[], Result]) -> Future[Result]:
    """Start an action in a background thread that inherits the caller's job group and scheduler pool."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future


def gather_results(futures: Iterable[Future[Result]]) -> list[Result]:
    """Return the futures' results in order. All futures complete before any exception is raised."""
    futures = list(futures)
    wait(futures)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        return gather_results(
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply an action to each item concurrently and return the results in order."""
    return run_concurrently(spark, *[partial(action, item) for item in items])
