"""Submit independent Spark jobs concurrently, so that a small table does not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_THREADS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``func`` to the items in order, up to ``threads`` at a time, and return the results in input order.

    After a task fails, no new tasks start. Its exception is raised once the running tasks have finished.
    """
    failed = Event()

    def run_task(item: Item) -> Result | None:
        if failed.is_set():
            return None
        try:
            return func(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_task), item)
            for item in items
        ]
    return [future.result() for future in futures]


def commit_in_order(
    spark: SparkSession,
    prepare: Callable[[Item], Callable[[], None]],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> None:
    """Prepare the items concurrently, and invoke the returned commit callbacks strictly in input order.

    All items before the first failure are committed, and none after it.
    """
    pool = ThreadPoolExecutor(threads)
    try:
        for future in [
            pool.submit(inheritable_thread_target(spark)(prepare), item)
            for item in items
        ]:
            future.result()()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Result]) -> list[Result]:
    """Run all tasks concurrently, and return their results in input order."""
    return parallel_map(spark, lambda task: task(), tasks, max(1, len(tasks)))
