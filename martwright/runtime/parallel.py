"""Submit jobs for independent tables concurrently, so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def started_together[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> Iterator[list[Future]]:
    """Submit `work` for each item and yield the futures in input order. On exit, wait for all of them to finish."""
    with ThreadPoolExecutor() as pool:
        # Wrap once per item: each thread needs its own copy of the caller's job group and scheduler pool.
        yield [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]


def run_in_parallel[T, R](
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map `work` over the items concurrently, preserving order. All calls finish before the first error is raised."""
    with started_together(spark, work, items) as futures:
        return [future.result() for future in futures]
