"""Run independent Spark actions concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def in_background(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> Iterator[None]:
    """Run the actions in background threads. On exit, wait for them to finish and re-raise the first error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        yield
        for future in futures:
            future.result()
