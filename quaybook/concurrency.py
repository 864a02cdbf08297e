"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


@contextmanager
def started(*actions: Callable[[], Result]) -> Iterator[list[Future[Result]]]:
    """Submit actions in the caller's job group, yield their futures and wait for all on exit."""
    inherit_properties = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(len(actions)) as pool:
        yield [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]


def run_concurrently(*actions: Callable[[], Result]) -> list[Result]:
    """Run the actions concurrently and return their results in order."""
    with started(*actions) as futures:
        return [future.result() for future in futures]
