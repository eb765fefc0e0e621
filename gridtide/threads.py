"""Utilities for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 8
) -> list[Any]:
    """Run actions concurrently in the caller's job group and context; return results in order."""
    # Each wrapper holds its own copy of Spark's local properties. Threads sharing a copy would nest
    # each other's operation scopes without bound, and those scopes are sent with every task.
    wrapped_actions = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


class WeightedSemaphore:
    """Limits the total weight of concurrent actions. An action exceeding capacity runs alone."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = Condition()

    @contextmanager
    def take(self, weight: int, out_of: int) -> Iterator[None]:
        """Wait to acquire ``weight`` of the total capacity ``out_of``, and release it on exit."""
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + weight <= out_of
            )
            self._taken += weight
        try:
            yield
        finally:
            with self._returned:
                self._taken -= weight
                self._returned.notify_all()
