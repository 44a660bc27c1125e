"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Executor, Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit(spark: SparkSession, pool: Executor, action: Callable[[], Any]) -> Future:
    """Submit an action to a thread that inherits the caller's job group and context variables."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. An exception is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [submit(spark, pool, action) for action in actions]
    return [future.result() for future in futures]
