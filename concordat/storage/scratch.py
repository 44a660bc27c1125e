"""Intermediate tables in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from concordat.storage import files

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_cleanup_ref_counts: Counter[SparkSession] = Counter()
_owned_folders: dict[tuple[str, str], str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_app_scratch_dir(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, which is deleted on exit."""
    with _lock:
        scratch_root = _get_scratch_root(spark)
        cache_key = (spark.sparkContext.applicationId, scratch_root)
        if cache_key not in _owned_folders:
            _owned_folders[cache_key] = files.make_temporary_folder(spark, scratch_root)
    return _owned_folders[cache_key]


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path that lives until the enclosing `scratch_scope` or application ends."""
    return f"{_current_scope.get() or _get_app_scratch_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block when it exits. Required for long-running jobs."""
    with files.borrowed_folder(spark, _get_app_scratch_dir(spark)) as scope_dir:
        token = _current_scope.set(scope_dir)
        try:
            yield
        finally:
            _current_scope.reset(token)


@contextmanager
def application_scope() -> Iterator[None]:
    """Retain scratch tables created in the block for later jobs, ignoring any enclosing scope."""
    token = _current_scope.set(None)
    try:
        yield
    finally:
        _current_scope.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it finishes.

    Otherwise they remain until the next garbage collection, and a multi-step job needs enough
    disk space for all of its shuffles at once.
    """
    with _lock:
        manages_cleanup = (
            spark in _cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) == "false"
        )
        if manages_cleanup:
            _cleanup_ref_counts[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _lock:
            if _cleanup_ref_counts[spark] > 1:
                _cleanup_ref_counts[spark] -= 1
            elif manages_cleanup:
                del _cleanup_ref_counts[spark]
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, "false")


def observe_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return `rows` and an `Observation` that collects `metrics` during the next write.

    No extra pass is needed. Read the metrics only after that write, or the call blocks forever.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def store(
    rows: DataFrame, path: str, partition_by: str | None = None, **options: int | str
) -> DataFrame:
    """Write `rows` to a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table to compute them once and truncate their lineage.

    Unlike a cache, the table survives executor loss and gives the planner accurate size statistics.
    """
    return store(rows, scratch_path(rows.sparkSession, name), partition_by)


def materialize_with_count(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and return the resulting DataFrame and its row count."""
    rows, observation = observe_metrics(rows, count=count("*"))
    return materialize(rows, name), observation.get["count"]
