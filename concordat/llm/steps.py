"""Run a multi-step operator and clean up its intermediate data, leaving only the result on disk."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from concordat.storage.scratch import (
    freeing_shuffles,
    scratch_path,
    scratch_scope,
    store,
)


def materialize_step(
    spark: SparkSession, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` as a table in the shared scratch directory.

    Each intermediate table that `build` writes releases its upstream shuffle files, and is itself
    deleted once the result is written.
    """
    path = scratch_path(spark, name)
    with scratch_scope(spark), freeing_shuffles(spark):
        return store(build(), path)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
