"""Find rows with duplicate keys, aggregating first so that no task has to hold a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame

from concordat.operators.joins import join


def find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the keys that occur in more than one row. Null is treated as a regular key value."""
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def find_rows_with_duplicate_key(df: DataFrame, *keys: str) -> DataFrame:
    """Return all rows whose key occurs more than once."""
    return join(df, find_duplicate_keys(df, *keys), keys, "left_semi", match_nulls=True)
