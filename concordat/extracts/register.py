"""Extract identifiers from the register, where persons and numbers join on `item_id`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from concordat.functions.text import empty_to_null, is_non_empty
from concordat.operators.joins import semi_join, join, skew_safe_join
from concordat.sources.snapshot import Inputs, Snapshot


def _get_online_items(tables: Snapshot) -> DataFrame:
    return tables.register_items.where("item_status = 'online'")


def get_active_numbers(tables: Snapshot) -> DataFrame:
    """Return the non-deleted number rows of non-deleted online items."""
    items = _get_online_items(tables).where("deleted = 0").select("item_id")
    return join(
        tables.register_numbers.where("deleted = 0"), items, "item_id", "left_semi"
    )


def get_active_persons(tables: Snapshot) -> DataFrame:
    """Return one row per non-deleted person with an active number."""
    return semi_join(
        tables.register_persons.where("deleted = 0"),
        get_active_numbers(tables),
        "item_id",
    )


def _join_persons_to_numbers(
    persons: DataFrame, numbers: DataFrame, *extra_cols: str
) -> DataFrame:
    persons = persons.select(
        "item_id", empty_to_null("graph_id").alias("graph_id"), "register_id"
    )
    numbers = numbers.select(
        "item_id", empty_to_null("reg_no").alias("reg_no"), *extra_cols
    )
    return skew_safe_join(persons, numbers, "item_id").drop("item_id")


def register_live_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the active numbers of each active online person, with the person's graph id."""
    tables = Snapshot.of(spark, inputs)
    if tables.provides("register_live_links"):
        return tables.register_live_links
    return _join_persons_to_numbers(
        tables.register_persons.where("deleted = 0"), get_active_numbers(tables)
    )


def register_all_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return all person-number pairs of online items; `is_deleted` refers to the number."""
    tables = Snapshot.of(spark, inputs)
    if tables.provides("register_all_links"):
        return tables.register_all_links
    numbers = tables.register_numbers.withColumnRenamed("deleted", "is_deleted")
    numbers = join(
        numbers, _get_online_items(tables).select("item_id"), "item_id", "left_semi"
    )
    return _join_persons_to_numbers(tables.register_persons, numbers, "is_deleted")


def register_primary_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the oldest active number and its person for each catalogue id in the register."""
    tables = Snapshot.of(spark, inputs)
    if tables.provides("register_primary_ids"):
        return tables.register_primary_ids
    # Only an item's oldest number can be primary, so aggregate before the join to avoid fan-out.
    oldest_numbers = (
        get_active_numbers(tables)
        .groupBy("item_id")
        .agg(F.min(struct("number_id", "reg_no")).alias("number"))
    )
    persons = tables.register_persons.where("deleted = 0").where(
        is_non_empty("catalogue_id")
    )
    candidate = struct("number.number_id", "register_id", "number.reg_no")
    return (
        join(persons, oldest_numbers, "item_id")
        .groupBy("catalogue_id")
        .agg(F.min(candidate).alias("primary"))
        .select(
            "catalogue_id",
            "primary.register_id",
            "primary.number_id",
            empty_to_null("primary.reg_no").alias("reg_no"),
        )
    )
