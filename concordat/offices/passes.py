"""Simulate how many passes of step 4 each office needs if new items are uploaded between passes.

An office may be missing an institution, then a role, then a role item. Each is detected only once
the previous one exists, so the fourth pass is the last that can unblock an office.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, isnull, lit, when

from concordat.extracts.graph import MAX_INSTITUTION_ID, OfficeLookups
from concordat.offices.creations import (
    missing_institutions,
    missing_role_items,
    missing_roles,
)
from concordat.offices.resolution import (
    CHECK_INPUT_COLUMNS,
    apply_gates,
    load_prepared_offices,
)
from concordat.offices.seats import SeatLookup, distinct_seats
from concordat.operators.joins import flag_key_exists, union_by_name
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

MAX_PASSES = 4


def provisional_id(item_type: str, key_col: str) -> Column:
    """Build a placeholder id for a new item that cannot collide with real graph ids."""
    return format_string(f"new-{item_type}:%s", key_col)


class CreationLists(NamedTuple):
    """The institutions, roles and role items to create after one pass."""

    institutions: DataFrame
    roles: DataFrame
    role_items: DataFrame

    @classmethod
    def of(
        cls, resolved: DataFrame, write: Callable[[DataFrame, str], DataFrame]
    ) -> CreationLists:
        """Build the creation lists for resolved offices, persisting each with `write(df, name)`."""
        builders = zip(
            (missing_institutions, missing_roles, missing_role_items), cls._fields
        )
        write_tasks = (
            partial(write, build_list(resolved), name) for build_list, name in builders
        )
        return cls(*run_concurrently(resolved.sparkSession, *write_tasks))

    def uploadable(self) -> CreationLists:
        """Return the keys of the items that the next pass would match if they were created."""
        is_valid_id = col("institution_id").between(0, MAX_INSTITUTION_ID)
        is_new = is_valid_id & ~col("already_in_graph")
        return CreationLists(
            self.institutions.where(is_new).select("institution_id"),
            self.roles.select("role_id"),
            self.role_items.where("NOT unfindable").selectExpr("label_de AS label"),
        )


def add_created_items(lookup: SeatLookup, creation_lists: CreationLists) -> SeatLookup:
    """Return the lookup with the new items added, or the same instance if there are none."""
    new_items = creation_lists.uploadable()
    if not new_items.institutions.isEmpty():
        qid = provisional_id("institution", "institution_id").alias("institution_qid")
        institutions = union_by_name(
            lookup.institutions, new_items.institutions.select("*", qid)
        )
        lookup = replace(lookup, institutions=institutions)
    if not new_items.roles.isEmpty():
        qid = coalesce(
            when(col("is_new"), provisional_id("role", "role_id")), "role_qid"
        )
        roles = flag_key_exists(lookup.roles, new_items.roles, "role_id", into="is_new")
        lookup = replace(lookup, roles=roles.withColumn("role_qid", qid).drop("is_new"))
    if not new_items.role_items.isEmpty():
        qid = provisional_id("role-item", "label").alias("inst_role_qid")
        role_items = union_by_name(
            lookup.role_items, new_items.role_items.select("*", qid)
        )
        lookup = replace(lookup, role_items=role_items)
    return lookup


def is_blocked_by_missing_item() -> Column:
    """Return a predicate for offices blocked by a missing institution, role or role item."""
    return col("disposition").isin(
        "missing_institution", "missing_role", "missing_inst_role"
    )


def may_become_ambiguous() -> Column:
    """Return a predicate for offices whose role item was matched by diocese.

    A new label may match the same lookup. New items can only affect these offices and those
    blocked by a missing item.
    """
    return isnull("institution") & col("disposition").isin("ready", "bad_date")


def office_export_passes(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    allow_stale: bool = False,
) -> DataFrame:
    """Publish the pass in which each office becomes ready, along with each pass's creation lists."""
    tables = require_fresh_offices(Snapshot.of(spark, inputs), run_date, allow_stale)
    office_lookups = OfficeLookups.of(tables)
    offices, seat_lookup, seats = run_concurrently(
        spark,
        lambda: load_prepared_offices(tables, office_lookups),
        lambda: SeatLookup.of(tables, office_lookups),
        lambda: distinct_seats(tables.office_export),
    )
    offices = offices.withColumns(
        {"first_disposition": lit(None), "ready_pass": lit(None)}
    )
    with Delivery(spark, "office_export_passes", output_dir, run_date) as publisher:

        def write_list(pass_no: int, df: DataFrame, name: str) -> DataFrame:
            return publisher.table(f"pass_{pass_no}/{name}", df)

        finalized, deferred = [], []
        for pass_no in range(1, MAX_PASSES + 1):
            pass_if_ready = when(col("disposition") == "ready", pass_no)
            progress_cols = {
                "first_disposition": coalesce("first_disposition", "disposition"),
                "ready_pass": coalesce("ready_pass", pass_if_ready),
            }
            checked = apply_gates(
                offices.select(*CHECK_INPUT_COLUMNS, *progress_cols),
                seat_lookup.resolve(seats),
            )
            offices = materialize(checked.withColumns(progress_cols), "pass")
            creation_lists = CreationLists.of(offices, partial(write_list, pass_no))
            if pass_no < MAX_PASSES:
                seat_lookup = add_created_items(seat_lookup, creation_lists)
                finalized.append(
                    offices.where(
                        ~is_blocked_by_missing_item() & ~may_become_ambiguous()
                    )
                )
                # These add nothing to the creation lists, so only the last pass must recheck them.
                deferred.append(offices.where(may_become_ambiguous()))
                to_recheck = deferred if pass_no == MAX_PASSES - 1 else []
                offices = union_by_name(
                    offices.where(is_blocked_by_missing_item()), *to_recheck
                )
                seats = distinct_seats(offices)
        offices = union_by_name(*finalized, offices)
        last_disposition = col("disposition").alias("last_disposition")
        publisher.result(
            offices.select(
                "office_id", "first_disposition", last_disposition, "ready_pass"
            )
        )
    return publisher.rows
