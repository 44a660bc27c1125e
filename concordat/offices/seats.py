"""Resolve seats (role and place combinations) to graph items.

Many offices share a seat, so seats are deduplicated before lookup.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from concordat.extracts.catalogue import get_role_export
from concordat.extracts.graph import OfficeLookups, graph_institution_roles
from concordat.functions.expressions import first_matching_label
from concordat.offices.export import deduplicate_offices
from concordat.offices.places import attach_institutions, institutions_by_id
from concordat.offices.role_items import attach_role_items, with_search_pattern
from concordat.operators.joins import join
from concordat.parallel import run_concurrently
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

SEAT_COLUMNS = ["role_name", "institution", "institution_id", "seat_diocese"]


def with_seat(offices: DataFrame) -> DataFrame:
    """Add `seat_diocese`: the diocese if the office has no institution, otherwise null."""
    return offices.withColumn(
        "seat_diocese", when(isnull("institution"), col("diocese"))
    )


def distinct_seats(offices: DataFrame) -> DataFrame:
    """Return the distinct seats in `offices` with their role item search patterns."""
    return materialize(
        with_search_pattern(with_seat(offices).select(*SEAT_COLUMNS).distinct()),
        "seats",
    )


def attach_seats(offices: DataFrame, seats: DataFrame) -> DataFrame:
    """Left-join offices to `seats` on `SEAT_COLUMNS` using null-safe equality."""
    return join(with_seat(offices), seats, SEAT_COLUMNS, "left", match_nulls=True).drop(
        "seat_diocese"
    )


def roles_by_name(roles: DataFrame) -> DataFrame:
    """Map each exported role name to its `role_id` and `role_qid`, or to nulls if duplicated."""
    is_unique = count("*") == 1
    return roles.groupBy("role_name").agg(
        when(is_unique, F.min("role_id")).alias("role_id"),
        when(is_unique, F.min("graph_id")).alias("role_qid"),
    )


@dataclass(frozen=True)
class SeatLookup:
    """Institution, role and role item lookup tables used to resolve seats."""

    institutions: DataFrame
    roles: DataFrame
    role_items: DataFrame

    @classmethod
    def of(cls, tables: Snapshot, office_lookups: OfficeLookups) -> SeatLookup:
        """Build and materialise the lookup tables from a snapshot and its office lookups."""
        lookup_tables = run_concurrently(
            tables.spark,
            lambda: materialize(
                institutions_by_id(office_lookups.institution_triples), "institutions"
            ),
            lambda: materialize(roles_by_name(get_role_export(tables)), "roles"),
            lambda: materialize(office_lookups.role_items, "role_items"),
        )
        return cls(*lookup_tables)

    def resolve(self, seats: DataFrame) -> DataFrame:
        """Add the institution, role and role item to the output of `distinct_seats`."""
        enriched = attach_institutions(
            attach_role_items(seats, self.role_items), self.institutions
        )
        return materialize(
            join(enriched, self.roles, "role_name", "left"), "resolved_seats"
        )


def match_offices(
    tables: Snapshot, export: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate the offices in `export` and match them to role items, keeping `extra_columns`."""
    spark = tables.spark
    seats, role_items = run_concurrently(
        spark,
        lambda: distinct_seats(export),
        lambda: materialize(graph_institution_roles(spark, tables), "role_items"),
    )
    columns = ("role_name", "institution", "institution_id", "diocese", *extra_columns)
    matched = materialize(attach_role_items(seats, role_items), "matched_seats")
    return attach_seats(deduplicate_offices(export, *columns), matched)


def match_institution_roles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each office's role item and match status: `matched`, `not_found` or `ambiguous`."""
    tables = Snapshot.of(spark, inputs)
    candidate_count = col("candidates")
    status = first_matching_label(
        {"not_found": candidate_count == 0, "matched": candidate_count == 1},
        "ambiguous",
    )
    matched = match_offices(tables, tables.office_export)
    return matched.select(
        "office_id", candidate_count, status.alias("match_status"), "inst_role_qid"
    )
