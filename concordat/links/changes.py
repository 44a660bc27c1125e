"""Build the change sets that reconcile identifiers across the three systems.

Each function compares two extracts. Conflicting proposals are all kept for manual review, and
`audits.proposals` reports them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, isnull, lit, when

from concordat.extracts.catalogue import catalogue_person_ids
from concordat.extracts.graph import graph_number_links
from concordat.extracts.register import (
    register_all_links,
    register_live_links,
    register_primary_ids,
)
from concordat.functions.expressions import first_matching_label
from concordat.functions.text import concat_or_null
from concordat.links.verification import verify_graph_links
from concordat.operators.joins import (
    semi_join,
    anti_join,
    outer_join,
    skew_safe_join,
    union_by_name,
)
from concordat.sources.snapshot import Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import rules


def register_id_updates(catalogue_ids: DataFrame, register_ids: DataFrame) -> DataFrame:
    """Find outdated catalogue ids in the register by `reg_no`. The catalogue is authoritative."""
    existing = register_ids.where(
        ~col("reg_no").isin(*rules().ignored_register_numbers)
    )
    existing = existing.selectExpr("register_id", "reg_no", "catalogue_id AS old_id")
    expected = catalogue_ids.selectExpr("reg_no", "item_id", "catalogue_id AS new_id")
    mismatches = skew_safe_join(existing, expected, "reg_no").where("old_id <> new_id")
    return mismatches.select("register_id", "reg_no", "item_id", "old_id", "new_id")


def find_graph_id_replacements(
    verified_links: DataFrame, persons: DataFrame
) -> DataFrame:
    """Find outdated catalogue ids in the graph using the person export and lookup redirects."""
    existing = verified_links.withColumnRenamed("catalogue_id", "old_id")
    exported = persons.selectExpr("graph_id", "catalogue_id AS new_id").distinct()
    by_export = skew_safe_join(
        existing.select("graph_id", "old_id"), exported, "graph_id"
    )
    by_redirect = existing.where("status = 'stale_id'").withColumnRenamed(
        "current_id", "new_id"
    )
    return union_by_name(
        by_export.where("old_id <> new_id").withColumn("origin", lit("export")),
        by_redirect.selectExpr("graph_id", "old_id", "new_id", "'redirect' AS origin"),
    )


def apply_replacements(
    statements: DataFrame,
    column: str,
    replacements: DataFrame,
    old_col: str,
    new_col: str,
) -> DataFrame:
    """Remove all old values from the `(graph_id, column)` statements, then add all new values."""
    removed = replacements.select("graph_id", col(old_col).alias(column))
    added = replacements.select("graph_id", col(new_col).alias(column))
    unchanged = anti_join(statements.select(added.columns), removed, *added.columns)
    return union_by_name(unchanged, added).distinct()


def links_after_upload(links: DataFrame, replacements: DataFrame) -> DataFrame:
    """Apply the output of `find_graph_id_replacements` to the graph's person links."""
    return apply_replacements(links, "catalogue_id", replacements, "old_id", "new_id")


def find_missing_backlinks(links: DataFrame, persons: DataFrame) -> DataFrame:
    """Find graph links to catalogue persons without a backlink, excluding bishops."""
    non_bishop_links = links.where(
        ~col("catalogue_id").startswith(rules().bishop_id_prefix)
    )
    return semi_join(
        non_bishop_links, persons.where("graph_id IS NULL"), "catalogue_id"
    )


def compare_by_number(number_links: DataFrame, live_links: DataFrame) -> DataFrame:
    """Outer join graph items and register persons on `reg_no` and add a reconciliation status."""
    register = live_links.withColumnRenamed("graph_id", "register_graph_id").distinct()
    status = first_matching_label(
        {
            "only_graph": col("sides") == "left_only",
            "only_register": col("sides") == "right_only",
            "fill": isnull("register_graph_id"),
            "in_sync": col("graph_id") == col("register_graph_id"),
        },
        "conflict",
    )
    base_url = lit(rules().item_page_url)
    page_urls = [
        concat(base_url, id_col) for id_col in ("graph_id", "register_graph_id")
    ]
    return outer_join(number_links, register, "reg_no").select(
        "reg_no",
        "graph_id",
        "register_id",
        "register_graph_id",
        status.alias("status"),
        when(status == "conflict", concat_or_null(" ", *page_urls)).alias(
            "review_links"
        ),
    )


def find_graph_id_backfills(comparison: DataFrame) -> DataFrame:
    """Select the `compare_by_number` rows that backfill a register person's missing graph id."""
    return comparison.where("status = 'fill'").select(
        "register_id", "reg_no", "graph_id"
    )


def find_graph_number_replacements(
    all_links: DataFrame, number_links: DataFrame
) -> DataFrame:
    """Find numbers on graph items that differ from a live number in the authoritative register."""
    live_links = all_links.where("is_deleted = 0")
    expected = live_links.selectExpr(
        "graph_id", "register_id", "reg_no AS new_no"
    ).distinct()
    existing = number_links.withColumnRenamed("reg_no", "old_no")
    return skew_safe_join(expected, existing, "graph_id").where("new_no <> old_no")


class ChangeSets:
    """The five identifier change sets of a snapshot."""

    def __init__(self, tables: Snapshot):
        self._tables = tables
        self._source = (tables.spark, tables)

    @cached_property
    def verified_links(self) -> DataFrame:
        """The graph's person links with their verification status, computed once for step 2."""
        return materialize(verify_graph_links(*self._source), "verified_links")

    def register_catalogue_ids(self) -> DataFrame:
        """Return new catalogue ids for register persons (step 1)."""
        return register_id_updates(
            catalogue_person_ids(*self._source), register_primary_ids(*self._source)
        )

    def graph_catalogue_ids(self) -> DataFrame:
        """Return new catalogue ids for graph items (step 2)."""
        return find_graph_id_replacements(
            self.verified_links, self._tables.person_export
        )

    def uploaded_links(self) -> DataFrame:
        """Return the graph's person links with the new catalogue ids applied."""
        return links_after_upload(self.verified_links, self.graph_catalogue_ids())

    def catalogue_backlinks(self) -> DataFrame:
        """Return missing graph ids for catalogue persons (step 2)."""
        return find_missing_backlinks(self.uploaded_links(), self._tables.person_export)

    def register_graph_ids(self) -> DataFrame:
        """Return missing graph ids for register persons (step 5)."""
        return find_graph_id_backfills(
            compare_by_number(
                graph_number_links(*self._source), register_live_links(*self._source)
            )
        )

    def graph_register_numbers(self) -> DataFrame:
        """Return new register numbers for graph items (step 6)."""
        return find_graph_number_replacements(
            register_all_links(*self._source), graph_number_links(*self._source)
        )
