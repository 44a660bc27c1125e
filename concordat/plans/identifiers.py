"""Steps 1, 2, 5 and 6: publish the files that reconcile identifiers across systems."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concordat.audits.crosswalk import (
    crosswalk_findings,
    crosswalk_report,
    link_findings,
)
from concordat.audits.keys import register_key_findings, register_key_report
from concordat.extracts.catalogue import catalogue_person_ids
from concordat.extracts.graph import graph_number_links, graph_person_links
from concordat.extracts.register import (
    register_all_links,
    register_live_links,
    register_primary_ids,
)
from concordat.links import changes, uploads
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

logger = logging.getLogger(__name__)

# More new back-links than this in one run usually indicate a bad export.
BACKLINK_WARNING_THRESHOLD = 500


def sync_register_catalogue_ids(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Step 1: write a review sheet and update script for outdated catalogue ids in the register."""
    tables = Snapshot.of(spark, inputs)
    catalogue = catalogue_person_ids(spark, tables)
    register = register_primary_ids(spark, tables)
    with Delivery(
        spark, "sync_register_catalogue_ids", output_dir, run_date, step_no=1
    ) as out:
        extracts = run_concurrently(
            spark,
            lambda: out.export("catalogue_person_ids", catalogue),
            lambda: out.export("register_primary_ids", register),
        )
        out.sheet("key_findings", register_key_report(register_key_findings(*extracts)))
        updates = out.result(changes.register_id_updates(*extracts))
        # Rebalance to avoid small files: the join yields one file per task, even with few updates.
        out.sheet("updates", updates.hint("rebalance"))
        out.upload(uploads.build_catalogue_id_script(updates))
    return out.rows


def sync_graph_catalogue_ids(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Step 2, part 1: write a replacement sheet for graph persons with an outdated catalogue id."""
    tables = Snapshot.of(spark, inputs)
    with Delivery(
        spark, "sync_graph_catalogue_ids", output_dir, run_date, step_no=2
    ) as out:
        persons = tables.person_export
        verified = changes.ChangeSets(tables).verified_links
        findings = crosswalk_findings(
            verified.select("graph_id", "catalogue_id"), persons
        )
        out.sheet("link_findings", crosswalk_report(findings))
        out.sheet(
            "manual_repair", verified.where("status IN ('conflict', 'unresolved')")
        )
        replacements = out.result(changes.find_graph_id_replacements(verified, persons))
        out.upload(uploads.build_catalogue_id_sheet(replacements))
    return out.rows


def backfill_catalogue_links(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    fresh_graph: Inputs | None = None,
    replacements: DataFrame | None = None,
) -> DataFrame:
    """Step 2, part 2: write a sheet and script for back-links missing from catalogue persons.

    `fresh_graph` is a dump of the graph's triples taken after part 1 was uploaded. If omitted,
    that upload is simulated, using the `replacements` from part 1 if given.
    """
    tables = Snapshot.of(spark, inputs)
    with Delivery(
        spark, "backfill_catalogue_links", output_dir, run_date, step_no=2
    ) as out:
        if fresh_graph is not None:
            links = graph_person_links(spark, fresh_graph)
        elif replacements is not None:
            links = changes.links_after_upload(
                graph_person_links(spark, tables), replacements
            )
        else:
            links = changes.ChangeSets(tables).uploaded_links()
        persons, links = tables.person_export, materialize(links, "links")
        out.sheet("link_findings", crosswalk_report(link_findings(links, persons)))
        backlinks = out.result(changes.find_missing_backlinks(links, persons))
        out.sheet("backlinks", backlinks)
        out.upload(uploads.build_backlink_script(backlinks))
        warn_if_too_many_backlinks(backlinks, out)
    return out.rows


def warn_if_too_many_backlinks(backlinks: DataFrame, out: Delivery) -> None:
    """Warn in the log and the manifest if the count exceeds `BACKLINK_WARNING_THRESHOLD`."""
    if (count := backlinks.count()) > BACKLINK_WARNING_THRESHOLD:
        warning = (
            f"{count} back-links are more than the usual {BACKLINK_WARNING_THRESHOLD}"
        )
        logger.warning("%s; check the exports before uploading", warning)
        out.report(warning=warning)


def sync_register_graph_ids(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Step 5: compare register and graph by number, backfill graph ids and report conflicts."""
    tables = Snapshot.of(spark, inputs)
    graph = graph_number_links(spark, tables)
    register = register_live_links(spark, tables)
    with Delivery(
        spark, "sync_register_graph_ids", output_dir, run_date, step_no=5
    ) as out:
        extracts = run_concurrently(
            spark,
            lambda: materialize(graph, "number_links"),
            lambda: out.export("register_live_links", register),
        )
        comparison = out.result(changes.compare_by_number(*extracts))
        out.sheet(
            "manual_repair", comparison.where("status IN ('only_graph', 'conflict')")
        )
        out.upload(
            uploads.build_graph_id_script(changes.find_graph_id_backfills(comparison))
        )
    return out.rows


def sync_graph_register_numbers(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Step 6: write a replacement sheet for graph items with an outdated register number."""
    tables = Snapshot.of(spark, inputs)
    graph = graph_number_links(spark, tables)
    register = register_all_links(spark, tables)
    with Delivery(
        spark, "sync_graph_register_numbers", output_dir, run_date, step_no=6
    ) as out:
        register_extract = out.export("register_all_links", register)
        replacements = out.result(
            changes.find_graph_number_replacements(register_extract, graph)
        )
        out.upload(uploads.build_register_number_sheet(replacements))
    return out.rows
