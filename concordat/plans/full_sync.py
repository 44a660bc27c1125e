"""All six steps in their fixed order, restartable after a stop."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concordat.extracts import catalogue, register
from concordat.links import changes, uploads
from concordat.operators.joins import union_with_label
from concordat.persons.creation import build_creation_commands
from concordat.plans import identifiers, offices, persons
from concordat.sinks.delivery import MANIFEST_SCHEMA, Delivery, resolve_destination
from concordat.sources.bindings import unreadable_downloads
from concordat.sources.freshness import check_freshness
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import scratch_scope
from concordat.translation.service import Translator
from concordat.vocabulary import Prop


def _check_inputs(tables: Snapshot, skip_offices: bool) -> None:
    """Open every table that a step will read. Planning an extract opens those behind it."""
    tables.require(
        "person_export", "office_export", "graph_triples", "lookup_responses"
    )
    for extract in (
        catalogue.catalogue_person_ids,
        register.register_primary_ids,
        register.register_live_links,
        register.register_all_links,
    ):
        extract(tables.spark, tables)
    if not skip_offices:
        catalogue.get_role_export(tables)


def run_full_sync(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    skip_offices: bool = False,
    redo: bool = False,
    allow_stale: bool = False,
    translator: Translator = Translator(),
) -> DataFrame:
    """Run all six steps over one snapshot and return the manifest, with one row per job.

    All inputs are checked before anything is written. Jobs that are already delivered for the
    run date are skipped unless `redo` is set. `skip_offices` leaves out step 4, which no other
    step depends on.
    """
    tables = Snapshot.of(spark, inputs)
    _check_inputs(tables, skip_offices)
    output_dir, run_date = resolve_destination(spark, output_dir, run_date)
    manifests = []

    def run(job: Callable[..., DataFrame], **options: object) -> Delivery:
        delivery = Delivery(spark, job.__name__, output_dir, run_date)
        if redo or not delivery.is_complete():
            with scratch_scope(spark):
                job(spark, tables, output_dir, run_date, **options)
        manifests.append(delivery.manifest_path)
        return delivery

    run(identifiers.sync_register_catalogue_ids)
    replacements = run(identifiers.sync_graph_catalogue_ids).rows
    run(identifiers.backfill_catalogue_links, replacements=replacements)
    run(persons.create_missing_persons)
    if not skip_offices:
        resolved = run(offices.resolve_offices, allow_stale=allow_stale).rows
        run(offices.create_missing_institutions, resolved=resolved)
        run(offices.create_missing_roles, resolved=resolved, translator=translator)
        run(
            offices.create_missing_institution_roles,
            resolved=resolved,
            translator=translator,
        )
        run(offices.create_office_statements, resolved=resolved)
    run(identifiers.sync_register_graph_ids)
    run(identifiers.sync_graph_register_numbers)
    return (
        spark.read.schema(MANIFEST_SCHEMA)
        .json(manifests)
        .orderBy("step_no", "job_name")
    )


def sync_from_downloads(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    allow_stale: bool = False,
    translator: Translator = Translator(),
) -> DataFrame:
    """Run all six steps from saved query results instead of a dump, and list all that is uploaded.

    Unreadable pages are quarantined, and those not saved on the run date are listed.
    """
    tables = Snapshot.of(spark, inputs).without_dump()
    output_dir, run_date = resolve_destination(spark, output_dir, run_date)
    options = {"redo": True, "allow_stale": allow_stale, "translator": translator}
    run_full_sync(spark, tables, output_dir, run_date, **options)

    def rows(job: Callable[..., DataFrame]) -> DataFrame:
        return Delivery(spark, job.__name__, output_dir, run_date).rows

    scripts = [
        uploads.build_catalogue_id_script(
            rows(identifiers.sync_register_catalogue_ids)
        ),
        uploads.build_backlink_script(rows(identifiers.backfill_catalogue_links)),
        uploads.build_graph_id_script(
            changes.find_graph_id_backfills(rows(identifiers.sync_register_graph_ids))
        ),
    ]
    new_numbers = rows(identifiers.sync_graph_register_numbers)
    rendered = {script.name: script for script in scripts} | {
        Prop.CATALOGUE_ID: uploads.build_catalogue_id_sheet(
            rows(identifiers.sync_graph_catalogue_ids)
        ),
        Prop.REGISTER_NO: uploads.build_register_number_sheet(new_numbers),
        "persons": build_creation_commands(rows(persons.create_missing_persons)),
    }
    lists = {name: (upload.lines, "line") for name, upload in rendered.items()} | {
        "offices": (rows(offices.create_office_statements), "line"),
        "institutions": (
            rows(offices.create_missing_institutions),
            "string(institution_id)",
        ),
        "roles": (rows(offices.create_missing_roles), "label_de"),
        "institution_roles": (
            rows(offices.create_missing_institution_roles),
            "label_de",
        ),
    }
    entries = {
        name: table.selectExpr(f"{text} AS entry")
        for name, (table, text) in lists.items()
    }
    pages = tables.graph_downloads
    with Delivery(spark, "sync_from_downloads", output_dir, run_date) as out:
        out.quarantine(
            "downloads", unreadable_downloads(tables.graph_results), "unreadable"
        )
        out.sheet(
            "stale_pages",
            check_freshness(pages.drop("body"), run_date).where("is_stale"),
        )
        out.result(union_with_label("upload_name", entries).distinct())
    return out.rows
