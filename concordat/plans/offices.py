"""Step 4: publish office statements and creation sheets for the missing graph items they need.

Each job can run standalone. Pass `resolved` to reuse the table published by `resolve_offices`.
Otherwise a CSV office export must have been saved on the run date, unless `allow_stale` is set.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, lit, map_from_arrays

from concordat.audits.offices import audit_offices
from concordat.offices import creations
from concordat.offices.export import deduplicate_offices
from concordat.offices.places import attach_institutions, institutions_by_id
from concordat.offices.resolution import (
    DISPOSITIONS,
    RESOLUTION_COLUMNS,
    kinds_without_role,
    kinds_without_role_item,
    resolved_offices,
)
from concordat.offices.statements import build_ready_statements
from concordat.operators.joins import join
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery, resolve_destination
from concordat.sinks.uploads import Upload
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.translation.labels import english_labels
from concordat.translation.service import INSTITUTION_ROLE, ROLE, Translator

STEP = 4


def resolve_offices(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
) -> DataFrame:
    """Step 4: enrich each office with its graph ids and record the first check it fails.

    The published table also keeps the export's columns for downstream jobs in this step. A CSV
    office export must have been saved on the run date, unless `allow_stale` is set.
    """
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    with Delivery(spark, "resolve_offices", output_dir, run_date, STEP, chapter) as out:
        counts = (count_if(col("disposition") == name) for name in DISPOSITIONS)
        out.result(
            resolved_offices(require_fresh_offices(tables, out.run_date, allow_stale)),
            dispositions=map_from_arrays(lit(list(DISPOSITIONS)), array(*counts)),
        )
    return out.rows.select("office_id", *RESOLUTION_COLUMNS)


def load_stored_resolution(
    spark: SparkSession, output_dir: str, run_date: date, chapter: str | None = None
) -> DataFrame:
    """Load the table published by `resolve_offices`, to pass to other jobs as `resolved`."""
    return Delivery(spark, "resolve_offices", output_dir, run_date, STEP, chapter).rows


def create_missing_institutions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Step 4: write a review sheet of institutions used by offices but missing from the graph."""
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    with Delivery(
        spark, "create_missing_institutions", output_dir, run_date, STEP, chapter
    ) as out:
        if resolved is None:
            export = require_fresh_offices(
                tables, out.run_date, allow_stale
            ).office_export
            resolved = attach_institutions(
                deduplicate_offices(
                    export, "role_group", "institution", "institution_id"
                ),
                institutions_by_id(tables.graph_for("institutions")),
            )
        institutions = out.result(creations.missing_institutions(resolved))
        out.sheet("missing_institutions", creations.institution_sheet(institutions))
    return out.rows


def translated(
    items: DataFrame, kind: str, tables: Snapshot, translator: Translator, out: Delivery
) -> DataFrame:
    """Add `label_en`. Drafts are cached next to the dated folders for all jobs and chapters."""
    items = materialize(items, "new_items")
    to_translate = items.withColumn("label_kind", lit(kind))
    labels = english_labels(
        to_translate, tables.graph_triples, translator, f"{out.output_dir}/drafts"
    )
    return join(items, labels.select("label_de", "label_en"), "label_de", "left")


def create_missing_roles(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    resolved: DataFrame | None = None,
    translator: Translator = Translator(),
) -> DataFrame:
    """Step 4: write the creation sheet for catalogue roles used by offices but not in the graph."""
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    with Delivery(
        spark, "create_missing_roles", output_dir, run_date, STEP, chapter
    ) as out:
        if resolved is None:
            resolved = kinds_without_role(
                require_fresh_offices(tables, out.run_date, allow_stale)
            )
        roles = creations.missing_roles(resolved)
        roles = out.result(translated(roles, ROLE, tables, translator, out))
        out.sheet("create_roles", creations.role_sheet(roles))
    return out.rows


def create_missing_institution_roles(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    resolved: DataFrame | None = None,
    translator: Translator = Translator(),
) -> DataFrame:
    """Step 4: write the creation sheet for institution roles that have no graph item."""
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    job_name = "create_missing_institution_roles"
    with Delivery(spark, job_name, output_dir, run_date, STEP, chapter) as out:
        if resolved is None:
            resolved = kinds_without_role_item(
                require_fresh_offices(tables, out.run_date, allow_stale)
            )
        items = creations.missing_role_items(resolved)
        items = out.result(translated(items, INSTITUTION_ROLE, tables, translator, out))
        out.sheet("create_institution_roles", creations.role_item_sheet(items))
    return out.rows


def create_office_statements(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    resolved: DataFrame | None = None,
) -> DataFrame:
    """Step 4: write the command file with one sourced, dated statement for each ready office.

    Offices that pass all other checks but cannot be serialized are quarantined with a reason.
    """
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    columns = ("office_id", "catalogue_id", "date_begin", "date_end", "reason", "line")
    with Delivery(
        spark, "create_office_statements", output_dir, run_date, STEP, chapter
    ) as out:
        if resolved is None:
            resolved = resolved_offices(
                require_fresh_offices(tables, out.run_date, allow_stale)
            )
        statements = materialize(
            build_ready_statements(resolved).select(*columns), "statements"
        )
        lines = statements.where("reason IS NULL").select("office_id", "line")
        rejected = statements.where("reason IS NOT NULL").drop("line")
        out.upload(Upload("office_statements", "v1", lines, rejected))
        out.result(lines)
    return out.rows


def export_offices(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    translator: Translator = Translator(),
) -> DataFrame:
    """Run step 4: resolve offices once, then write audits, three creation sheets and statements."""
    output_dir, run_date = resolve_destination(spark, output_dir, run_date)
    job_args = (spark, Snapshot.of(spark, inputs), output_dir, run_date)
    resolve_offices(*job_args, chapter=chapter, allow_stale=allow_stale)
    resolved = load_stored_resolution(spark, output_dir, run_date, chapter)
    job_kwargs = {"chapter": chapter, "resolved": resolved}

    def write_role_sheets() -> None:
        """Run both role jobs sequentially, since each may use the translator's whole quota."""
        create_missing_roles(*job_args, **job_kwargs, translator=translator)
        create_missing_institution_roles(*job_args, **job_kwargs, translator=translator)

    *_, statements = run_concurrently(
        spark,
        lambda: audit_offices(*job_args, **job_kwargs),
        lambda: create_missing_institutions(*job_args, **job_kwargs),
        write_role_sheets,
        lambda: create_office_statements(*job_args, **job_kwargs),
    )
    return statements
