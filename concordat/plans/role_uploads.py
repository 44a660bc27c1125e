"""Prepare both role sheets for upload. The graph rejects empty cells other than the item id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from concordat.functions.expressions import first_matching_label
from concordat.functions.text import empty_to_null, is_non_empty
from concordat.offices.creations import (
    missing_role_items,
    missing_roles,
    role_item_sheet,
    role_sheet,
)
from concordat.offices.resolution import blocked_kinds
from concordat.operators.joins import join, union_with_label
from concordat.sinks.delivery import Delivery
from concordat.sources import csv_files
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.translation.labels import english_labels, look_up_glossary, with_drafts
from concordat.translation.service import (
    INSTITUTION_ROLE,
    ROLE,
    Translator,
    mark_untranslated,
    show_settings,
)

_LABEL_KEY = ["label_kind", "label_de"]
_CORRECTION_COLUMNS = {
    "label_en": "correction",
    "description_de": "Dde",
    "description_en": "Den",
}
_DESCRIPTION_COLUMNS = ("Dde", "Den")
_SHEETS = {
    ROLE: ("create_roles", role_sheet),
    INSTITUTION_ROLE: ("create_institution_roles", role_item_sheet),
}

# Three offline runs: the second changes the role prompt, and the third changes the model.
EXAMPLE_RUNS = tuple(
    Translator(
        show_settings, model=model, prompts={ROLE: prompt, INSTITUTION_ROLE: "p1"}
    )
    for model, prompt in (("m1", "p1"), ("m1", "p2"), ("m2", "p2"))
)


def prepare_role_uploads(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
    allow_stale: bool = False,
    corrections: str | None = None,
    translator: Translator = Translator(mark_untranslated),
) -> DataFrame:
    """Publish both role sheets without empty cells and return the origin of each English label.

    `corrections` is a CSV with the columns `label_kind`, `label_de`, `label_en`, `description_de`
    and `description_en`; its labels override the graph's and the translator's. A description
    column is written only if fully populated. Rows missing a required value are quarantined.
    """
    tables = Snapshot.of(spark, inputs).of_chapter("office_export", chapter)
    with Delivery(
        spark, "prepare_role_uploads", output_dir, run_date, 4, chapter
    ) as out:
        items_by_kind, to_translate = _build_new_items(
            require_fresh_offices(tables, out.run_date, allow_stale)
        )
        labels = english_labels(
            to_translate,
            tables.graph_triples,
            translator,
            f"{out.output_dir}/drafts",
            allow_empty=False,
        )
        labels = materialize(_apply_corrections(labels, corrections), "labels")
        counts = {
            kind: _write_sheet(kind, items, labels, out)
            for kind, items in items_by_kind.items()
        }
        summary = union_with_label("label_kind", counts).join(labels, _LABEL_KEY)
        out.result(
            summary.select(
                *_LABEL_KEY, "sheet_rows", "upload_rows", "origin", "label_en"
            )
        )
    return out.rows


def refresh_label_drafts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    allow_stale: bool = False,
    translators: Sequence[Translator] = EXAMPLE_RUNS,
) -> DataFrame:
    """Regenerate the draft labels of both role sheets where the prompt or model has changed.

    Each translator runs once, numbered by `run_no`, against the draft cache shared by all jobs.
    A label's `origin` is `glossary` (from the graph), `kept` (cache hit) or `drafted` (new draft).
    Drafts for other settings stay cached, so reverting to them needs no translator calls.
    """
    tables = Snapshot.of(spark, inputs)
    with Delivery(spark, "refresh_label_drafts", output_dir, run_date) as out:
        _, to_translate = _build_new_items(
            require_fresh_offices(tables, out.run_date, allow_stale)
        )
        labels = look_up_glossary(to_translate, tables.graph_triples, allow_empty=False)
        runs = (
            with_drafts(labels, translator, f"{out.output_dir}/drafts")
            for translator in translators
        )
        all_runs = union_with_label("run_no", dict(enumerate(runs, 1)))
        out.result(all_runs.select("run_no", *_LABEL_KEY, "label_en", "origin"))
    return out.rows


def _build_new_items(tables: Snapshot) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return both role sheets' rows by kind, and the `label_kind` and `label_de` of every row."""
    kinds = materialize(blocked_kinds(tables), "kinds")
    items_by_kind = {
        ROLE: missing_roles(kinds),
        INSTITUTION_ROLE: missing_role_items(kinds),
    }
    labels = {kind: items.select("label_de") for kind, items in items_by_kind.items()}
    return items_by_kind, union_with_label("label_kind", labels)


def _apply_corrections(labels: DataFrame, path: str | None) -> DataFrame:
    """Apply any corrections to the labels and add the `Dde` and `Den` description columns."""
    if path is None:
        return labels.withColumns(
            dict.fromkeys(_DESCRIPTION_COLUMNS, lit(None).cast("string"))
        )
    schema = StructType.fromDDL(
        ", ".join(f"{name} string" for name in [*_LABEL_KEY, *_CORRECTION_COLUMNS])
    )
    records = csv_files.read_by_header(
        labels.sparkSession, path, schema, csv_files.COMMA
    )
    agg_exprs = (
        F.max(empty_to_null(column)).alias(name)
        for column, name in _CORRECTION_COLUMNS.items()
    )
    corrections = (
        csv_files.fail_on_malformed_records(records)
        .groupBy(*_LABEL_KEY)
        .agg(*agg_exprs)
    )
    origin = when(isnotnull("correction"), "corrected").otherwise(col("origin"))
    return labels.join(corrections, _LABEL_KEY, "left").withColumns(
        {"label_en": coalesce("correction", "label_en"), "origin": origin}
    )


def _write_sheet(
    kind: str, items: DataFrame, labels: DataFrame, out: Delivery
) -> DataFrame:
    """Write one sheet and return the `sheet_rows` and `upload_rows` counts for each label."""
    name, render = _SHEETS[kind]
    labels = labels.where(col("label_kind") == kind)
    template = render(items.withColumn("label_en", lit(None)))
    translations = labels.selectExpr(
        "label_de AS Lde", "label_en AS Len", *_DESCRIPTION_COLUMNS
    )
    sheet = join(
        template.drop("Len", *_DESCRIPTION_COLUMNS), translations, "Lde"
    ).select(template.columns)
    required_cols = [
        column
        for column in sheet.columns
        if column not in ("qid", *_DESCRIPTION_COLUMNS)
    ]
    empty_checks = {
        f"empty_{column}": ~is_non_empty(col(column).cast("string"))
        for column in required_cols
    }
    sheet = materialize(
        sheet.withColumn("reason", first_matching_label(empty_checks)), "sheet"
    )

    valid_rows = sheet.where("reason IS NULL").drop("reason")
    completeness = valid_rows.agg(
        *(bool_and(is_non_empty(column)) for column in _DESCRIPTION_COLUMNS)
    ).first()
    incomplete_cols = [
        column
        for column, is_complete in zip(_DESCRIPTION_COLUMNS, completeness)
        if not is_complete
    ]
    out.sheet(name, valid_rows.drop(*incomplete_cols))
    out.attach(f"quarantine/{name}", sheet.where("reason IS NOT NULL"))
    return sheet.groupBy(col("Lde").alias("label_de")).agg(
        count("*").alias("sheet_rows"), count_if(isnull("reason")).alias("upload_rows")
    )
