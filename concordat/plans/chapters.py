"""Split step 4 into one upload package per cathedral chapter, small enough for manual review.

All chapters are resolved in a single pass over the graph, regardless of their number.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from concordat.offices import creations
from concordat.offices.resolution import resolved_offices
from concordat.offices.statements import build_ready_statements
from concordat.operators.joins import union_with_label
from concordat.parallel import run_concurrently
from concordat.plans.offices import STEP, translated
from concordat.sinks.delivery import Delivery
from concordat.sinks.text_files import add_to_packages
from concordat.sources.csv_files import read_by_header, split_malformed_records
from concordat.sources.freshness import check_freshness
from concordat.sources.schemas import TABLE_SCHEMAS
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.translation.service import INSTITUTION_ROLE, ROLE, Translator

_ENTRY_COLUMNS = ["record_id", "chapter", "chapters", "detail"]


def deliver_chapter_packages(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    office_files: str | None = None,
    allow_stale: bool = False,
    translator: Translator = Translator(),
) -> DataFrame:
    """Publish step 4 as one folder per chapter, with its three creation sheets and statements.

    `office_files` is a folder of CSV exports and defaults to the snapshot's. Unless `allow_stale`
    is set, offices from files not saved on the run date are listed as `refused`; the rest are still
    processed. Malformed records are quarantined. An item required by multiple chapters appears
    only in the first chapter's package, so upload the packages in name order.

    Returns every entry with its assigned `chapter` and the number of `chapters` that require it.
    """
    tables = Snapshot.of(spark, inputs)
    with Delivery(spark, "deliver_chapter_packages", output_dir, run_date, STEP) as out:
        offices = _read_offices_with_staleness(
            tables, office_files or tables.csv_path("office_export"), out
        )
        is_rejected = col("is_stale") & lit(not allow_stale)
        accepted = offices.where(~is_rejected).drop("is_stale")
        tables = tables.having(office_export=accepted).for_run(
            out.run_date, allow_stale=True
        )
        resolved = materialize(resolved_offices(tables), "resolved")

        def build_statement_entries() -> DataFrame:
            ready = build_ready_statements(resolved).select(
                "office_id", "chapter", "reason", "line"
            )
            ready = materialize(ready, "statements")
            out.attach(
                "quarantine/office_statements",
                ready.where("reason IS NOT NULL").drop("line"),
            )
            return _assign_to_chapter(
                ready.where("reason IS NULL"), "office_id", "line"
            )

        rejected = offices.where(is_rejected).select("office_id", "chapter")
        institutions = creations.missing_institutions(resolved, "chapter")
        roles = creations.missing_roles(resolved, "chapter")
        role_items = creations.missing_role_items(resolved, "chapter")
        tasks = {
            "refused": partial(_assign_to_chapter, rejected, "office_id", "NULL"),
            "institutions": partial(
                _assign_to_chapter, institutions, "institution_id", "label_de"
            ),
            "roles": partial(_assign_to_chapter, roles, "role_id", "label_de"),
            "institution_roles": partial(
                _assign_to_chapter, role_items, "label_de", "composite_key"
            ),
            "offices": build_statement_entries,
        }
        lists = dict(zip(tasks, run_concurrently(spark, *tasks.values())))
        out.meanwhile(partial(_write_packages, lists, tables, translator, out))
        entries = {name: df.select(_ENTRY_COLUMNS) for name, df in lists.items()}
        out.result(union_with_label("list_name", entries))
    return out.rows


def _read_offices_with_staleness(
    tables: Snapshot, csv_dir: str | None, out: Delivery
) -> DataFrame:
    """Read the well-formed office records, flagging those from stale files with `is_stale`."""
    if csv_dir is None:
        return tables.office_export.withColumn("is_stale", lit(False))
    schema = TABLE_SCHEMAS["office_export"]
    records = read_by_header(out.spark, csv_dir, schema, required=["office_id"])
    records = materialize(check_freshness(records, out.run_date), "records")
    stale_by_file = records.where("is_stale").groupBy(
        "file_name", "chapter", "saved_on", "age_days"
    )
    out.sheet("stale_files", stale_by_file.agg(count("*").alias("records")))
    valid, malformed = split_malformed_records(records)
    out.attach(
        "quarantine/office_records", malformed.withColumnRenamed("defect", "reason")
    )
    return valid.select(*schema.names, "is_stale")


def _assign_to_chapter(needs: DataFrame, record_id: str, detail: str) -> DataFrame:
    """Deduplicate by record id, keeping the first row ordered by chapter and detail, nulls last."""
    entry_exprs = f"string({record_id}) AS record_id", f"string({detail}) AS detail"
    first_row = "min(struct(chapter IS NULL, chapter, detail IS NULL, detail, struct(*) AS need)).need"
    deduplicated = (
        needs.selectExpr("*", *entry_exprs)
        .groupBy("record_id")
        .agg(
            expr(f"{first_row} AS need"),
            expr("count(DISTINCT struct(chapter)) AS chapters"),
        )
    )
    return materialize(deduplicated.select("need.*", "chapters"), "assigned")


def _write_packages(
    lists: dict[str, DataFrame], tables: Snapshot, translator: Translator, out: Delivery
) -> None:
    """Write the lists sequentially, since they share output folders and the translator's quota."""
    staging_dir = out.staging_path("chapters")
    roles = translated(lists["roles"], ROLE, tables, translator, out)
    role_items = translated(
        lists["institution_roles"], INSTITUTION_ROLE, tables, translator, out
    )
    sheets = {
        "missing_institutions": creations.institution_sheet(
            lists["institutions"], "chapter"
        ),
        "create_roles": creations.role_sheet(roles, "chapter"),
        "create_institution_roles": creations.role_item_sheet(role_items, "chapter"),
    }
    for name, sheet in sheets.items():
        add_to_packages(sheet, staging_dir, "chapter", out.dated(name, "csv"))
    lines = lists["offices"].select("chapter", "line")
    add_to_packages(lines, staging_dir, "chapter", out.dated("office_statements", "v1"))
