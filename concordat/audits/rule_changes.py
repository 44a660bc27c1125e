"""Preview the impact of rule changes before running the pipeline with them."""

from __future__ import annotations

from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from concordat.audits.offices import lacks_diocese_unexpectedly
from concordat.links.changes import ChangeSets
from concordat.offices.resolution import resolved_offices
from concordat.operators.joins import union_by_name, union_with_label
from concordat.parallel import run_concurrently
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Rules, rules, using_rules

EXAMPLE_EDITS = str(Path(__file__).with_name("example_rules.json"))


def preview_rule_changes(
    spark: SparkSession, inputs: Inputs, edits_file: str | None = EXAMPLE_EDITS
) -> DataFrame:
    """Return the offices, findings and register updates whose outcome changes under edited rules.

    `edits_file` uses the same format as the `--rules` option and defaults to a bundled example.
    """
    tables = Snapshot.of(spark, inputs)
    edited_rules = Rules.from_file(edits_file) if edits_file else rules()
    variants = {"default_outcome": rules(), "edited_outcome": edited_rules}
    outputs = run_concurrently(
        spark,
        *(
            partial(_compute_job_outputs, tables, *variant)
            for variant in variants.items()
        ),
    )
    by_record = union_by_name(*outputs).groupBy("job_name", "record_id")
    comparison = by_record.agg(*(F.max(name).alias(name) for name in variants))
    return comparison.where("NOT default_outcome <=> edited_outcome")


def _compute_job_outputs(tables: Snapshot, column: str, chosen: Rules) -> DataFrame:
    with using_rules(chosen):
        offices = resolved_offices(tables).select(
            "office_id", "disposition", lacks_diocese_unexpectedly().alias("is_finding")
        )
        updates = ChangeSets(tables).register_catalogue_ids()
    offices = materialize(offices, "offices")
    findings = offices.where("is_finding")
    outputs_by_job = {
        "resolve_offices": offices.select("office_id", "disposition"),
        "audit_offices": findings.select("office_id", lit("unexpected_diocese_role")),
        "sync_register_catalogue_ids": updates.select("register_id", lit("proposed")),
    }
    renamed_outputs = {
        job: df.toDF("record_id", column) for job, df in outputs_by_job.items()
    }
    return union_with_label("job_name", renamed_outputs)
