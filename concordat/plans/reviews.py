"""Manual review lists: imports before step 1, pending uploads, and changes since the last run."""

from __future__ import annotations

from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, isnotnull

from concordat.audits.proposals import proposed_changes
from concordat.extracts.catalogue import filter_links_by_authority
from concordat.extracts.register import register_live_links
from concordat.functions.expressions import first_matching_label
from concordat.links.changes import ChangeSets
from concordat.offices.passes import CreationLists
from concordat.offices.resolution import resolved_offices
from concordat.operators.joins import (
    flag_key_exists,
    semi_join,
    join,
    skew_safe_join,
    union_by_name,
    union_with_label,
)
from concordat.operators.ordering import sample_groups
from concordat.parallel import run_concurrently
from concordat.persons.creation import new_persons
from concordat.plans.identifiers import warn_if_too_many_backlinks
from concordat.plans.offices import translated
from concordat.sinks.delivery import Delivery, resolve_destination
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, scratch_scope
from concordat.storage.tables import StoredTable
from concordat.translation.service import INSTITUTION_ROLE, ROLE, Translator
from concordat.vocabulary import Authority, rules

_PROPOSAL_COLUMNS = ["job_name", "target_id", "old_value", "new_value"]
_ENTRY_COLUMNS = ["record_id", "detail"]

# The id and detail columns of each list that is reviewed before uploading.
_LIST_COLUMNS_BY_JOB = {
    "backfill_catalogue_links": ("catalogue_id", "graph_id"),
    "create_missing_persons": ("catalogue_id", "label"),
    "create_missing_institutions": ("institution_id", "label_de"),
    "create_missing_roles": ("role_id", "label_de"),
    "create_missing_institution_roles": ("composite_key", "label_de"),
}


def plan_register_import(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """List the register persons awaiting catalogue import or review. Run before step 1.

    The join key is the register number, as the catalogue ids in the register may be outdated.
    """
    tables = Snapshot.of(spark, inputs)
    register_numbers = (
        register_live_links(spark, tables)
        .select("register_id", "reg_no")
        .dropna()
        .distinct()
    )
    catalogue_numbers = filter_links_by_authority(
        tables.catalogue_links, Authority.REGISTER_NO
    ).toDF("item_id", "reg_no")
    catalogue_numbers = semi_join(
        catalogue_numbers.distinct(), tables.catalogue_items, "item_id"
    )
    reviewed = tables.catalogue_corpus.where(
        col("corpus_id").isin(*rules().reviewed_corpora)
    )
    matched = flag_key_exists(
        skew_safe_join(register_numbers, catalogue_numbers, "reg_no"),
        reviewed,
        "item_id",
        into="is_reviewed",
    )
    status_conditions = {
        "to_import": F.count("item_id") == 0,
        "reviewed": bool_or("is_reviewed"),
    }
    plan = (
        union_by_name(register_numbers, matched)
        .groupBy("register_id")
        .agg(
            F.min("reg_no").alias("reg_no"),
            count_distinct("item_id").alias("items"),
            F.min("item_id").alias("item_id"),
            first_matching_label(status_conditions, "awaiting_review").alias("status"),
        )
    )
    names = tables.register_persons.select("register_id", "full_name", "life_dates")
    columns = [
        "register_id",
        "reg_no",
        "full_name",
        "life_dates",
        "items",
        "item_id",
        "status",
    ]
    with Delivery(spark, "plan_register_import", output_dir, run_date) as out:
        result = out.result(plan.join(names, "register_id").select(columns))
        for status in ("to_import", "awaiting_review"):
            out.sheet(status, result.where(col("status") == status))
    return out.rows


def review_upload_lists(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    seed: int = 0,
    size: int = 3,
    allow_stale: bool = False,
    translator: Translator = Translator(),
) -> DataFrame:
    """Return all back-links and items to be created, flagging a reproducible sample of each list.

    The sampled entries are also published as one sheet per list, with all of that job's columns.
    """
    tables = require_fresh_offices(Snapshot.of(spark, inputs), run_date, allow_stale)
    with Delivery(spark, "review_upload_lists", output_dir, run_date) as out:
        backlinks, persons, (institutions, roles, role_items) = run_concurrently(
            spark,
            lambda: materialize(ChangeSets(tables).catalogue_backlinks(), "backlinks"),
            lambda: materialize(new_persons(tables), "persons"),
            lambda: CreationLists.of(
                materialize(resolved_offices(tables), "resolved"), materialize
            ),
        )
        warn_if_too_many_backlinks(backlinks, out)
        translate = partial(translated, tables=tables, translator=translator, out=out)
        translated_dfs = translate(roles, ROLE), translate(role_items, INSTITUTION_ROLE)
        dfs_by_job = {}
        for job, df in zip(
            _LIST_COLUMNS_BY_JOB, [backlinks, persons, institutions, *translated_dfs]
        ):
            string_cols = (
                col(column).cast("string") for column in _LIST_COLUMNS_BY_JOB[job]
            )
            dfs_by_job[job] = df.withColumns(dict(zip(_ENTRY_COLUMNS, string_cols)))

        entries = {job: df.select(_ENTRY_COLUMNS) for job, df in dfs_by_job.items()}
        entries = materialize(
            union_with_label("job_name", entries).distinct(), "entries"
        )
        samples = materialize(
            sample_groups(entries, ["job_name"], _ENTRY_COLUMNS, size, seed), "drawn"
        )
        for job, df in dfs_by_job.items():
            job_sample = samples.where(col("job_name") == job)
            out.sheet(
                job,
                join(
                    df, job_sample, _ENTRY_COLUMNS, "left_semi", match_nulls=True
                ).drop(*_ENTRY_COLUMNS),
            )
        list_sizes = samples.selectExpr(
            "job_name", "group_size AS list_size"
        ).distinct()
        with_sizes = join(entries, list_sizes, "job_name")
        with_samples = join(
            with_sizes, samples, entries.columns, "left", match_nulls=True
        )
        out.result(
            with_samples.select(
                *with_sizes.columns, isnotnull("sample_no").alias("in_sample")
            )
        )
    return out.rows


def update_proposals(
    spark: SparkSession,
    inputs: Inputs,
    state_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Update the stored identifier proposals so that only new ones need review.

    Each is `new`, still `open` or `withdrawn` since the last run on `state_dir`. Most inputs have
    no modification timestamps, so all proposals are recomputed and only changes are upserted.
    Later runs on the same date are published next to the first as `update_proposals-2` and so on.
    """
    state_dir, run_date = resolve_destination(spark, state_dir, run_date)
    state_table = StoredTable(spark, f"{state_dir}/proposals", _PROPOSAL_COLUMNS)
    run_no = next(n for n in count(1) if not state_table.has(f"{run_date}-{n}"))
    job_name = "update_proposals" if run_no == 1 else f"update_proposals-{run_no}"
    with scratch_scope(spark):
        current = proposed_changes(Snapshot.of(spark, inputs), with_backlinks=True)
        combined = current.selectExpr(
            "*", "true AS is_current", "string(NULL) AS status"
        )
        if state_table.exists():
            combined = union_by_name(combined, state_table.read())
        was_open = F.max("status").isin("new", "open")
        is_current = F.max("is_current")
        status_conditions = {
            "open": was_open & is_current,
            "new": is_current,
            "withdrawn": was_open,
        }
        comparison = combined.groupBy(*_PROPOSAL_COLUMNS).agg(
            first_matching_label(status_conditions).alias("status"),
            F.max("status").alias("stored_status"),
        )
        changed = comparison.where("NOT status <=> stored_status").drop("stored_status")
        changed = materialize(changed, "moved")
        # Publish before updating the state, so a retry after a failure produces the same files.
        with Delivery(spark, job_name, state_dir, run_date) as out:
            for status in ("new", "withdrawn"):
                out.sheet(f"{status}_proposals", changed.where(col("status") == status))
        to_delete = changed.where("status IS NULL")
        state_table.upsert(
            changed.where("status IS NOT NULL"), f"{run_date}-{run_no}", to_delete
        )
    return state_table.read()
