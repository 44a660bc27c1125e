"""Run all six steps on copies of the tables, with each step reading the earlier steps' changes.

A step publishes only its edits, which later steps merge with the inputs on read. The graph is
therefore written once, at the end, regardless of how many steps modify it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, isnotnull, isnull, lit, when, xxhash64

from concordat.functions.expressions import single_distinct_value
from concordat.links.changes import (
    ChangeSets,
    links_after_upload,
    find_missing_backlinks,
)
from concordat.operators.joins import (
    compare_sets,
    semi_join,
    join,
    anti_join,
    union_by_name,
    union_with_label,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.persons.creation import is_unsafe, new_persons
from concordat.plans import effects
from concordat.plans.apply import STATEMENT_COLUMNS
from concordat.sinks.delivery import Delivery, resolve_destination
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.schemas import TABLE_SCHEMAS
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop

# Edits by table name. Graph and link edits are full rows with an optional `is_removal` flag.
# Edits to other tables hold the key (the table's first column) and the new value of one column.
Edits = dict[str, DataFrame]

_FACT_COLUMNS = ["record_id", "field_name", "field_value"]
_EXPORT_TABLES = ("graph_triples", "catalogue_links")
_EXPORTS = ("person_export", "office_export")


def sync_cycle(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    after: Inputs | None = None,
    skip_offices: bool = False,
    redo: bool = False,
    allow_stale: bool = False,
) -> DataFrame:
    """Run and apply steps 1 to 6 in order, and return the full change log.

    Changed tables are written to the output's `tables` folder. Pass it as `after` to the next
    cycle, using a different run date or output folder. Steps already published for the run date are
    skipped unless `redo` is set, so a restarted run resumes where it stopped.
    """
    output_dir, run_date = resolve_destination(spark, output_dir, run_date)
    source = Snapshot.of(spark, inputs)
    previous = source if after is None else Snapshot.of(spark, after)
    if not skip_offices:
        office_source = previous if previous.provides("office_export") else source
        require_fresh_offices(office_source, run_date, allow_stale)
    table_names = [name for name in TABLE_SCHEMAS if name != "graph_downloads"]
    initial = {
        name: (previous if previous.provides(name) else source).table(name)
        for name in table_names
    }
    tables = Snapshot(spark, tables=initial)
    change_logs = []
    changed_tables = set()

    for step_no, step in enumerate(_STEPS, 1):
        if skip_offices and step is _export_offices:
            continue
        out = Delivery(
            spark, f"sync_cycle_step_{step_no}", output_dir, run_date, step_no
        )
        if redo or not out.is_complete():
            _publish_step(step, tables, out)
        edits = {
            name: spark.read.parquet(path)
            for name, path in out.folders("edits").items()
        }
        tables = _apply_edits(tables, edits, run_date)
        change_logs.append(out.rows.select(lit(step_no).alias("step_no"), "*"))
        changed_tables |= set(edits)

    with Delivery(spark, "sync_cycle", output_dir, run_date) as out:
        for name in table_names:
            if name in changed_tables or (
                after is not None and previous.provides(name)
            ):
                out.attach(f"tables/{name}.parquet", tables.table(name))
        out.result(union_by_name(*change_logs))
    return out.rows


def _publish_step(
    step: Callable[[Snapshot, Delivery], Edits], tables: Snapshot, out: Delivery
) -> None:
    with out:
        edits = {
            name: out.table(f"edits/{name}", df)
            for name, df in step(tables, out).items()
        }
        diffs = {
            name: _diff_affected_facts(tables.table(name), name, edits[name])
            for name in edits
        }
        changed = union_with_label("table_name", diffs).where("in_before <> in_after")
        change_kind = (
            when(F.col("in_after"), "added").otherwise("removed").alias("change_kind")
        )
        out.result(changed.select("table_name", *_FACT_COLUMNS, change_kind))


def _diff_affected_facts(df: DataFrame, name: str, edits: DataFrame) -> DataFrame:
    """Return the field values of the edited records, flagged `in_before` and `in_after`.

    The table is scanned once, and a Bloom filter drops most unaffected rows before the shuffle.
    """

    def to_facts(source: DataFrame, *cols: Column, **flags: Column) -> DataFrame:
        string_cols = (
            col.cast("string").alias(alias) for col, alias in zip(cols, _FACT_COLUMNS)
        )
        flag_cols = (flag.alias(alias) for alias, flag in flags.items())
        return source.select(*string_cols, *flag_cols).dropna(subset=_FACT_COLUMNS)

    if name not in _EXPORT_TABLES:
        key, field = edits.columns
        affected = join(apply_bloom_filter(df, edits, key), edits.toDF(key, "new"), key)
        values = F.col(field), _new_value(name, field)
        return compare_sets(
            *(to_facts(affected, F.col(key), lit(field), value) for value in values)
        )
    cols = [F.col(column) for column in df.columns[:3]]
    false_lit = lit(False)
    is_removal = F.col("is_removal") if "is_removal" in edits.columns else false_lit
    facts = union_by_name(
        to_facts(
            apply_bloom_filter(df, edits, df.columns[0]),
            *cols,
            held=~false_lit,
            added=false_lit,
            removed=false_lit,
        ),
        to_facts(edits, *cols, held=false_lit, added=~is_removal, removed=is_removal),
    )
    return facts.groupBy(*_FACT_COLUMNS).agg(
        expr("any(held) AS in_before"),
        expr("any(added) OR (any(held) AND NOT any(removed)) AS in_after"),
    )


def _new_value(table_name: str, field: str) -> Column:
    """Return the field's value after applying the `new` column. Exports only backfill nulls."""
    return coalesce(field, "new") if table_name in _EXPORTS else coalesce("new", field)


def _apply_edits(tables: Snapshot, edits: Edits, run_date: date) -> Snapshot:
    """Return the snapshot with the edits applied. Rows that cannot change bypass the joins."""

    def apply_table_edits(name: str, changes: DataFrame) -> DataFrame:
        df = tables.table(name)
        if name not in _EXPORT_TABLES:
            key, field = changes.columns
            may_change = isnull(field) if name in _EXPORTS else lit(True)
            joined = join(df.where(may_change), changes.toDF(key, "new"), key, "left")
            return union_by_name(
                joined.withColumn(field, _new_value(name, field)), df.where(~may_change)
            )
        if "is_removal" in changes.columns:
            removals = changes.where("is_removal")
            # Each step removes statements for only one predicate.
            predicates = [
                pred for (pred,) in removals.select("pred").distinct().collect()
            ]
            may_change = isnotnull("pred") & F.col("pred").isin(predicates)
            retained = anti_join(df.where(may_change), removals, *STATEMENT_COLUMNS)
            df = union_by_name(retained, df.where(~may_change))
            changes = changes.where("NOT is_removal")
        return union_by_name(
            df, changes.withColumn("edited_at", expr(f"timestamp'{run_date} 0:0:0Z'"))
        )

    return tables.having(
        **{
            name: apply_table_edits(name, df).select(TABLE_SCHEMAS[name].names)
            for name, df in edits.items()
        }
    )


def _build_register_edits(
    proposals: DataFrame, value_col: str, target_col: str, out: Delivery
) -> Edits:
    """Build register updates from non-conflicting proposals and quarantine the rest."""
    proposals = materialize(proposals, "proposals")
    updates = (
        proposals.groupBy("register_id")
        .agg(single_distinct_value(value_col).alias(target_col))
        .dropna()
    )
    out.quarantine("updates", anti_join(proposals, updates, "register_id"), "competing")
    return {"register_persons": updates}


def _build_replacement_edits(
    tables: Snapshot, replacements: DataFrame, pred: str, old_col: str, new_col: str
) -> Edits:
    """Build graph edits that replace values. A value both removed and added is retained."""
    old_triples, new_triples = (
        replacements.select("graph_id", lit(pred), value_col)
        .toDF(*STATEMENT_COLUMNS)
        .distinct()
        for value_col in (old_col, new_col)
    )
    existing = tables.graph_triples.where(F.col("pred") == pred)
    edits = union_by_name(
        anti_join(old_triples, new_triples, "subj", "obj").withColumn(
            "is_removal", lit(True)
        ),
        anti_join(new_triples, existing, "subj", "obj").withColumn(
            "is_removal", lit(False)
        ),
    )
    return {"graph_triples": edits}


def _update_catalogue_ids(tables: Snapshot, out: Delivery) -> Edits:
    return _build_register_edits(
        ChangeSets(tables).register_catalogue_ids(), "new_id", "catalogue_id", out
    )


def _repair_links(tables: Snapshot, out: Delivery) -> Edits:
    changes = ChangeSets(tables)
    corpus = tables.catalogue_corpus
    replacements = materialize(changes.graph_catalogue_ids(), "replacements")
    updated_links = links_after_upload(changes.verified_links, replacements)
    backlinks = materialize(
        find_missing_backlinks(updated_links, tables.person_export), "backlinks"
    )
    candidates, unmatched = effects.inserted_links(backlinks, corpus)
    inserts = materialize(
        anti_join(candidates, tables.catalogue_links, *candidates.columns), "added"
    )
    links = effects.exported_links(
        union_by_name(tables.catalogue_links, inserts), corpus
    )
    links = materialize(links, "links")
    out.quarantine("backlinks", unmatched, "no_item")
    out.quarantine("links", links.where("contested"), "several_links")

    edits = _build_replacement_edits(
        tables, replacements, Prop.CATALOGUE_ID, "old_id", "new_id"
    )
    for name in _EXPORTS:
        unlinked = tables.table(name).where("graph_id IS NULL")
        backfills = join(unlinked, links, "catalogue_id").selectExpr(
            unlinked.columns[0], "link AS graph_id"
        )
        edits[name] = backfills.distinct()
    return edits | {"catalogue_links": inserts}


def _create_persons(tables: Snapshot, out: Delivery) -> Edits:
    persons = materialize(new_persons(tables), "persons")
    out.quarantine("persons", persons.where(is_unsafe(persons)), "tab_or_line_break")
    return {"graph_triples": effects.person_triples(persons, tables.graph_triples)}


def _export_offices(tables: Snapshot, out: Delivery) -> Edits:
    triples, roles, skipped = effects.compute_office_effects(tables)
    out.attach("quarantine/uploads", skipped)
    triples = materialize(triples, "stated")
    key_hash = xxhash64("subj", "pred").alias("topic")
    existing = apply_bloom_filter(
        tables.graph_triples.select("*", key_hash), triples.select(key_hash), "topic"
    )
    inserts = join(
        triples, existing, effects.TRIPLE_COLUMNS, "left_anti", match_nulls=True
    )
    return {"graph_triples": inserts, "catalogue_roles": roles}


def _fill_graph_ids(tables: Snapshot, out: Delivery) -> Edits:
    return _build_register_edits(
        ChangeSets(tables).register_graph_ids(), "graph_id", "graph_id", out
    )


def _replace_numbers(tables: Snapshot, out: Delivery) -> Edits:
    replacements = materialize(
        ChangeSets(tables).graph_register_numbers(), "replacements"
    )
    return _build_replacement_edits(
        tables, replacements, Prop.REGISTER_NO, "old_no", "new_no"
    )


_STEPS = (
    _update_catalogue_ids,
    _repair_links,
    _create_persons,
    _export_offices,
    _fill_graph_ids,
    _replace_numbers,
)
