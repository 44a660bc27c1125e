"""Merge the change sets into working copies of the three systems to preview their effect.

Each copy is initialized from the snapshot on first use. Merges are atomic and idempotent, and
write only the changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, when

from concordat.extracts.graph import has_predicate
from concordat.functions.expressions import any_of, has_several, single_distinct_value
from concordat.links.changes import ChangeSets
from concordat.operators.joins import anti_join, union_with_label
from concordat.operators.keys import find_rows_with_duplicate_key
from concordat.parallel import run_concurrently
from concordat.plans.effects import inserted_links
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, scratch_path
from concordat.storage.tables import StoredTable
from concordat.vocabulary import Authority, Prop

_UPDATABLE_FIELDS = ("catalogue_id", "graph_id")
STATEMENT_COLUMNS = ("subj", "pred", "obj")


def get_working_copy(
    tables: Snapshot,
    name: str,
    store_dir: str,
    flags: Sequence[str],
    keys: Sequence[str] = (),
) -> StoredTable:
    table = StoredTable(tables.spark, f"{store_dir}/{name}", keys)
    if not table.exists():
        table.replace(
            tables.table(name).withColumns({flag: lit(False) for flag in flags})
        )
    return table


def merge_register_updates(persons: StoredTable, proposals: DataFrame) -> None:
    """Upsert proposed updates `(register_id, field, value)`, skipping conflicting values."""
    proposed = {
        name: when(col("field") == name, col("value")) for name in _UPDATABLE_FIELDS
    }
    updates = proposals.groupBy("register_id").agg(
        *(
            single_distinct_value(value).alias(f"new_{name}")
            for name, value in proposed.items()
        ),
        any_of(map(has_several, proposed.values())).alias("has_rivals"),
    )
    merged = {name: coalesce(f"new_{name}", name) for name in _UPDATABLE_FIELDS}
    differs = any_of(~value.eqNullSafe(col(name)) for name, value in merged.items())
    has_new_conflict = col("has_rivals") & ~col("contested")
    flags = {
        "changed": col("changed") | differs,
        "contested": expr("contested OR has_rivals"),
    }
    existing = persons.read()
    affected = existing.join(updates, "register_id").where(differs | has_new_conflict)
    persons.upsert(affected.withColumns(merged | flags).select(existing.columns))


def apply_register_updates(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Merge the updates from steps 1 and 5 into a working copy of `register_persons`.

    Conflicting values for a column are skipped and written to the `competing_updates` table.
    """
    tables, store_dir = Snapshot.of(spark, inputs), store_dir or scratch_path(
        spark, "store"
    )
    changes = ChangeSets(tables)
    updates = changes.register_catalogue_ids()
    backfills = changes.register_graph_ids()
    updates_by_field = {
        "catalogue_id": updates.selectExpr("register_id", "new_id AS value"),
        "graph_id": backfills.selectExpr("register_id", "graph_id AS value"),
    }
    flags = ["changed", "contested"]
    persons, proposals = run_concurrently(
        spark,
        lambda: get_working_copy(
            tables, "register_persons", store_dir, flags, ["register_id"]
        ),
        lambda: materialize(
            union_with_label("field", updates_by_field).distinct(), "proposals"
        ),
    )
    conflicts = find_rows_with_duplicate_key(proposals, "register_id", "field")
    run_concurrently(
        spark,
        lambda: StoredTable(spark, f"{store_dir}/competing_updates").replace(conflicts),
        lambda: merge_register_updates(persons, proposals),
    )
    return persons.read().select("register_id", *_UPDATABLE_FIELDS, *flags)


def merge_graph_replacements(
    graph: StoredTable, replacements: DataFrame, edited_at: datetime
) -> None:
    """Apply replacements `(subj, pred, old, new)`. A value both removed and added is retained."""
    existing = graph.read(matching=replacements.select("subj", "pred"))
    old_triples = replacements.selectExpr("subj", "pred", "old AS obj").distinct()
    new_triples = replacements.selectExpr("subj", "pred", "new AS obj").distinct()
    inserts = anti_join(new_triples, existing, *STATEMENT_COLUMNS).withColumns(
        {
            "lang": lit(None).cast("string"),
            "edited_at": lit(edited_at),
            "is_new": lit(True),
        }
    )
    graph.upsert(
        inserts, remove=anti_join(old_triples, new_triples, *STATEMENT_COLUMNS)
    )


def apply_graph_replacements(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Merge the replacements from steps 2 and 6 into a working copy of the graph."""
    tables, store_dir = Snapshot.of(spark, inputs), store_dir or scratch_path(
        spark, "store"
    )
    changes = ChangeSets(tables)

    def build_replacements() -> DataFrame:
        ids = changes.graph_catalogue_ids().select("graph_id", "old_id", "new_id")
        numbers = changes.graph_register_numbers().select(
            "graph_id", "old_no", "new_no"
        )
        by_predicate = {Prop.CATALOGUE_ID: ids, Prop.REGISTER_NO: numbers}
        normalized = {
            pred: df.toDF("subj", "old", "new") for pred, df in by_predicate.items()
        }
        return materialize(union_with_label("pred", normalized), "replacements")

    graph, replacements = run_concurrently(
        spark,
        lambda: get_working_copy(
            tables, "graph_triples", store_dir, ["is_new"], STATEMENT_COLUMNS
        ),
        build_replacements,
    )
    merge_graph_replacements(graph, replacements, datetime.now(UTC))
    identifiers = graph.read().where(has_predicate(Prop.CATALOGUE_ID, Prop.REGISTER_NO))
    return identifiers.select(*STATEMENT_COLUMNS, "is_new").distinct()


def merge_backlinks(
    links: StoredTable, backlinks: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Insert missing back-links for all items matched on public id, and return unmatched ones."""
    candidates, unmatched = inserted_links(backlinks, corpus)
    existing = links.read().where(col("authority_id") == Authority.GRAPH_ID)
    inserts = anti_join(candidates, existing, "item_id", "link_value")
    links.append(inserts.withColumn("is_new", lit(True)))
    return unmatched


def apply_catalogue_backlinks(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Insert the back-links from step 2 into a working copy of the catalogue's external links.

    Back-links whose public id matches no item are written to the `unplaced_backlinks` table.
    """
    tables, store_dir = Snapshot.of(spark, inputs), store_dir or scratch_path(
        spark, "store"
    )
    links, backlinks = run_concurrently(
        spark,
        lambda: get_working_copy(tables, "catalogue_links", store_dir, ["is_new"]),
        lambda: materialize(ChangeSets(tables).catalogue_backlinks(), "backlinks"),
    )
    unmatched = merge_backlinks(links, backlinks, tables.catalogue_corpus)
    StoredTable(spark, f"{store_dir}/unplaced_backlinks").replace(unmatched)
    graph_links = links.read().where(col("authority_id") == Authority.GRAPH_ID)
    return graph_links.select("item_id", "link_value", "is_new").distinct()
