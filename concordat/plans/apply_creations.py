"""Merge new items and links into working copies, following `concordat.plans.apply`."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
)

from concordat.operators.joins import semi_join, join, union_by_name, union_with_label
from concordat.parallel import run_concurrently
from concordat.persons.creation import is_unsafe, new_persons
from concordat.plans.apply import (
    STATEMENT_COLUMNS,
    apply_catalogue_backlinks,
    get_working_copy,
)
from concordat.plans.effects import (
    TRIPLE_COLUMNS,
    exported_links,
    compute_office_effects,
    person_triples,
)
from concordat.sources.freshness import require_fresh_offices
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, scratch_path
from concordat.storage.tables import StoredTable
from concordat.vocabulary import Authority

_EXPORT_KEYS = {"person_export": "catalogue_id", "office_export": "office_id"}


def merge_triples(graph: StoredTable, triples: DataFrame) -> DataFrame:
    """Insert missing triples, and return the input triples added by this or an earlier merge."""
    existing = materialize(
        graph.read(matching=triples.select(*STATEMENT_COLUMNS)), "stored"
    )
    inserts = join(triples, existing, TRIPLE_COLUMNS, "left_anti", match_nulls=True)
    inserts = inserts.withColumns(
        {"edited_at": current_timestamp(), "is_new": lit(True)}
    )
    # An upsert replaces all rows of a statement, so include its existing rows in other languages.
    graph.upsert(
        union_by_name(inserts, semi_join(existing, inserts, *STATEMENT_COLUMNS))
    )
    new_triples = graph.read().where("is_new").select(TRIPLE_COLUMNS)
    return join(new_triples, triples, TRIPLE_COLUMNS, "left_semi", match_nulls=True)


def apply_person_creations(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Merge the persons from step 3 into a working copy of the graph and return the added triples.

    Person records containing a tab or line break are written to the `unsafe_persons` table.
    """
    tables, store_dir = Snapshot.of(spark, inputs), store_dir or scratch_path(
        spark, "store"
    )
    graph, persons = run_concurrently(
        spark,
        lambda: get_working_copy(
            tables, "graph_triples", store_dir, ["is_new"], STATEMENT_COLUMNS
        ),
        lambda: materialize(new_persons(tables), "persons"),
    )
    StoredTable(spark, f"{store_dir}/unsafe_persons").replace(
        persons.where(is_unsafe(persons))
    )
    triples = person_triples(persons, tables.graph_triples)
    return merge_triples(graph, materialize(triples, "stated"))


def apply_office_uploads(
    spark: SparkSession,
    inputs: Inputs,
    store_dir: str | None = None,
    run_date: date | None = None,
    *,
    allow_stale: bool = False,
) -> DataFrame:
    """Merge step 4 into working copies of the graph and the roles, and return the added triples.

    Item creations that would not unblock an office, and offices that cannot be serialized, are
    written to the `left_out_uploads` table with the reason they were skipped.
    """
    tables = require_fresh_offices(Snapshot.of(spark, inputs), run_date, allow_stale)
    store_dir = store_dir or scratch_path(spark, "store")
    graph, roles, effects = run_concurrently(
        spark,
        lambda: get_working_copy(
            tables, "graph_triples", store_dir, ["is_new"], STATEMENT_COLUMNS
        ),
        lambda: get_working_copy(tables, "catalogue_roles", store_dir, [], ["role_id"]),
        lambda: compute_office_effects(tables),
    )
    linked_roles = (
        roles.read()
        .withColumnRenamed("graph_id", "held")
        .join(effects.roles, "role_id")
    )
    added_triples, *_ = run_concurrently(
        spark,
        lambda: merge_triples(graph, materialize(effects.triples, "stated")),
        lambda: roles.upsert(linked_roles.where("NOT held <=> graph_id").drop("held")),
        lambda: StoredTable(spark, f"{store_dir}/left_out_uploads").replace(
            effects.left_out
        ),
    )
    return added_triples


def refresh_catalogue_exports(
    spark: SparkSession, inputs: Inputs, store_dir: str | None = None
) -> DataFrame:
    """Backfill null graph ids in working copies of both exports, using the links after step 2.

    Returns the backfilled records. An id with multiple links gets the smallest and is recorded in
    the `contested_ids` table. Use `load_refreshed_snapshot` to load the copies for steps 3 and 4.
    """
    tables, store_dir = Snapshot.of(spark, inputs), store_dir or scratch_path(
        spark, "store"
    )
    links = apply_catalogue_backlinks(spark, tables, store_dir)
    links = links.withColumn("authority_id", lit(Authority.GRAPH_ID))
    links = materialize(exported_links(links, tables.catalogue_corpus), "links")
    StoredTable(spark, f"{store_dir}/contested_ids").replace(links.where("contested"))

    def refresh_export(name: str) -> DataFrame:
        key = _EXPORT_KEYS[name]
        export = get_working_copy(
            tables, name, store_dir, ["was_filled", "was_contested"], [key]
        )
        existing = export.read()
        to_backfill = semi_join(
            existing.where("graph_id IS NULL"), links, "catalogue_id"
        )
        affected = join(
            export.read(matching=to_backfill.select(key)), links, "catalogue_id", "left"
        )
        can_backfill = isnull("graph_id") & isnotnull("link")
        updates = {
            "graph_id": coalesce("graph_id", "link"),
            "was_filled": col("was_filled") | can_backfill,
            "was_contested": col("was_contested") | (can_backfill & col("contested")),
        }
        export.upsert(affected.withColumns(updates).select(existing.columns))
        columns = (
            f"string({key}) AS record_id",
            "graph_id",
            "was_contested AS contested",
        )
        return export.read().where("was_filled").selectExpr(*columns).distinct()

    refreshed = run_concurrently(
        spark, *(partial(refresh_export, name) for name in _EXPORT_KEYS)
    )
    return union_with_label("table_name", dict(zip(_EXPORT_KEYS, refreshed)))


def load_refreshed_snapshot(tables: Snapshot, store_dir: str) -> Snapshot:
    """Return the snapshot with the exports written by `refresh_catalogue_exports`."""
    for name, key in _EXPORT_KEYS.items():
        refreshed = StoredTable(tables.spark, f"{store_dir}/{name}", [key]).read()
        tables = tables.having(**{name: refreshed.select(tables.table(name).columns)})
    return tables
