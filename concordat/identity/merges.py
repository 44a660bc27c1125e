"""Resolve merged catalogue items and find records that still reference their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from concordat.extracts.catalogue import rank_public_ids
from concordat.extracts.graph import graph_person_links
from concordat.functions.text import is_non_empty
from concordat.operators.joins import join, skew_safe_join, union_with_label
from concordat.operators.paths import resolve_pointer_chains
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize


def resolve_merge_chains(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve each merged item to its surviving item, unless its chain is dangling or cyclic."""
    items = Snapshot.of(spark, inputs).catalogue_items
    chains = resolve_pointer_chains(
        items.selectExpr("item_id AS node", "merged_into_id AS target")
    )
    return chains.selectExpr(
        "node AS item_id", "status", "target AS final_item_id", "int(hops) AS hops"
    )


def repair_retired_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return register and graph records that reference a merged item, with the surviving id."""
    tables = Snapshot.of(spark, inputs)
    merged_items = resolve_merge_chains(spark, tables).where("status = 'resolved'")
    public_ids = tables.catalogue_corpus.where(is_non_empty("id_public"))
    retired_ids = join(public_ids, merged_items, "item_id").selectExpr(
        "id_public AS old_id", "final_item_id"
    )
    surviving_ids = (
        rank_public_ids(tables.catalogue_corpus)
        .groupBy(col("item_id").alias("final_item_id"))
        .agg(F.min(struct("preference", "id_public"))["id_public"].alias("new_id"))
    )
    redirects = join(retired_ids.distinct(), surviving_ids, "final_item_id", "left")

    persons = tables.register_persons.where("deleted = 0")
    references_by_source = {
        "register": persons.selectExpr(
            "string(register_id) AS holder_id", "catalogue_id"
        ),
        "graph": graph_person_links(spark, tables).withColumnRenamed(
            "graph_id", "holder_id"
        ),
    }
    references = union_with_label(
        "holder_kind", references_by_source
    ).withColumnRenamed("catalogue_id", "old_id")
    changed_ids = materialize(redirects.where("NOT old_id <=> new_id"), "redirects")
    return skew_safe_join(references, changed_ids, "old_id")
