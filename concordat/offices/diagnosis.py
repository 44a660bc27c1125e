"""Diagnose failed diocese lookups and identify the single graph edit that would fix each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    isnotnull,
    posexplode,
    when,
)

from concordat.extracts.graph import diocese_items, get_diocese_triples, has_predicate
from concordat.functions.expressions import first_matching_label
from concordat.offices.export import deduplicate_offices
from concordat.offices.places import attach_dioceses, lacks_diocese, resolve_dioceses
from concordat.operators.joins import flag_key_exists, join
from concordat.operators.sieve import apply_bloom_filter
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop

_DIOCESE_COLUMNS = ["diocese_id", "diocese"]

# Causes that can be fixed by editing a single item, in priority order.
_REPAIR_TYPES = ("label_missing", "class_missing", "alias_missing")


def diagnose_missing_dioceses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each diocese that blocks offices, with its `cause` and the item to edit, `repair_qid`.

    An item matches if it has the diocese's id, or its name as a label or alias in any language. The
    cause is `label_missing` if a matching item is a diocese but was not found by German or English
    label, and `class_missing` if it is not classed as a diocese. It is `alias_missing` if other
    offices with the same diocese name resolved by id. Otherwise it is `not_in_graph`, or
    `not_in_catalogue` if both id and name are null. If several items match, the minimum id is used.
    """
    tables = Snapshot.of(spark, inputs)
    export = tables.office_export
    graph = tables.graph_for("dioceses")
    dioceses = materialize(diocese_items(graph), "diocese_items")
    resolved = resolve_dioceses(export, get_diocese_triples(graph, dioceses))
    offices = deduplicate_offices(export, "role_name", "role_group", *_DIOCESE_COLUMNS)
    blocked = attach_dioceses(offices, resolved).where(lacks_diocese())
    missing = materialize(
        blocked.groupBy(*_DIOCESE_COLUMNS).agg(count("*").alias("offices")), "missing"
    )

    lookup_keys = missing.select(
        "*", posexplode(array(*_DIOCESE_COLUMNS)).alias("is_name", "obj")
    )
    matches = _find_matching_items(tables.graph_triples, lookup_keys, dioceses)
    repair_candidates = (
        join(lookup_keys, matches, ["is_name", "obj"], "left")
        .groupBy(missing.columns)
        .agg(*(F.min(cause).alias(cause) for cause in _REPAIR_TYPES[:2]))
    )
    resolved_by_name = resolved.groupBy("diocese").agg(
        F.min("diocese_qid").alias("alias_missing")
    )
    causes = {"not_in_catalogue": coalesce(*_DIOCESE_COLUMNS).isNull()}
    causes |= {cause: isnotnull(cause) for cause in _REPAIR_TYPES}
    return join(repair_candidates, resolved_by_name, "diocese", "left").select(
        *missing.columns,
        first_matching_label(causes, "not_in_graph").alias("cause"),
        coalesce(*_REPAIR_TYPES).alias("repair_qid"),
    )


def _find_matching_items(
    triples: DataFrame, lookup_keys: DataFrame, dioceses: DataFrame
) -> DataFrame:
    """For each lookup id or name, return the minimum matching diocese QID and item QID."""
    candidate_triples = apply_bloom_filter(
        triples.where(has_predicate(Prop.CATALOGUE_ID, Prop.LABEL, Prop.ALIAS)),
        lookup_keys,
        "obj",
    )
    is_name = has_predicate(Prop.LABEL, Prop.ALIAS).cast("int").alias("is_name")
    candidate_items = flag_key_exists(
        candidate_triples.select("subj", is_name, "obj"),
        dioceses,
        "subj",
        into="is_diocese",
    )
    return candidate_items.groupBy("is_name", "obj").agg(
        F.min(when(col("is_diocese"), col("subj"))).alias("label_missing"),
        F.min("subj").alias("class_missing"),
    )
