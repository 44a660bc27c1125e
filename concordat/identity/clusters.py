"""Cluster identifiers that are linked directly or transitively across the three systems."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    struct,
)

from concordat.extracts.graph import graph_number_links, graph_person_links
from concordat.extracts.register import get_active_numbers
from concordat.functions.text import empty_to_null
from concordat.operators.components import connected_components
from concordat.operators.joins import join, union_by_name
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize

_ID_COLUMNS_BY_KIND = {
    "catalogue": "catalogue_id",
    "graph": "graph_id",
    "number": "reg_no",
}


def _build_node_id(kind: str) -> Column:
    return concat(lit(f"{kind}:"), empty_to_null(_ID_COLUMNS_BY_KIND[kind])).alias(kind)


def _build_register_edges(tables: Snapshot) -> DataFrame:
    """Link each person to one representative number of their item, and vice versa.

    This connects the same identifiers as a cross join of each item's persons and numbers.
    """
    persons = tables.register_persons.where("deleted = 0")
    persons = persons.select(
        "item_id", _build_node_id("catalogue"), _build_node_id("graph")
    )
    numbers = get_active_numbers(tables).select("item_id", _build_node_id("number"))
    number_per_item = numbers.groupBy("item_id").agg(F.min("number").alias("number"))
    person_per_item = persons.groupBy("item_id").agg(
        F.max(struct("catalogue", "graph")).alias("one")
    )
    return union_by_name(
        join(persons, number_per_item, "item_id").drop("item_id"),
        join(numbers, person_per_item, "item_id").select("one.*", "number"),
    )


def identity_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each identifier's cluster, `tangled` if it has multiple catalogue or graph ids."""
    tables = Snapshot.of(spark, inputs)
    direct_links = union_by_name(
        tables.person_export.select(*_ID_COLUMNS_BY_KIND.values()),
        graph_person_links(spark, tables),
        graph_number_links(spark, tables),
    )
    links = materialize(
        union_by_name(
            direct_links.select(*map(_build_node_id, _ID_COLUMNS_BY_KIND)),
            _build_register_edges(tables),
        ),
        "ties",
    )
    edges = links.select(
        coalesce(*_ID_COLUMNS_BY_KIND).alias("a"),
        explode(array(*_ID_COLUMNS_BY_KIND)).alias("b"),
    )
    nodes = edges.where("b IS NOT NULL").selectExpr("b AS node").distinct()
    members = materialize(connected_components(nodes, edges), "members")

    def has_multiple_ids(kind: str) -> Column:
        return count_if(col("node").startswith(f"{kind}:")) > 1

    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"),
        count("*").alias("cluster_size"),
        (has_multiple_ids("catalogue") | has_multiple_ids("graph")).alias("tangled"),
    )
    return join(members, clusters, "component").drop("component")
