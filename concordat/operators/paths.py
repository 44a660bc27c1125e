"""Traverse directed graphs to any depth."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit, when

from concordat.functions.expressions import first_matching_label
from concordat.operators.joins import flag_key_exists, semi_join, join, anti_join
from concordat.operators.local_components import descend
from concordat.storage.scratch import (
    materialize,
    materialize_with_count,
    observe_metrics,
)

MAX_LISTED_NODES = 1_000

# Number of edges that a task traverses in memory at a time.
CHUNK_EDGES = 1_000_000


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each connected pair of distinct nodes with its shortest path length as `depth`.

    Expects edges `(source, target)`. Intended for hierarchies, where a node has few ancestors.
    Cycles are allowed. A shortest path of more than d edges starts with one of exactly d edges,
    so only those have to be extended.
    """
    paths = edges.selectExpr("source", "target", "1 AS depth")
    max_depth = 1
    while True:
        pairs = paths.where("source <> target").groupBy("source", "target")
        paths = materialize(pairs.agg(F.min("depth").alias("depth")), "paths")
        frontier = paths.where(f"depth = {max_depth}").selectExpr(
            "source", "target AS via"
        )
        if frontier.isEmpty():
            return paths
        extended = paths
        for _ in range(2):
            suffixes = extended.selectExpr(
                "source AS via", "target", f"depth + {max_depth} AS depth"
            )
            extended = join(frontier, suffixes, "via").drop("via")
            paths = paths.unionByName(extended)
        max_depth *= 3


def filter_to_subtree(
    df: DataFrame,
    column: str,
    edges: DataFrame,
    root: str,
    max_isin_size: int = MAX_LISTED_NODES,
    size: int | None = None,
) -> DataFrame:
    """Return the rows whose `column` is `root` or one of its descendants.

    Up to `max_isin_size` nodes become an `isin` filter that is pushed down to the scan. Larger
    subtrees use a semi join.
    """
    nodes, node_count = find_descendants(edges, root, size)
    if node_count > max_isin_size:
        return join(df, nodes.toDF(column), column, "left_semi")
    return df.where(col(column).isin([node for (node,) in nodes.collect()]))


def find_descendants(
    edges: DataFrame, root: str, size: int | None = None, chunk_edges: int = CHUNK_EDGES
) -> tuple[DataFrame, int]:
    """Return `root` and every `node` with a path to it, along with the node count.

    Expects materialized edges `(source, target)`. Each iteration starts from the frontier and
    traverses as far as possible within each task's chunk. Only unvisited nodes are written, so
    every node is written once and cycles terminate.

    Edges that fit in one chunk need a single iteration at any depth. Otherwise leaf edges, usually
    the majority, are deferred to a final step, and `_compress_paths` is applied to the rest between
    iterations. For a tree, the number of iterations is then logarithmic in its depth, however its
    edges are partitioned. `size` is an upper bound on the number of edges, if known.
    """
    spark = edges.sparkSession
    inner_edges = edges.select("source", "target").dropna()
    size = edges.count() if size is None else size
    if defer_leaves := size > chunk_edges:
        parents = edges.selectExpr("target AS source")
        inner_edges, size = materialize_with_count(
            semi_join(inner_edges, parents, "source"), "inner_edges"
        )
    num_partitions, root_df = math.ceil(size / chunk_edges) or 1, spark.sql(
        "SELECT ? AS node", [root]
    )

    def traverse(flagged_edges: DataFrame) -> DataFrame:
        traverse_chunks = partial(descend, chunk_size=chunk_edges)
        return flagged_edges.coalesce(num_partitions).mapInArrow(
            traverse_chunks, "node string"
        )

    def filter_unvisited(nodes: DataFrame) -> DataFrame:
        return join(
            nodes.toDF("node").dropna().distinct(), visited, "node", "left_anti"
        )

    discovered = traverse(inner_edges.withColumn("is_entry", col("target") == root))
    visited, visited_count, visited_files, can_compress = root_df, 1, [], True
    while True:
        discovered = (
            discovered.where(col("node") != root)
            if num_partitions == 1
            else filter_unvisited(discovered)
        )
        frontier, new_count = materialize_with_count(discovered, "reached")
        visited_count = visited_count + new_count
        visited_files = [*visited_files, *frontier.inputFiles()]
        visited = root_df.union(
            spark.read.schema(frontier.schema).parquet(*visited_files)
        )
        if num_partitions == 1 or not new_count:
            break
        if can_compress:
            inner_edges, size, can_compress = _compress_paths(inner_edges, visited)
            num_partitions = math.ceil(size / chunk_edges) or 1
        discovered = traverse(
            flag_key_exists(
                inner_edges, frontier.toDF("target"), "target", into="is_entry"
            )
        )
    if defer_leaves:
        children = join(edges, visited.toDF("target"), "target", "left_semi").select(
            "source"
        )
        leaves, new_count = materialize_with_count(
            filter_unvisited(children), "reached"
        )
        return visited.union(leaves), visited_count + new_count
    return visited, visited_count


def _compress_paths(
    edges: DataFrame, visited: DataFrame
) -> tuple[DataFrame, int, bool]:
    """Return the compressed edges of unvisited nodes, their count, and whether any was redirected.

    A node with a single parent is reachable if and only if that parent is, so its children can
    point to the parent instead. This adds no edges, and converging branches are deduplicated.
    """
    remaining_edges = anti_join(
        edges.where("source <> target"), visited.toDF("source"), "source"
    )
    parents = remaining_edges.groupBy("source").agg(F.min("target"), F.max("target"))
    single_parent_nodes = (
        parents.toDF("target", "onward", "last").where("onward = last").drop("last")
    )
    redirected = join(
        remaining_edges, single_parent_nodes, "target", "left"
    ).selectExpr(
        "source", "coalesce(onward, target) AS target", "onward IS NOT NULL AS skips"
    )
    deduplicated = redirected.groupBy("source", "target").agg(
        F.max("skips").alias("skips")
    )
    deduplicated, metrics = observe_metrics(
        deduplicated, size=count("*"), skipping=count_if("skips")
    )
    compressed = materialize(deduplicated.drop("skips"), "inner_edges")
    return compressed, metrics.get["size"], metrics.get["skipping"] > 0


def resolve_pointer_chains(nodes: DataFrame) -> DataFrame:
    """Resolve each node that has a target to the end of its chain, using pointer jumping.

    Expects one row `(node, target)` per node. Returns `node`, `status`, `target` and `hops`. The
    status is `resolved` if the chain ends at a node without a target, `dangling` if it ends at an
    unknown node, or `cycle`. `target` and `hops` are null unless the chain is resolved.
    """
    targets = nodes.selectExpr("node AS target", "target IS NULL AS is_end")
    status = first_matching_label(
        {"dangling": isnull("is_end"), "resolved": col("is_end")}
    )
    chains = join(nodes.where("target IS NOT NULL"), targets, "target", "left").select(
        "node", status.alias("status"), "target", lit(1).cast("long").alias("hops")
    )
    previous_pending_count = None
    while True:
        chains = materialize(chains, "chains")
        pending = chains.where("status IS NULL")
        pending_count = pending.count()
        # Each iteration completes at least the pending chain closest to its end, so an unchanged
        # count means that only cycles remain.
        if pending_count in (0, previous_pending_count):
            break
        previous_pending_count = pending_count
        advanced = join(
            pending.selectExpr("node", "target AS via", "hops AS hops_to_via"),
            chains.withColumnRenamed("node", "via"),
            "via",
        ).selectExpr("node", "status", "target", "hops_to_via + hops AS hops")
        chains = chains.where("status IS NOT NULL").unionByName(advanced)

    is_resolved = col("status") == "resolved"
    return chains.select(
        "node",
        coalesce("status", lit("cycle")).alias("status"),
        when(is_resolved, col("target")).alias("target"),
        when(is_resolved, col("hops")).alias("hops"),
    )
