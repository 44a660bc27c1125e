"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration relabels every node with the node of lowest random rank that it is known to be
connected to, then drops the resulting self-loops. The graph shrinks by a constant factor per
iteration regardless of its diameter. Each task first connects the edges in its own partition,
like a map-side combiner, so no step collects all neighbours of a high-degree node.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    xxhash64,
)

from concordat.operators.joins import join
from concordat.operators.local_components import propose_parents
from concordat.storage.scratch import materialize

EDGES_PER_CHUNK = 250_000


def _relabel_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in "ab":
        joined = join(edges, parents.withColumnRenamed("node", endpoint), endpoint)
        edges = joined.withColumn(endpoint, col("parent")).drop("parent")
    return edges


def _iter_contractions(edges: DataFrame, chunk_size: int) -> Iterator[DataFrame]:
    """Yield each iteration's `(node, parent)` mapping until no edges remain."""
    for seed in count():
        canonical_edges = edges.where("a <> b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges = materialize(canonical_edges.distinct(), "edges")
        edge_count = edges.count()
        if not edge_count:
            return
        # Coalesce the small files of the shrinking graph: full chunks contract more per iteration.
        chunks = edges.coalesce(edge_count // chunk_size + 1)
        ranked = chunks.withColumns(
            {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        candidate_parents = ranked.mapInArrow(
            lambda batches: propose_parents(batches, chunk_size),
            "node long, parent long, rank long",
        )
        parents = candidate_parents.groupBy("node").agg(
            min_by("parent", "rank").alias("parent")
        )
        parents = materialize(parents, "parents")
        yield parents
        edges = _relabel_edges(edges, parents)


def connected_components(
    nodes: DataFrame, edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a `component` id to each `node`, given the undirected edges `(a, b)`.

    Component ids are arbitrary. Nodes get numeric ids first, so iterations shuffle only integers.
    """
    indexed_nodes = materialize(
        nodes.withColumn("parent", monotonically_increasing_id()), "nodes"
    )
    levels = [
        indexed_nodes,
        *_iter_contractions(
            _relabel_edges(edges.where("a <> b"), indexed_nodes), chunk_size
        ),
    ]
    # Compose the mappings in reverse order so that the large tables are joined only once.
    labelled = levels.pop()
    for level in reversed(levels):
        roots = labelled.selectExpr("node AS parent", "parent AS root")
        labelled = join(level, roots, "parent", "left")
        labelled = labelled.withColumn("parent", coalesce("root", "parent")).drop(
            "root"
        )
    return labelled.withColumnRenamed("parent", "component")
