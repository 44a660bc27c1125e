"""Executor-side helpers for `components` and `paths` that process edges in bounded chunks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def propose_parents(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its connected component within each chunk.

    Expects edges `(a, b, a_rank, b_rank)`.
    """
    return map(_find_local_components, _iter_chunks(batches, chunk_size))


def descend(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sources of entry edges and their descendants within each chunk, as `node`.

    Expects edges `(source, target, is_entry)`.
    """
    for edges in _iter_chunks(batches, chunk_size):
        if not edges["is_entry"].true_count:
            continue
        endpoints = pa.concat_arrays(
            [edges["source"], edges["target"]]
        ).dictionary_encode()
        sources, targets = endpoints.indices.to_numpy().reshape(2, -1)
        children = sources[np.argsort(targets)].tolist()
        offsets = [
            0,
            *np.cumsum(
                np.bincount(targets, minlength=len(endpoints.dictionary))
            ).tolist(),
        ]
        visited = set()
        stack = sources[edges["is_entry"].to_numpy(zero_copy_only=False)].tolist()
        while stack:
            if (node := stack.pop()) not in visited:
                visited.add(node)
                stack += children[offsets[node] : offsets[node + 1]]
        yield pa.record_batch({"node": endpoints.dictionary.take(list(visited))})


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= chunk_size:
            yield pa.concat_batches(chunk)
            chunk, num_edges = [], 0
    if num_edges:
        yield pa.concat_batches(chunk)


def _find_local_components(edges: pa.RecordBatch) -> pa.RecordBatch:
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)

    # Union-find: link each root to its lowest adjacent root and compress paths, until both
    # endpoints of every edge share a root.
    root = np.arange(len(ranks))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while ((grandparent := root[root]) != root).any():
            root = grandparent

    nodes = endpoints.dictionary.take(rank_order)
    columns = [nodes, nodes.take(root), pa.array(ranks[rank_order][root])]
    return pa.record_batch(columns, names=["node", "parent", "rank"])
