"""Approximate nearest neighbour search using multiple shifted Hilbert curves.

Based on Liao, Lopez and Leutenegger (2001). For each curve, unit vectors are projected to a few
dimensions, shifted and sorted by Hilbert key. Similar vectors tend to be close in at least one
ordering, so each query is compared with a window of entries around it on every curve. The top hits
from all windows are merged and reranked by exact cosine similarity.

The required search radius depends on the data: small for clustered vectors, a large fraction of the
table for random noise. It is therefore calibrated against brute-force search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, exists, expr, lit, xxhash64

from concordat.llm.steps import materialize_step
from concordat.llm.vectors import (
    select_top_k_hits,
    filter_finite_vectors,
    to_padded_matrix,
)
from concordat.operators.joins import join
from concordat.operators.ordering import top_n_per_group, number_rows
from concordat.storage.scratch import materialize

AXES = 15
AXIS_BITS = 4
MAX_SHIFT = 0.25
MIN_SEARCH_RADIUS = 64

# Each task compares the candidates in one block of a curve with the queries in one range of it.
BLOCK_ROWS = 4_096
BLOCKS_PER_RANGE = 16

_HITS_SCHEMA = "query_id long, vec_id long, score double"
_SCORES_PER_BATCH = 1 << 20

log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    curves: int = 16,
    recall: float = 0.96,
    calibration_queries: int = 256,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find each query's approximate `k` nearest neighbours by cosine similarity.

    Both inputs need `vec_id` and `embedding`. The result has `query_id`, `rank`, `vec_id`, `score`
    and `reach`. Every row is indexed, and a query never matches its own id. `reach` is the search
    radius, calibrated to achieve the target `recall` on a seeded sample of at most
    `calibration_queries` queries.

    Ties go to the smaller id. Rows are cleaned by `filter_finite_vectors`, zero and empty vectors
    are dropped, and shorter vectors are zero-padded. Other columns are ignored, and empty inputs
    produce an empty result.
    """

    def build() -> DataFrame:
        # Only the first k + 1 duplicates of a vector can match. Duplicate queries share one search.
        valid_queries = materialize(_filter_nonzero_vectors(queries), "queries")
        unique_queries = valid_queries.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id")
        )
        candidates = top_n_per_group(
            _filter_nonzero_vectors(vectors), ["embedding"], ["vec_id"], k + 1, "copy"
        )
        points = candidates.selectExpr("false AS is_query", "vec_id", "embedding")
        points = points.union(unique_queries.selectExpr("true", "vec_id", "embedding"))
        points = materialize(points, "points")
        dimensions = points.agg(F.max(F.size("embedding"))).first()[0] or 1

        curve_keys = points.mapInArrow(
            partial(_compute_curve_keys, curves, dimensions, seed),
            "curve int, key long, is_query boolean, vec_id long",
        )
        sort_columns = ["key", "vec_id", "is_query"]
        positions = number_rows(curve_keys, [], ["curve", *sort_columns], "place").drop(
            "key"
        )
        positions = materialize(positions, "places")
        ground_truth = _find_exact_neighbours(
            points, dimensions, k, calibration_queries, seed
        )
        reach = _radius_for_recall(recall, ground_truth, positions)

        hits = _search_windows(points, positions, reach, dimensions, k + 1, block_rows)
        hits = select_top_k_hits(hits.distinct(), k + 1).withColumnRenamed(
            "query_id", "search_id"
        )
        query_mapping = join(
            valid_queries,
            unique_queries.withColumnRenamed("vec_id", "search_id"),
            "embedding",
        )
        hits = join(
            query_mapping.selectExpr("vec_id AS query_id", "search_id"),
            hits,
            "search_id",
        )
        return select_top_k_hits(hits.where("query_id <> vec_id"), k).withColumn(
            "reach", lit(reach)
        )

    return materialize_step(vectors.sparkSession, "neighbours", build)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index of each row of grid coordinates (Skilling 2004)."""
    axes = cells.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            # If this bit is set, invert the first axis's low bits; otherwise swap the axes' low bits.
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    keys, parity = np.zeros((2, len(cells)), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df.where(exists("embedding", lambda x: x != 0)))


def _scale_vectors(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two to prevent overflow, and return the vectors and norms."""
    matrix = to_padded_matrix(column, dimensions).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(axis=1))


def _compute_curve_keys(
    curves: int, dimensions: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(seed)
    n_axes = min(AXES, dimensions)
    projections = np.linalg.qr(rng.normal(size=(curves, dimensions, n_axes)))[0]
    shifts = rng.uniform(0, MAX_SHIFT, (curves, n_axes))
    for batch in batches:
        vectors, norms = _scale_vectors(batch["embedding"], dimensions)
        normalized = vectors * (np.sqrt(dimensions) / norms[:, None])
        for curve, (projection, shift) in enumerate(zip(projections, shifts)):
            # Projections are roughly standard normal, so this spreads them evenly over the grid.
            uniform = 0.5 + 0.5 * np.tanh(0.85 * normalized @ projection)
            cells = (uniform + shift) / (1 + MAX_SHIFT) * (1 << AXIS_BITS)
            keys = [
                np.full(len(vectors), curve, np.int32),
                hilbert_keys(cells, AXIS_BITS),
            ]
            names = ["curve", "key", "is_query", "vec_id"]
            yield pa.record_batch([*keys, batch["is_query"], batch["vec_id"]], names)


def _find_top_k(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return the top `k` candidates for each query by cosine similarity."""
    hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(queries) and len(candidates):
        (vectors, norms), ids = (
            _scale_vectors(candidates["embedding"], dimensions),
            candidates["vec_id"],
        )
        for batch in queries.to_batches(_SCORES_PER_BATCH // len(vectors) + 1):
            query_vectors, query_norms = _scale_vectors(batch["embedding"], dimensions)
            approx_scores = query_vectors @ vectors.T / norms / query_norms[:, None]
            cutoff = np.partition(approx_scores, -min(k, len(vectors)))[
                :, -min(k, len(vectors))
            ]
            query_idx, vec_idx = np.nonzero(approx_scores >= cutoff[:, None] - 1e-9)
            # Rescore with a row-wise sum, since matrix product rounding varies between tiles.
            scores = (query_vectors[query_idx] * vectors[vec_idx]).sum(axis=1) / (
                query_norms[query_idx] * norms[vec_idx]
            )
            hit_ids = ids.to_numpy()[vec_idx]
            best = np.lexsort((hit_ids, -scores, query_idx))
            best = best[np.arange(len(best)) - query_idx.searchsorted(query_idx) < k]
            hits.append(
                (
                    batch["vec_id"].to_numpy()[query_idx[best]],
                    hit_ids[best],
                    scores[best],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*hits))), ["query_id", "vec_id", "score"]
    )


def _find_exact_neighbours(
    points: DataFrame, dimensions: int, k: int, max_queries: int, seed: int
) -> DataFrame:
    """Compute ground-truth neighbours by brute force for a bounded sample of the queries."""
    sample_df = (
        points.where("is_query")
        .orderBy(xxhash64(lit(seed), "vec_id"))
        .limit(max_queries)
    )
    sample = points.sparkSession.sparkContext.broadcast(sample_df.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k(
                sample.value, pa.table(batch), dimensions, k + 1
            ).to_batches()

    hits = points.where("NOT is_query").mapInArrow(scan_partition, _HITS_SCHEMA)
    return materialize(select_top_k_hits(hits.where("query_id <> vec_id"), k), "truth")


def _radius_for_recall(
    recall: float, ground_truth: DataFrame, positions: DataFrame
) -> int:
    """Return the smallest allowed radius that achieves `recall` over all curves combined."""
    # Both broadcasts hold at most `calibration_queries * k` rows per curve.
    query_positions = positions.where("is_query").selectExpr(
        "vec_id AS query_id", "curve", "place AS origin"
    )
    origins = query_positions.join(broadcast(ground_truth), "query_id")
    pairs = positions.where("NOT is_query").join(
        broadcast(origins), ["vec_id", "curve"]
    )
    gaps = pairs.groupBy("query_id", "vec_id").agg(
        expr("min(abs(place - origin)) AS gap")
    )
    gaps = gaps.toArrow()["gap"].to_numpy()
    if not len(gaps):
        return MIN_SEARCH_RADIUS
    reach = max(
        int(np.quantile(gaps, recall, method="inverted_cdf")), MIN_SEARCH_RADIUS
    )
    log.info(
        "A reach of %d finds %.1f%% of the sample", reach, 100 * np.mean(gaps <= reach)
    )
    return reach


def _search_windows(
    points: DataFrame,
    positions: DataFrame,
    reach: int,
    dimensions: int,
    k: int,
    block_rows: int,
) -> DataFrame:
    def assign_buckets(size: int, replicate_if: str) -> Column:
        """Assign a row to its own bucket, or to all buckets in its window if `replicate_if` holds."""
        span = f"if({replicate_if}, {reach}, 0)"
        first = f"greatest(place - {span}, 0) DIV {size}"
        last = f"(place + {span}) DIV {size}"
        return expr(f"explode(sequence({first}, {last}))")

    def search_tile(tile: pa.Table) -> pa.Table:
        is_query = tile["is_query"].to_numpy()
        return _find_top_k(tile.filter(is_query), tile.filter(~is_query), dimensions, k)

    entries = positions.join(points, ["is_query", "vec_id"])
    entries = entries.withColumn(
        "block", assign_buckets(min(block_rows, reach), "is_query")
    )
    entries = entries.withColumn(
        "stretch", assign_buckets(block_rows * BLOCKS_PER_RANGE, "NOT is_query")
    )
    return (
        entries.drop("place")
        .groupBy("curve", "block", "stretch")
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
