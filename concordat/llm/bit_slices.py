"""Exact top-k inner products on a bit-sliced index (Rinfret, O'Neil and O'Neil 2001).

A block of rows is stored as one bitmap per attribute and bit position. A query's scores are summed
in that form, 64 rows per machine word, and the top rows are found by scanning the sum from its
most significant slice down. Only the top-k scores are decoded to integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    format_string,
    greatest,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    xxhash64,
)

from concordat.llm.steps import materialize_step
from concordat.llm.vectors import (
    select_top_k_hits,
    filter_finite_vectors,
    to_padded_matrix,
)
from concordat.storage.scratch import materialize

# A task searches one block of about this many attribute values for one group of queries. The index
# is shuffled once per group, so groups are only made smaller when cores would otherwise be idle.
BLOCK_VALUES = 1 << 22
GROUP_QUERIES = 4_096

_INDEX_SCHEMA = (
    "block long, ids binary, lowest array<string>, digits int, slices binary"
)
_HITS_SCHEMA = "query_id long, vec_id long, score decimal(20, 0)"

# Quantised components below this limit use int64; larger ones use arbitrary-precision Python ints.
_WORD_LIMIT = 2.0**32


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = 256,
    block_values: int = BLOCK_VALUES,
    group_queries: int = GROUP_QUERIES,
) -> DataFrame:
    """Return each query's top `k` integer inner products: `query_id`, `rank`, `vec_id`, `score`.

    Both tables have `vec_id` and `embedding`, whose components are quantised to `floor(scale * x)`.
    A query never matches its own id, and ties go to the smaller id. Rows are filtered by
    `filter_finite_vectors`, and shorter vectors are zero-padded. Scores are exact at any magnitude,
    and the search fails only if a returned score overflows a long. Other columns are ignored, and
    empty inputs produce no rows.
    """

    def build() -> DataFrame:
        valid_vectors = materialize(filter_finite_vectors(vectors), "vectors")
        valid_queries = materialize(filter_finite_vectors(queries), "queries")
        shape_aggs = count("*"), greatest(F.max(size("embedding")), lit(1))
        n_vectors, vector_dim = valid_vectors.agg(*shape_aggs).first()
        n_queries, query_dim = valid_queries.agg(*shape_aggs).first()
        dimensions = max(vector_dim, query_dim)
        n_cores = valid_vectors.sparkSession.sparkContext.defaultParallelism
        n_blocks = n_vectors * dimensions // block_values + 1
        n_groups = max(n_queries // group_queries, 2 * n_cores // n_blocks) + 1

        index = valid_vectors.withColumn("block", _hash_partition_id(n_blocks)).groupBy(
            "block"
        )
        index = index.applyInArrow(
            lambda block: _index_block(block, dimensions, scale), _INDEX_SCHEMA
        )
        index = materialize(index, "index").withColumn(
            "group", _explode_partition_ids(n_groups)
        )
        valid_queries = valid_queries.withColumn(
            "group", _hash_partition_id(n_groups)
        ).withColumn("block", _explode_partition_ids(n_blocks))
        # Each (block, group) pair is small but CPU-heavy, so set the partition count explicitly.
        n_partitions = min(n_blocks * n_groups, 64 * n_cores)
        index, valid_queries = (
            df.repartition(n_partitions, "block", "group").groupBy("block", "group")
            for df in (index, valid_queries)
        )
        search = partial(_search_block, dimensions, scale, k)
        hits = index.cogroup(valid_queries).applyInArrow(
            lambda block, group: search(block, group), _HITS_SCHEMA
        )
        return select_top_k_hits(hits, k).withColumn("score", _cast_score_to_long())

    return materialize_step(vectors.sparkSession, "top_products", build)


def to_slices(values: np.ndarray) -> np.ndarray:
    """Encode non-negative `values[row, attribute]` as bitmaps `slices[attribute, bit, word]`."""
    n_bits = int(values.max(initial=0)).bit_length()
    by_attribute = values.T.astype(np.min_scalar_type((1 << n_bits) - 1), order="C")
    slices = np.zeros((values.shape[1], n_bits, -(-len(values) // 64)), "<u8")
    for bit in range(n_bits):
        slices[:, bit] = to_bitmap((by_attribute >> bit & 1).astype(bool))
    return slices


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 8), np.uint8)
    packed[..., : -(-flags.shape[-1] // 8)] = np.packbits(
        flags, axis=-1, bitorder="little"
    )
    return packed.view("<u8")


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum each row with non-negative `weights`, returning bit slices, least significant first.

    Bit `d` of an attribute contributes to position `d + s` for each set bit `s` of its weight. Full
    adders reduce each position to one bitmap, three inputs at a time, and carry into the next.
    """
    _, n_bits, n_words = slices.shape
    weight_bits = int(weights.max(initial=0)).bit_length()
    attributes, shifts = np.nonzero(weights[:, None] >> np.arange(weight_bits) & 1)
    sum_slices, carries = [], []
    while carries or len(sum_slices) < n_bits + weight_bits:
        bit_positions = len(sum_slices) - shifts
        in_range = (bit_positions >= 0) & (bit_positions < n_bits)
        addends = np.concatenate(
            [slices[attributes[in_range], bit_positions[in_range]], *carries]
        )
        carries = []
        while len(addends) > 2:
            n_adders = len(addends) // 3
            a, b, c = addends[: 3 * n_adders].reshape(3, n_adders, n_words)
            carry = a & b
            b ^= a
            carry |= np.bitwise_and(b, c, out=a)
            c ^= b
            carries.append(carry)
            addends = addends[2 * n_adders :]
        if len(addends) == 2:
            carries.append(addends[:1] & addends[1:])
        sum_slices.append(np.bitwise_xor.reduce(addends))
    return np.array(sum_slices, "<u8").reshape(-1, n_words)


def select_top_k_rows(
    sum_slices: np.ndarray, eligible: np.ndarray, k: int
) -> np.ndarray:
    """Return indices of the `k` eligible rows with the largest sums. Ties go to the lower index."""
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sum_slices[::-1]:
        candidates = selected | tied & bitmap
        if np.bitwise_count(candidates).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = candidates, tied & ~bitmap
    masks = (
        np.unpackbits(packed.view(np.uint8), bitorder="little")
        for packed in (selected, tied)
    )
    return np.concatenate([np.flatnonzero(mask.view(bool)) for mask in masks])[:k]


def _quantise_vectors(
    table: pa.Table, dimensions: int, scale: float
) -> Iterator[tuple]:
    """Yield sorted ids with their quantised vectors.

    Vectors that reach `_WORD_LIMIT` are yielded separately because they need many bit slices.
    """

    def quantise_exact(x: float) -> int:
        return math.floor(
            x * scale if math.isfinite(x * scale) else Fraction(x) * Fraction(scale)
        )

    table = table.sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    values = to_padded_matrix(table["embedding"], dimensions).astype(float)
    is_oversized = np.abs(values).max(axis=1) / _WORD_LIMIT * abs(scale) >= 1
    if not is_oversized.all():
        yield ids[~is_oversized], np.floor(values[~is_oversized] * scale).astype(
            np.int64
        )
    if is_oversized.any():
        yield ids[is_oversized], np.frompyfunc(quantise_exact, 1, 1)(
            values[is_oversized]
        )


def _cast_score_to_long() -> Column:
    message = "The score of query %d with vector %d overflows a long"
    overflow_error = raise_error(format_string(message, "query_id", "vec_id"))
    return coalesce(col("score").try_cast("long"), overflow_error)


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1).cast("long")))


def _index_block(table: pa.Table, dimensions: int, scale: float) -> pa.Table:
    """Build one index row per `_quantise_vectors` part, with its ids and bit slices.

    Values are stored as offsets from each attribute's minimum.
    """
    parts = []
    for ids, values in _quantise_vectors(table, dimensions, scale):
        min_values = values.min(axis=0)
        values -= min_values
        slices = to_slices(values)
        part = {
            "block": table["block"][0].as_py(),
            "ids": ids.astype("<i8").tobytes(),
            "lowest": list(map(str, min_values)),
            "digits": np.int32(slices.shape[1]),
            "slices": slices.tobytes(),
        }
        parts.append(part)
    return pa.Table.from_pylist(parts)


def _search_block(
    dimensions: int, scale: float, k: int, index: pa.Table, queries: pa.Table
) -> pa.Table:
    hits = {"query_id": [], "vec_id": [], "score": []}
    quantised_queries = [
        query
        for part in _quantise_vectors(queries, dimensions, scale)
        for query in zip(*part)
    ]
    for block in index.to_pylist():
        ids = np.frombuffer(block["ids"], "<i8")
        min_values = np.array(list(map(int, block["lowest"])), object)
        shape = dimensions, block["digits"], -(-len(ids) // 64)
        slices = np.frombuffer(block["slices"], "<u8").reshape(shape)
        # Negative weights use the bitwise complement: the offset from the max representable value.
        slices = np.concatenate([slices, ~slices])
        max_values = min_values + (1 << block["digits"]) - 1
        for query_id, weights in quantised_queries:
            sum_slices = weighted_sum(
                slices, np.concatenate([weights, -weights]).clip(min=0)
            )
            base_score = weights.astype(object) @ np.where(
                weights < 0, max_values, min_values
            )
            for row in select_top_k_rows(
                sum_slices, to_bitmap(ids != query_id), k
            ).tolist():
                set_bits = np.flatnonzero(
                    sum_slices[:, row // 64] >> row % 64 & 1
                ).tolist()
                score = base_score + sum(1 << bit for bit in set_bits)
                hits["query_id"].append(query_id)
                hits["vec_id"].append(ids[row])
                # Clamped scores still overflow a long, so they are either outranked or an error.
                hits["score"].append(min(max(score, -(1 << 64)), 1 << 64))
    types = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.decimal128(20)}
    return pa.table(hits, pa.schema(types))
