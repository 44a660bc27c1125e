"""Compute corpus-wide occurrence counts for the hashed keys of each text.

Texts have hundreds of keys each, nearly all unique, so a row per key would be far larger than the
corpus. Instead, texts are partitioned into shards of bounded size. Each shard pre-aggregates its
key counts and shuffles them, as packed arrays, to hash buckets. Buckets sum the partial counts and
return totals only for keys that occur more than once. Pre-aggregation limits skew: however frequent
a key is, its bucket receives at most one entry for it per shard.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concordat.llm.batches import (
    find_run_boundaries,
    count_by_key,
    iter_text_slices,
    encode_utf8,
)

SHARD_BYTES = 8 << 20

# Maps unsigned 64-bit keys of the current batch of texts to their counts in the corpus.
CountLookup = Callable[[np.ndarray], np.ndarray]

_ROW_BYTES = 128
_PACKED_SCHEMA = "shard long, bucket long, keys binary, counts binary"


def document_key() -> Column:
    """Return an (id, text hash) key that identifies a document even with a null or duplicate id."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("hash")
    )


def map_with_corpus_counts(
    docs: DataFrame,
    extract_keys: Callable[[list[str]], np.ndarray],
    describe: Callable[[list[str], CountLookup], tuple[np.ndarray, dict]],
    output_ddl: str,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Count `extract_keys(texts)` over all documents, then apply `describe` to each batch of texts.

    `describe(texts, lookup_counts)` returns the index of the source text for each output row, and
    the columns declared in `output_ddl`, by name. The result also has the `document_key` as `doc`.

    Keys are truncated for the shuffle, so about one in a thousand collides with another.
    Counts are never underestimated, and every lookup of a key returns the same count.
    """
    rows = docs.select(document_key().alias("doc"), encode_utf8().alias("text"))
    row_bytes = length("text") + _ROW_BYTES
    doc_sizes = rows.groupBy("doc").agg(
        F.sum(row_bytes).alias("all"), F.max(row_bytes).alias("one")
    )
    total_bytes, max_duplicate_bytes = doc_sizes.agg(
        F.sum("all"), F.max(col("all") - col("one"))
    ).first()
    if (max_duplicate_bytes or 0) > shard_bytes:
        # Duplicate rows hash to the same shard and would exceed its size limit.
        rows = rows.distinct()
    num_shards = max(
        (total_bytes or 0) // shard_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    schema = StructType.fromDDL(f"doc struct<doc_id: long, hash: long>, {output_ddl}")

    by_shard = rows.withColumn("shard", pmod(xxhash64("doc"), lit(num_shards))).groupBy(
        "shard"
    )
    partial_counts = by_shard.applyInArrow(
        lambda texts: _count_shard_keys(texts, extract_keys, num_shards), _PACKED_SCHEMA
    )
    corpus_counts = partial_counts.groupBy("bucket").applyInArrow(
        _merge_counts, _PACKED_SCHEMA
    )
    process_shard = partial(
        _describe_shard, describe, num_shards, to_arrow_schema(schema)
    )
    return by_shard.cogroup(corpus_counts.groupBy("shard")).applyInArrow(
        lambda texts, counts: process_shard(texts, counts), schema
    )


def _to_bucketed_keys(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Replace each key's upper 32 bits with its bucket id, so only the lower 32 are sent per key."""
    return ((keys >> 32) * np.uint64(buckets)) >> 32 << 32 | keys & np.uint64(
        0xFFFFFFFF
    )


def _pack(shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Serialize keys and counts into one row per run of entries with the same shard and bucket."""
    buckets = (keys >> 32).astype(np.int64)
    boundaries = find_run_boundaries(shard_ids << 32 | buckets)
    columns = {"shard": shard_ids[boundaries[:-1]], "bucket": buckets[boundaries[:-1]]}
    for name, values in {"keys": keys, "counts": counts.clip(max=0xFFFFFFFF)}.items():
        buffers = map(
            pa.py_buffer, [4 * boundaries.astype(np.int32), values.astype("<u4")]
        )
        columns[name] = pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, [None, *buffers]
        )
    return pa.table(columns)


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys = table["keys"].to_pylist()
    counts = table["counts"].to_pylist()
    keys_per_row = pc.binary_length(table["keys"]).to_numpy() // 4
    buckets = np.repeat(
        table["bucket"].to_numpy().astype(np.uint64) << 32, keys_per_row
    )
    return (
        np.repeat(table["shard"].to_numpy(), keys_per_row),
        buckets | np.frombuffer(b"".join(keys), "<u4"),
        np.frombuffer(b"".join(counts), "<u4"),
    )


def _count_shard_keys(rows: pa.Table, extract_keys: Callable, buckets: int) -> pa.Table:
    key_batches = [
        _to_bucketed_keys(extract_keys(texts), buckets)
        for _, texts in iter_text_slices(rows["text"])
    ]
    keys, counts = count_by_key(np.concatenate(key_batches))
    return _pack(np.full(len(keys), rows["shard"][0].as_py()), keys, counts)


def _merge_counts(tallies: pa.Table) -> pa.Table:
    shard_ids, keys, counts = _unpack(tallies)
    distinct_keys, shards_per_key = count_by_key(keys)
    is_candidate = _build_membership_filter(
        np.concatenate([distinct_keys[shards_per_key > 1], keys[counts > 1]])
    )(keys)
    shard_ids = shard_ids[is_candidate]
    keys = keys[is_candidate]
    counts = counts[is_candidate]
    distinct_keys, totals = count_by_key(keys, counts)
    totals = totals[distinct_keys.searchsorted(keys)]
    return _pack(shard_ids[totals > 1], keys[totals > 1], totals[totals > 1])


def _build_membership_filter(members: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a fast membership test with no false negatives and few false positives."""
    mask = np.uint64((1 << 22) - 1)
    seen = np.zeros(int(mask) + 1, bool)
    seen[(members & mask).view(np.int64)] = True
    return lambda keys: seen.take((keys & mask).view(np.int64))


def _describe_shard(
    describe: Callable,
    buckets: int,
    schema: pa.Schema,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    duplicate_keys, totals = count_by_key(*_unpack(answers)[1:])
    may_be_duplicate = _build_membership_filter(duplicate_keys)

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        keys, counts = _to_bucketed_keys(keys, buckets), np.ones(keys.shape, np.int64)
        is_candidate = may_be_duplicate(keys)
        indices = duplicate_keys.searchsorted(keys[is_candidate]).clip(
            max=len(duplicate_keys) - 1
        )
        counts[is_candidate] = np.where(
            duplicate_keys[indices] == keys[is_candidate], totals[indices], 1
        )
        return counts

    output_tables = []
    for row_slice, texts in iter_text_slices(rows["text"]):
        text_indices, columns = describe(texts, lookup_counts)
        output_tables.append(
            pa.table(
                {"doc": rows["doc"][row_slice].take(text_indices), **columns}, schema
            )
        )
    return pa.concat_tables(output_tables).combine_chunks()
