"""Find pairs of texts with similar sets of trigrams, without comparing all pairs.

MinHash LSH (Broder 1997) assigns similar texts to the same buckets. A hot bucket, which a common
given name can cause, is not capped but split further by prefix filtering (Chaudhuri, Ganti and
Kaushik 2006), which loses no pairs. Every candidate's similarity is computed exactly.

Most bucket collisions are false positives, and their share grows with the number of texts. Each
text is therefore shuffled as an id and a sketch, each bit of which is the parity of one class of
its trigrams. The Hamming distance of two sketches is a lower bound on the number of trigrams in
which the texts differ, so dissimilar pairs are pruned within the bucket before they become rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_union,
    ceil,
    col,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    size,
    transform,
    xxhash64,
)

from concordat.functions.expressions import evaluate_once
from concordat.operators.joins import join, join_without_broadcast, union_by_name
from concordat.storage.scratch import materialize, materialize_with_count

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES_PER_BAND = 6
TEXTS_PER_TASK = 200_000
ENTRIES_PER_PARTITION = 500_000

# Up to this size, comparing all sketches of a bucket costs less than splitting it.
HOT_BUCKET_THRESHOLD = 16_384

# Hot buckets are detected from a sample in which a bucket at the threshold has about this many
# texts. Only the largest hot buckets are split; the rest are compared in full.
_SAMPLED_TEXTS = 32
_MAX_HOT_BUCKETS = 100_000

_ENTRY_DTYPE = np.dtype(
    [("bucket", "<i8"), ("id", "<i8"), ("sketch", "<u8", 2), ("size", "<i4")]
)
_CACHED_ENTRIES = 1 << 14


def trigrams(text_col: str) -> Column:
    """Return the distinct substrings of three code points."""
    return array_distinct(regexp_extract_all(text_col, lit("(?s)(?=(...))."), 1))


def _gram_hashes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened trigram hashes and the start offset of each text."""
    hashes = batch["hashes"]
    return hashes.values.to_numpy().view(np.uint64), hashes.offsets.to_numpy()[:-1]


def _compute_lsh_buckets(batch: pa.RecordBatch, multipliers: np.ndarray) -> np.ndarray:
    """Compute one bucket per band and text. NumPy does this many times faster than SQL lambdas."""
    hashes, offsets = _gram_hashes(batch)
    buckets = np.zeros((len(multipliers), batch.num_rows), np.uint64)
    for (band, _), multiplier in np.ndenumerate(multipliers):
        buckets[band] += np.minimum.reduceat(hashes * multiplier, offsets) * multiplier
    return buckets.view(np.int64)


def _find_hot_buckets(
    texts: DataFrame, multipliers: np.ndarray, crowded: int
) -> list[int]:
    """Return the buckets estimated from a sample to hold more than `crowded` texts."""

    def iter_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"bucket": _compute_lsh_buckets(batch, multipliers).ravel()}
            )

    fraction = min(_SAMPLED_TEXTS / max(crowded, 1), 1.0)
    sample = (
        texts.sample(fraction, seed=0)
        .select(_trigram_hashes_column())
        .mapInArrow(iter_buckets, "bucket long")
    )
    bucket_sizes = (
        sample.groupBy("bucket").count().where(col("count") > crowded * fraction)
    )
    return [
        row.bucket
        for row in bucket_sizes.orderBy(desc("count")).limit(_MAX_HOT_BUCKETS).collect()
    ]


def _trigram_hashes_column() -> Column:
    return transform(trigrams("text"), lambda gram: xxhash64(gram)).alias("hashes")


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _partition_entries(
    multipliers: np.ndarray,
    parts: int,
    crowded: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield serialized `entries` for each `part`. Hot buckets get one negative `part` per batch."""
    for batch in batches:
        (hashes, offsets), ids = _gram_hashes(batch), batch["id"].to_numpy()
        bits = np.uint64(1) << (np.stack([hashes, hashes >> 6], axis=1) & 63)
        entries = np.empty((len(multipliers), len(ids)), _ENTRY_DTYPE)
        entries["bucket"], entries["id"] = _compute_lsh_buckets(batch, multipliers), ids
        entries["sketch"] = np.bitwise_xor.reduceat(bits, offsets)
        entries["size"] = np.diff(offsets, append=len(hashes))
        buckets = entries["bucket"].ravel()
        partition_ids = np.where(
            np.isin(buckets, np.array(crowded, np.int64)), ~ids[0], buckets % parts
        )
        order = np.argsort(partition_ids)
        entries, boundaries = entries.take(order), _find_run_boundaries(
            partition_ids[order]
        )
        serialized = [
            entries[start:stop].tobytes() for start, stop in pairwise(boundaries)
        ]
        yield pa.record_batch(
            {"part": partition_ids[order[boundaries[:-1]]], "entries": serialized}
        )


def _find_partition_candidates(partition: pa.Table, max_diff_ratio: float) -> pa.Table:
    """Return a partition's candidate pairs `(id, other)`, or `(id, bucket)` for hot buckets."""
    entries = np.frombuffer(b"".join(partition["entries"].to_pylist()), _ENTRY_DTYPE)
    if partition["part"][0].as_py() < 0:
        nulls = pa.nulls(len(entries), pa.int64())
        return pa.table(
            {"id": entries["id"], "other": nulls, "bucket": entries["bucket"]}
        )
    order = np.argsort(entries["bucket"])
    bucket_sizes = np.diff(_find_run_boundaries(entries["bucket"][order]))
    bucket_sizes = np.repeat(bucket_sizes, bucket_sizes)
    # Process buckets of similar size together, in chunks that fit the CPU cache.
    size_order = np.flatnonzero(bucket_sizes > 1)[
        np.argsort(bucket_sizes[bucket_sizes > 1], kind="stable")
    ]
    entries = entries.take(order[size_order])
    bucket_sizes = bucket_sizes[size_order]
    boundaries = _find_run_boundaries(entries["bucket"])
    candidates = [np.empty((2, 0), np.int64)]
    chunk_ids = boundaries[:-1] // _CACHED_ENTRIES + np.log2(
        bucket_sizes[boundaries[:-1]]
    ).astype(np.int64)
    for start, stop in pairwise(boundaries[_find_run_boundaries(chunk_ids)]):
        candidates += _iter_close_pairs(
            entries[start:stop], bucket_sizes[stop - 1], max_diff_ratio
        )
    ids, other_ids = np.sort(np.hstack(candidates), axis=0)
    return pa.table(
        {"id": ids, "other": other_ids, "bucket": pa.nulls(len(ids), pa.int64())}
    )


def _iter_close_pairs(
    entries: np.ndarray, max_bucket_size: int, max_diff_ratio: float
) -> Iterator[np.ndarray]:
    """Yield the id pairs that share a bucket and have similar sketches.

    The Hamming distance may be at most `max_diff_ratio` times the pair's combined trigram count.
    """
    buckets = entries["bucket"]
    ids = entries["id"]
    gram_counts = entries["size"]
    first_words, second_words = entries["sketch"].T.copy()
    # Upper bound on the allowed distance, given the largest text that could still match.
    max_distance = (
        (gram_counts * 2 * max_diff_ratio / max(1 - max_diff_ratio, 1e-9))
        .clip(0, 64)
        .astype(np.uint8)
    )
    for step in range(1, max_bucket_size):
        distance = np.bitwise_count(first_words[:-step] ^ first_words[step:])
        if len(left_idx := np.flatnonzero(distance <= max_distance[:-step])):
            right_idx = left_idx + step
            distance = np.maximum(
                distance[left_idx],
                np.bitwise_count(second_words[left_idx] ^ second_words[right_idx]),
            )
            is_close = distance <= max_diff_ratio * (
                gram_counts[left_idx] + gram_counts[right_idx]
            )
            left_idx = left_idx[is_close & (buckets[left_idx] == buckets[right_idx])]
            yield np.array([ids[left_idx], ids[left_idx + step]])


def _find_hot_bucket_pairs(
    members: DataFrame, threshold: float, max_diff_ratio: float
) -> DataFrame:
    """Return the candidate pairs `text_a < text_b` among the members of hot buckets."""
    sketch = "aggregate(hashes, 0L, (bits, gram) -> bits ^ shiftleft(1L, int(gram & 63))) AS sketch"
    blocks = _split_by_rare_grams(members, threshold).select(
        "*", _trigram_hashes_column()
    )
    blocks = blocks.selectExpr("bucket", "text", "size(hashes) AS size", sketch)
    blocks = materialize(blocks, "blocks")
    sides = (
        blocks.toDF("bucket", f"text_{s}", f"size_{s}", f"sketch_{s}") for s in "ab"
    )
    is_close = (
        f"bit_count(sketch_a ^ sketch_b) <= {max_diff_ratio}D * (size_a + size_b)"
    )
    pairs = join_without_broadcast(*sides, "bucket").where(
        f"{is_close} AND text_a < text_b"
    )
    return pairs.select("text_a", "text_b")


def _split_by_rare_grams(members: DataFrame, threshold: float) -> DataFrame:
    """Split buckets by prefix filtering: similar texts must share one of their rarest trigrams."""
    grams = members.withColumn("grams", trigrams("text")).select(
        "bucket", "text", size("grams").alias("size"), explode("grams").alias("gram")
    )
    grams_with_counts = join_without_broadcast(
        grams, grams.groupBy("bucket", "gram").count(), ["bucket", "gram"]
    )
    rarity_rank = row_number().over(
        Window.partitionBy("bucket", "text").orderBy("count", "gram")
    )
    min_overlap = ceil(col("size") * threshold - 1e-9)
    flagged_grams = grams_with_counts.withColumn(
        "is_rare", rarity_rank <= col("size") - min_overlap + 1
    )
    return flagged_grams.where("is_rare AND count > 1").select(
        "text", xxhash64("bucket", "gram").alias("bucket")
    )


def find_similar_texts(
    texts: DataFrame,
    threshold: float,
    false_negative_rate: float = 0.02,
    crowded: int = HOT_BUCKET_THRESHOLD,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return pairs `text_a < text_b` of distinct `text` values with `similarity >= threshold`.

    Similarity is the Jaccard index of the trigrams. A pair exactly at the threshold is missed
    with probability `false_negative_rate`, and a more similar one less often, regardless of the
    other texts. Raising `hashes_per_band` costs more hashing but reduces false positive
    collisions, which pays off on large tables.
    """
    texts = texts.where(length("text") >= 3)
    texts_with_ids = texts.select(monotonically_increasing_id().alias("id"), "text")
    texts, num_texts = materialize_with_count(texts_with_ids, "texts")
    num_bands = math.ceil(
        math.log(false_negative_rate)
        / math.log(1 - min(threshold, 0.99) ** hashes_per_band)
    )
    shape = (num_bands, hashes_per_band)
    multipliers = (
        np.random.default_rng(0).integers(2**64, size=shape, dtype=np.uint64) | 1
    )
    # The symmetric difference of two similar trigram sets is at most this fraction of their
    # summed sizes.
    max_diff_ratio = (1 - threshold) / (1 + threshold) + 1e-9

    # Hashing costs far more than the data size suggests, so partitions are sized by row count.
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    hashed = texts.repartition(max(parallelism, num_texts // TEXTS_PER_TASK)).select(
        "id", _trigram_hashes_column()
    )
    num_partitions = max(parallelism, num_texts * num_bands // ENTRIES_PER_PARTITION)
    hot_buckets = (
        _find_hot_buckets(texts, multipliers, crowded) if num_texts > crowded else []
    )
    entries = hashed.mapInArrow(
        partial(_partition_entries, multipliers, num_partitions, hot_buckets),
        "part long, entries binary",
    )
    by_partition = entries.repartition(num_partitions, "part").groupBy("part")
    candidates = by_partition.applyInArrow(
        lambda partition: _find_partition_candidates(partition, max_diff_ratio),
        "id long, other long, bucket long",
    )
    candidates = materialize(candidates, "met")

    pairs = candidates.select("id", "other").dropna().distinct()
    pairs = join(join(pairs, texts, "id"), texts.toDF("other", "partner"), "other")
    pairs = pairs.selectExpr(
        "least(text, partner) AS text_a", "greatest(text, partner) AS text_b"
    )
    if hot_buckets:
        members = join(candidates.select("id", "bucket").dropna(), texts, "id")
        pairs = union_by_name(
            pairs, _find_hot_bucket_pairs(members, threshold, max_diff_ratio)
        ).distinct()

    grams = trigrams("text_a"), trigrams("text_b")
    similarity = size(array_intersect(*grams)) / size(array_union(*grams))
    scored_pairs = pairs.withColumn("similarity", evaluate_once(similarity))
    return scored_pairs.where(col("similarity") >= threshold)
