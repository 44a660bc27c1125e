"""Group texts by blocking key, where a segment of one text is a substring of the others.

Each text has hundreds of keys, nearly all unique, so keys are shuffled to their hash buckets as
packed arrays of 64-bit entries. One key encodes all six substrings around an n-gram: it stores the
n-gram hash plus two bits for each of the five characters on either side. A bucket expands keys only
when their n-grams match, and then compares the substrings that are segments.

An n-gram that is frequent within a shard would skew its bucket. Its entries are routed to a
shard-specific bucket instead, and the hash bucket receives only a hot-key marker. Both buckets then
use the n-gram hash as the group key.

False matches grow quadratically with corpus size. Each wave therefore filters its groups by member
sketch and retains only the match candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from concordat.llm.batches import (
    flatten_list_array,
    to_list_array,
    offsets,
    find_run_boundaries,
    iter_runs,
    mix64,
    count_by_key,
)
from concordat.llm.corpus_counts import SHARD_BYTES
from concordat.llm.sifting import (
    flag_match_candidates,
    select_sketches,
    compute_sketch_widths,
    build_sketches,
)
from concordat.llm.steps import materialize_step
from concordat.operators.joins import union_by_name
from concordat.operators.sieve import FILTER_WORDS, apply_bloom_filter
from concordat.storage.scratch import materialize, observe_metrics

BUCKET_CHARS = 2 << 20
_SLICE_BYTES = 1 << 18

# Maximum number of entries per n-gram that a shard sends to the n-gram's hash bucket.
HOT_ENTRIES = 1_000

# Maximum group size that a single task filters. Larger groups and hot groups are left unfiltered.
SIFTED_MEMBERS = 1 << 14

# Minimum size of a pass that shuffles members to their groups. Above this, each pass shuffles two
# bytes per character in the wave, which is less than the key shuffle took.
TURN_BYTES = 64 << 20
_MEMBER_BYTES = 32

# Only group members need a sketch. Their Bloom filter has about this many words per wave task.
_PREFILTER_WORDS = 1 << 11

# This many consecutive ids share a partition, so their sketches can be shuffled in one row.
_RUN_IDS = 64

CONTEXT_CHARS = 5

# Key roles. A segment's role is 1 plus the offset of the first of its five context characters.
PROBE, _NOTICE = 0, 7

# Entry layout, from the least significant bit: 14 id bits, context, role, 27 hash bits.
_CONTEXT_SHIFT = 14
_ROLE_SHIFT = 34
_HASH_SHIFT = 37
_ID_MASK = (1 << _CONTEXT_SHIFT) - 1
_SEEN_BITS = 21

_MEMBERS_SCHEMA = "part long, keys array<long>, sizes array<long>, members array<long>"
_SKETCHES_SCHEMA = "part long, words binary, lengths array<long>"


class BlockingKeys(NamedTuple):
    """Parallel arrays holding the text index, hash, context and role of each blocking key."""

    numbers: np.ndarray
    hashes: np.ndarray
    contexts: np.ndarray
    roles: np.ndarray


def build_key_groups(
    waves: Sequence[tuple[DataFrame, int]],
    keys_of: Callable[[list[str]], BlockingKeys],
    edits_of: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return each `id` with a candidate match in its wave and its `groups (key, is_segment, weight)`.

    A wave is an `(id, text)` DataFrame and its approximate character count. Key generation is
    fastest when texts are sorted by id and length. Segments with the same members are merged into
    one group and counted in `weight`, so two long near-duplicates are compared once rather than
    once per segment. Hash collisions only make groups larger. `home` is the key of the group with
    the strongest evidence of similarity, and `home_size` is its approximate size. `edits_of` maps
    text lengths to edit distance thresholds.
    """
    spark = waves[0][0].sparkSession
    cores = spark.sparkContext.defaultParallelism
    parts = max(sum(num_chars for _, num_chars in waves) // SHARD_BYTES + 1, cores)

    def find_group_members(texts: DataFrame, num_chars: int) -> DataFrame:
        emit_rows = partial(
            _emit_bucket_rows, keys_of, max(num_chars // BUCKET_CHARS + 1, cores)
        )
        # A wave reads only a small part of each file, so coalesce to avoid many small tasks.
        num_tasks = max(num_chars // (2 * SHARD_BYTES) + 1, cores)
        texts = texts.coalesce(num_tasks)
        entries_df = texts.mapInArrow(
            emit_rows, "bucket long, base long, entries binary"
        )
        groups_df = (
            entries_df.repartition(num_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(
                lambda bucket: _split_groups_by_size(bucket, parts),
                f"{_MEMBERS_SCHEMA}, is_large boolean, bucket long",
            )
        )
        return _filter_members_by_sketch(
            groups_df, texts, edits_of, parts, num_tasks, max(2 * num_chars, TURN_BYTES)
        )

    wave_dfs = [
        materialize_step(spark, "wave", partial(find_group_members, *wave))
        for wave in waves
    ]
    groups_type = "array<struct<key: long, is_segment: boolean, weight: long>>"
    schema = f"id long, home long, home_size long, groups {groups_type}"
    return (
        union_by_name(*wave_dfs)
        .groupBy("part")
        .applyInArrow(_collect_groups_by_id, schema)
    )


def _emit_bucket_rows(
    keys_of: Callable, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in iter_runs(cumulative_bytes // SHARD_BYTES):
            shard = batch[start:stop]
            for run_start, run_stop in iter_runs(shard["id"].to_numpy() & ~_ID_MASK):
                yield _pack_shard(shard[run_start:run_stop], keys_of, buckets)


def _pack_shard(
    shard: pa.RecordBatch, keys_of: Callable, buckets: int
) -> pa.RecordBatch:
    """Pack a shard's keys into one row per bucket. Its ids must differ only in their low bits."""
    ids = shard["id"].to_numpy()
    texts = shard["text"].to_numpy(zero_copy_only=False)
    entries = []
    bucket_ids = []
    low_bits = ids & _ID_MASK
    for start, stop in iter_runs(
        np.cumsum(pc.binary_length(shard["text"]).to_numpy()) // _SLICE_BYTES
    ):
        text_indices, hashes, contexts, roles = keys_of(texts[start:stop].tolist())
        tags = (
            roles << _ROLE_SHIFT
            | contexts << _CONTEXT_SHIFT
            | low_bits[start:].take(text_indices)
        )
        entries.append(hashes << _HASH_SHIFT | tags.view(np.uint64))
        slice_buckets = (hashes >> 32) * np.uint64(buckets) >> 32
        bucket_ids.append(slice_buckets.astype(np.min_scalar_type(buckets)))
    entries, bucket_ids = _divert_hot_grams(
        np.concatenate(entries), np.concatenate(bucket_ids), buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    entries = entries.take(order).astype("<u8", copy=False)
    bucket_ids = bucket_ids.take(order)
    boundaries = find_run_boundaries(bucket_ids)
    unique_buckets = bucket_ids[boundaries[:-1]].astype(np.int64)
    buffers = map(pa.py_buffer, [8 * boundaries.astype(np.int32), entries])
    columns = {
        "bucket": np.where(unique_buckets == buckets, ~ids[0], unique_buckets),
        "base": np.full(len(unique_buckets), ids[0] & ~_ID_MASK),
        "entries": pa.Array.from_buffers(
            pa.binary(), len(unique_buckets), [None, *buffers]
        ),
    }
    return pa.record_batch(columns)


def _divert_hot_grams(
    entries: np.ndarray, bucket_ids: np.ndarray, shard_bucket: int
) -> tuple:
    """Route hot n-grams to `shard_bucket`, adding a marker there and in the original bucket."""
    hash_prefixes = (entries >> 48).view(np.int64)
    is_hot_prefix = np.bincount(hash_prefixes) > HOT_ENTRIES
    if not is_hot_prefix.any():
        return entries, bucket_ids
    indices = np.flatnonzero(is_hot_prefix[hash_prefixes])
    grams = entries[indices] >> _HASH_SHIFT << _HASH_SHIFT | bucket_ids[indices]
    unique_grams, counts = count_by_key(grams)
    hot_grams = unique_grams[counts > HOT_ENTRIES]
    bucket_ids[indices[np.isin(grams, hot_grams)]] = shard_bucket
    markers = hot_grams >> _HASH_SHIFT << _HASH_SHIFT | _NOTICE << _ROLE_SHIFT
    destinations = [
        bucket_ids,
        hot_grams.astype(bucket_ids.dtype),
        np.full(len(hot_grams), shard_bucket, bucket_ids.dtype),
    ]
    return np.concatenate([entries, markers, markers]), np.concatenate(destinations)


def _group_bucket_entries(
    bucket: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the group key, group size and encoded id of each member in a bucket.

    A member is encoded as `2 * id`, plus 1 if it is not a segment.
    """
    entries = np.frombuffer(b"".join(bucket["entries"].to_pylist()), "<u8")
    row_ends = np.cumsum(pc.binary_length(bucket["entries"]).to_numpy() // 8)

    indices = _prefilter_entries(entries)
    indices = indices[np.argsort(entries[indices])]

    entries = entries[indices].view(np.int64)
    ids = (
        bucket["base"].to_numpy()[row_ends.searchsorted(indices, "right")]
        | entries & _ID_MASK
    )
    grams = entries >> _HASH_SHIFT
    roles = entries >> _ROLE_SHIFT & 7
    boundaries = find_run_boundaries(grams)
    role_masks = np.repeat(
        np.bitwise_or.reduceat(1 << roles, boundaries[:-1]), np.diff(boundaries)
    )
    is_hot = role_masks >> _NOTICE == 1
    is_member = is_hot & (roles != _NOTICE)

    rows, context_starts = np.nonzero(
        (role_masks * ~is_hot)[:, None] >> np.arange(1, _NOTICE) & 1
    )
    contexts = (
        entries[rows] >> _CONTEXT_SHIFT + 2 * context_starts
        & (1 << 2 * CONTEXT_CHARS) - 1
    )
    substrings = grams[rows] << 16 | context_starts << 2 * CONTEXT_CHARS | contexts
    is_member[
        rows[
            _find_shared_segments(
                substrings, ids[rows], roles[rows] == context_starts + 1
            )
        ]
    ] = True
    members = 2 * ids + (roles == PROBE)
    return _group_by_gram(grams[is_member], members[is_member], is_hot[is_member])


def _prefilter_entries(entries: np.ndarray) -> np.ndarray:
    """Return entry indices for n-grams that have a segment or marker and at least one other entry.

    The result may include a few false positives. Each pass records a different bit range of the
    hashes in a small lookup table, which is faster than sorting.
    """
    is_probe = entries & 7 << _ROLE_SHIFT == PROBE
    segments, probes = np.flatnonzero(~is_probe), np.flatnonzero(is_probe)
    hashes = (entries >> _HASH_SHIFT).astype(np.uint32)
    for shift in (0, 64 - _HASH_SHIFT - _SEEN_BITS):
        segment_slots, probe_slots = (
            (hashes.take(indices) >> shift & (1 << _SEEN_BITS) - 1).astype(np.intp)
            for indices in (segments, probes)
        )
        seen = np.zeros(1 << _SEEN_BITS, np.uint8)
        seen[segment_slots] = 1
        hits = np.flatnonzero(seen.take(probe_slots).view(bool))
        sorted_slots = np.sort(segment_slots.astype(np.uint32))
        seen[probe_slots[hits]] = seen[
            sorted_slots[1:][sorted_slots[1:] == sorted_slots[:-1]]
        ] = 2
        segments, probes = (
            segments[np.flatnonzero(seen.take(segment_slots) == 2)],
            probes[hits],
        )
    return np.append(segments, probes)


def _find_shared_segments(
    substrings: np.ndarray, ids: np.ndarray, is_segment: np.ndarray
) -> np.ndarray:
    """Return indices of substrings that occur in multiple texts and are a segment of at least one."""
    order = np.argsort(substrings)
    boundaries = find_run_boundaries(substrings[order])
    ids = ids[order]
    is_shared = np.minimum.reduceat(ids, boundaries[:-1]) < np.maximum.reduceat(
        ids, boundaries[:-1]
    )
    has_segment = np.logical_or.reduceat(is_segment[order], boundaries[:-1])
    return order[np.repeat(is_shared & has_segment, np.diff(boundaries))]


def _group_by_gram(grams: np.ndarray, members: np.ndarray, is_hot: np.ndarray) -> tuple:
    """Build one group per n-gram, keyed by a hash of its member ids.

    Hot groups span multiple buckets, so they are keyed by the n-gram hash instead.
    """
    order = np.lexsort((members, grams))
    order = order[_find_pair_boundaries(grams[order], members[order] >> 1)[:-1]]
    members = members[order]
    boundaries = find_run_boundaries(grams[order])
    group_keys, sizes = _hash_group_members(members, boundaries)
    is_hot = is_hot[order]
    return (
        np.where(is_hot, grams[order], group_keys),
        np.where(is_hot, HOT_ENTRIES, sizes),
        members,
    )


def _hash_group_members(members: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return, for each member, a hash of the ids in its group and the group size."""
    group_keys = np.add.reduceat(
        mix64((members | 1).view(np.uint64)), boundaries[:-1]
    ).view(np.int64)
    return np.repeat([group_keys, np.diff(boundaries)], np.diff(boundaries), axis=1)


def _split_groups_by_size(bucket: pa.Table, parts: int) -> pa.Table:
    """Pack a bucket's groups by partition, separating those too large to filter in one task."""
    group_keys, sizes, members = _group_bucket_entries(bucket)
    is_large = (sizes == HOT_ENTRIES) | (sizes > SIFTED_MEMBERS)
    tables = []
    for flag in (False, True):
        rows = _pack_by_partition(
            *(values[is_large == flag] for values in (group_keys, sizes, members)),
            parts,
        )
        tables.append(rows.append_column("is_large", [np.full(len(rows), flag)]))
    rows = pa.concat_tables(tables).combine_chunks()
    return rows.append_column("bucket", pa.repeat(bucket["bucket"][0], len(rows)))


def _filter_members_by_sketch(
    groups_df: DataFrame,
    texts: DataFrame,
    edits_of: Callable,
    parts: int,
    num_tasks: int,
    bytes_per_pass: int,
) -> DataFrame:
    """Keep all members of large groups and filter the rest with `flag_match_candidates`."""
    groups_df, group_metrics = observe_metrics(
        groups_df, members=expr("sum(IF(is_large, 0, size(members)))")
    )
    groups_df = materialize(groups_df, "met")
    result_dfs = [groups_df.where("is_large").drop("is_large", "bucket")]
    if not (num_members := group_metrics.get["members"]):
        return result_dfs[0]
    groups_df = groups_df.where("NOT is_large")
    ids = groups_df.selectExpr("explode(members) AS member").selectExpr(
        "shiftright(member, 1) AS id"
    )
    texts = apply_bloom_filter(
        texts, ids, "id", min(_PREFILTER_WORDS << num_tasks.bit_length(), FILTER_WORDS)
    )
    sketches = texts.mapInArrow(
        partial(_build_sketches, edits_of, parts),
        f"{_SKETCHES_SCHEMA}, ids array<long>",
    )
    sketches, sketch_metrics = observe_metrics(
        sketches, mean=expr("sum(length(words)) DIV sum(size(ids))")
    )
    sketches = materialize(sketches, "sketches")
    member_bytes = _MEMBER_BYTES + sketch_metrics.get["mean"]
    if num_members * member_bytes > bytes_per_pass:
        # Identical groups are deduplicated before the shuffle, so the count may be much lower.
        pairs = groups_df.selectExpr("inline(arrays_zip(keys, members))")
        num_members = pairs.selectExpr(
            "approx_count_distinct(xxhash64(keys, members | 1))"
        ).first()[0]
    num_passes = num_members * member_bytes // bytes_per_pass + 1

    def run_filter_pass(pass_index: int) -> DataFrame:
        pass_df = groups_df.where(pmod("bucket", lit(num_passes)) == pass_index)
        sides = pass_df.select("part", "keys", "members"), sketches
        left, right = (
            side.repartition(num_tasks, "part").groupBy("part") for side in sides
        )
        routed_df = left.cogroup(right).applyInArrow(
            lambda part, sketch_table: _route_to_groups(
                part, sketch_table, edits_of, 4 * num_tasks
            ),
            f"{_SKETCHES_SCHEMA}, keys array<long>, members array<long>, weights array<long>",
        )
        grouped = routed_df.repartition(num_tasks, "part").groupBy("part")
        return grouped.applyInArrow(
            lambda groups: _prune_groups(groups, edits_of, parts), _MEMBERS_SCHEMA
        )

    result_dfs += [
        materialize(run_filter_pass(pass_index), "turn")
        for pass_index in range(1, num_passes)
    ]
    return union_by_name(run_filter_pass(0), *result_dfs)


def _build_sketches(
    edits_of: Callable, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, stop in iter_runs(cumulative_bytes // SHARD_BYTES):
            texts = batch["text"][start:stop].to_numpy(zero_copy_only=False).tolist()
            lengths = np.fromiter(map(len, texts), np.int64)
            ids, widths = batch["id"][start:stop].to_numpy(), compute_sketch_widths(
                edits_of(lengths)
            )
            slices = iter_runs(cumulative_bytes[start:stop] // _SLICE_BYTES)
            words = np.concatenate(
                [build_sketches(texts[i:j], widths[i:j]) for i, j in slices]
            )
            partition_ids = _hash_partition_ids(ids // _RUN_IDS, parts)
            yield _pack_with_sketches(
                partition_ids, words, widths, lengths=lengths, ids=ids
            )


def _route_to_groups(
    part: pa.Table, sketch_table: pa.Table, edits_of: Callable, num_partitions: int
) -> pa.Table:
    """Attach sketches to a partition's members and hash-partition them by group key."""
    keys, members = (flatten_list_array(part[name])[1] for name in ("keys", "members"))
    ids, lengths = (
        flatten_list_array(sketch_table[name])[1] for name in ("ids", "lengths")
    )
    order = np.lexsort((members, keys))
    boundaries = _find_pair_boundaries(keys[order], members[order] >> 1)
    keys = keys[order[boundaries[:-1]]]
    members = members[order[boundaries[:-1]]]
    id_order = np.argsort(ids)
    widths = compute_sketch_widths(edits_of(lengths))
    rows = id_order[ids[id_order].searchsorted(members >> 1)]
    words = select_sketches(_unpack_sketch_words(sketch_table), widths, rows)
    columns = dict(
        lengths=lengths[rows], keys=keys, members=members, weights=np.diff(boundaries)
    )
    return pa.table(
        _pack_with_sketches(
            _hash_partition_ids(keys, num_partitions), words, widths[rows], **columns
        )
    )


def _prune_groups(groups: pa.Table, edits_of: Callable, parts: int) -> pa.Table:
    """Drop members with no candidate match, then rekey the groups so identical ones can merge."""
    columns = (
        flatten_list_array(groups[name])[1]
        for name in ("keys", "members", "weights", "lengths")
    )
    keys, members, weights, lengths = columns
    is_candidate = flag_match_candidates(
        keys, lengths, edits_of(lengths), members & 1 == 0, _unpack_sketch_words(groups)
    )
    indices = np.flatnonzero(is_candidate)[np.argsort(keys[is_candidate])]
    group_keys, sizes = _hash_group_members(
        members[indices], find_run_boundaries(keys[indices])
    )
    return _pack_by_partition(
        *np.repeat([group_keys, sizes, members[indices]], weights[indices], axis=1),
        parts,
    )


def _pack_with_sketches(
    partition_ids: np.ndarray,
    words: np.ndarray,
    widths: np.ndarray,
    **columns: np.ndarray,
) -> pa.RecordBatch:
    """Build one row per partition, with its packed sketches and a list for each of `columns`."""
    order = np.argsort(partition_ids)
    boundaries = find_run_boundaries(partition_ids[order])
    byte_offsets = 8 * offsets(widths[order])[boundaries].astype(np.int32)
    buffers = map(pa.py_buffer, [byte_offsets, select_sketches(words, widths, order)])
    packed = pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, [None, *buffers])
    list_columns = {
        name: to_list_array(boundaries, values[order])
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"part": partition_ids[order[boundaries[:-1]]], "words": packed} | list_columns
    )


def _unpack_sketch_words(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["words"].to_pylist()), np.int64)


def _hash_partition_ids(values: np.ndarray, count: int) -> np.ndarray:
    return (mix64(values.view(np.uint64)) % np.uint64(count)).view(np.int64)


def _pack_by_partition(
    names: np.ndarray, sizes: np.ndarray, members: np.ndarray, parts: int
) -> pa.Table:
    partition_ids = _hash_partition_ids((members >> 1) // _RUN_IDS, parts)
    order = np.argsort(partition_ids)
    boundaries = find_run_boundaries(partition_ids[order])
    columns = [
        to_list_array(boundaries, values[order]) for values in (names, sizes, members)
    ]
    return pa.table(
        [partition_ids[order[boundaries[:-1]]], *columns],
        ["part", "keys", "sizes", "members"],
    )


def _collect_groups_by_id(part: pa.Table) -> pa.Table:
    keys, sizes, members = (
        flatten_list_array(part[name])[1] for name in ("keys", "sizes", "members")
    )
    order = np.lexsort((keys, members >> 1))
    boundaries = _find_pair_boundaries(keys[order], members[order] >> 1)
    is_segment = np.minimum.reduceat(members[order] & 1, boundaries[:-1]) == 0
    first_indices = order[boundaries[:-1]]
    weights = np.diff(boundaries)
    keys = keys[first_indices]
    sizes = sizes[first_indices]
    ids = members[first_indices] >> 1
    groups = pa.record_batch({"key": keys, "is_segment": is_segment, "weight": weights})
    home_indices = np.lexsort(((sizes - 1) * weights, ids))[
        find_run_boundaries(ids)[1:] - 1
    ]
    columns = {
        "id": ids[home_indices],
        "home": keys[home_indices],
        "home_size": sizes[home_indices],
    }
    return pa.table(
        columns
        | {"groups": to_list_array(find_run_boundaries(ids), groups.to_struct_array())}
    )


def _find_pair_boundaries(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the boundaries of runs of equal `(left, right)` pairs, as in `find_run_boundaries`."""
    is_boundary = np.ones(len(left) + 1, bool)
    is_boundary[1:-1] = (left[1:] != left[:-1]) | (right[1:] != right[:-1])
    return np.flatnonzero(is_boundary)
