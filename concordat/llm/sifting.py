"""Prune false-positive candidates that share a segment with their key group only by chance.

The larger the corpus, the more unrelated lines share a common phrase. A bit sketch distinguishes
them at a fraction of their size: each bit is the parity of one hash bucket of the line's character
trigrams, so an edit flips at most six bits. A sketch has several times as many bits as the allowed
edits can flip, and is XOR-folded in half for comparison with a narrower one. Pairs within the edit
threshold are never pruned.

Each repeat of a trigram within a line flips a different bit. Otherwise repeats would cancel out,
and all highly repetitive lines would have similar sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from concordat.llm.batches import (
    to_code_points,
    counted,
    offsets,
    find_run_boundaries,
    iter_runs,
)
from concordat.llm.edit_distance import SKETCH_BITS_PER_EDIT, trigram_hashes

# Supported sketch widths, in 64-bit words.
_SKETCH_WIDTHS = 2 << np.arange(8)
_CLASS_BITS = 14
_HEADROOM = 4

_WORDS_PER_BATCH = 1 << 19


def compute_sketch_widths(edits: np.ndarray) -> np.ndarray:
    """Return the sketch width, in 64-bit words, for each edit threshold."""
    bits = _HEADROOM * SKETCH_BITS_PER_EDIT * edits
    return _SKETCH_WIDTHS.take((64 * _SKETCH_WIDTHS).searchsorted(bits), mode="clip")


def build_sketches(lines: Sequence[str], widths: np.ndarray) -> np.ndarray:
    """Build a sketch for each line and return them concatenated in a flat array."""
    lengths = np.fromiter(map(len, lines), np.int64)
    bits = (64 * widths).astype(np.uint32)
    trigram_counts = (lengths - 2).clip(min=0)
    bit_indices = _offset_repeated_classes(lines, lengths) & np.repeat(
        bits - 1, trigram_counts
    )
    counts = np.zeros(bits.sum(), np.uint8)
    np.add.at(
        counts, np.repeat(offsets(bits)[:-1], trigram_counts) + bit_indices, np.uint8(1)
    )
    return np.packbits(counts & 1).view(np.int64)


def _offset_repeated_classes(lines: Sequence[str], lengths: np.ndarray) -> np.ndarray:
    """Return each line's trigram buckets, rehashed by their prior occurrence count in the line."""
    dtype = np.min_scalar_type(len(lines) << _CLASS_BITS)
    rows = np.repeat(np.arange(len(lines), dtype=dtype) << _CLASS_BITS, lengths)
    buckets = trigram_hashes(to_code_points("".join(lines))) >> 32 - _CLASS_BITS
    sorted_keys = np.sort((rows[2:] | buckets)[rows[:-2] == rows[2:]])
    repeats = np.arange(len(sorted_keys), dtype=np.uint32)
    repeats[1:] -= np.maximum.accumulate(
        repeats[1:] * (sorted_keys[1:] != sorted_keys[:-1])
    )
    buckets = sorted_keys.astype(np.uint32, copy=False) & (1 << _CLASS_BITS) - 1
    return (
        buckets
        ^ (2 * buckets + 1) * np.uint32(0x9E3779B1) * repeats >> 32 - _CLASS_BITS
    )


def select_sketches(
    sketch_words: np.ndarray, widths: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return the sketches of the given rows, concatenated in a flat array."""
    row_indices, word_offsets = counted(widths[rows])
    return sketch_words[offsets(widths)[rows][row_indices] + word_offsets]


def flag_match_candidates(
    keys: np.ndarray,
    lengths: np.ndarray,
    edits: np.ndarray,
    is_segment: np.ndarray,
    sketch_words: np.ndarray,
) -> np.ndarray:
    """Flag both rows of each potentially matching pair keyed by a segment of the longer line."""
    widths = compute_sketch_widths(edits)
    order = np.lexsort((lengths, keys))
    group_offsets = find_run_boundaries(keys[order])
    is_candidate = np.zeros(len(keys), bool)
    group_ids = counted(np.diff(group_offsets))[0]
    min_widths = np.minimum.reduceat(widths[order], group_offsets[:-1])[group_ids]
    for width in np.unique(min_widths):
        rows = order[min_widths == width]
        sketches = (
            select_sketches(sketch_words, widths, rows)
            .view(np.uint64)
            .reshape(-1, width)
        )
        sketches = np.bitwise_xor.reduceat(
            sketches, offsets(widths[rows] // width)[:-1]
        )
        sort_keys = group_ids[min_widths == width] << 32 | lengths[rows]
        is_candidate[rows] = _has_close_sketch(
            sort_keys, edits[rows], is_segment[rows], sketches
        )
    return is_candidate


def _has_close_sketch(
    sort_keys: np.ndarray,
    edits: np.ndarray,
    is_segment: np.ndarray,
    sketches: np.ndarray,
) -> np.ndarray:
    """Flag candidate rows by the Hamming distance between sketches in the same group.

    `sort_keys` must be ascending, with the group id in the high bits and the length in the low bits.
    Adjacent rows are compared first. This flags most of a near-duplicate cluster, and two rows that
    are already flagged need not be compared.
    """
    all_rows = np.arange(len(sort_keys))
    is_candidate = np.zeros(len(sort_keys), bool)

    def flag_close_pairs(longer: np.ndarray, shorter: np.ndarray) -> None:
        diff_bits = sketches.take(longer, axis=0) ^ sketches.take(shorter, axis=0)
        is_close = (
            np.bitwise_count(diff_bits).sum(axis=1)
            <= SKETCH_BITS_PER_EDIT * edits[longer]
        )
        is_close &= longer != shorter
        is_candidate[longer[is_close]] = is_candidate[shorter[is_close]] = True

    def compare_in_length_range(probes: np.ndarray, targets: np.ndarray) -> None:
        starts = sort_keys[targets].searchsorted(sort_keys[probes] - edits[probes])
        counts = sort_keys[targets].searchsorted(sort_keys[probes], "right") - starts
        for first, last in iter_runs(
            np.cumsum(counts) * sketches.shape[1] // _WORDS_PER_BATCH
        ):
            probe_ids, target_offsets = counted(counts[first:last])
            flag_close_pairs(
                probes[first + probe_ids],
                targets[starts[first + probe_ids] + target_offsets],
            )

    adjacent_rows = np.flatnonzero(np.diff(sort_keys) <= edits[1:])
    flag_close_pairs(adjacent_rows + 1, adjacent_rows)
    flagged_segments = all_rows[is_segment & is_candidate]
    compare_in_length_range(all_rows[is_segment & ~is_candidate], all_rows)
    compare_in_length_range(flagged_segments, all_rows[~is_candidate])
    return is_candidate
