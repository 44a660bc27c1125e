"""Verify batches of line pairs using banded bit-parallel edit distance (Hyyro 2003).

Each column of a pair's dynamic programming (DP) matrix is encoded as two bit vectors that mark the
positive and negative vertical deltas within a diagonal band. The vectors of thousands of pairs are
packed into lanes of two big integers, so about a dozen operations advance all pairs by one column.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from concordat.llm.batches import (
    to_code_points,
    counted,
    offsets,
    find_run_boundaries,
    iter_runs,
)

# One edit removes at most three character trigrams and adds at most three.
SKETCH_BITS_PER_EDIT = 6
TOO_FAR = -1

_SKETCH_CLASS_BITS = 10
_CACHED_CHARS = 1 << 16
_PAIRS_PER_BATCH = 1 << 17
_BITS_PER_COLUMN = 1 << 17
_MIN_LANE_BITS = 16

# Try this lane width first even if a pair's limit needs more, as similar lines fit a narrow band.
_TRIAL_LANE_BITS = 128


class Lines:
    """Lines stored in one flat array of code points and referenced by line index."""

    def __init__(self, lines: Sequence[str]):
        code_points = to_code_points("".join(lines))
        # Sentinel for out-of-bounds characters. A common suffix does not affect edit distance.
        self.padding = int(code_points.max(initial=0)) + 1
        self.points = code_points.astype(np.min_scalar_type(self.padding), copy=False)
        self.lengths = np.array([len(line) for line in lines], np.int64)
        self.starts = offsets(self.lengths)[:-1]

    def sketches(self) -> np.ndarray:
        """Return a 1,024-bit sketch per line, with one parity bit per trigram hash bucket."""
        line_offsets, chunks = offsets(self.lengths), []
        for first, last in iter_runs(self.starts // _CACHED_CHARS):
            code_points = self.points[line_offsets[first] : line_offsets[last]].astype(
                np.uint32
            )
            chunks.append(_build_parity_sketches(code_points, self.lengths[first:last]))
        return np.concatenate(chunks).view(np.uint64).reshape(len(self.lengths), -1)

    def distances(
        self, left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the edit distance of each pair, or `TOO_FAR` if it exceeds the pair's limit."""
        len_diffs = self.lengths[left] - self.lengths[right]
        longer, shorter = np.where(len_diffs >= 0, [left, right], [right, left])
        result = np.full(len(left), TOO_FAR)
        is_pending = abs(len_diffs) <= limits
        lane_bits = _MIN_LANE_BITS
        while is_pending.any():
            is_eligible = (limits <= _max_lane_distance(lane_bits)) | (
                lane_bits >= _TRIAL_LANE_BITS
            )
            selected = np.flatnonzero(
                is_pending
                & is_eligible
                & (abs(len_diffs) <= _max_lane_distance(lane_bits))
            )
            for start in range(
                0, len(selected), batch_size := _BITS_PER_COLUMN // lane_bits + 1
            ):
                pairs = selected[start : start + batch_size]
                result[pairs] = self._in_lanes(
                    longer[pairs], shorter[pairs], limits[pairs], lane_bits
                )
            is_pending &= (result == TOO_FAR) & (limits > _max_lane_distance(lane_bits))
            lane_bits *= 2
        return result

    def _in_lanes(
        self,
        longer: np.ndarray,
        shorter: np.ndarray,
        limits: np.ndarray,
        lane_bits: int,
    ) -> np.ndarray:
        """Compute `distances` up to the lane's capacity, periodically dropping resolved pairs."""
        limits = limits.clip(max=_max_lane_distance(lane_bits))
        widths = self.lengths[shorter]
        distances = self.lengths[longer] - widths
        bits = np.arange(lane_bits)
        # Bit index of each pair's starting diagonal. It ends at `_max_lane_distance(lane_bits)`.
        start_bits = _max_lane_distance(lane_bits) - distances
        v_neg = bits < start_bits[:, None]
        state = np.packbits(
            [~v_neg & (bits < lane_bits - 1), v_neg], axis=-1, bitorder="little"
        )
        offset = 0
        while len(active := np.flatnonzero((distances <= limits) & (widths > offset))):
            n_cols = min(
                max(offset, 24),
                64 * _BITS_PER_COLUMN // (len(active) * lane_bits) + 1,
                512,
            )
            row_chars = self._stretches(
                longer[active], offset - start_bits[active], n_cols + lane_bits - 1
            )
            col_chars = self._stretches(
                shorter[active], np.full(len(active), offset), n_cols
            )
            state[:, active], zero_counts = _advance_columns(
                state[:, active], _build_match_masks(row_chars, col_chars)
            )
            distances[active] += n_cols - zero_counts
            offset += n_cols
        return np.where(distances <= limits, distances, TOO_FAR)

    def _stretches(
        self, line_idx: np.ndarray, starts: np.ndarray, size: int
    ) -> np.ndarray:
        steps = np.arange(size)
        lengths = self.lengths[line_idx]
        slices = self.points.take(
            (self.starts[line_idx] + starts)[:, None] + steps, mode="clip"
        )
        to_pad = np.flatnonzero((starts < 0) | (starts + size > lengths))
        in_bounds = (steps >= -starts[to_pad, None]) & (
            steps < (lengths - starts)[to_pad, None]
        )
        slices[to_pad] = np.where(in_bounds, slices[to_pad], self.padding)
        return slices


def _build_match_masks(row_chars: np.ndarray, col_chars: np.ndarray) -> np.ndarray:
    """Build a bitmask per DP column and pair, marking the rows that match the column's character.

    Pairs are stored contiguously, so each diagonal takes a single vectorized comparison.
    """
    n_pairs, n_cols = col_chars.shape
    diagonals = sliding_window_view(row_chars.T.ravel(), col_chars.size)[::n_pairs]
    col_chars = col_chars.T.ravel()
    packed = np.zeros((len(diagonals) // 8, len(col_chars)), np.uint8)
    for bit in reversed(range(8)):
        packed += packed
        packed |= (diagonals[bit::8] == col_chars).view(np.uint8)
    return packed.T.reshape(n_cols, -1)


def trigram_hashes(chars: np.ndarray) -> np.ndarray:
    """Return a 32-bit hash of each code point trigram. The high bits are the best mixed."""
    factor = np.uint32(0x9E3779B1)
    return ((chars[:-2] * factor + chars[1:-1]) * factor + chars[2:]) * np.uint32(
        0x85EBCA6B
    )


def _build_parity_sketches(code_points: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = trigram_hashes(code_points)
    line_keys = np.repeat(
        np.arange(len(lengths), dtype=np.uint32) << _SKETCH_CLASS_BITS, lengths
    )
    buckets = (line_keys[2:] | hashes >> 32 - _SKETCH_CLASS_BITS).astype(np.intp)
    counts = np.zeros(len(lengths) << _SKETCH_CLASS_BITS, np.uint8)
    np.add.at(counts, buckets, (line_keys[:-2] == line_keys[2:]).view(np.uint8))
    return np.packbits(counts & 1)


def _max_lane_distance(lane_bits: int) -> int:
    """Return the largest distance a lane can compute. Its top bit is reserved for carries.

    An alignment with `n` edits deviates at most `n` diagonals from the final diagonal towards the
    starting one, and half as far in the other direction.
    """
    return 2 * (lane_bits - 2) // 3


def _advance_columns(
    state: np.ndarray, match_masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the updated vertical deltas and each pair's zero-delta count on its final diagonal."""
    _, n_pairs, lane_bytes = state.shape
    low_bits = int.from_bytes((1).to_bytes(lane_bytes, "little") * n_pairs, "little")
    band_mask = (low_bits << 8 * lane_bytes - 1) - low_bits
    final_bit = _max_lane_distance(8 * lane_bytes)
    (v_pos, v_neg), zero_counts = (
        int.from_bytes(deltas.tobytes(), "little") for deltas in state
    ), 0
    for column in match_masks:
        match_mask = int.from_bytes(column.tobytes(), "little")
        diag_zero = (
            (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        ) & band_mask
        zero_counts += diag_zero >> final_bit & low_bits
        h_pos = v_neg | band_mask ^ (diag_zero | v_pos)
        shifted = diag_zero >> 1 & band_mask
        v_pos, v_neg = (
            diag_zero & v_pos | band_mask ^ (shifted | h_pos),
            shifted & h_pos,
        )
    packed = b"".join(
        bits.to_bytes(n_pairs * lane_bytes, "little")
        for bits in (v_pos, v_neg, zero_counts)
    )
    lanes = np.frombuffer(packed, np.uint8).reshape(3, n_pairs, lane_bytes)
    return lanes[:2], lanes[2].view("<u2")[:, 0]


def find_first_matches(
    lines: Lines,
    max_edits: np.ndarray,
    tiles: np.ndarray,
    is_query: np.ndarray,
    is_candidate: np.ndarray,
) -> np.ndarray:
    """Find each query's first match among the preceding candidates in its tile.

    Each column of the result is `(query, candidate, distance)`. Two lines match if their distance
    is at most the larger of their `max_edits`. Each round, a query verifies a growing quota of the
    candidates that pass the length and sketch filters, so a cluster of near-duplicates costs only a
    few comparisons per line.
    """
    (candidates,), (queries,), tile_offsets = (
        is_candidate.nonzero(),
        is_query.nonzero(),
        find_run_boundaries(tiles),
    )
    cursors = candidates.searchsorted(
        np.repeat(tile_offsets[:-1], np.diff(tile_offsets))[queries]
    )
    stops = candidates.searchsorted(queries)
    sketches = lines.sketches()
    matches, quota = [np.empty((3, 0), np.int64)], 1
    while len(pending := np.flatnonzero(cursors < stops)):
        step = min(32 * quota, _PAIRS_PER_BATCH // len(pending) + 1)
        query_idx, scan_offsets = counted((stops - cursors)[pending].clip(max=step))
        query_idx = pending[query_idx]
        left = queries[query_idx]
        right = candidates[cursors[query_idx] + scan_offsets]
        limits = np.maximum(max_edits[left], max_edits[right])
        pairs = np.flatnonzero(
            abs(lines.lengths[left] - lines.lengths[right]) <= limits
        )
        hamming = np.bitwise_count(sketches[left[pairs]] ^ sketches[right[pairs]]).sum(
            axis=1
        )
        pairs = pairs[hamming <= SKETCH_BITS_PER_EDIT * limits[pairs]]
        _, ranks = counted(np.diff(find_run_boundaries(query_idx[pairs])))
        pairs, deferred = pairs[ranks < quota], pairs[ranks == quota]
        distances = lines.distances(left[pairs], right[pairs], limits[pairs])
        hits = pairs[distances != TOO_FAR]
        distances = distances[distances != TOO_FAR]
        first_hits = find_run_boundaries(query_idx[hits])[:-1]
        matches.append(np.stack([left[hits], right[hits], distances])[:, first_hits])
        cursors[pending] += step
        cursors[query_idx[deferred]] += scan_offsets[deferred] - step
        cursors[query_idx[hits]], quota = stops[query_idx[hits]], min(
            6 * quota, _PAIRS_PER_BATCH
        )
    return np.hstack(matches)
