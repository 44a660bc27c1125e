"""Blocking keys for a segment-partition edit distance join (Li, Deng, Wang and Feng 2011).

If a line is split into `max_edits + 1` segments, `max_edits` edits leave at least one unchanged.
Lines are therefore indexed by segment, and probe the index with the few substrings that could match.

The number of probe substrings is cubic in the threshold. When the threshold scales with line
length, each segment is instead represented by its minimizer, an n-gram selected by content alone
(Schleimer, Wilkerson and Aiken 2003). Any line containing the segment also has that minimizer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from concordat.llm.batches import (
    to_code_points,
    counted,
    offsets,
    find_run_boundaries,
    mix64,
)
from concordat.llm.key_groups import CONTEXT_CHARS, PROBE, BlockingKeys

GRAM_CHARS = 4

_HASH_BASE = 0x9E3779B97F4A7C15
_SEED_CHARS = 4


class EditThreshold(NamedTuple):
    """Edit distance limit: one edit per `chars_per_edit` up to `max_edits`, or a percentage."""

    max_edits: int
    edit_percent: int
    chars_per_edit: int

    def edits(self, length: int | np.ndarray) -> int | np.ndarray:
        """Return the maximum edit distance for a pair whose longer line has this length."""
        capped_edits = np.minimum(self.max_edits, length // self.chars_per_edit)
        return np.maximum(capped_edits, length * self.edit_percent // 100)

    def longest_partner(self, length: int) -> int:
        """Return an upper bound on the length of any line that can match one of this length."""
        return max(length + self.max_edits, length * 100 // (100 - self.edit_percent))


def line_keys(lines: Sequence[str], reach: EditThreshold) -> BlockingKeys:
    """Build blocking keys so that any pair within the threshold shares one line's segment key."""
    lengths = np.array([len(line) for line in lines], np.int64)
    edits = lengths * reach.edit_percent // 100
    is_long = edits > reach.max_edits

    key_batches = []
    if len(short_rows := np.flatnonzero(~is_long)):
        line_ids, *key_fields = _segment_keys([lines[row] for row in short_rows], reach)
        key_batches.append((short_rows[line_ids], *key_fields))

    may_probe = (
        lengths * reach.edit_percent // (100 - reach.edit_percent) > reach.max_edits
    )
    get_minimizers = cache(_Minimizers)
    for band in _length_bands(int((lengths - edits).min()), int(lengths.max())):
        is_probe = may_probe & (band.start <= lengths) & (lengths < band.stop)
        is_indexed = is_long & (band.start <= lengths) & (lengths - edits < band.stop)
        if len(rows := np.flatnonzero(is_probe | is_indexed)):
            line_ids, *key_fields = _band_keys(
                [lines[row] for row in rows], band, reach, get_minimizers
            )
            key_batches.append((rows[line_ids], *key_fields))
    return BlockingKeys(*map(np.concatenate, zip(*key_batches)))


def _length_bands(min_length: int, max_length: int) -> Iterator[range]:
    band = range(1, 2)
    while band.start <= max_length:
        if band.stop > min_length:
            yield band
        band = range(band.stop, band.stop + band.stop // 8 + 1)


def _band_keys(
    lines: list[str], band: range, reach: EditThreshold, get_minimizers: Callable
) -> BlockingKeys:
    """Build the `line_keys` that match lines in a length band to lines at least as long.

    A key combines a minimizer, the band and a position bucket. A line in the band gets one key per
    minimizer. A segment gets one key for each bucket that edits can shift its minimizer into.
    """
    window = max(100 * band.start // (band.start * reach.edit_percent + 100), 1)
    bucket_chars = reach.edits(band.stop) + 1
    line_offsets = offsets([len(line) for line in lines])
    lengths = np.diff(line_offsets)
    grams = get_minimizers("".join(lines), window)

    # Deduplicate minimizers, keeping the first window in the line that selects each one.
    is_first = np.ones(len(grams.offsets), bool)
    is_first[1:] = grams.offsets[1:] + 1 != grams.offsets[:-1]
    is_first[line_offsets[:-1]] = True
    is_first &= np.repeat(lengths < band.stop, lengths)[: len(is_first)]
    is_first[(line_offsets[1:-1, None] - np.arange(1, window)).ravel()] = False
    probes = np.flatnonzero(is_first)
    probes += grams.offsets.take(probes)
    counts = np.diff(probes.searchsorted(line_offsets))
    probe_line_ids = np.repeat(np.arange(len(lines)), counts)
    probe_buckets = (probes - np.repeat(line_offsets[:-1], counts)).astype(
        np.uint32
    ) // int(bucket_chars)

    thresholds = lengths * reach.edit_percent // 100
    line_ids, segment = counted(
        np.where(thresholds > reach.max_edits, thresholds + 1, 0)
    )
    length = lengths[line_ids]
    edits = thresholds[line_ids]
    starts = line_offsets[line_ids] + length * segment // (edits + 1)
    gram_starts = starts + grams.offsets[starts]
    role = 1 + grams.margin - grams.offsets[starts]
    # As in `build_probe_plan`, at most `segment` edits are on the left and the rest on the right.
    position = gram_starts - line_offsets[line_ids]
    right_edits = edits - segment
    first_bucket = (
        position + np.maximum(-segment, band.start - length - right_edits)
    ) // bucket_chars
    last_bucket = (
        position + np.minimum(segment, np.minimum(band[-1] - length, 0) + right_edits)
    ) // bucket_chars
    rows, bucket_offsets = counted((last_bucket - first_bucket + 1).clip(min=0))
    buckets = first_bucket[rows] + bucket_offsets

    # In its unshifted bucket, a segment key duplicates one of its line's probe keys. Emit it once.
    is_duplicate = (length < band.stop)[rows] & (
        buckets == (position // bucket_chars)[rows]
    )
    roles = np.append(np.full(len(probes), PROBE), role[rows[~is_duplicate]])
    roles[probes.searchsorted(gram_starts[rows[is_duplicate]])] = role[
        rows[is_duplicate]
    ]
    rows = rows[~is_duplicate]
    buckets = np.append(probe_buckets, buckets[~is_duplicate])
    bucket_ids = (buckets + (band.start << 32)).view(np.uint64)
    positions = np.append(probes, gram_starts[rows])
    hashes = mix64(grams.hashes(positions) + bucket_ids)
    contexts = (
        grams.contexts(positions) if grams.margin else _derive_context_hashes(hashes)
    )
    return BlockingKeys(
        np.append(probe_line_ids, line_ids[rows]), hashes, contexts, roles
    )


class _Minimizers:
    """Sliding-window minimizers. `offsets` holds each one's start in its window, 0 to `margin`.

    The n-gram is selected by the position of the window's smallest seed hash, modulo the number of
    n-grams. Adjacent windows then agree more often than if they selected the smallest n-gram
    (Groot Koerkamp and Pibiri 2024).
    """

    def __init__(self, text: str, window: int):
        self.margin = CONTEXT_CHARS if window >= CONTEXT_CHARS + _SEED_CHARS else 0
        self.size = size = window - self.margin
        self.seed_chars = min(
            size, _SEED_CHARS + (size - _SEED_CHARS) % (self.margin + 1)
        )
        self.seeds = char_hashes = to_code_points(text) * np.uint32(0x85EBCA6B)
        for span, step in _doubling_steps(self.seed_chars):
            factor = np.uint32(pow(_HASH_BASE, span, 1 << 32))
            self.seeds = self.seeds[:-step] * factor + self.seeds[step:]
        # The low byte stores the offset of the smallest seed hash within its window.
        min_seeds = self.seeds & np.uint32(0xFFFFFF00)
        for _, step in _doubling_steps(window - self.seed_chars + 1):
            min_seeds = np.minimum(
                min_seeds[:-step], min_seeds[step:] + np.uint32(step)
            )
        min_seeds = min_seeds.astype(np.uint8)
        self.offsets = min_seeds - min_seeds // (self.margin + 1) * (self.margin + 1)
        self.signs = np.zeros(len(char_hashes) + 2 * CONTEXT_CHARS, np.uint16)
        self.signs[CONTEXT_CHARS:-CONTEXT_CHARS] = char_hashes >> 30
        for _, step in _doubling_steps(CONTEXT_CHARS):
            self.signs = self.signs[:-step] | self.signs[step:] << 2 * step

    def hashes(self, positions: np.ndarray) -> np.ndarray:
        """Hash the n-gram at each position."""
        hashes = np.zeros(len(positions), np.uint64)
        last_offset = self.size - self.seed_chars
        for offset in (*range(0, last_offset, self.seed_chars), last_offset):
            hashes = (hashes + self.seeds[offset:].take(positions)) * np.uint64(
                0xBF58476D1CE4E5B9
            )
        return hashes

    def contexts(self, positions: np.ndarray) -> np.ndarray:
        """Pack two hash bits per character around each n-gram, first character in the low bits."""
        right_context = (
            self.signs[self.size + CONTEXT_CHARS :].take(positions).astype(np.int64)
        )
        return right_context << 2 * CONTEXT_CHARS | self.signs.take(positions)


def _derive_context_hashes(hashes: np.ndarray) -> np.ndarray:
    """Derive placeholder contexts from the hashes of keys that cover a whole segment."""
    return (hashes >> 27).view(np.int64) & (1 << 2 * CONTEXT_CHARS) - 1


def _doubling_steps(size: int) -> Iterator[tuple[int, int]]:
    """Yield `(span, step)` pairs that grow windows from 1 to `size` items by doubling.

    Each step merges a window of `span` items with the one starting `step` positions later.
    """
    for power in range((size - 1).bit_length()):
        yield 1 << power, min(1 << power, size - (1 << power))


def build_probe_plan(edits: int) -> list[tuple[int, int, int]]:
    """List the `(length_diff, segment, shift)` probes for finding lines with this threshold.

    Some segment `i` of the longer line has at most `i` edits to its left and the rest to its right,
    which limits how far it can be shifted.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(edits + 1)
        for segment in range(edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff + shift) <= edits - segment
    ]


def _segment_keys(lines: Sequence[str], reach: EditThreshold) -> BlockingKeys:
    """Build `line_keys` for thresholds up to `max_edits`, hashing length, segment and substring."""
    plans = [
        (edits, *probe)
        for edits in range(reach.max_edits + 1)
        for probe in build_probe_plan(edits)
    ]
    plans = np.array(plans)
    line_offsets = offsets([len(line) for line in lines])
    lengths = np.diff(line_offsets)[:, None] + plans[:, 1]
    line_ids, plan_ids = np.nonzero(reach.edits(lengths) == plans[:, 0])
    (edits, length_diff, segment, shift), length = (
        plans[plan_ids].T,
        lengths[line_ids, plan_ids],
    )
    starts, stops = (
        line_offsets[line_ids] + length * (segment + n) // (edits + 1) for n in (0, 1)
    )
    hashes = _substring_hashes(
        to_code_points("".join(lines)), starts + shift, stops + shift
    )
    hashes = mix64(hashes + mix64((length << 32 | segment).view(np.uint64)))
    return BlockingKeys(
        line_ids,
        hashes,
        _derive_context_hashes(hashes),
        np.where(length_diff | shift, PROBE, 1),
    )


def distinct_grams(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and odd-valued hashes of each line's distinct `GRAM_CHARS`-grams."""
    line_offsets = offsets([len(line) for line in lines])
    line_ids = np.repeat(np.arange(len(lines)), np.diff(line_offsets))
    starts = np.flatnonzero(
        np.arange(len(line_ids)) + GRAM_CHARS <= line_offsets[line_ids + 1]
    )
    hashes = _substring_hashes(
        to_code_points("".join(lines)), starts, starts + GRAM_CHARS
    )
    line_ids = line_ids[starts]
    grams = mix64(hashes) | np.uint64(1)
    grams = grams[np.lexsort((grams, line_ids))]
    unique_indices = np.union1d(
        find_run_boundaries(line_ids), find_run_boundaries(grams)
    )[:-1]
    return line_ids[unique_indices], grams[unique_indices]


def rarest_grams(
    lines: Sequence[str],
    get_frequencies: Callable[[np.ndarray], np.ndarray],
    max_edits: int | np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each line's rarest `distinct_grams`: one more than `max_edits` edits can change.

    Two lines within the threshold therefore share one (prefix filtering; Xiao, Wang and Lin 2008).
    A line with too few n-grams also gets the sentinel 0. `max_edits` may be given per line.
    """
    max_changed = np.broadcast_to(GRAM_CHARS * max_edits, len(lines))
    line_ids, grams = distinct_grams(lines)
    grams = grams[np.lexsort((grams, get_frequencies(grams), line_ids))]
    is_rare = (
        np.arange(len(grams)) - line_ids.searchsorted(line_ids) <= max_changed[line_ids]
    )
    sentinel_rows = np.flatnonzero(
        np.bincount(line_ids, minlength=len(lines)) <= max_changed
    )
    return np.append(line_ids[is_rare], sentinel_rows), np.pad(
        grams[is_rare], (0, len(sentinel_rows))
    )


def _substring_hashes(
    code_points: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute polynomial substring hashes modulo `2 ** 64` from a single prefix sum."""
    powers = np.cumprod(np.full(len(code_points) + 1, _HASH_BASE, np.uint64))
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * powers[:-1], out=prefix_sums[1:])
    # Newton's iteration inverts the power at each start, doubling the correct bits per step.
    power = inverse = powers[starts]
    for _ in range(5):
        inverse = inverse * (2 - power * inverse)
    return (prefix_sums[stops] - prefix_sums[starts]) * inverse
