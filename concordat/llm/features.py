"""Hashed word and character n-gram counts, as sparse matrices with one row per text."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from concordat.llm.batches import to_code_points, offsets, mix64, count_by_key

# Longer texts are processed in windows of this size to bound memory use. Counts are unaffected.
WINDOW_CHARS = 1 << 18


class SparseRows(NamedTuple):
    """CSR matrix in which row `i` holds `features[starts[i]:starts[i + 1]]` and their counts."""

    starts: np.ndarray
    features: np.ndarray
    counts: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-entry values by row."""
        is_nonempty = np.diff(self.starts) > 0
        totals = np.zeros(len(is_nonempty))
        totals[is_nonempty] = np.add.reduceat(
            values, self.starts[:-1][is_nonempty], dtype=np.float64
        )
        return totals

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat one value per row for each of the row's entries."""
        return np.repeat(values, np.diff(self.starts))


def count_char_ngrams(
    texts: Sequence[str],
    orders: Sequence[int],
    bits: int,
    wanted: np.ndarray | None = None,
) -> SparseRows:
    """Count each text's character n-grams in `2 ** bits` hash buckets.

    Texts are padded with a space at both ends. `wanted` is an optional mask of buckets to keep.
    """
    padded = "".join(f" {text} " for text in texts)
    text_offsets = offsets([len(text) + 2 for text in texts])
    key_type = np.uint32 if len(texts) << bits < 1 << 32 else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_type) << bits
    keys, counts = count_by_key(row_keys[:0])
    for start in range(0, len(padded), WINDOW_CHARS):
        code_points = to_code_points(
            padded[start : start + WINDOW_CHARS + max(orders) - 1]
        )
        rows = np.repeat(
            row_keys[:-1], np.diff(text_offsets.clip(start, start + len(code_points)))
        )
        key_counts = count_by_key(_ngram_keys(code_points, rows, orders, bits, wanted))
        if start:
            key_counts = count_by_key(
                np.concatenate([keys, key_counts[0]]),
                np.concatenate([counts, key_counts[1]]),
            )
        keys, counts = key_counts
    features = (keys & key_type((1 << bits) - 1)).astype(np.intp)
    return SparseRows(np.searchsorted(keys, row_keys), features, counts)


def _ngram_keys(
    code_points: np.ndarray,
    rows: np.ndarray,
    orders: Sequence[int],
    bits: int,
    wanted: np.ndarray | None,
) -> np.ndarray:
    """Return packed (row, bucket) keys for n-grams that start in the window and stay in one row."""
    keys = []
    state = np.full(len(code_points), 0x811C9DC5, np.uint32)
    for order in range(1, max(orders) + 1):
        last_chars = code_points[order - 1 : order - 1 + WINDOW_CHARS]
        size = len(last_chars)
        state = (state[:size] ^ last_chars) * np.uint32(0x9E3779B1)
        state ^= state >> 15
        if order in orders:
            buckets = (state * np.uint32(0x85EBCA6B)) >> (32 - bits)
            mask = rows[:size] == rows[order - 1 : order - 1 + size]
            if wanted is not None:
                mask &= wanted.take(buckets)
            keys.append((rows[:size] | buckets)[mask])
    return np.concatenate(keys)


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def hash_word_ngrams(words: np.ndarray, order: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each n-gram of length `order`."""
    size = max(len(words) - order + 1, 0)
    state = words[:size]
    for offset in range(1, order):
        state = state * np.uint64(0x9E3779B97F4A7C15) + words[offset : offset + size]
    return mix64(state)
