"""Pass texts to Python functions in slices of bounded byte size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit

SLICE_BYTES = 1 << 17
_ROW_BYTES = 128


def encode_utf8(text: Column | str = "text") -> Column:
    """Cast a text column to the UTF-8 bytes that tasks expect. Nulls become empty bytes."""
    return coalesce(text, lit("")).cast("binary")


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield `(row slice, decoded texts)` pairs of at most `slice_bytes` plus the first text.

    Texts are never split. Invalid UTF-8 bytes are decoded as U+FFFD.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    for start, stop in iter_runs(np.cumsum(sizes) // slice_bytes):
        encoded = texts[start:stop].to_pylist()
        yield slice(start, stop), [text.decode(errors="replace") for text in encoded]


def map_texts(
    text: Column | str,
    function: Callable[[list[str]], pa.Array],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to slices of texts in an Arrow UDF, returning one value per text."""

    @arrow_udf(schema)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, slice_bytes):
                yield function(texts)

    return map_batches(encode_utf8(text))


def to_code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the prefix sums of `lengths`: each item's start offset, then the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs `(i, j)` with `0 <= j < counts[i]` as two parallel arrays."""
    parent_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - offsets(counts)[parent_indices],
    )


def to_list_array(
    row_offsets: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build an Arrow list array whose row `i` is `values[row_offsets[i]:row_offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(row_offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row offsets and values of a numeric list column. Inverse of `to_list_array`."""
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return offsets(lengths), pc.list_flatten(column).to_numpy(zero_copy_only=False)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, then the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the `(start, stop)` indices of each run of equal values."""
    return pairwise(find_run_boundaries(values).tolist())


def count_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order with their counts or summed weights."""
    if weights is None:
        keys = np.sort(keys)
        boundaries = find_run_boundaries(keys)
        return keys[boundaries[:-1]], np.diff(boundaries)
    order = np.argsort(keys)
    boundaries = find_run_boundaries(keys[order])
    return keys[order[boundaries[:-1]]], np.diff(offsets(weights[order])[boundaries])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
