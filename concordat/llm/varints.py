"""Varint encoding of integer lists: seven bits per byte, low bits first, plus a continuation bit."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from concordat.llm.batches import offsets


def encode_varints(row_offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative integers as a binary column of varints.

    Row `i` holds `values[row_offsets[i]:row_offsets[i + 1]]`.
    """
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << shift
    starts = offsets(sizes)
    encoded = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    remaining = values
    while len(remaining):
        has_more = remaining > 127
        encoded[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    buffers = map(pa.py_buffer, [starts[row_offsets].astype(np.int32), encoded])
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, [None, *buffers])


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `encode_varints` into `(row_offsets, values)`."""
    encoded = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
    end_positions = np.flatnonzero(encoded < 128)
    values = encoded[end_positions].astype(np.int64)
    sizes = np.diff(end_positions, prepend=-1)
    for offset in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = (
            values[pending] << 7 | encoded[end_positions[pending] - offset] & 127
        )
    return (
        end_positions.searchsorted(offsets(pc.binary_length(column).to_numpy())),
        values,
    )
