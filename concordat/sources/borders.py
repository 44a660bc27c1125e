"""Executor-side helpers for `chunks` that find candidate record boundaries in a file chunk.

A task cannot know whether its chunk starts inside a quoted string, so it evaluates both cases.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20

# Matches a quoted CSV value up to its closing quote. These regexes behave alike in Python and Java.
OPEN_QUOTED_VALUE_PATTERN = r'"(?:[^"]++|"")*+'

_STRUCTURAL_BYTE_MASK = bytes(byte in b'"{}[],' for byte in range(256))
_DEPTH_STEPS = np.array([(byte in b"{[") - (byte in b"}]") for byte in range(256)])


def gather(
    separator: bytes,
    survey: Callable[[bytes, bool], dict],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each file split's consecutive pieces into chunks, with stats from `survey`."""
    prev_metadata = None
    for batch in filter(len, batches):
        file_names = batch["file_name"]
        pieces = batch["piece"].to_numpy(zero_copy_only=False)
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["piece"]).to_numpy(), dtype=np.int64
        )
        is_boundary = (np.diff(batch["split"].to_numpy()) != 0) | (
            np.diff(cumulative_bytes // CHUNK_BYTES) > 0
        )
        is_boundary |= pc.not_equal(file_names[1:], file_names[:-1]).to_numpy(
            zero_copy_only=False
        )
        chunks = []
        for start, stop in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(batch)]):
            (metadata,) = batch.drop_columns("piece").slice(start, 1).to_pylist()
            data = separator.join([*pieces[start:stop], b""])
            is_first = metadata["split"] == 0 and metadata != prev_metadata
            prev_metadata = metadata
            stats = {"is_first": is_first, "size": len(data), **survey(data, is_first)}
            chunks.append({**metadata, **stats, "data": data})
        yield pa.RecordBatch.from_pylist(chunks, schema)


def literal_quote_pattern(separator: str) -> str:
    """Return a regex matching a literal quote, i.e. one that is not at the start of a field."""
    return rf'(?<=[^{re.escape(separator)}\n])"'


def survey_csv(data: bytes, is_first: bool, separator: str) -> dict:
    """Compute the quote state of a chunk of complete CSV lines.

    `ends_open` says whether the chunk ends inside a quoted value, assuming first that it starts
    outside one and then inside. In the latter case, the next record starts at `resumes_at`. Only a
    file's first chunk has a `header`.
    """
    quote_pattern = f'{literal_quote_pattern(separator)}|{OPEN_QUOTED_VALUE_PATTERN}"'
    balanced_regex = re.compile(rf'(?:[^"]++|{quote_pattern})*+'.encode())
    record_regex = re.compile(rf'(?:[^"\n]++|{quote_pattern})*+\n'.encode())
    data_in_quotes = b'"' + data
    continuation = record_regex.match(data_in_quotes)
    header = is_first and record_regex.match(data.lstrip(b"\r\n"))
    return {
        "ends_open": [
            balanced_regex.match(text).end() < len(text)
            for text in (data, data_in_quotes)
        ],
        "resumes_at": continuation.end() - 1 if continuation else None,
        "header": header[0][:-1].decode(errors="replace") if header else None,
    }


def survey_json(data: bytes, is_first: bool) -> dict:
    """Count a JSON chunk's `quotes` and compute `nesting` for a start outside and inside a string.

    `rise` is the net depth change and `low` the minimum depth. `comma` is the offset of the first
    comma at that depth that is followed by an object, which only occurs between array elements.
    """
    masked_data = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
    offsets = np.flatnonzero(
        np.frombuffer(masked_data.translate(_STRUCTURAL_BYTE_MASK), bool)
    )
    tokens = np.frombuffer(masked_data, np.uint8)[offsets]
    is_quote = tokens == ord('"')
    is_element_separator = np.append(
        (tokens[:-1] == ord(",")) & (tokens[1:] == ord("{")), False
    )
    nesting = []
    quote_parity = np.logical_xor.accumulate(is_quote)
    for is_outside_string in (~quote_parity, quote_parity):
        depths = np.cumsum(_DEPTH_STEPS[tokens] * is_outside_string)
        min_depth = depths.min(initial=0)
        comma_offsets = offsets[
            is_element_separator & is_outside_string & (depths == min_depth)
        ]
        nesting.append(
            {
                "rise": depths[-1],
                "low": min_depth,
                "comma": next(iter(comma_offsets), None),
            }
        )
    return {"quotes": np.count_nonzero(is_quote), "nesting": nesting}
