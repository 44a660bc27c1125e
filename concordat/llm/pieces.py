"""Encode and decode texts with a SentencePiece byte-pair encoding (BPE) vocabulary.

Encoding keeps a priority queue of adjacent symbol pairs, ordered by the score of the piece they
would form, and merges the best pair until none is left. Two characters that are never adjacent in
any piece cannot be merged, so texts are first split at those boundaries and each worker runs the
merge loop only on fragments missing from its cache. Each batch's new fragments are validated
against the sentencepiece library. A mismatch raises an error, as does a model that normalises
anything other than spaces.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from concordat.llm.batches import (
    flatten_list_array,
    to_list_array,
    map_texts,
    offsets,
    iter_runs,
)

SPACE_MARK = "▁"
MAX_CACHED_FRAGMENTS = 650_000
MAX_CACHED_BYTES = 48

_SLICE_BYTES = 1 << 20
_SLICE_IDS = 1 << 18
# Detects normalisation: a model that folds case, width or whitespace encodes this text differently.
_PROBE_TEXT = "  Two  Ｗide\tcafés\n\U0001f9ec "


def encode_texts(docs: DataFrame, model_file: str, into: str = "ids") -> DataFrame:
    """Add a column with the token ids of each row's `text`, wrapped in BOS and EOS ids.

    Null text is encoded as an empty string, and an existing `into` column is replaced. Long texts
    are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)
    ids = map_texts(
        "text", lambda texts: get_codec().encode(texts), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn(into, ids)


def decode_ids(
    df: DataFrame, model_file: str, ids_col: str = "ids", into: str = "decoded"
) -> DataFrame:
    """Add a column with the text decoded from `ids_col`, matching the sentencepiece library.

    A null list decodes to an empty string. Null or out-of-vocabulary ids decode to the unknown
    token, and invalid UTF-8 bytes to U+FFFD. An existing `into` column is replaced.
    """
    get_codec = _broadcast_codec(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.list_value_length(batch).fill_null(0).to_numpy()
            for start, stop in iter_runs(
                np.cumsum(sizes, dtype=np.int64) // _SLICE_IDS
            ):
                yield get_codec().decode(batch[start:stop])

    return df.withColumn(into, decode_batches(ids_col))


def round_trip(
    docs: DataFrame, model_file: str, into: str = "pieces", check_texts: bool = False
) -> DataFrame:
    """Encode and decode in one pass, adding a struct column `into` with `packed` and `decoded`.

    `packed` holds the ids as little-endian unsigned 32-bit integers, ready for training. With
    `check_texts`, full texts and their decodings are also validated against sentencepiece.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_and_decode(texts: list[str]) -> pa.Array:
        encoded = get_codec().encode(texts)
        if check_texts:
            get_codec().check(texts, encoded)
        starts, ids = flatten_list_array(encoded)
        packed = [
            ids[start:stop].astype("<u4").tobytes() for start, stop in pairwise(starts)
        ]
        return pa.StructArray.from_arrays(
            [packed, get_codec().decode(encoded)], ["packed", "decoded"]
        )

    result = map_texts(
        "text", encode_and_decode, "packed binary, decoded string", _SLICE_BYTES
    )
    return docs.withColumn(into, result)


def merge_symbols(text: str, costs: Mapping[str, float]) -> list[str]:
    """Apply BPE merges to the characters of `text`, lowest cost first and leftmost on ties.

    A piece's cost is its negated score.
    """
    size = len(text)
    # Symbols are indexed by start offset. `ends` is 0 for those merged into a preceding symbol.
    previous = list(range(-1, size))
    ends = list(range(1, size + 1))
    heap = [
        (cost, left, left + 2)
        for left in range(size - 1)
        if (cost := costs.get(text[left : left + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = ends[left]
        if not 0 < right < size or ends[right] != end:
            continue
        ends[left], ends[right], previous[end] = end, 0, left
        if left and (cost := costs.get(text[previous[left] : end])) is not None:
            heapq.heappush(heap, (cost, previous[left], end))
        if end < size and (cost := costs.get(text[left : ends[end]])) is not None:
            heapq.heappush(heap, (cost, left, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]


def _broadcast_codec(spark: SparkSession, model_file: str) -> Callable[[], _Codec]:
    """Broadcast the model and return a codec getter, so tasks need no access to the model file."""
    model = Path(model_file).read_bytes()
    driver_codec = _Codec(model)
    driver_codec.check([_PROBE_TEXT], driver_codec.encode([_PROBE_TEXT]))
    broadcast = spark.sparkContext.broadcast({"model": model})

    def get_codec() -> _Codec:
        # Workers reuse a broadcast value across tasks, so the fragment cache persists with it.
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(broadcast.value["model"])
        return broadcast.value["codec"]

    return get_codec


class _Codec:
    """BPE encoder and decoder with a fragment cache. Space marks in pieces are treated as spaces."""

    def __init__(self, model: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=model)
        vocab_ids = list(range(len(processor)))
        self.is_control = np.array(processor.is_control(vocab_ids))
        self.is_byte = np.array(processor.is_byte(vocab_ids))
        self.byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self.ids = {}
        self.costs = {}
        self.cache = {}
        surfaces = []
        for piece_id, piece in enumerate(processor.id_to_piece(vocab_ids)):
            if self.is_byte[piece_id]:
                surfaces.append(bytes.fromhex(piece[3:5]))
            elif self.is_control[piece_id] or piece_id == processor.unk_id():
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece_text = piece.replace(SPACE_MARK, " ")
                surfaces.append(piece_text.encode())
                self.ids[piece_text], self.costs[piece_text] = (
                    piece_id,
                    -processor.get_score(piece_id),
                )
        self.surfaces = pa.array(surfaces)
        self.first_bytes = np.array(
            [surface[0] if surface else 0 for surface in surfaces]
        )
        # A byte pair is safe to split if its second byte starts a character and no piece contains it.
        self.may_cut = ~_is_continuation_byte(np.arange(1 << 16) & 0xFF)
        vocab_byte_pairs = [
            a << 8 | b for piece in self.ids for a, b in pairwise(piece.encode())
        ]
        self.may_cut[vocab_byte_pairs] = False

    def encode(self, texts: list[str]) -> pa.ListArray:
        prefixed = [
            f" {text}".replace(SPACE_MARK, " ").encode() if text else b""
            for text in texts
        ]
        text_starts = offsets([len(text) for text in prefixed])
        data = np.frombuffer(b"".join(prefixed), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        fragments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        fragments = fragments.dictionary_encode()
        encoded = self._encode_fragments(fragments.dictionary.to_pylist())
        fragment_starts, ids = flatten_list_array(encoded.take(fragments.indices))

        starts = fragment_starts[boundaries.searchsorted(text_starts)]
        special_ids = np.tile(
            [self.library.bos_id(), self.library.eos_id()], len(texts)
        )
        ids = np.insert(ids, np.repeat(starts, 2)[1:-1], special_ids)
        return to_list_array(starts + 2 * np.arange(len(starts)), ids)

    def _encode_fragments(self, fragments: list[bytes]) -> pa.ListArray:
        encoded = list(map(self.cache.get, fragments))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        texts = [fragments[index].decode() for index in cache_misses]
        if len(self.cache) + len(cache_misses) > MAX_CACHED_FRAGMENTS:
            self.cache.clear()
        # No piece contains NUL, so it stops a fragment merging with the space sentencepiece prepends.
        reference_ids = self.library.encode(
            [f"\0{text}" for text in texts], num_threads=1
        )
        for index, text, expected in zip(cache_misses, texts, reference_ids):
            ids = []
            for symbol in merge_symbols(text, self.costs):
                if symbol in self.ids:
                    ids.append(self.ids[symbol])
                else:
                    ids.extend(self.byte_ids[byte] for byte in symbol.encode())
            if ids != expected[2:]:
                raise ValueError(
                    f"The sentencepiece library encodes {text[:80]!r} differently"
                )
            encoded[index] = array("i", ids).tobytes()
            if len(fragments[index]) <= MAX_CACHED_BYTES:
                self.cache[fragments[index]] = encoded[index]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return to_list_array(offsets(list(map(len, encoded))) // ids.itemsize, ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        starts, ids = flatten_list_array(id_lists)
        unk_id = self.library.unk_id()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, unk_id).astype(
            np.intp
        )
        is_control = self.is_control[ids]
        # A UTF-8 sequence cannot span a control token; substituting 0xFF keeps it invalid.
        after_control = np.flatnonzero(is_control[:-1]) + 1
        ids[
            after_control[_is_continuation_byte(self.first_bytes[ids[after_control]])]
        ] = self.byte_ids[0xFF]
        starts = offsets(~is_control)[starts]
        ids = ids[~is_control]
        joined = pc.binary_join(
            to_list_array(starts, self.surfaces.take(ids)), b""
        ).to_pylist()
        texts = []
        for start, text in zip(starts, joined):
            starts_with_word = (
                text and not self.is_byte[ids[start]] and ids[start] != unk_id
            )
            texts.append(
                _replace_invalid_utf8(
                    text.removeprefix(b" ") if starts_with_word else text
                )
            )
        return pa.array(texts, pa.string())

    def check(self, texts: list[str], ids: pa.ListArray) -> None:
        expected_ids = self.library.encode(
            texts, add_bos=True, add_eos=True, num_threads=1
        )
        expected_texts = [self.library.decode(row) for row in expected_ids]
        if (
            ids.to_pylist() != expected_ids
            or self.decode(ids).to_pylist() != expected_texts
        ):
            raise ValueError(
                "The sentencepiece library codes these texts differently. The model must be of"
                " type BPE, with byte fallback and no normalisation other than marking spaces."
            )


def _is_continuation_byte(utf8_bytes: np.ndarray) -> np.ndarray:
    return utf8_bytes >> 6 == 0b10


def _replace_invalid_utf8(text: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", text.decode(errors="surrogateescape"))
