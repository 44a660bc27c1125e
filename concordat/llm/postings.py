"""Build and search a positional inverted index of a corpus.

The index is partitioned into segments of whole documents, so posting lists stay short even for a
term that occurs in every document. It has one row per segment and term. Search items are also
inverted, in blocks, and joined to the index on the term. Each task then holds one segment's
postings for the terms of one block.

Each term has two kinds of posting list. `POSITIONS` supports phrase search. `COUNTS` holds the term
frequency per document, which is shorter and sufficient for ranking. Both are delta-encoded, and
most deltas fit in one or two bytes.

A term is a run of ASCII letters, digits and non-ASCII characters, with only A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    xxhash64,
)

from concordat.llm.batches import to_list_array, offsets, iter_runs, encode_utf8
from concordat.llm.varints import encode_varints, decode_varints
from concordat.operators.joins import join
from concordat.storage.scratch import materialize, scratch_path, store

SEGMENT_BYTES = 8 << 20
BLOCK_WORDS = 1 << 15

POSITIONS = "positions"
COUNTS = "counts"

# Sentinel term marking the start of each document; real terms are never empty. Its row also lists
# the segment's documents.
DOCUMENT_START = ""

# Minimum size counted per document, which bounds the number of documents in a segment.
_MIN_DOCUMENT_BYTES = 1 << 10

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_WORD_BYTE_TABLE = bytes(byte not in _SEPARATORS for byte in range(256))
_LOWERCASE_TABLE = bytes(range(256)).lower()
_DOCUMENTS_SCHEMA = "array<struct<doc_id: long, n_words: long>>"
_INDEX_SCHEMA = f"segment long, term string, n_docs long, documents {_DOCUMENTS_SCHEMA}"


class Postings(NamedTuple):
    """Selected posting lists of one segment. Positions are word offsets within the segment."""

    # Sorted ascending, with the list index in the high 32 bits and a position in the low 32 bits.
    keys: np.ndarray
    # Start offset of each list in `keys`, followed by the end offset of the last.
    borders: np.ndarray
    doc_ids: pa.Array
    # Start position of each document, followed by the end position of the last.
    doc_borders: np.ndarray


class TermCounts(NamedTuple):
    """Selected term frequency lists of one segment, without positions."""

    # Sorted ascending, with the list index in the high 32 bits and a document index in the low 32.
    pairs: np.ndarray
    counts: np.ndarray
    doc_ids: pa.Array
    doc_lengths: np.ndarray


def tokenize_texts(texts: list[bytes]) -> tuple[np.ndarray, pa.StringArray]:
    """Return the `offsets` at which each text's terms start, and a flat array of all terms."""
    joined = b" ".join([b"", *texts, b""])
    in_word = np.frombuffer(joined.translate(_WORD_BYTE_TABLE), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    buffers = offsets(sizes).astype(np.int32), joined.translate(
        _LOWERCASE_TABLE, _SEPARATORS
    )
    words = pa.StringArray.from_buffers(len(starts), *map(pa.py_buffer, buffers))
    return starts.searchsorted(offsets([len(text) + 1 for text in texts])), words


def build_index(
    docs: DataFrame,
    path: str | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    kinds: Sequence[str] = (POSITIONS, COUNTS),
) -> DataFrame:
    """Index every word of every row in one pass without a shuffle, and return the stored table.

    The index is written to `path` for reuse in later searches, or to the scratch directory by
    default. Each row is a separate document, even with a null or duplicate `doc_id`. Null text has
    no words, and a segment grows to fit a text longer than `segment_bytes`. Only posting lists of
    the given `kinds` are stored.
    """
    if not kinds or not {POSITIONS, COUNTS} >= set(kinds):
        raise ValueError(f"An index holds {POSITIONS}, {COUNTS} or both")

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_segments() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = (
                    pc.binary_length(batch["text"])
                    .to_numpy()
                    .clip(min=_MIN_DOCUMENT_BYTES)
                )
                starts = offsets(sizes)[:-1]
                total = sizes.sum(dtype=np.int64)
                for start, stop in iter_runs(
                    starts * -(-total // segment_bytes) // max(total, 1)
                ):
                    yield batch[start:stop]

        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, segment in enumerate(iter_segments(), first_segment_id):
            yield _build_inverted_index(segment, segment_id, kinds)

    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), encode_utf8().alias("text")
    )
    schema = ", ".join([_INDEX_SCHEMA, *(f"{kind} binary" for kind in kinds)])
    return store(
        texts.mapInArrow(index_partition, schema),
        path or scratch_path(docs.sparkSession, "index"),
    )


def _build_inverted_index(
    docs: pa.RecordBatch, segment_id: int, kinds: Sequence[str]
) -> pa.RecordBatch:
    doc_offsets, words = tokenize_texts(docs["text"].to_pylist())
    words = words.dictionary_encode()
    lengths = np.diff(doc_offsets)
    term_ids = words.indices.to_numpy().astype(np.int64)
    num_terms = len(words.dictionary)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    list_offsets = offsets(np.bincount(term_ids, minlength=num_terms))

    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)[positions]
    is_new_document = np.diff(doc_indices, prepend=np.int32(-1)) != 0
    is_new_document[list_offsets[:-1]] = True
    doc_freqs = np.diff(offsets(is_new_document)[list_offsets])

    def encode_positions() -> pa.Array:
        starts = np.append(0, len(docs) + list_offsets)
        entries = np.append(doc_offsets[:-1].astype(positions.dtype), positions)
        return encode_varints(starts, _delta_encode(starts, entries))

    def encode_counts() -> pa.Array:
        """Encode each term's postings as (document index delta, term frequency) pairs."""
        first_occurrences = np.flatnonzero(is_new_document)
        starts = offsets(doc_freqs)
        counts = np.diff(first_occurrences, append=len(doc_indices)).astype(np.int32)
        entries = np.column_stack(
            [_delta_encode(starts, doc_indices[first_occurrences]), counts]
        )
        return encode_varints(2 * np.append(0, starts), entries.ravel())

    documents = pa.StructArray.from_arrays(
        [docs["doc_id"], lengths], ["doc_id", "n_words"]
    )
    columns = {
        "segment": np.full(num_terms + 1, segment_id),
        "term": pa.concat_arrays([pa.array([DOCUMENT_START]), words.dictionary]),
        "n_docs": np.append(np.count_nonzero(lengths), doc_freqs),
        "documents": to_list_array(
            np.append(0, np.full(num_terms + 1, len(docs))), documents
        ),
    }
    encoders = {POSITIONS: encode_positions, COUNTS: encode_counts}
    return pa.record_batch(columns | {kind: encoders[kind]() for kind in kinds})


def _delta_encode(list_offsets: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Return each entry's difference from the previous one in its list. Lists must be non-empty."""
    deltas = np.diff(entries, prepend=entries[:1])
    deltas[list_offsets[:-1]] = entries[list_offsets[:-1]]
    return deltas


def _decode_posting_keys(list_offsets: np.ndarray, deltas: np.ndarray) -> np.ndarray:
    """Invert `_delta_encode`, packing each entry's list index into the high 32 bits."""
    prefix_sums = offsets(deltas)
    base_keys = (np.arange(len(list_offsets) - 1) << 32) - prefix_sums[
        list_offsets[:-1]
    ]
    return np.repeat(base_keys, np.diff(list_offsets)) + prefix_sums[1:]


def _read_positions(
    packed: pa.ChunkedArray, doc_ids: pa.Array, lengths: np.ndarray
) -> Postings:
    list_offsets, deltas = decode_varints(packed)
    return Postings(
        _decode_posting_keys(list_offsets, deltas),
        list_offsets,
        doc_ids,
        offsets(lengths),
    )


def _read_counts(
    packed: pa.ChunkedArray, doc_ids: pa.Array, lengths: np.ndarray
) -> TermCounts:
    list_offsets, entries = decode_varints(packed)
    return TermCounts(
        _decode_posting_keys(list_offsets // 2, entries[::2]),
        entries[1::2],
        doc_ids,
        lengths,
    )


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `segment`, `doc_no` within that segment, `doc_id` and `n_words`."""
    sentinel_rows = index.where(col("term") == DOCUMENT_START)
    documents = sentinel_rows.select(
        "segment", posexplode("documents").alias("doc_no", "document")
    )
    return documents.select("segment", "doc_no", "document.*")


def tokenize_items(items: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Deduplicate on `(item_id, text)` and give each row a unique `item` id, `words` and a `block`."""

    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return to_list_array(*tokenize_texts(texts.to_pylist()))

    unique_items = items.select("item_id", encode_utf8().alias("text")).distinct()
    surrogate_key = monotonically_increasing_id().alias("item")
    words = tokenize("text").alias("words")
    tokenized = materialize(
        unique_items.select(surrogate_key, "item_id", words), "items"
    )
    num_blocks = (
        tokenized.agg(F.sum(size("words"))).first()[0] or 0
    ) // block_words + 1
    return tokenized.withColumn("block", pmod(xxhash64("item"), lit(num_blocks)))


def search_segments(
    index: DataFrame,
    wanted: DataFrame,
    search_fn: Callable[[Postings | TermCounts, pa.Table], pa.Table],
    result_schema: str,
    kind: str = POSITIONS,
) -> DataFrame:
    """Apply `search_fn` to each segment and item block, and return the results with `segment`.

    `wanted` holds the query terms, one row per `block` and `term`. `search_fn` receives the
    segment's posting lists of the given `kind` for those terms, and the matching `wanted` row for
    each list. It must return a table matching `result_schema`.
    """
    if kind not in index.columns:
        raise ValueError(f"This search needs an index with {kind}")
    read_postings = {POSITIONS: _read_positions, COUNTS: _read_counts}[kind]
    sentinel_rows = wanted.select("block", lit(DOCUMENT_START).alias("term")).distinct()
    # Materialize the terms so Spark knows their size and broadcasts them only when they are small.
    wanted = materialize(
        wanted.unionByName(sentinel_rows, allowMissingColumns=True), "wanted"
    )

    def search_group(group: pa.Table) -> pa.Table:
        doc_ids, lengths = (
            pc.list_flatten(group["documents"]).combine_chunks().flatten()
        )
        terms = group.filter(pc.equal(pc.list_value_length(group["documents"]), 0))
        matches = search_fn(
            read_postings(terms[kind], doc_ids, lengths.to_numpy()), terms
        )
        return matches.append_column(
            "segment", pa.repeat(group["segment"][0], len(matches))
        )

    postings = index.select("segment", "term", "documents", kind)
    grouped = join(postings, wanted, "term").drop("term").groupBy("segment", "block")
    return grouped.applyInArrow(search_group, f"{result_schema}, segment long")


def flatten_term_uses(terms: pa.Table) -> tuple[np.ndarray, ...]:
    """Flatten `uses` into row indices followed by one array per field, all sorted by those fields."""
    fields = [field.to_numpy() for field in pc.list_flatten(terms["uses"]).flatten()]
    row_indices = np.repeat(
        np.arange(len(terms)), pc.list_value_length(terms["uses"]).to_numpy()
    )
    order = np.lexsort(fields[::-1])
    return row_indices[order], *(field[order] for field in fields)
