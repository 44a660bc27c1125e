"""Find benchmark passages in a corpus by intersecting positional posting lists.

A window is a word n-gram of a benchmark item. The posting list of its rarest word gives the
candidate positions. The remaining words, from rarest to most common, prune candidates where they do
not occur at the expected offset, so long posting lists are only probed for a few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from concordat.llm.batches import offsets, iter_runs
from concordat.llm.postings import (
    BLOCK_WORDS,
    Postings,
    get_indexed_documents,
    tokenize_items,
    search_segments,
    flatten_term_uses,
)
from concordat.operators.joins import join

WINDOW_WORDS = 10
MAX_GAP_WORDS = 3

# Approximate number of initial candidate positions per batch of windows.
_TURN_PLACES = 1 << 18

_POSITION_MASK = 0xFFFFFFFF
_DOCUMENT_KEY_COLUMNS = ["segment", "doc_no"]
_SPANS_SCHEMA = "doc_no long, item long, start long, stop long, is_exact boolean"


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gap_words: int = MAX_GAP_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return the spans of indexed documents that match windows of the items `(item_id, text)`.

    A span covers the zero-based word range `[start, stop)`. `is_exact` marks phrase matches. Other
    spans are proximity matches: the window's words occur in order, with a total of 1 to
    `max_gap_words` extra words between them. Overlapping or adjacent spans of the same item and
    match type are merged. An item shorter than a window forms a single window; an item with no
    words has none. `segment` and `doc_no` distinguish documents with the same `doc_id`.
    """
    spans = _find_spans(index, items, window_words, max_gap_words, block_words)
    return join(spans, get_indexed_documents(index), _DOCUMENT_KEY_COLUMNS).select(
        "doc_id", "item_id", "start", "stop", "is_exact", *_DOCUMENT_KEY_COLUMNS
    )


def measure_contamination(
    index: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_gap_words: int = MAX_GAP_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Aggregate the matches of `find_passages` into one row of metrics per indexed document.

    `n_hit` is how many of the document's `n_words` are covered by exact spans, `item_ids` lists the
    matching items, and `contaminated` flags any exact match. `n_near` and `near_item_ids` are the
    equivalents for proximity matches. Item ids are deduplicated; items with a null id count towards
    coverage but are not listed. Duplicate documents each get a row, and long texts are not
    truncated. Null and empty documents are clean, as are all documents if `items` is empty. Other
    columns are ignored.
    """
    spans = _find_spans(index, items, window_words, max_gap_words, block_words)
    preceding = Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy("start", "stop")
    preceding = preceding.rowsBetween(Window.unboundedPreceding, -1)

    def count_new_words(condition: Column) -> Column:
        max_stop = F.max(when(condition, col("stop"))).over(preceding)
        return when(condition, greatest("stop", max_stop) - greatest("start", max_stop))

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_set(when(condition, col("item_id"))))

    is_exact = col("is_exact")
    coverage = spans.withColumns(
        {"n_hit": count_new_words(is_exact), "n_near": count_new_words(~is_exact)}
    )
    totals = coverage.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("n_hit", "n_near")),
        collect_item_ids(is_exact).alias("item_ids"),
        collect_item_ids(~is_exact).alias("near_item_ids"),
    )
    return join(
        get_indexed_documents(index), totals, _DOCUMENT_KEY_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(n_hit, 0) > 0 AS contaminated",
        "coalesce(n_near, 0) AS n_near",
        "coalesce(near_item_ids, array()) AS near_item_ids",
    )


def _find_spans(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    max_gap_words: int,
    block_words: int,
) -> DataFrame:
    if window_words < 1 or max_gap_words < 0:
        raise ValueError("A window needs a word, and a gap cannot be negative")
    items = tokenize_items(items, block_words)
    size = least(F.size("words"), lit(window_words)).alias("size")
    words = items.select("block", "item", "words", size)
    words = words.select(
        "block", "item", "size", posexplode("words").alias("offset", "term")
    )
    uses = collect_list(struct("item", "offset", "size")).alias("uses")
    search = partial(_search_segment, max_gap_words)
    spans = search_segments(
        index, words.groupBy("block", "term").agg(uses), search, _SPANS_SCHEMA
    )
    return join(spans, items.select("item", "item_id"), "item")


def _search_segment(slack: int, postings: Postings, terms: pa.Table) -> pa.Table:
    """Search one index segment for one block of items and return the merged spans."""
    term_ids, items, positions, sizes = flatten_term_uses(terms)
    unique_items, item_idx = np.unique(items, return_inverse=True)
    spans = [np.empty((3, 0), np.int64)]
    for size in np.unique(sizes).tolist():
        # A window can match only if the segment contains all of its words.
        first = np.flatnonzero(sizes[: max(len(sizes) - size + 1, 0)] == size)
        last = first + size - 1
        first = first[
            (items[last] == items[first]) & (positions[last] - positions[first] < size)
        ]
        windows = np.column_stack(
            [item_idx[first], term_ids[first[:, None] + np.arange(size)]]
        )
        windows = np.unique(windows, axis=0)
        for window_idx, starts, stops in _iter_occurrences(
            postings, windows[:, 1:], slack
        ):
            doc_no = postings.doc_borders.searchsorted(starts, "right") - 1
            merge_keys = 2 * windows[window_idx, 0] + (stops - starts == size)
            # Offset positions by document number so spans never merge across document boundaries.
            matches = np.stack([merge_keys, starts + doc_no, stops + doc_no])
            spans.append(
                _merge_spans(matches[:, stops <= postings.doc_borders[doc_no + 1]])
            )

    merge_keys, starts, stops = _merge_spans(np.hstack(spans))
    doc_offsets = postings.doc_borders + np.arange(len(postings.doc_borders))
    doc_no = doc_offsets.searchsorted(starts, "right") - 1
    columns = {"doc_no": doc_no, "item": unique_items[merge_keys >> 1]}
    columns |= {
        "start": starts - doc_offsets[doc_no],
        "stop": stops - doc_offsets[doc_no],
    }
    return pa.table(columns | {"is_exact": merge_keys & 1 == 1})


def _iter_occurrences(
    postings: Postings, windows: np.ndarray, slack: int
) -> Iterator[tuple]:
    """Yield `(window index, start, stop)` matches in batches. Windows are rows of term ids."""
    keys = np.append(postings.keys, np.iinfo(np.int64).max)
    lengths = np.diff(postings.borders)
    by_rarity = np.argsort(lengths[windows], axis=1, kind="stable")
    rarest = np.take_along_axis(windows, by_rarity[:, :1], axis=1)[:, 0]

    def find_next_position(
        term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position >= `min_positions`, or a value beyond the segment."""
        key = keys[
            keys.searchsorted(term_ids << 32 | min_positions.clip(0, _POSITION_MASK))
        ]
        return np.minimum(key - (term_ids << 32), _POSITION_MASK)

    for first, last in iter_runs(np.cumsum(lengths[rarest]) // _TURN_PLACES):
        counts = lengths[rarest[first:last]]
        window_idx = np.repeat(np.arange(first, last), counts)
        bases = np.repeat(
            postings.borders[rarest[first:last]] - offsets(counts)[:-1], counts
        )
        starts = (keys[bases + np.arange(len(bases))] & _POSITION_MASK) - by_rarity[
            window_idx, 0
        ]
        for rank in range(1, windows.shape[1]):
            offset = by_rarity[window_idx, rank]
            target = starts + offset
            is_near = (
                find_next_position(windows[window_idx, offset], target - slack)
                <= target + slack
            )
            window_idx = window_idx[is_near]
            starts = starts[is_near]

        # Gaps before the rarest word shift the start, so check word order from each possible start.
        shifted_starts = (starts[:, None] - np.arange(slack + 1)).clip(min=0)
        candidates = np.unique(window_idx[:, None] << 32 | shifted_starts)
        window_idx = candidates >> 32
        starts = candidates & _POSITION_MASK
        stops = candidates & _POSITION_MASK
        for offset in range(windows.shape[1]):
            positions = find_next_position(windows[window_idx, offset], stops)
            valid = positions <= starts + offset + (slack if offset else 0)
            window_idx = window_idx[valid]
            starts = starts[valid]
            stops = positions[valid] + 1
        yield window_idx, starts, stops


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans by key. Each array column is `(key, start, stop)`."""
    starts, stops = (np.sort(spans[0] << 32 | endpoints) for endpoints in spans[1:])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    return np.stack([starts >> 32, starts & _POSITION_MASK, stops & _POSITION_MASK])
