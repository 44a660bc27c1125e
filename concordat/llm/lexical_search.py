"""Exact top-k BM25 ranking of indexed documents for each search item, using integer scores.

Within a segment, each term has a bitmap of the documents that contain it. Transposing an item's
bitmaps gives each document a mask of its matching terms. The sum of those terms' maximum scores is
an upper bound on the document's score. Documents are scored mask by mask, in descending order of
that bound, until the bound falls below the current k-th best score.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    lit,
    ln,
    struct,
)

from concordat.llm.batches import iter_runs
from concordat.llm.postings import (
    BLOCK_WORDS,
    COUNTS,
    TermCounts,
    get_indexed_documents,
    tokenize_items,
    search_segments,
    flatten_term_uses,
)
from concordat.operators.joins import semi_join, join
from concordat.operators.ordering import top_n_per_group
from concordat.storage.scratch import materialize

# If an item has more terms, the lowest-scoring ones share the last bit. This only loosens bounds.
MASK_BITS = 64

# Approximate limit on the number of (term, document) lookups per batch.
_LOOKUPS_PER_BATCH = 1 << 20


class BM25Params(NamedTuple):
    """BM25 corpus statistics and parameters, with `k1` in tenths and `b` in hundredths."""

    documents: int
    words: int
    k1_tenths: int
    b_percent: int

    def impacts(
        self, counts: np.ndarray, docs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequency, in millionths, of `counts` occurrences in `docs`."""
        scale = self.b_percent * self.documents
        total_words = max(self.words, 1)
        norms = np.array(
            [100 - self.b_percent + scale * n // total_words for n in lengths.tolist()]
        )
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms[docs])


def rank_documents(
    index: DataFrame,
    items: DataFrame,
    k: int = 10,
    k1_tenths: int = 8,
    b_percent: int = 75,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `(item_id, rank, doc_id, score)` for each item's top `k` documents that score above 0.

    Given `N` non-empty documents, a term with document frequency `df` has weight
    `floor(1000 * ln((2N + 2) / (2df + 1)))`. A score sums weight times `BM25Params.impacts` over
    the item's words, including repeats. Ties are broken by ascending `doc_id`, nulls last.

    Duplicate documents are counted and ranked separately. Identical item rows are deduplicated, but
    rows that share only an id, including a null id, are ranked separately. Null and empty texts
    match nothing, long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    if k < 1 or k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 100")
    corpus_stats = (
        get_indexed_documents(index)
        .agg(count_if(col("n_words") > 0), F.sum("n_words"))
        .first()
    )
    scoring = BM25Params(corpus_stats[0], corpus_stats[1] or 0, k1_tenths, b_percent)

    items = tokenize_items(items, block_words)
    words = items.select("block", "item", explode("words").alias("term"))
    term_counts = words.groupBy("block", "term", "item").count()
    uses = collect_list(struct("item", "count")).alias("uses")
    query_terms = materialize(term_counts.groupBy("block", "term").agg(uses), "terms")
    idf_ratio = lit(2.0 * scoring.documents + 2) / (2 * F.sum("n_docs") + 1)
    weights = semi_join(index, query_terms, "term").groupBy("term")
    weights = weights.agg(floor(1000 * ln(idf_ratio)).alias("weight")).where(
        "weight > 0"
    )

    search = partial(_search_segment, scoring, k)
    schema = "item long, doc_id long, score long"
    candidates_df = search_segments(
        index, join(query_terms, weights, "term"), search, schema, COUNTS
    )
    top_k_df = top_n_per_group(
        candidates_df, ["item"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )
    result_df = join(top_k_df, items.select("item", "item_id"), "item")
    return result_df.select("item_id", "rank", "doc_id", "score")


class TermBitmaps:
    """Per-term document bitmaps and impact scores for one index segment."""

    def __init__(self, postings: TermCounts, scoring: BM25Params):
        self.pairs = postings.pairs
        lengths = postings.doc_lengths
        rows = self.pairs >> 32
        docs = self.pairs & 0xFFFFFFFF
        num_terms = rows.max(initial=-1) + 1
        self.impacts = scoring.impacts(postings.counts, docs, lengths)
        self.peaks = np.zeros(num_terms, np.int64)
        np.maximum.at(self.peaks, rows, self.impacts)
        self.bitmaps = np.zeros((num_terms, -(-len(lengths) // 8)), np.uint8)
        np.bitwise_or.at(
            self.bitmaps, (rows, docs >> 3), (128 >> (docs & 7)).astype(np.uint8)
        )

    def mask_groups(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return documents matching any term, grouped by mask, and their descending score bounds."""
        term_bounds = weights * self.peaks[terms]
        term_order = np.argsort(-term_bounds, kind="stable")
        bits = np.arange(min(len(terms), MASK_BITS))
        bit_planes = np.unpackbits(
            np.bitwise_or.reduceat(self.bitmaps[terms[term_order]], bits), axis=1
        )
        masks = np.zeros((bit_planes.shape[1], MASK_BITS // 8), np.uint8)
        masks[:, : -(-len(bits) // 8)] = np.packbits(bit_planes, axis=0).T
        masks = masks.view(np.uint64)[:, 0]

        docs = np.flatnonzero(masks)
        unique_masks, groups = np.unique(masks[docs], return_inverse=True)
        matched = np.unpackbits(
            unique_masks.view(np.uint8).reshape(-1, 8), axis=1, count=len(bits)
        )
        bounds = (matched @ np.add.reduceat(term_bounds[term_order], bits))[groups]
        order = np.lexsort((groups, -bounds))
        return docs[order], bounds[order]

    def scores(
        self, terms: np.ndarray, weights: np.ndarray, docs: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each document in `docs`."""
        lookup_keys = terms[:, None] << 32 | docs
        indices = self.pairs.searchsorted(lookup_keys).clip(max=len(self.pairs) - 1)
        return weights @ np.where(
            self.pairs[indices] == lookup_keys, self.impacts[indices], 0
        )

    def best(
        self, terms: np.ndarray, weights: np.ndarray, k: int, tie_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` documents and their scores. Masks that can only tie are still scored."""
        candidates, bounds = self.mask_groups(terms, weights)
        docs = scores = np.empty(0, np.int64)
        offset, cutoff = 0, len(candidates)
        while offset < cutoff:
            batch_size = min(
                max(offset, 4 * k),
                _LOOKUPS_PER_BATCH // len(terms) + 1,
                cutoff - offset,
            )
            batch = np.sort(candidates[offset : offset + batch_size])
            offset = offset + batch_size
            docs = np.append(docs, batch)
            scores = np.append(scores, self.scores(terms, weights, batch))
            top_indices = np.lexsort((tie_order[docs], -scores))[:k]
            docs = docs[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == k:
                cutoff = np.count_nonzero(bounds >= scores[-1])
        return docs[scores > 0], scores[scores > 0]


def _search_segment(
    scoring: BM25Params, k: int, postings: TermCounts, terms: pa.Table
) -> pa.Table:
    """Return a segment's top `k` documents for each item in a block."""
    rows, items, term_counts = flatten_term_uses(terms)
    weights = terms["weight"].to_numpy()[rows] * term_counts
    segment = TermBitmaps(postings, scoring)
    tie_order = pc.rank(postings.doc_ids).to_numpy()
    results = [np.empty((3, 0), np.int64)]
    for start, stop in iter_runs(items):
        docs, scores = segment.best(rows[start:stop], weights[start:stop], k, tie_order)
        results.append(np.stack([np.full(len(docs), items[start]), docs, scores]))
    items, docs, scores = np.hstack(results)
    return pa.table(
        {"item": items, "doc_id": postings.doc_ids.take(docs), "score": scores}
    )
