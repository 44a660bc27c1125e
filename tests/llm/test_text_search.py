"""Test the positional index, contamination search and BM25 ranking against brute force."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st

from concordat.llm import decontamination
from concordat.llm.batches import offsets
from concordat.llm.decontamination import find_passages, measure_contamination
from concordat.llm.lexical_search import BM25Params, TermBitmaps, rank_documents
from concordat.llm.postings import COUNTS, TermCounts, build_index, tokenize_texts
from concordat.llm.varints import encode_varints, decode_varints
from tests.llm.corpora import (
    DOC_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    make_edge_case_docs_df,
    prose,
)
from tests.support import assert_rows, row_multiset, get_executed_plan

ITEM_SCHEMA = "item_id long, text string"
ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text):
    return re.findall(
        r"[0-9a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def occurrences(doc_tokens, item_tokens, n, slack):
    """Yield `(start, stop, is_exact)` for each item n-gram match, trying every start position."""
    n = min(n, len(item_tokens))
    for ngram in {
        tuple(item_tokens[i : i + n])
        for i in range(len(item_tokens) - n + 1)
        if item_tokens
    }:
        for start in (pos for pos, term in enumerate(doc_tokens) if term == ngram[0]):
            remaining = iter(
                enumerate(doc_tokens[start : start + n + slack], start + 1)
            )
            stops = [
                next((stop for stop, token in remaining if token == term), None)
                for term in ngram
            ]
            if all(stops):
                yield start, stops[-1], stops[-1] - start == n


def contamination(docs, items, ngram_size, slack):
    for doc_id, text in docs:
        tokens, hits, item_ids = terms(text), (set(), set()), (set(), set())
        for item_id, item_text in items:
            for start, stop, is_exact in occurrences(
                tokens, terms(item_text), ngram_size, slack
            ):
                hits[is_exact].update(range(start, stop))
                item_ids[is_exact].add(item_id)
        near_ids, exact_ids = (str(sorted(ids - {None})) for ids in item_ids)
        yield doc_id, len(tokens), len(hits[1]), exact_ids, bool(hits[1]), len(
            hits[0]
        ), near_ids


def measured(df):
    string_cols = {
        name: df[name].cast("string") for name in ("item_ids", "near_item_ids")
    }
    return df.withColumns(string_cols)


def ranking(docs, items, k=10, k1=8, b=75):
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    n_tokens = sum(tf.total() for _, tf in term_freqs)
    n_docs = len(term_freqs)
    idf = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        for t, df in doc_freqs.items()
    }
    for item_id, text in set(items):
        query_tf, scores = Counter(terms(text)), []
        for doc_id, tf in term_freqs:
            norm = 100 - b + b * tf.total() * n_docs // n_tokens
            impacts = {
                t: 10**9 * tf[t] // (1000 * tf[t] + k1 * norm)
                for t in query_tf
                if t in tf
            }
            if score := sum(
                query_tf[t] * idf[t] * impact for t, impact in impacts.items()
            ):
                scores.append((-score, doc_id is None, doc_id))
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1):
            yield item_id, rank, doc_id, -score


@given(
    st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from("aZ9 @[`{/:_É")))
)
@trials(max_examples=500, deadline=None, database=None)
def test_tokenizer_matches_reference_regex(texts):
    bounds, tokens = tokenize_texts([text.encode() for text in texts])
    actual = [tokens[start:stop].to_pylist() for start, stop in zip(bounds, bounds[1:])]
    assert actual == [terms(text) for text in texts]


@given(
    st.lists(st.lists(st.integers(0, 2**63 - 1) | st.sampled_from([127, 128, 1 << 14])))
)
@trials(max_examples=300, deadline=None, database=None)
def test_varints_round_trip_and_use_minimal_bytes(rows):
    values = [value for row in rows for value in row]
    bounds = offsets(list(map(len, rows)))
    encoded = encode_varints(bounds, np.array(values, np.int64))
    assert [part.tolist() for part in decode_varints(encoded)] == [
        bounds.tolist(),
        values,
    ]
    expected_sizes = [
        sum(-(-value.bit_length() // 7) or 1 for value in row) for row in rows
    ]
    assert list(map(len, encoded.to_pylist())) == expected_sizes


def test_ranking_does_not_require_positions(spark):
    docs = list(
        enumerate(["rare " * 20_000, *["plain words"] * 300, "rare words " * 130])
    )
    items = [(1, "rare"), (2, "words rare words")]
    docs_df = spark.createDataFrame(docs, DOC_SCHEMA)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    index_df = build_index(docs_df.coalesce(1), kinds=[COUNTS])
    assert len(index_df.where("term = 'rare'").first().counts) == 8
    assert_rows(rank_documents(index_df, benchmark_df), ranking(docs, items))
    with pytest.raises(ValueError, match="needs an index with positions"):
        find_passages(index_df, benchmark_df)


def test_persisted_index_keeps_all_tokens_and_splits_hot_terms_across_segments(
    spark, tmp_path
):
    def decode_positions(row):
        return np.cumsum(decode_varints(pa.array([bytes(row.positions)]))[1])

    texts = [f"the {prose(random.Random(n), 20)} THE" for n in range(60)]
    build_index(make_docs_df(spark, texts), f"{tmp_path}/index", segment_bytes=8_000)
    rows = spark.read.parquet(f"{tmp_path}/index").collect()
    restored = {}
    tokens = {
        (row.segment, pos): row.term
        for row in rows
        if row.term
        for pos in decode_positions(row)
    }
    for row in rows:
        for (doc_id, doc_length), start in zip(row.documents, decode_positions(row)):
            restored[doc_id] = [
                tokens[row.segment, start + n] for n in range(doc_length)
            ]
    assert restored == dict(enumerate(map(terms, texts)))
    doc_freqs = [row.n_docs for row in rows if row.term == "the"]
    assert sum(doc_freqs) == 60 and max(doc_freqs) <= 8


@pytest.mark.parametrize(
    ("size", "slack", "segment_bytes", "block_words"),
    [(4, 2, 1 << 20, 1000), (3, 0, 5_000, 20)],
)
def test_contamination_matches_brute_force(
    spark, monkeypatch, settings, size, slack, segment_bytes, block_words
):
    def make_text(token_limit):
        return " ".join(
            rng.choices("abcdEé7", [9, 5, 3, 2, 1, 1, 1], k=rng.randrange(token_limit))
        )

    rng = random.Random(size)
    docs = [(n, make_text(40)) for n in range(80)]
    items = [(n, make_text(9)) for n in range(25)]
    monkeypatch.setattr(decontamination, "_TURN_PLACES", 100)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    index_df = build_index(
        spark.createDataFrame(docs, DOC_SCHEMA), segment_bytes=segment_bytes
    )
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    result_df = measure_contamination(index_df, benchmark_df, size, slack, block_words)
    assert_rows(measured(result_df), contamination(docs, items, size, slack))
    assert not re.search("Broadcast|Cartesian", get_executed_plan(result_df))


def test_finds_passages_without_crossing_document_boundaries(spark):
    tokens = [f"w{n}" for n in range(12)]
    texts = [
        "Intro: " + ", ".join(tokens).upper() + ". End",
        " ".join([*tokens[:4], "very", *tokens[4:8], "much so", *tokens[8:10]]),
        " ".join([*tokens[:5], "one word too many", *tokens[5:10]]),
        " ".join(tokens[:6]),
        " ".join(tokens[6:]),
        *[" ".join(tokens[:10])] * 2,
    ]
    benchmark_df = spark.createDataFrame(
        [("quiz", " ".join(tokens))], "item_id string, text string"
    )
    spans_df = find_passages(
        build_index(make_docs_df(spark, texts).coalesce(1)), benchmark_df
    )
    full_doc_matches = [(doc_id, "quiz", 0, 10, True) for doc_id in (5, 6)]
    expected = [(0, "quiz", 1, 13, True), (1, "quiz", 0, 13, False), *full_doc_matches]
    assert_rows(spans_df.drop("segment", "doc_no"), expected)


@pytest.mark.parametrize(
    ("options", "segment_bytes", "block_words"),
    [((10, 8, 75), 1 << 20, 9999), ((2, 12, 0), 60_000, 90)],
)
def test_bm25_ranking_matches_brute_force(spark, options, segment_bytes, block_words):
    def make_text(n_tokens):
        return " ".join(
            f"w{int(rng.paretovariate(0.4)) % 400}" for _ in range(n_tokens)
        )

    rng = random.Random(1)
    texts = [f"all {make_text(rng.choice([1, 5, 30, 200]))}" for _ in range(400)]
    docs = list(zip(rng.sample(range(900), 600), texts + texts[:1] * 200))
    long_query = " ".join(f"w{n}" for n in range(300))
    items = list(
        enumerate(
            [
                texts[0],
                long_query,
                "all",
                "unknown",
                *(make_text(n) for n in range(1, 20)),
            ]
        )
    )
    index_df = build_index(
        spark.createDataFrame(docs, DOC_SCHEMA).coalesce(2), segment_bytes=segment_bytes
    )
    result_df = rank_documents(
        index_df, spark.createDataFrame(items, ITEM_SCHEMA), *options, block_words
    )
    assert_rows(result_df, ranking(docs, items, *options))


def test_prunes_masks_that_cannot_reach_top_k(monkeypatch):
    # All 5,000 two-token documents contain common term 0; every hundredth contains rare term 1.
    pairs = np.append(np.arange(5_000), 1 << 32 | np.arange(0, 5_000, 100))
    postings = TermCounts(
        pairs, np.ones_like(pairs), pa.array(range(5_000)), np.full(5_000, 2)
    )
    segment = TermBitmaps(postings, BM25Params(5_000, 10_000, 8, 75))
    scored = []

    def spy_scores(term_ids, weights, docs, original_scores=segment.scores):
        scored.extend(docs)
        return original_scores(term_ids, weights, docs)

    monkeypatch.setattr(segment, "scores", spy_scores)
    docs, _ = segment.best(np.arange(2), np.array([1, 4_000]), 3, -np.arange(5_000))
    assert docs.tolist() == [4_900, 4_800, 4_700] and sorted(scored) == list(
        range(0, 5_000, 100)
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    docs_df = make_edge_case_docs_df(spark, term="a", segment="b", item="c", score="d")
    rows = [row[:2] for row in docs_df.collect()]
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, "OTHER"),
        (9, "OTHER"),
        (9, "x"),
        (None, rows[-1][1]),
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA).selectExpr(
        "*", "1 AS block", "2 AS words"
    )
    index_df = build_index(docs_df)
    assert_rows(rank_documents(index_df, benchmark_df), ranking(rows, items))
    result_df = measure_contamination(index_df, benchmark_df)
    assert_rows(measured(result_df), contamination(rows, items, 10, 3))


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, "a")]), (["a"], []), ([None, "?"], [(1, "a")])]
)
def test_handles_empty_inputs_and_corpus_without_tokens(spark, texts, items):
    index_df = build_index(make_docs_df(spark, texts))
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    assert rank_documents(index_df, benchmark_df).collect() == []
    assert row_multiset(
        measure_contamination(index_df, benchmark_df), ["n_hit"]
    ) == Counter([(0,)] * len(texts))
