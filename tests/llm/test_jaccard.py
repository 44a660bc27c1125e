import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from concordat.llm.corpus_counts import map_with_corpus_counts
from concordat.llm.features import hash_words
from concordat.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_jaccard_pairs,
)
from tests.llm.corpora import DOC_SCHEMA, make_docs_df, make_edge_case_docs_df, words


def shingles(text, width):
    tokens = text.encode().lower().split()
    starts = range(max(len(tokens) - width + 1, 1)) if tokens else []
    return frozenset(tuple(tokens[start : start + width]) for start in starts)


def links(shingle_sets, threshold_percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(shingle_sets.items(), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def generate_near_duplicates(seed):
    """Generate near-duplicates through cumulative word edits, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    shared_prefix = words(rng, 45)
    token_lists = [words(rng, rng.choice([1, 3, 5, 8, 40, 70])) for _ in range(25)]
    token_lists += [shared_prefix + words(rng, rng.randint(0, 14)) for _ in range(25)]
    for _ in range(200):
        tokens = list(rng.choice(token_lists))
        for _ in range(rng.randint(0, 2)):
            pos = rng.choice([rng.randrange(len(tokens) + 1), len(tokens)])
            tokens[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 3))
        token_lists.append(tokens)
    rng.shuffle(token_lists)
    texts = [
        rng.choice([" ", "\t", " \r\n", "\x0b"]).join(tokens) for tokens in token_lists
    ]
    return [rng.choice([text, text, text.title()]) for text in texts]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(width=1, percent=60, orders=4)]
)
def test_clusters_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(similarity.width)
    shingle_sets = {
        doc_id: shingles(text, similarity.width) for doc_id, text in enumerate(texts)
    }
    cluster_ids = list(shingle_sets)
    for i, j in links(shingle_sets, similarity.percent):
        min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    expected = [
        (i, len(shingle_sets[i]), cluster_id, cluster_ids.count(cluster_id))
        for i, cluster_id in enumerate(cluster_ids)
    ]
    assert (
        sorted(
            cluster_near_duplicates(make_docs_df(spark, texts), similarity).collect()
        )
        == expected
    )


@pytest.mark.parametrize("orders", [1, 3])
def test_pairs_match_brute_force(spark, orders):
    texts = generate_near_duplicates(orders)
    first_ids = {shingles(text, 5): i for i, text in reversed(list(enumerate(texts)))}
    shingle_sets = dict(
        sorted((i, shingle_set) for shingle_set, i in first_ids.items())
    )
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in links(shingle_sets, 75)
    ]
    actual = find_jaccard_pairs(
        make_docs_df(spark, texts), SimilarityConfig(orders=orders)
    ).collect()
    assert sorted(actual) == expected


def test_clustering_handles_edge_cases_and_threshold_boundary(spark):
    texts = ["a b c d e f g", "A b c d e f g h", "b c d e f g h i", "É", "é", "é "]
    docs = make_edge_case_docs_df(spark).union(make_docs_df(spark, texts, first_id=30))
    singletons = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (5, 1),
        (6, 1),
        (20, 1),
        (32, 4),
    ]
    singletons += [(33, 1), (34, 1), (35, 1)]
    clustered = [(20, 26, 20, 2), (None, 26, 20, 2), (30, 3, 30, 2), (31, 4, 30, 2)]
    expected = clustered + [
        (doc_id, num_shingles, doc_id, 1) for doc_id, num_shingles in singletons
    ]
    assert Counter(cluster_near_duplicates(docs).collect()) == Counter(expected)


def test_keeps_one_row_per_cluster_and_preserves_colliding_columns(spark):
    docs = make_edge_case_docs_df(spark, doc="a", row="b", size="c", first="d")
    assert Counter(drop_near_duplicates(docs).collect()) == Counter(
        {row for row in docs.collect() if row.doc_id is not None}
    )


def test_clustering_handles_empty_input(spark):
    assert (
        cluster_near_duplicates(spark.createDataFrame([], DOC_SCHEMA)).collect() == []
    )


def test_corpus_counts_span_shards_and_ignore_duplicate_rows(spark):
    rng = random.Random(0)
    texts = [" ".join(["hot", *words(rng, 20)]) for _ in range(100)]
    docs = spark.createDataFrame([*enumerate(texts), *[(0, texts[0])] * 50], DOC_SCHEMA)

    def extract_keys(batch):
        return hash_words(" ".join(batch).encode())

    def emit_word_counts(batch, lookup_counts):
        columns = {
            "word": " ".join(batch).split(),
            "times": lookup_counts(extract_keys(batch)),
        }
        return np.repeat(np.arange(len(batch)), 21), columns

    result_df = map_with_corpus_counts(
        docs, extract_keys, emit_word_counts, "word string, times long", 2_000
    )
    expected = Counter(" ".join(texts).split())
    assert set(result_df.select("word", "times").collect()) == set(expected.items())
