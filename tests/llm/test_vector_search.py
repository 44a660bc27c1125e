from itertools import product

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from concordat.llm.bit_slices import (
    to_bitmap,
    to_slices,
    top_inner_products,
    select_top_k_rows,
    weighted_sum,
)
from concordat.llm.hilbert import MIN_SEARCH_RADIUS, hilbert_keys, nearest_neighbours

VECTOR_SCHEMA = "vec_id long, embedding array<double>"

EDGE_CASE_VECTORS = [
    (0, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (1, [1.0, 0.0]),
    (2, [2.0]),
    (3, [-0.001, 1.0]),
    (4, [0.0, 0.0]),
    (5, []),
    (6, None),
    (7, [1.0, None]),
    (8, [float("nan"), 1.0]),
    (9, [float("-inf"), 1.0]),
    (10, [-1e300, 0.0]),
    (None, [1.0, 0.0]),
]


def make_vectors_df(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def make_edge_case_vectors_df(spark):
    colliding_cols = {
        name: lit(7) for name in ("score", "rank", "query_id", "block", "key")
    }
    return spark.createDataFrame(EDGE_CASE_VECTORS, VECTOR_SCHEMA).withColumns(
        colliding_cols
    )


def brute_force_search(vectors, query_ids):
    hits = []
    for query_id in query_ids:
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:5]
        hits += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, 1)
        ]
    return hits


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("cluster_spread", [0, 6])
def test_recall_generalizes_beyond_calibration_queries(spark, cluster_spread):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 48))
    vectors += cluster_spread * rng.normal(size=(60, 48))[rng.integers(60, size=3000)]
    vectors[1::3] = vectors[1]
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = make_vectors_df(spark, vectors)
    hits = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 10 = 0"),
        curves=6,
        calibration_queries=60,
        block_rows=50,
    ).collect()

    expected = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_search(normalized, range(0, 3000, 10))
    }
    assert len(hits) == len(expected)
    assert len(expected & {(hit.query_id, hit.vec_id) for hit in hits}) >= 0.9 * len(
        expected
    )
    for hit in hits:
        assert hit.score == pytest.approx(
            normalized[hit.query_id] @ normalized[hit.vec_id], abs=1e-12
        )
    assert sorted(hits) == sorted(
        hits, key=lambda hit: (hit.query_id, -hit.score, hit.vec_id)
    )
    assert (hits[0].reach == MIN_SEARCH_RADIUS) == bool(cluster_spread)


def test_nearest_neighbours_handles_edge_case_vectors(spark):
    vectors_df = make_edge_case_vectors_df(spark)
    hits = sorted(nearest_neighbours(vectors_df, vectors_df).collect())
    assert {hit.query_id for hit in hits} == {0, 1, 2, 3, 10}
    assert [(hit.vec_id, hit.score) for hit in hits if hit.query_id == 0] == [
        (1, 1.0),
        (2, 1.0),
        (3, pytest.approx(-0.001, rel=1e-5)),
        (10, -1.0),
    ]


def test_bit_sliced_weighted_sum_top_k_matches_numpy():
    rng = np.random.default_rng(0)
    for n_rows, high in product([1, 63, 64, 65, 300], [1, 2, 5, 70_000]):
        values, weights = rng.integers(high, size=(n_rows, 7)), rng.integers(
            high, size=7
        )
        eligible = rng.random(n_rows) < 0.9
        expected = [
            row for row in np.argsort(-values @ weights, kind="stable") if eligible[row]
        ][:5]
        sum_slices = weighted_sum(to_slices(values), weights)
        assert sorted(select_top_k_rows(sum_slices, to_bitmap(eligible), 5)) == sorted(
            expected
        )


def test_top_inner_products_matches_brute_force_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 12))
    vectors[::3] = 3 * vectors[0]
    vectors_df = make_vectors_df(spark, vectors)
    hits_df = top_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        block_values=3000,
        group_queries=16,
    )
    assert sorted(hits_df.collect()) == brute_force_search(
        np.floor(256 * vectors), range(0, 900, 20)
    )


def test_top_inner_products_handles_edge_case_vectors(spark):
    vectors_df = make_edge_case_vectors_df(spark)
    with pytest.raises(PySparkException, match="overflows a long"):
        top_inner_products(vectors_df, vectors_df, k=9)
    vectors_df = vectors_df.where("vec_id IS DISTINCT FROM 10")
    hits = sorted(top_inner_products(vectors_df, vectors_df, k=9).collect())
    assert {hit.query_id for hit in hits} == set(range(6))
    scores = [(hit.vec_id, hit.score) for hit in hits if hit.query_id == 0]
    assert scores == [(2, 512 * 256), (1, 256 * 256), (4, 0), (5, 0), (3, -256)]


def test_includes_large_magnitude_vectors_when_scores_do_not_overflow(spark):
    vectors = np.array(
        [[1, 0, 0], [2e7, 0, 0], [0.5, 1, 0], [2, 0, 1e308], [-1e300, 0, 0]]
    )
    vectors_df = make_vectors_df(spark, vectors)
    hits_df = top_inner_products(
        vectors_df, vectors_df.where("vec_id IN (0, 1, 3)"), k=2
    )
    assert sorted(hits_df.collect()) == [
        (0, 1, 1, 20_000_000 << 16),
        (0, 2, 3, 2 << 16),
        (1, 1, 3, 40_000_000 << 16),
        (1, 2, 0, 20_000_000 << 16),
        (3, 1, 1, 40_000_000 << 16),
        (3, 2, 0, 2 << 16),
    ]


@pytest.mark.parametrize("search", [nearest_neighbours, top_inner_products])
def test_empty_input_returns_no_hits(spark, search):
    empty_df = spark.createDataFrame([], VECTOR_SCHEMA)
    assert search(empty_df, empty_df).collect() == []
