"""Test that approximate and sampling queries stay within their documented bounds."""

from collections import defaultdict
from itertools import combinations

import pytest

from concordat.audits.proposals import sample_proposed_changes
from concordat.identity.similar_names import similar_person_names
from concordat.offices.reports import review_sample
from concordat.profiling import sketches
from concordat.sources.snapshot import Snapshot
from tests.support import (
    EXPECTED_SQL,
    assert_rows,
    row_multiset,
    load_duckdb,
    write_tables,
)

BACKLINK_COLS = ["graph_id", "catalogue_id"]


@pytest.fixture(scope="module")
def large_graph(spark):
    """Build a graph too high-cardinality for exact sketches, with two values of known frequency."""
    triples_df = spark.range(200_000, numPartitions=8).selectExpr(
        "concat('Q', id DIV 2) AS subj",
        "if(id % 200 = 0, '1:', 'P472') AS pred",
        "if(id % 200 = 0, ':frequent', if(id % 300 = 1, 'rare', string(id))) AS obj",
        "string(NULL) AS lang",
    )
    return Snapshot(spark, tables={"graph_triples": triples_df})


def test_graph_profile_is_within_five_percent(spark, world, large_graph):
    exact = load_duckdb(world).sql(
        "SELECT pred, count(*), count(DISTINCT subj), count(DISTINCT obj),"
        " count(DISTINCT (subj, obj, lang)) FROM graph_triples GROUP BY pred"
    )
    estimated = {
        row.pred: row for row in sketches.approx_graph_profile(spark, world).collect()
    }
    for pred, row_count, *distinct_counts in exact.fetchall():
        assert estimated[pred].triple_rows == row_count
        assert list(estimated.pop(pred)[2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not estimated
    large_profile = (
        sketches.approx_graph_profile(spark, large_graph).where("pred = 'P472'").first()
    )
    assert list(large_profile[2:]) == pytest.approx(
        [100_000, 198_334, 199_000], rel=0.05
    )


def test_only_frequent_targets_are_reported(spark, large_graph):
    (row,) = sketches.approx_frequent_targets(spark, large_graph).collect()
    assert (row.pred, row.obj, row.total_rows) == ("1:", ":frequent", 200_000)
    assert row.est_rows == pytest.approx(1_000, abs=200)
    empty_graph = large_graph.having(
        graph_triples=large_graph.graph_triples.where("subj = ''")
    )
    assert sketches.approx_frequent_targets(spark, empty_graph).isEmpty()


def test_estimates_overlap_of_large_and_empty_sets(spark, large_graph, tmp_path):
    links_df = spark.range(150_000, 260_000)
    links_df = links_df.selectExpr(
        "id AS item_id", "200 AS authority_id", "string(id) AS link_value"
    )
    snapshot = Snapshot(spark, write_tables(tmp_path, {}))
    snapshot = snapshot.having(
        graph_triples=large_graph.graph_triples, catalogue_links=links_df
    )
    overlaps = {
        row[:2]: row[2:]
        for row in sketches.approx_number_overlap(spark, snapshot).collect()
    }
    assert overlaps == {
        ("catalogue", "graph"): pytest.approx(
            (110_000, 198_334, 258_751, 49_583), rel=0.05
        ),
        ("catalogue", "register"): pytest.approx((110_000, 0, 110_000, 0), rel=0.05),
        ("graph", "register"): pytest.approx((198_334, 0, 198_334, 0), rel=0.05),
    }


def test_small_overlaps_are_exact(spark, world):
    graph, register = (
        {
            reg_no
            for (reg_no,) in row_multiset(
                load_duckdb(world).sql(EXPECTED_SQL[name]), ["reg_no"]
            )
            if reg_no
        }
        for name in ("graph_number_links", "register_live_links")
    )
    cardinalities = (
        len(graph),
        len(register),
        len(graph | register),
        len(graph & register),
    )
    estimated_df = sketches.approx_number_overlap(spark, world).where(
        "system_a = 'graph'"
    )
    assert_rows(estimated_df, [("graph", "register", *cardinalities)])


def test_year_quantiles_are_within_rank_error_bound(spark, world):
    conn = load_duckdb(world)
    year_by_phrase = {
        row[0]: row[2] for row in conn.sql(EXPECTED_SQL["normalize_dates"]).fetchall()
    }
    offices_sql = (
        "SELECT DISTINCT office_id, role_group, date_begin, date_end FROM office_export"
    )
    years_by_group = defaultdict(list)
    for _, group, begin, end in conn.sql(offices_sql).fetchall():
        if year := year_by_phrase.get(begin) or year_by_phrase.get(end):
            years_by_group[group].append(year)

    for group, count, *quantiles in sketches.approx_office_year_quantiles(
        spark, world
    ).collect():
        sorted_years = sorted(years_by_group.pop(group))
        assert count == len(sorted_years)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles):
            ranks = [
                rank for rank, year in enumerate(sorted_years, 1) if year == estimate
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )
    assert not years_by_group


def test_similar_names_approximate_brute_force_jaccard_pairs(spark, data_dir):
    input_dir = data_dir / "sf0.01"
    names_sql = "SELECT catalogue_id, lower(min(displayname)) AS name FROM person_export GROUP BY 1"
    trigrams = {
        catalogue_id: {name[n : n + 3] for n in range(len(name) - 2)}
        for catalogue_id, name in load_duckdb(input_dir)
        .sql(names_sql)
        .filter("length(name) >= 3")
        .fetchall()
    }
    expected = {
        (a, b): similarity
        for a, b in combinations(sorted(trigrams), 2)
        if (
            similarity := len(trigrams[a] & trigrams[b])
            / len(trigrams[a] | trigrams[b])
        )
        >= 0.7
    }
    pairs = similar_person_names(spark, input_dir).collect()
    actual = {(a, b): similarity for a, b, similarity in pairs}
    assert actual.items() <= expected.items()
    assert len(pairs) == len(actual) >= 0.95 * len(expected)
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_samples_up_to_three_offices_per_group(spark, world):
    resolved = load_duckdb(world).sql(EXPECTED_SQL["resolved_office_rows"])
    groups = defaultdict(set)
    sampled = defaultdict(dict)
    for chapter, disposition, office_id in row_multiset(
        resolved, ["chapter", "disposition", "office_id"]
    ):
        groups[chapter, disposition].add(office_id)
    for chapter, disposition, rank, group_size, office_id in review_sample(
        spark, world
    ).collect():
        assert office_id in groups[chapter, disposition] and group_size == len(
            groups[chapter, disposition]
        )
        sampled[chapter, disposition][office_id] = rank
    for group, office_ids in groups.items():
        assert sorted(sampled[group].values()) == [1, 2, 3][: len(office_ids)]


def test_samples_three_proposals_per_job(spark, world):
    proposals = row_multiset(load_duckdb(world).sql(EXPECTED_SQL["proposed_changes"]))
    for graph_id, catalogue_id in row_multiset(
        load_duckdb(world).sql(EXPECTED_SQL["backfill_catalogue_links"]), BACKLINK_COLS
    ):
        proposals["backfill_catalogue_links", catalogue_id, None, graph_id] = 1
    sampled = sample_proposed_changes(spark, world).collect()
    assert len({row[:4] for row in sampled} & set(proposals)) == len(sampled) == 15
    for row in sampled:
        assert row.group_size == sum(job == row.job_name for job, *_ in proposals)
