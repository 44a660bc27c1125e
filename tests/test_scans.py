"""Tests for predicate pushdown, column and partition pruning, and shuffle volume."""

import re

import pytest

from concordat.extracts.graph import (
    OfficeLookups,
    graph_number_links,
    graph_person_links,
)
from concordat.offices.periods import normalize_dates
from concordat.persons.creation import new_persons
from concordat.plans import cycle
from concordat.plans.offices import (
    create_missing_institution_roles,
    create_missing_roles,
    resolve_offices,
)
from concordat.sources.snapshot import Snapshot
from concordat.storage.scratch import scratch_path, scratch_scope
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    row_multiset,
    get_executed_plan,
    count_shuffled_rows,
    written_plans,
)


def test_unused_columns_are_pruned(spark, world):
    plan = get_executed_plan(normalize_dates(spark, world))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<date_begin:string,date_end:string>"
    ]


def test_predicates_are_pushed_down_to_scan(spark, world):
    plan = get_executed_plan(graph_person_links(spark, world))
    assert "EqualTo(pred,P601)" in plan and "EqualTo(obj,Q7)" in plan


def test_graph_partitions_are_pruned_by_predicate(spark, world, tmp_path):
    triples_df = Snapshot(spark, world).graph_triples
    triples_df.write.parquet(f"{tmp_path}/graph_triples.parquet", partitionBy="pred")
    links_df = graph_number_links(spark, tmp_path)
    assert re.search(r"PartitionFilters: \[[^]]*= P472", get_executed_plan(links_df))
    assert_matches_sql(links_df, world, "graph_number_links")


@pytest.mark.parametrize(
    "job", [resolve_offices, create_missing_roles, create_missing_institution_roles]
)
def test_office_jobs_scan_each_predicate_once_excluding_translation(
    spark, world, settings, job
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    with written_plans() as plans:
        job(spark, world)
    # Deduplicate scans within each plan: a scan listed twice feeds a single reused exchange.
    scan_pattern = re.compile(
        r"graph_triples\.parquet.*PushedFilters: (.*), ReadSchema"
    )
    plans = [plan for plan in plans if "glossary_en" not in plan]
    scans = [filters for plan in plans for filters in set(scan_pattern.findall(plan))]
    predicates = sorted(re.findall(r"P[0-9]+|label|alias", " ".join(scans)))
    assert len(scans) == 3 and predicates == [
        "P2",
        "P3",
        "P471",
        "P601",
        "alias",
        "label",
    ]


def test_materialized_lookups_do_not_grow_with_person_count(spark, world):
    def materialize_lookups(snapshot):
        with scratch_scope(spark):
            lookups = OfficeLookups.of(snapshot)
            scratch_dir = scratch_path(spark, "any").rsplit("/", 1)[0]
            return spark.read.parquet(f"{scratch_dir}/*").count(), [
                row_multiset(df) for df in lookups
            ]

    snapshot = Snapshot(spark, world)
    statements_expr = (
        "map('P2', 'Q7', 'label', 'Name', 'alias', 'Other name', 'P601', 'CAT-' || id)"
    )
    persons_df = spark.range(20_000).selectExpr(
        "'H' || id", f"explode({statements_expr})", "'de'", "now()"
    )
    large_snapshot = snapshot.having(
        graph_triples=snapshot.graph_triples.union(persons_df)
    )
    assert materialize_lookups(large_snapshot) == materialize_lookups(snapshot)


def test_cycle_shuffles_only_predicates_with_removals(spark, world, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot = Snapshot(spark, world)
    number_triples = (
        snapshot.graph_triples.where("pred = 'P472'")
        .select("subj", "pred", "obj")
        .collect()
    )
    removal_df = spark.createDataFrame(
        [(*number_triples[0], True)], ["subj", "pred", "obj", "is_removal"]
    )
    edited_df = cycle._apply_edits(
        snapshot, {"graph_triples": removal_df}, RUN_DATE
    ).graph_triples
    assert count_shuffled_rows(edited_df) <= len(number_triples) + 2
    assert edited_df.count() == snapshot.graph_triples.count() - number_triples.count(
        number_triples[0]
    )


def test_new_persons_does_not_shuffle_offices_of_linked_persons(spark, world, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    snapshot = Snapshot(spark, world)
    linked_offices_df = spark.range(50_000).selectExpr(
        "-id AS office_id", "'linked-' || id AS catalogue_id"
    )
    offices_df = snapshot.office_export.unionByName(
        linked_offices_df, allowMissingColumns=True
    )
    result_df = new_persons(snapshot.having(office_export=offices_df))
    assert count_shuffled_rows(result_df) < 10_000
    assert row_multiset(result_df) == row_multiset(new_persons(snapshot))
