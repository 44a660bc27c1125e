"""Check each query that has an exact result against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from concordat.cli import commands
from concordat.links.verification import lookup_answer_history
from concordat.operators.ordering import MAX_GROUP_ROWS
from tests.support import (
    EXPECTED_SQL,
    assert_matches_sql,
    get_executed_plan,
    make_triple,
    write_tables,
    written_plans,
)

QUERIES = commands()
EXACT_QUERIES = [name for name in QUERIES if name in EXPECTED_SQL]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module")
def plans():
    with written_plans() as captured_plans:
        yield captured_plans


@pytest.fixture(scope="module")
def runs(request, spark, world, plans):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    selected_tests = {item.name for item in request.session.items}
    names = [
        name
        for name in EXACT_QUERIES
        if f"test_result_equals_sql[{name}]" in selected_tests
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(QUERIES[name], spark, world) for name in names}


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_result_equals_sql(runs, world, name):
    result_df = runs[name].result()
    assert_matches_sql(result_df, world, name)
    assert not result_df.isEmpty()
    for operator in UNSCALABLE_OPERATORS:
        assert operator not in get_executed_plan(result_df)


@pytest.mark.parametrize("operator", UNSCALABLE_OPERATORS)
def test_intermediate_plans_have_no_unscalable_operators(runs, plans, operator):
    assert len(plans) >= len(runs) // 2
    assert [plan for plan in plans if operator in plan] == []


@pytest.mark.parametrize(
    "name",
    [
        "apply_graph_replacements",
        "identity_clusters",
        "lookup_retry_queue",
        "office_funnel",
        "resolve_merge_chains",
        "stream_lookup_error_rates",
        "translate_labels",
    ],
)
def test_queries_handle_empty_tables(spark, tmp_path, name):
    input_dir = write_tables(tmp_path, {})
    assert_matches_sql(QUERIES[name](spark, input_dir), input_dir, name)


def test_answer_history_is_unchanged_when_hot_key_is_split(spark, world, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    history_df = lookup_answer_history(spark, world, max_group_rows=2)
    assert_matches_sql(history_df, world, "lookup_answer_history")


@pytest.mark.parametrize(
    "name", ["rank_person_offices", "summarize_person_offices", "office_succession"]
)
def test_office_queries_handle_skewed_keys(spark, tmp_path, settings, name):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    offices = [
        {
            "office_id": n,
            "catalogue_id": "busy" if n >= 100 else f"other {n % 7}",
            "role_name": "Abt",
            "role_group_qid": "Q648233",
            "institution": "Aa",
            "date_begin": str(1000 + n % 900),
            "date_end": str(1000 + n % 900 + n % 7),
            "date_sort_key": n % 11 or None,
        }
        for n in range(MAX_GROUP_ROWS + 200)
    ]
    role_triples = [
        make_triple("Q1", "P2", "Q257052"),
        make_triple("Q1", "label", "Abt Aa", "de"),
    ]
    input_dir = write_tables(
        tmp_path, {"office_export": offices, "graph_triples": role_triples}
    )
    assert_matches_sql(QUERIES[name](spark, input_dir), input_dir, name)
