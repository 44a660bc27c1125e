"""Tests for audits and reports with hand-written inputs and expected rows. All data is synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from concordat.cli import commands
from tests.records import (
    catalogue,
    make_person_triples,
    items,
    offices,
    page,
    records,
    register,
    statements,
)
from tests.support import assert_rows, at, make_response, make_triple, write_tables

QUERIES = commands()
MINUTES_PER_DAY = 24 * 60
DIOCESE_LEADER_GROUP = "Leitungsamt Diözese"
ABBOT = records("role_id role_name graph_id", (1, "Abt", "Q50"))

CASES = {}


def register_case(query, columns, expected, **tables):
    """Register a query's input tables and expected rows. Unspecified tables are empty."""
    CASES[query] = columns.split(), expected, tables


def persons(columns, *rows):
    return records(f"catalogue_id {columns}", *rows)


register_case(
    "audit_register_keys",
    "check_name row_id catalogue_id reg_no",
    **catalogue(
        *[(1, "A", "n1"), (2, "B", "n1"), (3, "C", None), (4, "C", "n4")],
        *[(5, "E", "046-02872-001"), (6, "F", "046-02872-001")],
    ),
    **register((7, "A", None, ""), (8, "B", None, "n1")),
    expected=[
        ("catalogue_repeated_number", 1, "A", "n1"),
        ("catalogue_repeated_number", 2, "B", "n1"),
        ("catalogue_null_number", 3, "C", None),
        ("catalogue_repeated_id", 3, "C", None),
        ("catalogue_repeated_id", 4, "C", "n4"),
        ("register_null_number", 7, "A", None),
    ],
)
register_case(
    "audit_crosswalk",
    "check_name graph_id catalogue_id",
    graph_triples=make_person_triples(Q1="A B", Q2="B"),
    person_export=persons(
        "graph_id", ("A", "Q1"), ("A", "Q1"), ("C", "Q1"), ("D", None)
    ),
    expected=[
        ("item_with_several_ids", "Q1", "A"),
        ("item_with_several_ids", "Q1", "B"),
        ("id_on_several_items", "Q1", "B"),
        ("id_on_several_items", "Q2", "B"),
        ("export_repeated_id", "Q1", "A"),
        ("id_not_in_graph", "Q1", "C"),
    ],
)
register_case(
    "recheck_crosswalk_after_upload",
    "check_name graph_id catalogue_id outcome",
    graph_triples=make_person_triples(Q1="old", Q2="B", Q3="retired"),
    person_export=persons("graph_id", ("A", "Q1"), ("B", "Q2"), ("C", "Q9")),
    lookup_responses=[make_response(1, "retired", 0, "B")],
    expected=[
        ("id_not_in_graph", "Q1", "A", "fixed"),
        ("id_not_in_graph", "Q9", "C", "remaining"),
        ("id_on_several_items", "Q2", "B", "introduced"),
        ("id_on_several_items", "Q3", "B", "introduced"),
    ],
)
register_case(
    "catalogue_role_export",
    "role_id role_name graph_id",
    catalogue_roles=records(
        "role_id role_name graph_id", (1, ' "A", b ', "Q1"), (2, "NULL", "")
    ),
    catalogue_links=records(
        "item_id authority_id", (1, 42), (1, 42), (2, 200), (2, 200)
    ),
    expected=[(1, ' "A", b ', "Q1"), (1, ' "A", b ', "Q1"), (2, None, None)],
)
register_case(
    "audit_input_freshness",
    "download_id saved_on age_days is_stale",
    graph_downloads=records(
        "download_id saved_at",
        *enumerate(map(at, [MINUTES_PER_DAY - 1, -1, -365 * MINUTES_PER_DAY])),
    ),
    expected=[
        (0, date(2025, 3, 10), 0, False),
        (1, date(2025, 3, 9), 1, True),
        (2, date(2024, 3, 10), 365, True),
    ],
)
register_case(
    "graph_person_records",
    "graph_id label_de label_en catalogue_id reg_no library_no office_links has_rival_ids",
    graph_triples=[
        *make_person_triples(Q1="b B", Q2="C C"),
        *items("Q7", Q1="Otto"),
        *items("Q8", Q3="Kloster"),
        make_triple("Q2", "label", "Henry", "en"),
        *statements("P472", Q2="n2"),
        *statements("P165", Q1="Q8 Q9 Q9"),
    ],
    expected=[
        ("Q1", "Otto", None, "B", None, None, 2, True),
        ("Q2", None, "Henry", "C", "n2", None, 0, False),
    ],
)
register_case(
    "century_phrase_years",
    "phrase century portion date_year",
    office_export=offices(
        "date_begin date_end",
        ("13. Jh.", "2. Hälfte des 13. Jhs."),
        ("drittes Viertel des 9. Jahrhunderts", "spätes 14. Jh.?"),
        ("Wende zum 1. Jh.", " 13. Jh."),
        ("mitte 13. Jh.", "1250"),
    ),
    expected=[
        ("13. Jh.", 13, "whole", 1300),
        ("2. Hälfte des 13. Jhs.", 13, "half", 1275),
        ("drittes Viertel des 9. Jahrhunderts", 9, "quarter", 863),
        ("spätes 14. Jh.?", 14, "phase", 1390),
        ("Wende zum 1. Jh.", 1, "turn", -10),
    ],
)
register_case(
    "date_qualifiers",
    "phrase qualifier_no qualifier qualifier_value",
    office_export=offices(
        "date_begin date_end",
        ("1099/1100", "1099/1105"),
        ("wohl kurz vor ca. 1400", "kurz nach 1400"),
        ("1420er Jahre", "13. Jh."),
        ("um 1400?", "1400"),
    ),
    expected=[
        ("1099/1100", 1, "or_next_year", "Q912616"),
        ("1099/1105", 1, "text", '"1099/1105"'),
        ("wohl kurz vor ca. 1400", 1, "likely", "Q23356"),
        ("wohl kurz vor ca. 1400", 2, "circa", "Q10"),
        ("wohl kurz vor ca. 1400", 3, "shortly_before", "Q255211"),
        ("kurz nach 1400", 1, "shortly_after", "Q266009"),
        ("um 1400?", 1, "text", '"um 1400?"'),
    ],
)
register_case(
    "office_date_claims",
    "office_id side slot status clause",
    office_export=offices(
        "date_begin date_end",
        ("um 999", "vor 1582"),
        (None, "nach 1581"),
        ("?", "Mitte 13. Jh."),
    ),
    expected=[
        (0, "begin", "begin", "ok", "P49\t+0999-00-00T00:00:00Z/9/J\tP785\tQ10"),
        (0, "end", "end", "ok", "P1123\t+1582-00-00T00:00:00Z/9"),
        (1, "end", "only", "ok", "P41\t+1581-00-00T00:00:00Z/9/J"),
        (2, "begin", "begin", "unknown", None),
        (
            2,
            "end",
            "end",
            "ok",
            'P50\t+1250-00-00T00:00:00Z/7/J\tP788\t"Mitte 13. Jh."',
        ),
    ],
)
register_case(
    "rejected_date_shapes",
    "shape uses offices phrases example",
    office_export=2
    * offices(
        "date_begin date_end",
        ("Mai 1400", "Mai 999"),
        ("Mai 1400", "?"),
        ("1400", "1.5."),
    ),
    expected=[("Mai #", 3, 2, 2, "Mai 1400"), ("#.#.", 1, 1, 1, "1.5.")],
)
register_case(
    "implausible_office_periods",
    "office_id problem begin_year end_year birth_year death_year",
    person_export=persons(
        "date_of_birth date_of_death", ("A", "1400", "1450"), ("A", "?", "1460")
    ),
    office_export=offices(
        "catalogue_id date_begin date_end",
        *[("A", "1400", "1460"), ("A", "1399", "1461"), ("A", "vor 1390", "16. Jh.")],
        ("B", "1420", "1410"),
    ),
    expected=[
        (1, "before_birth", 1399, 1461, 1400, 1460),
        (1, "after_death", 1399, 1461, 1400, 1460),
        (3, "ends_before_begin", 1420, 1410, None, None),
    ],
)
register_case(
    "person_import_funnel",
    "chapter rows_loaded persons unlinked to_create without_office linked_share",
    person_export=persons(
        "graph_id chapter",
        *[("A", None, "Aa"), ("A", None, "Aa"), ("B", None, "Aa"), ("C", "", "Aa")],
        *[("D", "Q4", "Aa"), ("A", "Q1", None)],
    ),
    office_export=offices("catalogue_id chapter", ("A", "Bb")),
    expected=[
        ("Aa", 5, 4, 2, 1, 1, "0.500000000"),
        (None, 1, 1, 0, 0, 0, "1.000000000"),
    ],
)
register_case(
    "role_group_counts",
    "chapter group_rank offices holders",
    office_export=2
    * offices(
        "chapter role_group_qid catalogue_id",
        *[(None, "Q648232", "A"), (None, "Q648232", "A"), (None, "Q648233", None)],
        ("Aa", "Q1", "A"),
    ),
    expected=[
        *[(None, 0, 0, 0), (None, 1, 2, 1), (None, 2, 0, 0), (None, 3, 1, 0)],
        *[("Aa", 0, 0, 0), ("Aa", 1, 0, 0), ("Aa", 2, 0, 0), ("Aa", 3, 0, 0)],
    ],
)
register_case(
    "audit_identifier_formats",
    "origin bad_value row_count only_spacing",
    **register(
        (1, "CAT-Pers-CANON-12345-001", "q1", "123-12345-001\n"), (2, "", "Q 2", None)
    ),
    **catalogue((3, "CAT-Pers-CANON-1234-001", "123-12345-001")),
    graph_triples=statements("P472", Q1="12-3 12-3"),
    expected=[
        ("register_persons.graph_id", "q1", 1, False),
        ("register_persons.graph_id", "Q 2", 1, True),
        ("register_numbers.reg_no", "123-12345-001\n", 1, True),
        ("catalogue_corpus.id_public", "CAT-Pers-CANON-1234-001", 1, False),
        ("P472", "12-3", 2, False),
    ],
)
register_case(
    "audit_orphan_rows",
    "origin missing_key row_count",
    register_items=records("item_id deleted", (1, 1)),
    register_persons=records(
        "register_id item_id", (1, 1), (2, 9), (3, None), (4, None)
    ),
    catalogue_roles=ABBOT,
    catalogue_links=records("item_id", (1,), (2,), (2,)),
    catalogue_corpus=records("item_id", (1,)),
    person_export=persons("", ("A",)),
    office_export=offices("catalogue_id", ("A",), ("a",)),
    expected=[
        ("register_persons", "9", 1),
        ("register_persons", None, 2),
        ("catalogue_links", "2", 2),
        ("catalogue_corpus", "1", 1),
        ("office_export", "a", 1),
    ],
)
register_case(
    "blocked_office_causes",
    "disposition cause offices holders cause_rank office_share",
    catalogue_roles=ABBOT,
    office_export=offices(
        "catalogue_id role_group role_name institution_id diocese",
        *[
            ("A", "Kloster", "Abt", 7),
            ("A", "Kloster", "Abt", 7),
            ("B", "Kloster", "Abt", 8),
        ],
        *[
            (None, "Kloster", "Abt", None),
            ("A", DIOCESE_LEADER_GROUP, "Offizial", None, "Aa"),
        ],
        *[
            ("A", "Papst", "Papst"),
            ("C", None, "Abt"),
            ("A", None, "Vikariatsbewerber"),
        ],
    ),
    expected=[
        ("missing_institution", "7", 2, 1, 1, "0.500000000"),
        ("missing_institution", "8", 1, 1, 2, "0.250000000"),
        ("missing_institution", None, 1, 0, 2, "0.250000000"),
        ("missing_diocese", "Aa", 1, 1, 1, "1.000000000"),
        ("missing_role", "Papst", 1, 1, 1, "1.000000000"),
        ("missing_person", "C", 1, 1, 1, "1.000000000"),
    ],
)
register_case(
    "summarize_office_findings",
    "check_name findings first_entities",
    catalogue_roles=ABBOT,
    office_export=offices(
        "catalogue_id role_group role_name",
        ("A", None, "Abt"),
        *[("B", "Kloster", "Abt")] * 11,
    ),
    graph_triples=statements("P471", Q1="7", Q2="07"),
    expected=[
        ("repeated_institution", 2, "Q1 Q2"),
        ("no_role_group", 1, "0"),
        ("no_institution_id", 11, "1 10 11 2 3"),
        ("unlinked_person", 1, "A"),
        ("unexpected_diocese_role", 0, ""),
        ("no_diocese_id", 0, ""),
        ("repeated_role_name", 0, ""),
        ("unknown_role", 0, ""),
        ("ambiguous_inst_role", 0, ""),
    ],
)
register_case(
    "three_way_link_status",
    "catalogue_id graph_items register_rows graph_ids status",
    person_export=persons(
        "graph_id",
        ("A", "Q1"),
        ("B", "Q9"),
        ("C", None),
        ("D", "Q4"),
        ("E", None),
        ("F", "Q6"),
    ),
    graph_triples=make_person_triples(Q1="A", Q2="B", Q5="E", Q6="F"),
    **register((1, "A", "Q1", "n1"), (4, "D", "Q4", "n4"), (6, "F", "", "n6")),
    expected=[
        ("A", 1, 1, 1, "consistent"),
        ("B", 1, 0, 2, "conflict"),
        ("C", 0, 0, 0, "catalogue_only"),
        ("D", 0, 1, 1, "not_in_graph"),
        ("E", 1, 0, 1, "not_in_register"),
        ("F", 1, 1, 1, "link_missing"),
    ],
)
register_case(
    "risky_changes",
    "job_name target_id risk",
    **catalogue((1, "A", "n1"), (2, "B", "n1")),
    **register((7, "old", "Q8", "n1"), (8, None, None, "n2"), (9, None, None, "n2")),
    graph_triples=make_person_triples(Q1="A B")
    + statements("P472", Q2="n2", Q8="outdated"),
    person_export=persons("graph_id", ("A", "Q1"), ("B", "Q1")),
    expected=[
        ("sync_register_catalogue_ids", "7", "competing"),
        ("sync_graph_catalogue_ids", "Q1", "competing"),
        ("sync_graph_catalogue_ids", "Q1", "undone"),
        ("sync_register_graph_ids", "8", "shared_value"),
        ("sync_register_graph_ids", "9", "shared_value"),
    ],
)
register_case(
    "duplicate_creation_guard",
    "catalogue_id graph_id by_catalogue_id by_reg_no by_library_no",
    person_export=persons(
        "reg_no library_no graph_id",
        ("A", "n1", "l1"),
        ("B", "", ""),
        ("C", "n1", None, "Q3"),
    ),
    office_export=offices(
        "catalogue_id role_name role_group_qid",
        *[(person, "Abt", "Q648233") for person in "ABC"],
    ),
    graph_triples=[
        *statements("P601", Q1="A"),
        *statements("P472", Q1="n1 n1"),
        *statements("P76", Q2="l1"),
        make_triple("Q4", "P472", ""),
    ],
    expected=[("A", "Q1", True, True, False), ("A", "Q2", False, False, True)],
)
register_case(
    "office_statement_delta",
    "graph_id inst_role_qid status offices",
    catalogue_roles=ABBOT,
    office_export=offices(
        "graph_id role_name institution date_begin",
        *[
            ("Q1", "Abt", "Aa", "1400"),
            ("Q1", "Abt", "Aa", "1410"),
            ("Q2", "Abt", "Aa"),
        ],
        ("Q3", "Abt", "Aa", "unreadable"),
    ),
    graph_triples=items("Q257052", Q60="Abt Aa")
    + statements("P165", Q2="Q60 Q648233", Q3="Q60"),
    expected=[
        ("Q1", "Q60", "new", 2),
        ("Q2", "Q60", "present", 1),
        ("Q3", "Q60", "only_graph", 0),
    ],
)
register_case(
    "graph_link_drift",
    "query_name graph_id link_value drift",
    graph_downloads=records(
        "download_id query_name body",
        (1, "number_links", page({"item": {"value": "Q1"}, "number": {"value": "n1"}})),
        (2, "number_links", page({"item": {"value": "Q2"}, "number": {"value": "n2"}})),
        (3, "number_links", page({"item": {"value": "Q3"}, "number": {"value": "n3"}})),
        (4, "person_links", page({"person": {"value": "Q1"}})),
    ),
    graph_triples=make_person_triples(Q1="A") + statements("P472", Q1="n1", Q2="n9"),
    expected=[
        ("number_links", "Q2", "n2", "dropped_value"),
        ("number_links", "Q2", "n9", "new_value"),
        ("number_links", "Q3", "n3", "dropped_item"),
        ("person_links", "Q1", "A", "new_item"),
    ],
)
register_case(
    "compare_person_attributes",
    "catalogue_id field_name export_value graph_value finding",
    person_export=persons(
        "graph_id displayname reg_no library_no",
        *[("A", "Q1", "Otto", "n2", "l1"), ("B", "Q2", "Bruno"), ("C", None, "Konrad")],
    ),
    graph_triples=[
        *items("Q7", Q1="OTTO"),
        make_triple("Q1", "label", "Otto", "en"),
        *statements("P472", Q1="n1 n2"),
    ],
    expected=[
        ("A", "displayname", "Otto", "OTTO", "different"),
        ("A", "library_no", "l1", None, "absent"),
        ("B", "displayname", "Bruno", None, "no_item"),
    ],
)
register_case(
    "suggest_diocese_matches",
    "diocese offices diocese_qid matched_name distance",
    graph_triples=items("Q164535", Q20="Mainz", Q3="Metz", Q4="Passau"),
    office_export=offices(
        "diocese",
        ("Passau",),
        ("Pasau",),
        ("Pasau",),
        ("Menz",),
        ("Maiz",),
        ("Mtnz",),
        ("X",),
    ),
    expected=[
        ("Pasau", 2, "Q4", "Passau", 1),
        ("Menz", 1, "Q3", "Metz", 1),
        ("Maiz", 1, "Q20", "Mainz", 1),
        ("Mtnz", 1, "Q20", "Mainz", 2),
        ("X", 1, None, None, None),
    ],
)
register_case(
    "repair_retired_ids",
    "holder_kind holder_id old_id final_item_id new_id",
    catalogue_items=records(
        "item_id merged_into_id", (1, 2), (2, 3), (3,), (4, 4), (5, 6), (6,)
    ),
    catalogue_corpus=records(
        "item_id corpus_id id_public",
        *[
            (1, "priest", "A"),
            (3, "can", "B"),
            (3, "epc", "C"),
            (4, "can", "D"),
            (5, "can", "E"),
        ],
    ),
    **register((7, "A", None, "n1"), (8, "D", None, "n2"), (9, "B", None, "n3")),
    graph_triples=make_person_triples(Q1="E"),
    expected=[("register", "7", "A", 3, "C"), ("graph", "Q1", "E", 6, None)],
)
register_case(
    "graph_class_instances",
    "class_qid item_qid depth",
    graph_triples=statements("P2", Q1="Q2", Q2="Q9")
    + statements("P3", Q2="Q3 Q4", Q3="Q4", Q4="Q2 Q5", Q5="Q5"),
    expected=[
        ("Q2", "Q1", 0),
        ("Q3", "Q1", 1),
        ("Q4", "Q1", 1),
        ("Q5", "Q1", 2),
        ("Q9", "Q2", 0),
    ],
)
register_case(
    "plan_register_import",
    "register_id reg_no items item_id status",
    **register(
        (1, "A", None, "n1"), (2, "A", None, "n2"), (3, "A", None, "n3"), (4, "A")
    ),
    **catalogue(
        (5, "A", "n2", "dreg-can"), (6, "B", "n3", "dreg-can"), (7, "C", "n3", "epc")
    ),
    expected=[
        (1, "n1", 0, None, "to_import"),
        (2, "n2", 1, 5, "awaiting_review"),
        (3, "n3", 2, 6, "reviewed"),
    ],
)
register_case(
    "stream_verify_links",
    "graph_id response_id current_id back_link status",
    graph_triples=make_person_triples(Q1="A", Q2="B", Q3="C"),
    lookup_responses=[
        make_response(1, "A", 10, "A", "Q1"),
        make_response(2, "A", 0, "A", "Q9", delay=30 * MINUTES_PER_DAY),
        make_response(3, "A", 20),
        make_response(4, "B", 0, "B"),
        make_response(5, "B", 0, "B2"),
        make_response(6, "C", 0),
    ],
    expected=[("Q1", 1, "A", "Q1", "ok"), ("Q2", 5, "B2", None, "stale_id")],
)
register_case(
    "stream_duplicate_link_alerts",
    "pred obj holders first_holder second_holder raised_at",
    graph_triples=[
        *statements("P471", Q1="7 7", Q2="07"),
        *statements("P76", Q1="l1", Q2="l1"),
        make_triple("Q9", "P601", "A", minutes=1),
        make_triple("Q3", "P601", "A", minutes=2),
        make_triple("Q20", "P601", "A", minutes=2),
        make_triple("Q9", "P601", "A", minutes=3),
    ],
    expected=[("P601", "A", 3, "Q9", "Q20", at(2))],
)


@pytest.fixture(scope="module")
def runs(request, spark, tmp_path_factory):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    selected_tests = {item.name for item in request.session.items}
    data_dirs = {
        query: write_tables(tmp_path_factory.mktemp(query), tables)
        for query, (_, _, tables) in CASES.items()
        if f"test_the_rows_are_those_spelt_out[{query}]" in selected_tests
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(QUERIES[query], spark, path)
            for query, path in data_dirs.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_the_rows_are_those_spelt_out(runs, query):
    columns, expected, _ = CASES[query]
    assert_rows(runs[query].result().select(columns), expected)
