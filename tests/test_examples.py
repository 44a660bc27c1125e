"""Small hand-written test cases with explicit expected rows. All records are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from concordat.cli import commands
from concordat.links.changes import compare_by_number, register_id_updates
from concordat.storage.scratch import materialize
from tests.records import items, offices, page, records
from tests.support import assert_rows, at, make_response, make_triple, write_tables

QUERIES = commands()


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given records; all other tables are empty."""
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / name, tables)
    )


def test_role_items_are_matched_by_label(run):
    triples = items(
        "Q257052",
        Q1="Domherr Domstift Aa",
        Q2="Bischof von Passau",
        Q3="Archidiakon im Bistum Bb",
        Q4="Offizial Bb",
        Q5="Offizial in Bbstadt",
        Q6="Erzbischof von Salzburg",
        Q172567="Metropolit",
    )
    cases = {
        ("Domkanoniker", "Domstift Aa", "Passau"): (1, "matched", "Q1"),
        ("Domherr", "Domstift", None): (0, "not_found", None),
        ("Bischof", "Elsewhere", "Passau"): (0, "not_found", None),
        ("Fürstbischof", None, "Bistum Passau"): (1, "matched", "Q2"),
        ("bischof", None, "Passau"): (0, "not_found", None),
        ("Archidiakon", None, "Bistum Bb"): (1, "matched", "Q3"),
        ("Archidiakon", None, "Erzbistum Bb"): (0, "not_found", None),
        ("Offizial", None, "Patriarchat  Bb"): (2, "ambiguous", None),
        ("Erzbischof", None, "Erzbistum Salzburg"): (1, "matched", "Q172567"),
        ("Kardinal", None, None): (1, "matched", "Q254893"),
        ("Offizial", None, None): (0, "not_found", None),
        (None, None, "Passau"): (0, "not_found", None),
    }
    export = offices("role_name institution diocese", *cases)
    matched_df = run(
        "match_institution_roles", office_export=export, graph_triples=triples
    )
    assert_rows(
        matched_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_dioceses_are_resolved_by_id_then_label_then_alias(run):
    triples = (
        items("Q164535", Q20="Aa", Q3="Aa")
        + items("Q90", Q4="Bb")
        + items("Q7", Q5="Cc")
    )
    triples += [make_triple("Q90", "P3", "Q164535"), make_triple("Q4", "P601", "D-4")]
    triples += [
        make_triple("Q4", "alias", alias, "la") for alias in ("Aa", "Bbensis", "BETA 1")
    ]
    triples += [
        make_triple("Q6", "P471", "07"),
        make_triple("Q8", "P471", "8"),
        make_triple("Q9", "P471", "8"),
    ]
    diocesan_group = "Leitungsamt Diözese"
    cases = {
        (diocesan_group, "Offizial", None, "D-4", "Aa"): (None, "Q4", "id", "ok"),
        (diocesan_group, "Offizial", None, "D-9", "Aa"): (None, "Q20", "label", "ok"),
        (diocesan_group, "Offizial", None, None, "Bbensis"): (
            None,
            "Q4",
            "alias",
            "ok",
        ),
        (diocesan_group, "Offizial", None, None, "BETA 1"): (
            None,
            None,
            None,
            "missing_diocese",
        ),
        (diocesan_group, "Offizial", None, None, "Cc"): (
            None,
            None,
            None,
            "missing_diocese",
        ),
        (diocesan_group, "Erzbischöflicher Prokurator", None, None, None): (
            None,
            None,
            None,
            "ok",
        ),
        ("Kloster", "Abt", 7, None, None): ("Q6", None, None, "ok"),
        ("Kloster", "Abt", 8, None, None): (None, None, None, "missing_institution"),
        ("Papst", "Papst", None, None, None): (None, None, None, "ok"),
        (None, "Abt", None, None, None): (None, None, None, "ok"),
    }
    export = offices("role_group role_name institution_id diocese_id diocese", *cases)
    resolved_df = run(
        "resolve_office_places", office_export=export, graph_triples=triples
    )
    assert_rows(
        resolved_df, [(i, *expected) for i, expected in enumerate(cases.values())]
    )


def test_link_verification_assigns_all_five_statuses(run):
    triples = [
        triple
        for i, catalogue_id in enumerate("ABCDEF")
        for triple in (
            make_triple(f"Q{i}", "P2", "Q7"),
            make_triple(f"Q{i}", "P601", catalogue_id),
        )
    ]
    responses = [
        make_response(1, "A", 0, "A2", "https://graph.example/entity/Q0"),
        make_response(2, "B", 0, "B", "Q99"),
        make_response(3, "C", 0, "C", "Q2"),
        make_response(4, "C", 1, "C2"),
        make_response(5, "D", 0, "D"),
        make_response(6, "D", 1),
        make_response(7, "E", 0),
    ]
    verified_df = run(
        "verify_graph_links", graph_triples=triples, lookup_responses=responses
    )
    statuses = [
        "ok",
        "conflict",
        "stale_id",
        "missing_backlink",
        "unresolved",
        "unresolved",
    ]
    assert_rows(verified_df.select("catalogue_id", "status"), zip("ABCDEF", statuses))


def test_primary_number_is_oldest_active_number(run):
    primary_df = run(
        "register_primary_ids",
        register_items=records(
            "item_id deleted item_status",
            (1, 0, "online"),
            (2, 0, "online"),
            (3, 0, "offline"),
        ),
        register_persons=records(
            "register_id item_id deleted catalogue_id",
            *[(10, 1, 0, "A"), (11, 2, 0, "A"), (12, 2, 0, "A"), (13, 1, 0, "a")],
            *[(14, 3, 0, "B"), (15, 1, None, "C"), (16, 1, 0, "")],
        ),
        register_numbers=records(
            "number_id item_id deleted reg_no",
            *[(1, 1, 1, "withdrawn"), (2, 2, 0, "n2"), (3, 1, 0, ""), (4, 1, 0, "n4")],
            (5, 3, 0, "n5"),
        ),
    )
    assert_rows(primary_df, [("A", 11, 2, "n2"), ("a", 13, 3, None)])


def test_parses_valid_json_and_rejects_malformed_json(run):
    valid_json = '{"a":1,"a":2,"persons":[{"catalogueId":"A"}]}'
    cases = {
        valid_json: "A",
        '{"persons":[{"catalogueId":"B\\u00e4"},{"a":1,"a":2},5]}': "Bä",
        '{"persons":[{"catalogueId":"old","identifier":7,"catalogueId":"C"}]}': "C",
        '{"a":1,"a":2,"persons":[]}': None,
        valid_json + " trailing": None,
        valid_json + ",1": None,
        valid_json + "]": None,
        valid_json[:-1]: None,
        valid_json.replace('"', "'"): None,
        valid_json.replace("2", "NaN"): None,
        valid_json.replace("2", '"\\x"'): None,
    }
    responses = records("response_id body", *enumerate(cases))
    parsed_df = run("parse_lookup_responses", lookup_responses=responses)
    assert_rows(
        parsed_df.select("response_id", "current_id"), enumerate(cases.values())
    )

    dup_key_json = '{"head":{},"head":{},' + page({"item": {"value": "Q1"}}, {})[1:]
    pages = records(
        "download_id body",
        *enumerate([dup_key_json, dup_key_json + "x", dup_key_json[:-1]]),
    )
    parsed_df = run("parse_graph_downloads", graph_downloads=pages)
    assert_rows(parsed_df.select("download_id", "graph_id"), [(0, "Q1"), (0, None)])


def test_downloaded_labels_keep_their_language(run):
    item = {"item": {"value": "Q1"}}
    body = page(
        item | {"label": {"value": "Diocese of Passau", "xml:lang": "en"}},
        item | {"label": {"value": "Passau"}},
        item | {"alternative": {"value": "Patavia", "xml:lang": "la"}},
    )
    pages = records("download_id query_name saved_at body", (1, "dioceses", at(), body))
    assert_rows(
        run("graph_triples_from_downloads", graph_downloads=pages).select(
            "pred", "obj", "lang"
        ),
        [
            ("P2", "Q164535", None),
            ("label", "Diocese of Passau", "en"),
            ("label", "Passau", "de"),
            ("alias", "Patavia", "la"),
        ],
    )


def test_job_runs_from_downloads_without_graph_dump(spark, tmp_path):
    (tmp_path / "register_all_links.csv").write_text("a,b,c,d\nQ1,7,new,0\n")
    (tmp_path / "graph_downloads/number_links").mkdir(parents=True)
    body = page({"item": {"value": "Q1"}, "number": {"value": "old"}})
    (tmp_path / "graph_downloads/number_links/1.json").write_text(body)
    replacements_df = QUERIES["sync_graph_register_numbers"](spark, tmp_path)
    assert_rows(
        replacements_df.select("graph_id", "old_no", "new_no"), [("Q1", "old", "new")]
    )


def test_detects_duplicate_offices_at_same_institution_or_diocese(run):
    export = offices(
        "catalogue_id role_name institution diocese diocese_id date_begin",
        ("A", "Abt", "Aa", "Bistum Bb", "D-1", "1400"),
        ("A", "Abt", "Aa", None, None, "1400"),
        ("A", "Abt", "Aa", None, None, "1410"),
        ("A", "Bischof", None, "Bb", "D-1", "1400"),
        ("A", "Bischof", None, "Cc", "D-1", "1400"),
        ("A", "Bischof", None, "Bb", None, "1400"),
        ("B", "Abt", "Aa", None, None, "1400"),
    )
    duplicates_df = run("duplicate_offices", office_export=export * 2)
    assert_rows(duplicates_df, [(1, 0, "A", "Abt"), (5, 3, "A", "Bischof")])


def test_reports_misspelt_roles_and_deviating_groups(run):
    export = offices(
        "role_name role_group", *[("Abt", "Kloster")] * 4, ("Abt", "Papst")
    )
    deviations_df = run("deviating_role_groups", office_export=export)
    assert_rows(deviations_df.select("office_id", "usual_group"), [(4, "Kloster")])

    roles = records("role_id role_name", (1, "Dekan"), (2, "Diakon"))
    export = offices("role_name", ("Decan",), ("Decan",), ("Dekan",), ("Zimmermann",))
    suggestions_df = run(
        "suggest_role_matches", office_export=export, catalogue_roles=roles
    )
    assert_rows(
        suggestions_df,
        [("Decan", 2, 1, "Dekan", 1), ("Zimmermann", 1, None, None, None)],
    )


def test_reports_dangling_targets_and_unexported_backlinks(run):
    triples = [
        make_triple("Q1", "P165", "Q9"),
        make_triple("Q2", "P165", "Q9"),
        make_triple("Q1", "P2", "Q2"),
    ]
    assert_rows(
        run("dangling_graph_targets", graph_triples=triples), [("P165", "Q9", 2)]
    )

    unexported_df = run(
        "unexported_backlinks",
        person_export=records("catalogue_id graph_id", ("A", None), ("B", "Q2")),
        catalogue_corpus=records("item_id id_public", (1, "A"), (2, "B")),
        catalogue_links=records(
            "item_id authority_id link_value",
            (1, 42, "Q1"),
            (1, 200, "n1"),
            (2, 42, "Q2"),
        ),
    )
    assert_rows(unexported_df, [(1, "A", "Q1")])


@pytest.mark.parametrize(
    ("compare", "left", "right"),
    [
        (compare_by_number, ["graph_id"], ["graph_id", "register_id"]),
        (
            register_id_updates,
            ["catalogue_id", "item_id"],
            ["catalogue_id", "register_id"],
        ),
    ],
)
def test_skewed_join_key_is_spread_across_partitions(spark, compare, left, right):
    def make_skewed_df(columns, start_id):
        id_exprs = (f"string(id) AS {name}" for name in columns)
        df = spark.range(start_id, start_id + 2_000, 1, 1).selectExpr(
            "'000-00000-000' AS reg_no", *id_exprs
        )
        return materialize(df, "side")

    joined_df = compare(make_skewed_df(left, 0), make_skewed_df(right, 5_000))
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2_000**2
        and max(partition_sizes) < sum(partition_sizes) / 4
    )
