"""Test multi-step jobs against the results of running each step's SQL in sequence."""

from collections import Counter

import pytest

from concordat.audits.rule_changes import preview_rule_changes
from concordat.expected import load_expected_sql
from concordat.plans import apply_creations, cycle
from concordat.plans.full_sync import sync_from_downloads
from concordat.plans.reviews import review_upload_lists, update_proposals
from concordat.plans.role_uploads import prepare_role_uploads
from concordat.sources.snapshot import Snapshot
from tests.support import (
    RUN_DATE,
    EXPECTED_SQL,
    assert_matches_sql,
    assert_rows,
    row_multiset,
    latest_output_dir,
    load_duckdb,
    sheet_rows,
    make_triple,
    write_tables,
)

FACTS_SQL = """
    SELECT 'graph_triples', subj, pred, obj AS value FROM graph_triples
    UNION SELECT 'catalogue_links', item_id, authority_id, link_value FROM catalogue_links
    UNION SELECT 'register_persons', register_id, 'catalogue_id', catalogue_id FROM register_persons
    UNION SELECT 'register_persons', register_id, 'graph_id', graph_id FROM register_persons
    UNION SELECT 'catalogue_roles', role_id, 'graph_id', graph_id FROM catalogue_roles
    UNION SELECT 'person_export', catalogue_id, 'graph_id', graph_id FROM person_export
    UNION SELECT 'office_export', office_id, 'graph_id', graph_id FROM office_export"""
UPDATE_REGISTER_SQL = """UPDATE register_persons p SET {0} = r.{0} FROM r
    WHERE r.register_id = p.register_id"""
REPLACE_TRIPLES_SQL = """DELETE FROM graph_triples WHERE pred = '{0}';
    INSERT INTO graph_triples SELECT subj, pred, obj, NULL, now() FROM r WHERE pred = '{0}'"""
BACKFILL_GRAPH_ID_SQL = """UPDATE {0} e SET graph_id = r.graph_id FROM r
    WHERE table_name = '{0}' AND record_id = e.{1}::TEXT AND e.graph_id IS NULL;"""
INSERT_TRIPLES_SQL = "INSERT INTO graph_triples SELECT *, now() FROM r"

# Each step maps its query names to the SQL that applies the query result `r` to the tables.
STEPS = [
    {"apply_register_updates": UPDATE_REGISTER_SQL.format("catalogue_id")},
    {
        "apply_graph_replacements": REPLACE_TRIPLES_SQL.format("P601"),
        "apply_catalogue_backlinks": """
            INSERT INTO catalogue_links SELECT item_id, 42, link_value FROM r WHERE is_new""",
        "refresh_catalogue_exports": BACKFILL_GRAPH_ID_SQL.format(
            "person_export", "catalogue_id"
        )
        + BACKFILL_GRAPH_ID_SQL.format("office_export", "office_id"),
    },
    {"apply_person_creations": INSERT_TRIPLES_SQL},
    {
        "apply_office_uploads": INSERT_TRIPLES_SQL,
        "create_missing_roles": """UPDATE catalogue_roles SET graph_id = 'new:role:' || role_id
            WHERE role_id IN (SELECT role_id FROM r)""",
    },
    {"apply_register_updates": UPDATE_REGISTER_SQL.format("graph_id")},
    {"apply_graph_replacements": REPLACE_TRIPLES_SQL.format("P472")},
]


def collect_facts(tables):
    return set(tables.sql(FACTS_SQL).filter("value IS NOT NULL").fetchall())


def test_restarted_cycle_matches_sequential_steps(spark, world, tmp_path):
    expected_db = load_duckdb(world)
    expected_journal = []
    for step_number, step in enumerate(STEPS, 1):
        before = collect_facts(expected_db)
        results = [
            expected_db.sql(EXPECTED_SQL[name]).to_arrow_table() for name in step
        ]
        for result, update_sql in zip(results, step.values()):
            expected_db.from_arrow(result).create_view("r")
            expected_db.execute(update_sql)
        expected_journal += [
            (step_number, *fact, "added")
            for fact in collect_facts(expected_db) - before
        ]
        expected_journal += [
            (step_number, *fact, "removed")
            for fact in before - collect_facts(expected_db)
        ]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("concordat.plans.effects.person_triples", lambda *_: 1 / 0)
        cycle.sync_cycle(spark, world, tmp_path, RUN_DATE)
    assert_rows(cycle.sync_cycle(spark, world, tmp_path, RUN_DATE), expected_journal)

    actual_db = load_duckdb(world)
    for table_dir in (latest_output_dir(tmp_path, "sync_cycle") / "tables").iterdir():
        actual_db.execute(
            f"CREATE OR REPLACE TABLE {table_dir.stem} AS FROM '{table_dir}/*.parquet'"
        )
    assert collect_facts(actual_db) == collect_facts(expected_db)


@pytest.mark.parametrize(
    "job",
    [apply_creations.apply_person_creations, apply_creations.refresh_catalogue_exports],
)
def test_merge_is_idempotent(spark, world, tmp_path, job):
    job(spark, world, str(tmp_path))
    assert_matches_sql(job(spark, world, str(tmp_path)), world, job.__name__)
    if job is apply_creations.refresh_catalogue_exports:
        source = Snapshot(spark, world)
        refreshed = apply_creations.load_refreshed_snapshot(source, str(tmp_path))
        for name in ("person_export", "office_export"):
            before, after = (
                snapshot.table(name).drop("graph_id")
                for snapshot in (source, refreshed)
            )
            assert row_multiset(after) == row_multiset(before)


def test_sync_from_downloads_reads_each_extract_from_its_query_pages(spark, world):
    def build_extract_sql(query_name, required_expr, columns):
        return f"""-- uses: parse_graph_downloads
            SELECT DISTINCT {columns} FROM parse_graph_downloads
            WHERE query_name = '{query_name}' AND graph_id IS NOT NULL AND {required_expr} IS NOT NULL"""

    number_expr = "try_cast(if(regexp_full_match(number_text, '[0-9]+'), number_text, NULL) AS UINTEGER)"
    alias_expr = "if(regexp_matches(alias, '^(BITECA|BETA)'), '', alias)"
    expected_sql = load_expected_sql(
        graph_person_links=build_extract_sql(
            "person_links", "catalogue_id", "graph_id, catalogue_id"
        ),
        graph_number_links=build_extract_sql(
            "number_links", "number_text", "graph_id, number_text AS reg_no"
        ),
        graph_institutions=build_extract_sql(
            "institutions",
            number_expr,
            f"""graph_id AS institution_qid, {number_expr}::BIGINT AS institution_id,
                count(DISTINCT graph_id) OVER (PARTITION BY {number_expr}) > 1 AS is_shared""",
        ),
        graph_dioceses=build_extract_sql(
            "dioceses",
            "label",
            f"graph_id AS diocese_qid, label, {alias_expr} AS alias, catalogue_id AS diocese_id",
        ),
        graph_institution_roles=build_extract_sql(
            "institution_roles", "label", "graph_id AS inst_role_qid, label"
        ),
    )
    columns_by_job = {
        "write_sql_scripts": "script, statement",
        "write_replacement_files": "property, line",
        "write_person_create_commands": "'persons', commands",
        "create_office_statements": "'offices', line",
        "create_missing_institutions": "'institutions', institution_id::TEXT",
        "create_missing_roles": "'roles', label_de",
        "create_missing_institution_roles": "'institution_roles', label_de",
    }
    db = load_duckdb(world)
    job_results = (
        db.sql(expected_sql[job]).select(columns).fetchall()
        for job, columns in columns_by_job.items()
    )
    assert_rows(sync_from_downloads(spark, world), set().union(*job_results))


def test_preview_reports_only_records_affected_by_rule_changes(spark, tmp_path):
    diocese_group = "Leitungsamt Diözese"
    roles = [
        ("Koch", "Hofamt"),
        ("Offizial", diocese_group),
        ("Domizellar", None),
        ("Bischof", diocese_group),
    ]
    roles.append(("Unaffected", diocese_group))
    tables = {
        "office_export": [
            {"office_id": office_id, "role_name": role, "role_group": group}
            for office_id, (role, group) in enumerate(roles)
        ]
    }
    input_dir = write_tables(tmp_path, tables)
    (tmp_path / "catalogue_person_ids.csv").write_text(
        "1,new,007-00413-001\n2,new,046-02872-001\n"
    )
    (tmp_path / "register_primary_ids.csv").write_text(
        "a,7,1,007-00413-001\nb,8,2,046-02872-001\n"
    )
    assert_rows(
        preview_rule_changes(spark, input_dir),
        [
            ("resolve_offices", 0, "missing_institution", "missing_role"),
            ("resolve_offices", 1, "missing_diocese", "missing_role"),
            ("resolve_offices", 2, "missing_role", "applicant"),
            ("audit_offices", 1, "unexpected_diocese_role", None),
            ("audit_offices", 3, "unexpected_diocese_role", None),
            ("sync_register_catalogue_ids", 7, None, "proposed"),
        ],
    )


def test_review_returns_all_upload_lists_and_samples_each(spark, world, tmp_path):
    review_rows = review_upload_lists(spark, world, tmp_path, RUN_DATE).collect()
    columns_by_job = {
        "backfill_catalogue_links": "catalogue_id, graph_id",
        "create_missing_persons": "catalogue_id, label",
        "create_missing_institutions": "institution_id::TEXT, label_de",
        "create_missing_roles": "role_id::TEXT, label_de",
        "create_missing_institution_roles": "composite_key, label_de",
    }
    for job, columns in columns_by_job.items():
        expected = load_duckdb(world).sql(EXPECTED_SQL[job])
        entries = set(expected.select(columns).fetchall())
        rows = [row for row in review_rows if row.job_name == job]
        assert Counter(row[1:4] for row in rows) == {
            (*entry, len(entries)): 1 for entry in entries
        }
        assert sum(row.in_sample for row in rows) == min(3, len(entries))
        sheet = sheet_rows(
            latest_output_dir(tmp_path, "review_upload_lists") / f"{job}_{RUN_DATE}.csv"
        )
        assert set(sheet[0]) == set(expected.columns)


def test_role_uploads_apply_corrections_and_quarantine_incomplete_rows(spark, tmp_path):
    roles = ["Abt", "Koch", "Vogt", "Zöllner"]
    abbot = {"role_name": "Abt", "graph_id": "Q1"}
    offices = [{"role_name": role, "role_group_qid": "Q9"} for role in roles[1:]]
    offices += [
        abbot | {"institution": name, "institution_id": n}
        for n, name in enumerate("AB")
    ]
    glossary = {"Q5": ("Koch", "Cook"), "Q6": ("Vogt", "")}
    tables = {
        "catalogue_roles": [
            {"role_id": n, "role_name": role, "graph_id": None if n else "Q2"}
            for n, role in enumerate(roles)
        ],
        "office_export": [
            {"office_id": n, **office} for n, office in enumerate(offices)
        ],
        "graph_triples": [
            make_triple("Q3", "P471", "0"),
            *(
                make_triple(qid, "label", label_de, "de")
                for qid, (label_de, _) in glossary.items()
            ),
            *(
                make_triple(qid, "label", label_en, "en")
                for qid, (_, label_en) in glossary.items()
            ),
        ],
    }
    (tmp_path / "corrections.csv").write_text(
        "label_kind,label_de,label_en,description_de,description_en\n"
        "role,Zöllner,Toll keeper,Amt,\ninstitution_role,Abt A,,Vorsteher,\n",
        "utf-8",
    )
    input_dir = write_tables(tmp_path / "in", tables)
    corrections_path = f"{tmp_path}/corrections.csv"
    assert_rows(
        prepare_role_uploads(
            spark, input_dir, tmp_path, RUN_DATE, corrections=corrections_path
        ),
        [
            ("role", "Koch", 1, 1, "glossary", "Cook"),
            ("role", "Vogt", 1, 1, "draft", "Vogt [role]"),
            ("role", "Zöllner", 1, 1, "corrected", "Toll keeper"),
            ("institution_role", "Abt A", 1, 1, "draft", "Abt A [institution_role]"),
            ("institution_role", "Abt B", 1, 0, "draft", "Abt B [institution_role]"),
        ],
    )
    output_dir = latest_output_dir(tmp_path, "prepare_role_uploads")
    [row] = sheet_rows(output_dir / f"create_institution_roles_{RUN_DATE}.csv")
    assert [column for column in row if not row[column]] == ["qid"] and row[
        "Dde"
    ] == "Vorsteher"
    assert "Dde" not in sheet_rows(output_dir / f"create_roles_{RUN_DATE}.csv")[0]
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/create_institution_roles"
    )
    assert_rows(quarantined_df.select("Lde", "reason"), [("Abt B", "empty_P267")])


def test_new_proposals_become_open_or_are_withdrawn_then_removed(spark, tmp_path):
    def sync_proposals(*catalogue_ids):
        tables = {
            "person_export": [
                {"catalogue_id": catalogue_id} for catalogue_id in catalogue_ids
            ],
            "graph_triples": [
                make_triple(f"Q{catalogue_id}", *statement)
                for catalogue_id in "AB"
                for statement in [("P2", "Q7"), ("P601", catalogue_id)]
            ],
        }
        input_dir = write_tables(tmp_path / "".join(catalogue_ids), tables)
        proposals_df = update_proposals(spark, input_dir, str(tmp_path), RUN_DATE)
        return proposals_df.select("target_id", "status")

    assert_rows(sync_proposals("A"), [("A", "new")])
    assert_rows(sync_proposals("B"), [("A", "withdrawn"), ("B", "new")])
    for run_name, status in (
        ("update_proposals", "new"),
        ("update_proposals-2", "withdrawn"),
    ):
        sheet_path = (
            latest_output_dir(tmp_path, run_name) / f"{status}_proposals_{RUN_DATE}.csv"
        )
        assert [row["new_value"] for row in sheet_rows(sheet_path)] == ["QA"]
    assert_rows(sync_proposals("B"), [("B", "open")])
