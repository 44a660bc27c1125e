"""Tests for jobs that simulate future runs by applying their own proposed changes."""

from concordat.offices.passes import office_export_passes
from concordat.offices.resolution import apply_gates
from concordat.plans.convergence import sync_until_stable
from concordat.vocabulary import Item
from tests.support import (
    RUN_DATE,
    EXPECTED_SQL,
    assert_rows,
    latest_output_dir,
    load_duckdb,
    manifest,
    make_triple,
    write_tables,
)

UPDATE_REGISTER_SQL = """
    UPDATE register_persons r SET {0} = agreed FROM (
        SELECT register_id, min({1}) AS agreed FROM proposed
        GROUP BY ALL HAVING count(DISTINCT {1}) = 1
    ) p WHERE p.register_id = r.register_id"""
INSERT_TRIPLES_SQL = (
    "INSERT INTO graph_triples SELECT {}, '{}', {}, 'de', now() FROM proposed WHERE {};"
)
DELETE_TRIPLES_SQL = "DELETE FROM graph_triples USING proposed WHERE (subj, pred, obj) = (graph_id, '{}', {});"
LINK_OFFICES_SQL = """
    UPDATE office_export o SET graph_id = (
        SELECT min(graph_id) FROM person_export p WHERE p.catalogue_id = o.catalogue_id
    ) WHERE office_id IN (FROM unlinked_offices)"""
NEW_PERSON_ID_SQL = "'new-person:' || catalogue_id"
IS_SAFE_SQL = r"""NOT regexp_matches(concat(catalogue_id, label, description_de, description_en,
    library_no, reg_no, data_link, article_title), '[\t\r\n]')"""

# Maps each job, in execution order, to its record key column and the SQL that simulates
# uploading its result (the `proposed` table) by updating the input tables.
UPLOADS = {
    "sync_register_catalogue_ids": (
        "register_id",
        UPDATE_REGISTER_SQL.format("catalogue_id", "new_id"),
    ),
    "sync_graph_catalogue_ids": (
        "graph_id",
        DELETE_TRIPLES_SQL.format("P601", "old_id")
        + INSERT_TRIPLES_SQL.format("graph_id", "P601", "new_id", "true"),
    ),
    "backfill_catalogue_links": (
        "catalogue_id",
        f"""
        INSERT INTO person_export SELECT e.* REPLACE (p.graph_id AS graph_id)
        FROM person_export e JOIN proposed p USING (catalogue_id) WHERE e.graph_id IS NULL;
        DELETE FROM person_export
        WHERE graph_id IS NULL AND catalogue_id IN (SELECT catalogue_id FROM proposed); {LINK_OFFICES_SQL}""",
    ),
    "create_missing_persons": (
        "catalogue_id",
        INSERT_TRIPLES_SQL.format(NEW_PERSON_ID_SQL, "P2", "'Q7'", IS_SAFE_SQL)
        + INSERT_TRIPLES_SQL.format(
            NEW_PERSON_ID_SQL, "P601", "catalogue_id", IS_SAFE_SQL
        )
        + INSERT_TRIPLES_SQL.format(
            NEW_PERSON_ID_SQL, "P472", "reg_no", f"reg_no IS NOT NULL AND {IS_SAFE_SQL}"
        ),
    ),
    "create_missing_institutions": (
        "institution_id",
        INSERT_TRIPLES_SQL.format(
            "'I' || institution_id", "P471", "institution_id", "NOT already_in_graph"
        ),
    ),
    "create_missing_roles": (
        "role_id",
        "UPDATE catalogue_roles SET graph_id = 'R' WHERE role_id IN (SELECT role_id FROM proposed)",
    ),
    "create_missing_institution_roles": (
        "label_de",
        INSERT_TRIPLES_SQL.format(
            "'S' || label_de", "P2", "'Q257052'", "NOT unfindable"
        )
        + INSERT_TRIPLES_SQL.format(
            "'S' || label_de", "label", "label_de", "NOT unfindable"
        ),
    ),
    "sync_register_graph_ids": (
        "register_id",
        UPDATE_REGISTER_SQL.format("graph_id", "graph_id"),
    ),
    "sync_graph_register_numbers": (
        "graph_id",
        DELETE_TRIPLES_SQL.format("P472", "old_no")
        + INSERT_TRIPLES_SQL.format("graph_id", "P472", "new_no", "true"),
    ),
}
STATEMENTS_JOB = "create_office_statements"
JOBS = list(UPLOADS)
CREATION_JOBS = JOBS[4:7]
STEPS = [JOBS[:1], JOBS[1:3], JOBS[3:4], CREATION_JOBS, JOBS[7:8], JOBS[8:]]


def upload(tables, *jobs):
    """Run the jobs on one snapshot, apply all results and return the affected (job, key) pairs."""
    results = {job: tables.sql(EXPECTED_SQL[job]).to_arrow_table() for job in jobs}
    records = []
    for job, result in results.items():
        key_column, upload_sql = UPLOADS[job]
        predicate = "status = 'fill'" if job == "sync_register_graph_ids" else "true"
        tables.from_arrow(result).filter(predicate).create_view("proposed")
        records += tables.sql(
            f"SELECT DISTINCT '{job}', {key_column}::VARCHAR FROM proposed"
        ).fetchall()
        tables.execute(upload_sql)
    return records


def test_export_passes_match_four_resolve_and_upload_iterations(spark, world, tmp_path):
    tables, passes = load_duckdb(world), []
    for _ in range(4):
        resolved = tables.sql(EXPECTED_SQL["resolve_offices"])
        passes.append(dict(resolved.select("office_id, disposition").fetchall()))
        upload(tables, *CREATION_JOBS)

    def find_first_ready_pass(office):
        return next(
            (
                n
                for n, dispositions in enumerate(passes, 1)
                if dispositions[office] == "ready"
            ),
            None,
        )

    first, *_, last = passes
    expected = [
        (office, first[office], last[office], find_first_ready_pass(office))
        for office in first
    ]
    assert {row[3] for row in expected} == {None, 1, 2, 3, 4}
    assert_rows(office_export_passes(spark, world, tmp_path, RUN_DATE), expected)
    assert (
        len(list(latest_output_dir(tmp_path, "office_export_passes").glob("pass_*/*")))
        == 12
    )


def write_inconsistent_tables(data_dir):
    """Write a fixable canon, one with two register numbers, a bishop, and malformed rows."""
    bishop_id = "CAT-Pers-EPISC-1"
    register_numbers = [(1, "n1"), (2, "n2"), (2, "n3")]
    abbot = {
        "role_name": "Abt",
        "role_group": "Leitungsamt Kloster",
        "role_group_qid": "Q648233",
        "institution": "Kloster Aa",
        "institution_id": 5,
    }
    tables = {
        "register_items": [
            {"item_id": n, "deleted": 0, "item_status": "online"} for n in (1, 2)
        ],
        "register_persons": [
            {"register_id": 1, "item_id": 1, "deleted": 0, "catalogue_id": "outdated"},
            {"register_id": 2, "item_id": 2, "deleted": 0, "graph_id": "Q2"},
        ],
        "register_numbers": [
            {"number_id": n, "item_id": item_id, "reg_no": reg_no, "deleted": 0}
            for n, (item_id, reg_no) in enumerate(register_numbers)
        ],
        "catalogue_items": [{"item_id": 1, "is_online": 1, "name_role_ids": [1]}],
        "catalogue_links": [{"item_id": 1, "authority_id": 200, "link_value": "n1"}],
        "catalogue_corpus": [{"item_id": 1, "corpus_id": "can", "id_public": "canon"}],
        "catalogue_roles": [{"role_id": 9, "role_name": "Abt"}],
        "person_export": [
            {"catalogue_id": "canon", "reg_no": "n1"},
            {"catalogue_id": bishop_id},
            {"catalogue_id": "tabbed", "displayname": "Hans\tTab"},
        ],
        "office_export": [
            {"office_id": 1, "catalogue_id": "canon", **abbot},
            {"office_id": 2, "catalogue_id": bishop_id},
            {"office_id": 3, "catalogue_id": "tabbed", **abbot},
            {
                "office_id": 4,
                "catalogue_id": "canon",
                "date_begin": "irgendwann",
                **abbot,
            },
        ],
        "graph_triples": [make_triple("Q2", "P472", "n2")],
    }
    return write_tables(data_dir, tables)


def test_reports_only_records_that_do_not_converge(spark, tmp_path):
    unconverged = sync_until_stable(
        spark, write_inconsistent_tables(tmp_path / "in"), tmp_path, RUN_DATE
    )
    assert_rows(
        unconverged.drop("cycles"),
        [
            ("sync_graph_register_numbers", "Q2", "oscillates"),
            ("create_missing_persons", "CAT-Pers-EPISC-1", "repeats"),
            ("create_missing_persons", "tabbed", "quarantined"),
            ("create_office_statements", "4", "quarantined"),
        ],
    )
    assert manifest(tmp_path, "sync_until_stable")["period"] == 2

    final_dir = latest_output_dir(tmp_path, "sync_until_stable") / "final"
    canon = spark.read.parquet(f"{final_dir}/register_persons").where("register_id = 1")
    assert_rows(
        canon.select("catalogue_id", "graph_id"), [("canon", "new-person:canon")]
    )
    offices = spark.read.parquet(f"{final_dir}/offices").select(
        "office_id", "disposition"
    )
    assert_rows(
        offices, enumerate(["ready", "missing_role", "missing_person", "bad_date"], 1)
    )
    expected_line = (
        'new-person:canon\tP165\tnew-role-item:Abt Kloster Aa\tS601\t"canon"'
    )
    assert_rows(
        spark.read.parquet(f"{final_dir}/office_statements"), [(1, expected_line)]
    )


def test_simulation_stopped_at_max_cycles_matches_running_and_uploading_each_job(
    spark, world
):
    tables = load_duckdb(world)
    unlinked = tables.sql("SELECT office_id FROM office_export WHERE graph_id IS NULL")
    unlinked.create("unlinked_offices")
    uploaded_lines = set()
    for _ in range(3):
        proposed = [record for jobs in STEPS[:3] for record in upload(tables, *jobs)]
        safe_ids = tables.sql(f"SELECT catalogue_id FROM proposed WHERE {IS_SAFE_SQL}")
        all_ids = tables.sql("SELECT catalogue_id FROM proposed").fetchall()
        quarantined = {
            ("create_missing_persons", *row)
            for row in set(all_ids) - set(safe_ids.fetchall())
        }

        lines = dict(
            tables.sql(EXPECTED_SQL[STATEMENTS_JOB])
            .select("office_id::VARCHAR, line")
            .fetchall()
        )
        eligible = tables.sql(EXPECTED_SQL["resolve_offices"]).filter(
            "disposition IN ('ready', 'bad_date')"
        )
        eligible = eligible.select("office_id::VARCHAR").fetchall()
        quarantined |= {
            (STATEMENTS_JOB, office) for (office,) in eligible if office not in lines
        }
        proposed += [
            (STATEMENTS_JOB, office) for office, _ in lines.items() - uploaded_lines
        ]
        uploaded_lines |= lines.items()
        proposed += [record for jobs in STEPS[3:] for record in upload(tables, *jobs)]
    statuses = dict.fromkeys(proposed, "still_changing") | dict.fromkeys(
        quarantined, "quarantined"
    )
    assert_rows(
        sync_until_stable(spark, world, max_cycles=3),
        [(*record, status, 3) for record, status in statuses.items()],
    )


def write_ambiguous_role_tables(data_dir):
    """Write a resolved cardinal and a provost whose new role item also matches another office."""
    holder = {"catalogue_id": "A", "graph_id": "Q1"}
    provost = holder | {"role_name": "Propst"}
    roles = enumerate(["Kardinal", "Propst"], 2)
    tables = {
        "catalogue_roles": [
            {"role_id": n, "role_name": r, "graph_id": f"Q{n}"} for n, r in roles
        ],
        "office_export": [
            {"office_id": 1, "role_name": "Kardinal", "institution": "Kurie", **holder},
            {"office_id": 2, "diocese": "Aa", **provost},
            {"office_id": 3, "institution": "Stift Aa", "institution_id": 5, **provost},
        ],
        "graph_triples": [
            make_triple("Q9", "P2", Item.INSTITUTION_ROLE),
            make_triple("Q9", "label", "Propst von Aa", "de"),
        ],
    }
    return write_tables(data_dir, tables)


def spy_on_office_validation(monkeypatch, module):
    """Patch the module's `apply_gates` and return a list recording each office ID passed to it."""
    validated_ids = []

    def apply_gates_spy(offices, seats):
        validated_ids.extend(
            row.office_id for row in offices.select("office_id").collect()
        )
        return apply_gates(offices, seats)

    monkeypatch.setattr(f"{module}.apply_gates", apply_gates_spy)
    return validated_ids


def test_later_cycles_skip_converged_offices(spark, tmp_path, monkeypatch):
    validated_ids = spy_on_office_validation(monkeypatch, "concordat.plans.convergence")
    assert_rows(
        sync_until_stable(
            spark, write_ambiguous_role_tables(tmp_path / "in"), tmp_path, RUN_DATE
        ),
        [],
    )
    final_dir = latest_output_dir(tmp_path, "sync_until_stable") / "final"
    offices = spark.read.parquet(f"{final_dir}/offices")
    assert_rows(offices, [(1, "ready"), (2, "ambiguous_inst_role"), (3, "ready")])
    assert_rows(
        spark.read.parquet(f"{final_dir}/office_statements").drop("line"),
        [(1,), (2,), (3,)],
    )
    assert (validated_ids.count(1), validated_ids.count(2)) == (1, 2)


def test_intermediate_passes_skip_offices_matched_by_diocese(
    spark, tmp_path, monkeypatch
):
    validated_ids = spy_on_office_validation(monkeypatch, "concordat.offices.passes")
    assert_rows(
        office_export_passes(spark, write_ambiguous_role_tables(tmp_path)),
        [
            (1, "ready", "ready", 1),
            (2, "ready", "ambiguous_inst_role", 1),
            (3, "missing_inst_role", "ready", 2),
        ],
    )
    assert (validated_ids.count(1), validated_ids.count(2)) == (1, 2)
