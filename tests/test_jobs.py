"""Tests for job output files, failure handling, restarts and options."""

import json
import os
from dataclasses import asdict
from pathlib import Path

import pytest

from concordat import cli
from concordat.links.uploads import write_replacement_files, write_sql_scripts
from concordat.links.verification import lookup_retry_queue
from concordat.offices.passes import office_export_passes
from concordat.plans import apply, identifiers, offices, persons, reviews, role_uploads
from concordat.plans.apply_creations import apply_office_uploads
from concordat.plans.convergence import sync_until_stable
from concordat.plans.cycle import sync_cycle
from concordat.plans.full_sync import run_full_sync
from concordat.sinks.text_files import write_csv
from concordat.sources.csv_files import NULL_AS_WORD, SEMICOLON
from concordat.sources.freshness import StaleInputError
from concordat.sources.schemas import TABLE_SCHEMAS, SchemaError
from concordat.sources.snapshot import Snapshot
from concordat.storage.tables import StoredTable
from concordat.vocabulary import Rules
from tests.support import (
    RUN_DATE,
    EXPECTED_SQL,
    assert_matches_sql,
    assert_rows,
    at,
    row_multiset,
    latest_output_dir,
    load_duckdb,
    manifest,
    read_part_lines,
    sheet_rows,
    make_triple,
    write_tables,
)


def dated(output_dir, job, filename):
    stem, extension = filename.split(".")
    return latest_output_dir(output_dir, job) / f"{stem}_{RUN_DATE}.{extension}"


@pytest.fixture(scope="module")
def synced(spark, world, tmp_path_factory):
    """Return the output directory of a full sync that failed in step 4 and was resumed."""
    output_dir = tmp_path_factory.mktemp("synced")

    def inject_failure(_):
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr("concordat.offices.creations.institution_sheet", inject_failure)
        run_full_sync(spark, world, output_dir, RUN_DATE)
    manifest_mtimes = {
        path: path.stat().st_mtime_ns for path in output_dir.glob("*/*/*/manifest.json")
    }
    assert len(manifest_mtimes) == 5
    assert not latest_output_dir(output_dir, "create_missing_institutions").exists()

    run_full_sync(spark, world, output_dir, RUN_DATE)
    assert manifest_mtimes == {
        path: path.stat().st_mtime_ns for path in manifest_mtimes
    }
    return output_dir


def test_manifest_row_counts_match_job_outputs(spark, world, synced):
    jobs = run_full_sync(spark, world, synced, RUN_DATE).collect()
    assert sorted(job.step_no for job in jobs) == [1, 2, 2, 3, 4, 4, 4, 4, 4, 5, 6]
    for job in jobs:
        expected = load_duckdb(world).sql(EXPECTED_SQL[job.job_name])
        actual = row_multiset(spark.read.parquet(job.output_path), expected.columns)
        assert actual == row_multiset(expected)
        assert job.row_count == actual.total()


def test_skip_offices_omits_step_four(spark, world, synced):
    jobs_df = run_full_sync(spark, world, synced, RUN_DATE, skip_offices=True)
    assert sorted(job.step_no for job in jobs_df.collect()) == [1, 2, 2, 3, 5, 6]


def test_all_schemas_are_validated_before_any_write(spark, world, tmp_path):
    for name in set(TABLE_SCHEMAS) - {"lookup_responses"}:
        (tmp_path / f"{name}.parquet").symlink_to(Path(world) / f"{name}.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/lookup_responses.parquet")
    with pytest.raises(SchemaError):
        run_full_sync(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("job", "script", "locks"),
    [
        ("sync_register_catalogue_ids", "register_catalogue_ids", "register_persons"),
        ("sync_register_graph_ids", "register_graph_ids", "register_persons"),
        (
            "backfill_catalogue_links",
            "catalogue_backlinks",
            "catalogue_links WRITE, catalogue_corpus",
        ),
    ],
)
def test_scripts_lock_their_tables(world, synced, job, script, locks):
    [(first, *statements, last)] = read_part_lines(dated(synced, job, f"{script}.sql"))
    assert (first, last) == (f"LOCK TABLES {locks} WRITE;", "UNLOCK TABLES;")
    expected = row_multiset(load_duckdb(world).sql(EXPECTED_SQL["write_sql_scripts"]))
    assert sorted(statements) == sorted(sql for name, sql in expected if name == script)


@pytest.mark.parametrize(
    ("job", "name", "header"),
    [
        ("sync_graph_catalogue_ids", "graph_catalogue_ids", "qid,-P601,P601"),
        ("sync_graph_register_numbers", "graph_register_numbers", "qid,P472,-P472"),
        (
            "create_missing_institutions",
            "missing_institutions",
            "qid,Lde,Len,P471,Dde,Den,P131",
        ),
        (
            "create_missing_roles",
            "create_roles",
            "qid,Lde,Len,Dde,Den,P2,P131,item_id,P3",
        ),
        (
            "create_missing_institution_roles",
            "create_institution_roles",
            "qid,Lde,Len,Dde,Den,P2,P131,P3,P267,P1100",
        ),
        (
            "sync_register_catalogue_ids",
            "updates",
            "register_id,reg_no,item_id,old_id,new_id",
        ),
        ("backfill_catalogue_links", "backlinks", "graph_id,catalogue_id"),
        (
            "backfill_catalogue_links",
            "link_findings",
            "check_name,graph_id,catalogue_id",
        ),
    ],
)
def test_csv_outputs_have_expected_headers(synced, job, name, header):
    [(actual_header, *records)] = read_part_lines(dated(synced, job, f"{name}.csv"))
    assert actual_header == header and records


def test_creation_sheets_leave_qid_empty_and_quote_the_composite_key(synced):
    sheet_path = dated(
        synced, "create_missing_institution_roles", "create_institution_roles.csv"
    )
    for line in read_part_lines(sheet_path)[0][1:]:
        assert line.startswith(",") and ",,,Q257052,Q153178," in line
        assert ',"""off' in line and line.endswith('"""')


def test_repair_sheets_contain_only_rows_needing_manual_review(synced):
    def read_statuses(job):
        return {
            row["status"] for row in sheet_rows(dated(synced, job, "manual_repair.csv"))
        }

    assert read_statuses("sync_graph_catalogue_ids") == {"conflict", "unresolved"}
    assert read_statuses("sync_register_graph_ids") == {"conflict", "only_graph"}


def test_key_findings_are_sorted_with_nulls_last(synced):
    findings = sheet_rows(
        dated(synced, "sync_register_catalogue_ids", "key_findings.csv")
    )
    reg_nos = [
        row["reg_no"]
        for row in findings
        if row["check_name"].endswith("repeated_number")
    ]
    assert reg_nos == sorted(reg_nos, key=lambda reg_no: (not reg_no, reg_no))
    assert reg_nos[0] and not reg_nos[-1]


def test_command_files_include_valid_rows_and_quarantine_invalid_rows(
    spark, world, synced
):
    [lines] = read_part_lines(
        dated(synced, "create_missing_persons", "create_persons.v1")
    )
    blocks = (
        load_duckdb(world)
        .sql(EXPECTED_SQL["write_person_create_commands"])
        .select("commands")
        .fetchall()
    )
    assert "\n".join(lines) == "\n".join(sorted(block for (block,) in blocks))
    person_quarantine = (
        latest_output_dir(synced, "create_missing_persons")
        / "quarantine/create_persons"
    )
    created_count = manifest(synced, "create_missing_persons")["row_count"]
    assert (
        spark.read.parquet(str(person_quarantine)).count()
        == created_count - len(blocks)
        > 0
    )

    [lines] = read_part_lines(
        dated(synced, "create_office_statements", "office_statements.v1")
    )
    assert lines == sorted(
        row[1]
        for row in row_multiset(
            load_duckdb(world).sql(EXPECTED_SQL["create_office_statements"])
        )
    )
    office_quarantine = (
        latest_output_dir(synced, "create_office_statements")
        / "quarantine/office_statements"
    )
    reasons = row_multiset(spark.read.parquet(str(office_quarantine)), ["reason"])
    assert set(reasons) == {("bad_date",), ("no_catalogue_id",), ("tab_or_line_break",)}
    dispositions = manifest(synced, "resolve_offices")["dispositions"]
    assert (
        len(lines) + reasons.total() == dispositions["ready"] + dispositions["bad_date"]
    )


def test_empty_change_sets_produce_no_op_files(spark, tmp_path):
    empty_input_dir = write_tables(tmp_path / "in", {})
    write_sql_scripts(spark, empty_input_dir, tmp_path, RUN_DATE)
    write_replacement_files(spark, empty_input_dir, tmp_path, RUN_DATE)
    script_path = dated(tmp_path, "write_sql_scripts", "register_graph_ids.sql")
    sheet_path = dated(tmp_path, "write_replacement_files", "graph_catalogue_ids.csv")
    assert read_part_lines(script_path) == [
        ["LOCK TABLES register_persons WRITE;", "UNLOCK TABLES;"]
    ]
    assert read_part_lines(sheet_path) == [["qid,-P601,P601"]]


def test_large_backfill_from_fresh_graph_warns_and_keeps_all_rows(
    spark, tmp_path, caplog
):
    ids = [f"CAT-Pers-CANON-{n:05d}-001" for n in range(501)]
    triples = [
        make_triple(f"Q{n}", "P601", catalogue_id) for n, catalogue_id in enumerate(ids)
    ]
    triples += [make_triple(f"Q{n}", "P2", "Q7") for n in range(501)]
    old_dir = write_tables(
        tmp_path / "old", {"person_export": [{"catalogue_id": i} for i in ids]}
    )
    new_dir = write_tables(tmp_path / "new", {"graph_triples": triples})
    assert (
        identifiers.backfill_catalogue_links(
            spark, old_dir, fresh_graph=new_dir
        ).count()
        == 501
    )
    assert "501 back-links" in caplog.text


@pytest.fixture
def csv_inputs(spark, tmp_path):
    """Write CSV inputs for two chapters with one cardinal each; only the first is in the graph."""
    office_holders = [
        {"catalogue_id": "A", "graph_id": "Q1", "chapter": "Sankt Aa"},
        {"catalogue_id": "B", "chapter": "Bb"},
    ]
    records = {
        "person_export": [*office_holders, {"catalogue_id": "C", "chapter": "Bb"}],
        "office_export": [
            {"office_id": n, "role_name": "Kardinal", **holder}
            for n, holder in enumerate(office_holders)
        ],
        "catalogue_roles": [{"role_id": 1, "role_name": "Kardinal", "graph_id": "Q2"}],
    }
    snapshot = Snapshot(spark, write_tables(tmp_path / "tables", records))
    csv_dir = tmp_path / "csv"
    write_csv(snapshot.person_export, f"{csv_dir}/person_export.csv", SEMICOLON)
    write_csv(snapshot.office_export, f"{csv_dir}/office_export.csv", SEMICOLON)
    write_csv(snapshot.catalogue_roles, f"{csv_dir}/role_export.csv", NULL_AS_WORD)
    snapshot.graph_triples.write.parquet(f"{csv_dir}/graph_triples.parquet")
    return csv_dir


def test_create_missing_persons_filters_csv_by_chapter(spark, csv_inputs, tmp_path):
    created_df = persons.create_missing_persons(
        spark, csv_inputs, tmp_path, RUN_DATE, chapter="Bb"
    )
    assert_rows(created_df.select("catalogue_id"), [("B",)])
    metrics = manifest(tmp_path, "create_missing_persons-Bb")
    assert (metrics["rows_loaded"], metrics["unlinked"], metrics["without_office"]) == (
        2,
        2,
        1,
    )


def test_office_export_runs_from_csv_modified_on_run_date(spark, csv_inputs, tmp_path):
    with pytest.raises(StaleInputError):
        offices.export_offices(spark, csv_inputs, tmp_path, RUN_DATE)
    resolved_df = offices.resolve_offices(
        spark, csv_inputs, run_date=RUN_DATE, allow_stale=True
    )
    assert resolved_df.count() == 2

    for part_file in (csv_inputs / "office_export.csv").iterdir():
        os.utime(part_file, (0, at().timestamp()))
    statements_df = offices.export_offices(
        spark, csv_inputs, tmp_path, RUN_DATE, chapter="Sankt Aa"
    )
    assert_rows(statements_df, [(0, 'Q1\tP165\tQ254893\tS601\t"A"')])
    assert len(list(tmp_path.glob(f"{RUN_DATE}/*/*/manifest.json"))) == 6
    summary = sheet_rows(next(tmp_path.glob(f"{RUN_DATE}/audit_offices-*/*/summary_*")))
    assert {
        "check_name": "no_role_group",
        "findings": "1",
        "first_entities": "0",
    } in summary
    assert sorted(row["findings"] for row in summary) == ["0"] * 8 + ["1"]


@pytest.mark.parametrize(
    "job",
    [
        offices.audit_offices,
        offices.create_missing_institutions,
        offices.create_missing_roles,
        offices.create_missing_institution_roles,
        offices.create_office_statements,
        role_uploads.prepare_role_uploads,
        role_uploads.refresh_label_drafts,
        reviews.review_upload_lists,
        apply_office_uploads,
        office_export_passes,
        sync_cycle,
        sync_until_stable,
    ],
)
def test_office_jobs_reject_stale_export(spark, csv_inputs, tmp_path, job):
    with pytest.raises(StaleInputError):
        job(spark, csv_inputs, tmp_path, RUN_DATE)
    assert not latest_output_dir(tmp_path, job.__name__).exists()


def test_office_reports_enforce_freshness_check(spark, csv_inputs, tmp_path):
    def run_cli(command, *options):
        argv = [
            command,
            "--input",
            str(csv_inputs),
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
        return cli.run(
            spark, cli.build_parser().parse_args([*argv, "--run-date", str(RUN_DATE)])
        )

    for command in ("office_funnel", "office_statement_delta", "stream_office_exports"):
        with pytest.raises(StaleInputError):
            run_cli(command)
    assert run_cli("office_statement_delta", "--allow-stale").count() == 1


@pytest.mark.parametrize(
    "job",
    [
        identifiers.sync_register_catalogue_ids,
        identifiers.sync_register_graph_ids,
        identifiers.sync_graph_register_numbers,
    ],
)
def test_csv_extracts_can_replace_database_tables(spark, world, synced, job):
    overrides = {"graph_triples": Snapshot(spark, world).graph_triples}
    extracts = Snapshot(spark, str(latest_output_dir(synced, job.__name__)), overrides)
    assert_matches_sql(job(spark, extracts), world, job.__name__)


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (apply.apply_register_updates, "competing_updates"),
        (apply.apply_graph_replacements, None),
        (apply.apply_catalogue_backlinks, "unplaced_backlinks"),
    ],
)
def test_apply_jobs_are_idempotent(spark, world, tmp_path, job, quarantine):
    job(spark, world, str(tmp_path))
    assert_matches_sql(job(spark, world, str(tmp_path)), world, job.__name__)
    assert quarantine is None or StoredTable(spark, f"{tmp_path}/{quarantine}").exists()


def test_lookup_retry_queue_is_partitioned_by_batch(spark, world, tmp_path):
    queue_df = lookup_retry_queue(spark, world, tmp_path, RUN_DATE, batch_size=4)
    queued_ids = sorted(row.catalogue_id for row in queue_df.collect())
    second_batch_df = spark.read.parquet(
        str(latest_output_dir(tmp_path, "lookup_retry_queue") / "rows/batch_no=2")
    )
    assert (
        sorted(row.catalogue_id for row in second_batch_df.collect()) == queued_ids[4:8]
    )


@pytest.mark.parametrize(
    "command", ["sync_graph_register_numbers", "duplicate_key_report"]
)
def test_cli_writes_job_and_report_outputs(spark, world, tmp_path, command):
    argv = [
        command,
        "--input",
        world,
        "--output",
        str(tmp_path),
        "--run-date",
        str(RUN_DATE),
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    output_df = spark.read.parquet(str(latest_output_dir(tmp_path, command) / "rows"))
    assert_matches_sql(output_df, world, command)


def test_cli_accepts_translator_option(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"office_export": [{"office_id": 1, "role_name": "Abt"}]}
    )
    argv = ["translate_labels", "--input", input_dir, "--output", f"{tmp_path}/out"]
    invalid_translator_args = [
        "--translator",
        "builtins:len",
        "--calls-per-minute",
        "60000",
    ]
    labels_df = cli.run(
        spark, cli.build_parser().parse_args(argv + invalid_translator_args)
    )
    assert_rows(labels_df, [("Abt", None, None, "failed")])


def test_cli_rule_overrides_apply_to_single_run(spark, tmp_path):
    office = {
        "office_id": 1,
        "role_name": "Novize",
        "role_group": "Schule",
        "diocese": "Aa",
    }
    input_dir = write_tables(tmp_path, {"office_export": [office]})
    empty_rules = {
        name: []
        for name, value in asdict(Rules()).items()
        if not isinstance(value, str)
    }
    overrides = empty_rules | {
        "applicant_roles": ["Novize"],
        "unbound_role_groups": ["Schule"],
    }
    (tmp_path / "rules.json").write_text(json.dumps(overrides))

    def get_disposition(*options):
        argv = [
            "resolve_offices",
            "--input",
            input_dir,
            "--output",
            f"{tmp_path}/out",
            *options,
        ]
        return cli.run(spark, cli.build_parser().parse_args(argv)).first().disposition

    assert get_disposition("--rules", f"{tmp_path}/rules.json") == "applicant"
    assert get_disposition() == "missing_institution"
    with pytest.raises(TypeError, match="applicant_roles"):
        Rules(applicant_roles="Novize")


def test_readme_lists_every_command():
    readme = (Path(__file__).parent.parent / "README.md").read_text("utf-8")
    assert [name for name in cli.commands() if f"`{name}`" not in readme] == []
