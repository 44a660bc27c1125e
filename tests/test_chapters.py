"""Test per-chapter package delivery (step 4) and the diagnosis of missing dioceses."""

import os
from urllib.parse import unquote

from concordat.offices.diagnosis import diagnose_missing_dioceses
from concordat.plans.chapters import deliver_chapter_packages
from tests.support import (
    RUN_DATE,
    assert_matches_sql,
    assert_rows,
    at,
    latest_output_dir,
    read_part_lines,
    sheet_rows,
    make_triple,
    write_tables,
)
from tests.test_sources import write_export_file

COOK = {"role_name": "Koch", "role_group_qid": "Q9"}
ABBOT = {"role_name": "Abt", "institution": "Aa", "institution_id": 5, "graph_id": "Q1"}
MONK = {"role_group": "Kloster", "institution_id": 6}
CARDINAL = {"role_name": "Kardinal", "graph_id": "Q1", "catalogue_id": "A"}
STATEMENT = 'Q1\tP165\tQ254893\tS601\t"A"'


def test_assigns_each_item_to_one_package_and_rejects_stale_chapters(spark, tmp_path):
    offices_by_chapter = {
        "Alt": [COOK, CARDINAL],
        "B/b": [COOK, MONK | {"institution": "Zell"}, CARDINAL],
        "Cc": [COOK, MONK | {"institution": "Au"}, ABBOT],
        "": [ABBOT, CARDINAL, {"institution_id": "no number"}],
    }
    for chapter_index, (chapter, offices) in enumerate(offices_by_chapter.items()):
        path = tmp_path / f"offices/{chapter_index}.csv"
        records = [
            {"office_id": 10 * chapter_index + n, "chapter": chapter, **office}
            for n, office in enumerate(offices)
        ]
        write_export_file(path, "office_export", *records, records[0])
        os.utime(path, (0, at(-1 if chapter == "Alt" else 0).timestamp()))
    roles = [(1, "Abt", "Q2"), (2, "Koch", None), (3, "Kardinal", "Q3")]
    roles = [dict(zip(("role_id", "role_name", "graph_id"), role)) for role in roles]
    job_args = (
        spark,
        write_tables(tmp_path / "in", {"catalogue_roles": roles}),
        tmp_path,
        RUN_DATE,
    )

    assert_rows(
        deliver_chapter_packages(*job_args, office_files=f"{tmp_path}/offices"),
        [
            ("refused", "0", "Alt", 1, None),
            ("refused", "1", "Alt", 1, None),
            ("roles", "2", "B/b", 2, "Koch"),
            ("institutions", "6", "B/b", 2, "Zell"),
            ("institution_roles", "Abt Aa", "Cc", 2, "off1_gsn5"),
            ("offices", "12", "B/b", 1, STATEMENT),
            ("offices", "31", None, 1, STATEMENT),
        ],
    )
    output_dir = latest_output_dir(tmp_path, "deliver_chapter_packages")
    packages = {
        unquote(str(path.relative_to(output_dir / "chapters"))): read_part_lines(path)
        for path in output_dir.glob("chapters/*/file=*")
    }
    assert packages == {
        f"chapter=B/b/file=create_roles_{RUN_DATE}.csv": [
            [
                "qid,Lde,Len,Dde,Den,P2,P131,item_id,P3",
                ",Koch,Koch,,,Q37073,Q153178,2,Q9",
            ]
        ],
        f"chapter=B/b/file=missing_institutions_{RUN_DATE}.csv": [
            ["qid,Lde,Len,P471,Dde,Den,P131", ",Zell,,6,,,Q153178"]
        ],
        f"chapter=B/b/file=office_statements_{RUN_DATE}.v1": [[STATEMENT]],
        f"chapter=Cc/file=create_institution_roles_{RUN_DATE}.csv": [
            [
                "qid,Lde,Len,Dde,Den,P2,P131,P3,P267,P1100",
                ',Abt Aa,Abt Aa,,,Q257052,Q153178,Q2,,"""off1_gsn5"""',
            ]
        ],
        f"chapter=__HIVE_DEFAULT_PARTITION__/file=office_statements_{RUN_DATE}.v1": [
            [STATEMENT]
        ],
    }
    (stale_file,) = sheet_rows(output_dir / f"stale_files_{RUN_DATE}.csv")
    assert (stale_file["chapter"], stale_file["age_days"]) == ("Alt", "1")
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/office_records")
    assert_rows(quarantined_df.select("reason"), [("wrong_type",)])

    rerun_df = deliver_chapter_packages(
        *job_args, office_files=f"{tmp_path}/offices", allow_stale=True
    )
    expected = [("roles", "2", "Alt", 3, "Koch"), ("offices", "1", "Alt", 1, STATEMENT)]
    assert_rows(rerun_df.where("chapter = 'Alt'"), expected)
    assert latest_output_dir(tmp_path, "deliver_chapter_packages") != output_dir


def test_reports_first_matching_cause_for_each_missing_diocese(spark, tmp_path):
    triples = [
        make_triple("Q100", "P3", "Q164535"),
        *(make_triple(qid, "P2", "Q100") for qid in ("Q2", "Q3", "Q5")),
        *(make_triple(qid, "P601", "D2") for qid in ("Q1", "Q2")),
        make_triple("Q3", "label", "Colonia", "la"),
        *(make_triple(qid, "alias", "Stadt", "fr") for qid in ("Q4", "Q39")),
        make_triple("Q5", "label", "Bistum Aa", "de"),
        make_triple("Q5", "P601", "D5"),
    ]
    dioceses = [
        (None, None),
        ("D2", "Stadt"),
        (None, "Colonia"),
        (None, "Stadt"),
        (None, "Stadt"),
    ]
    dioceses += [("D5", "Aa"), (None, "Aa"), ("Stadt", "D2")]
    bishop = {"role_name": "Bischof", "role_group": "Leitungsamt Diözese"}
    offices = [
        {"office_id": n, "diocese_id": diocese_id, "diocese": diocese, **bishop}
        for n, (diocese_id, diocese) in enumerate(dioceses)
    ]
    input_dir = write_tables(
        tmp_path, {"graph_triples": triples, "office_export": offices * 2}
    )
    diagnosis_df = diagnose_missing_dioceses(spark, input_dir)
    assert_rows(
        diagnosis_df,
        [
            (None, None, 1, "not_in_catalogue", None),
            ("D2", "Stadt", 1, "label_missing", "Q2"),
            (None, "Colonia", 1, "label_missing", "Q3"),
            (None, "Stadt", 2, "class_missing", "Q39"),
            (None, "Aa", 1, "alias_missing", "Q5"),
            ("Stadt", "D2", 1, "not_in_graph", None),
        ],
    )
    assert_matches_sql(diagnosis_df, input_dir, "diagnose_missing_dioceses")
