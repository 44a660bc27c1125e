"""Tests for reading exports and downloads. All malformed files are synthetic test data."""

import json
import os
import random
from datetime import date

import pytest
from pyspark.sql.types import StructType

from concordat.sinks.text_files import write_csv
from concordat.sources import csv_files
from concordat.sources.downloads import parse_graph_downloads
from concordat.sources.exports import load_person_files, upsert_office_deliveries
from concordat.sources.freshness import StaleInputError, check_file_freshness
from concordat.sources.schemas import TABLE_SCHEMAS, SchemaError
from concordat.sources.snapshot import Snapshot
from concordat.storage.tables import StoredTable
from tests.support import RUN_DATE, assert_rows, at, latest_output_dir

EDGE_CASE_TEXTS = [
    *(
        "\ufeffmark",
        "a\r\nb",
        "a\rb",
        "a\nb",
        "\n",
        " outer ",
        '"',
        '""',
        'a"b',
        '"a" b',
        "\\",
    ),
    *('a\\"b', "#c", "NULL", "", None, "a;b,c", "\t", "007", "u\u0308", "x" * 30_000),
]


def write_export_file(path, table_name, *records, order=list):
    columns = order(TABLE_SCHEMAS[table_name].names)
    lines = [
        ";".join(str(record.get(column, "")) for column in columns)
        for record in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([";".join(columns), *lines, ""]), "utf-8")


@pytest.mark.parametrize(
    "dialect",
    [
        csv_files.COMMA,
        csv_files.HEADERLESS,
        csv_files.NULL_AS_WORD,
        csv_files.SEMICOLON,
    ],
)
def test_csv_round_trip_preserves_text(spark, tmp_path, dialect):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("\"\\;,\r\n\t #a'", k=rng.randrange(6)))
        for _ in range(5_000)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    input_df = spark.createDataFrame(
        list(zip(texts, reversed(texts))), "a string, b string"
    )
    write_csv(input_df, f"{tmp_path}/rows", dialect)
    expected = [None if text in ("", dialect.null_token) else text for text in texts]
    result_df = csv_files.read_by_position(
        spark, f"{tmp_path}/rows", input_df.schema, dialect
    )
    assert_rows(result_df, zip(expected, reversed(expected)))
    if dialect == csv_files.SEMICOLON:
        result_df = csv_files.read_by_header(spark, f"{tmp_path}/rows", input_df.schema)
        assert_rows(
            csv_files.fail_on_malformed_records(result_df),
            zip(expected, reversed(expected)),
        )


def test_extract_supports_crlf_line_endings(spark, tmp_path):
    (tmp_path / "catalogue_person_ids.csv").write_bytes(b'1,"a\nb",n1\r\n2,c,\r\n')
    extract_df = Snapshot(spark, str(tmp_path)).catalogue_person_ids
    assert_rows(extract_df, [(1, "a\nb", "n1"), (2, "c", None)])


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "one [ä].csv").write_text(
        'id;name\n1;"a;\nb"\n2;too;many\nx;c\n', "utf-8"
    )
    (tmp_path / "two.csv").write_bytes('\ufeff"name";extra;id\r\nd;e;3\r\n'.encode())
    schema = StructType.fromDDL("id long, name string")
    records_df = csv_files.read_by_header(spark, str(tmp_path), schema)
    valid_df, malformed_df = csv_files.split_malformed_records(records_df)
    assert_rows(valid_df, [(1, "a;\nb"), (3, "d")])
    assert_rows(
        malformed_df.drop("file_name"),
        [("wrong_field_count", "2;too;many"), ("wrong_type", "x;c")],
    )


def test_file_with_missing_column_is_rejected(spark, tmp_path):
    write_export_file(tmp_path / "in/good.csv", "person_export", {"catalogue_id": "A"})
    write_export_file(
        tmp_path / "in/bad.csv", "person_export", order=lambda columns: columns[:-1]
    )
    with pytest.raises(SchemaError, match=r"bad\.csv lacks the column chapter"):
        load_person_files(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert not (tmp_path / "store").exists()


def test_person_load_partitions_by_chapter_and_quarantines_malformed_records(
    spark, tmp_path
):
    records = [{"catalogue_id": "A", "chapter": "007"}, {"catalogue_id": "B"}]
    records.append({"catalogue_id": "C;D"})
    write_export_file(
        tmp_path / "in/chapter.csv", "person_export", *records, order=sorted
    )
    persons_df = load_person_files(spark, f"{tmp_path}/in", f"{tmp_path}/store")
    assert_rows(
        persons_df.select("catalogue_id", "chapter"), [("A", "007"), ("B", None)]
    )
    assert list(tmp_path.glob("store/persons/data/*/chapter=007"))
    (rejected_row,) = (
        StoredTable(spark, f"{tmp_path}/store/rejected_persons").read().collect()
    )
    assert (
        rejected_row.file_name.endswith("chapter.csv") and "C;D" in rejected_row.record
    )


def test_office_upserts_are_idempotent_and_resume_after_failure(spark, tmp_path):
    def write_office_file(file_name, *records, **kwargs):
        write_export_file(
            tmp_path / "in" / file_name, "office_export", *records, **kwargs
        )

    def load_offices():
        offices_df = upsert_office_deliveries(
            spark, f"{tmp_path}/in", f"{tmp_path}/store"
        )
        return offices_df.select("office_id", "chapter", "was_updated")

    write_office_file(
        "1.csv", {"office_id": 1, "chapter": "A"}, {"office_id": 2, "chapter": "A"}, {}
    )
    write_office_file("2.csv", order=lambda columns: columns[1:])
    with pytest.raises(SchemaError):
        load_offices()
    updated_office = {"office_id": 2, "chapter": "B"}
    write_office_file("1.csv", {"office_id": 1, "chapter": "not loaded again"})
    write_office_file(
        "2.csv", updated_office, updated_office, {"office_id": 3}, {"office_id": "4.5"}
    )
    for _ in range(2):
        assert_rows(load_offices(), [(1, "A", False), (2, "B", True), (3, None, False)])
    rejected_df = StoredTable(spark, f"{tmp_path}/store/rejected_offices").read()
    assert_rows(rejected_df.select("defect"), [("missing_value",), ("wrong_type",)])


def test_malformed_record_raises_instead_of_being_dropped(spark, tmp_path):
    write_export_file(
        tmp_path / "person_export.csv", "person_export", {"displayname": "one;two"}
    )
    with pytest.raises(Exception, match="wrong_field_count"):
        Snapshot(spark, str(tmp_path)).person_export.select("catalogue_id").collect()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        (["id AS item_id", "0 AS deleted"], "lacks the column item_status"),
        (
            ["id AS item_id", "'0' AS deleted", "'online' AS item_status"],
            "holds deleted as string",
        ),
    ],
)
def test_schema_mismatch_raises_error(spark, tmp_path, columns, complaint):
    spark.range(1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/register_items.parquet"
    )
    with pytest.raises(SchemaError, match=complaint):
        Snapshot(spark, str(tmp_path)).require("register_items")


def test_parses_downloads_from_json_directory(spark, tmp_path):
    binding = {
        "number": {"value": "7"},
        "item": {"value": "https://graph.example/entity/Q1"},
    }
    valid_body = json.dumps({"results": {"bindings": [binding]}}, indent=2)
    bodies = [
        valid_body,
        valid_body[:-3],
        valid_body + "}",
        '{"results": {"bindings": []}}',
    ]
    download_dir = tmp_path / "in/graph_downloads/number_links"
    download_dir.mkdir(parents=True)
    for index, body in enumerate(bodies):
        (download_dir / f"{index}.json").write_text(body)

    parsed_df = parse_graph_downloads(spark, f"{tmp_path}/in", tmp_path, RUN_DATE)
    assert_rows(parsed_df, [(0, "number_links", 1, "Q1", None, "7", None, None)])
    quarantine_dir = (
        latest_output_dir(tmp_path, "parse_graph_downloads") / "quarantine/downloads"
    )
    assert_rows(
        spark.read.parquet(str(quarantine_dir)).select("download_id"), [(1,), (2,)]
    )


def test_file_age_is_measured_in_utc_calendar_days(spark, tmp_path):
    for name, minutes in {
        "late": 1439,
        "early": 0,
        "eve": -1,
        "last_year": -365 * 1440,
    }.items():
        (tmp_path / name).write_text("x")
        os.utime(tmp_path / name, (0, at(minutes).timestamp()))
    report_df = check_file_freshness(spark, str(tmp_path), RUN_DATE)
    assert_rows(
        report_df.select("age_days", "is_stale"),
        [(0, False)] * 2 + [(1, True), (365, True)],
    )
    check_file_freshness(spark, f"{tmp_path}/late", RUN_DATE, strict=True)
    with pytest.raises(StaleInputError):
        check_file_freshness(spark, f"{tmp_path}/late", date(2025, 3, 11), strict=True)
