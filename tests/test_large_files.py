"""Tests for reading a single large file in parallel. All corrupt files are synthetic."""

import csv
import json
import os
import random

import pytest
from hypothesis import given
from hypothesis import settings as trials
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from concordat.plans.identifiers import sync_graph_register_numbers
from concordat.plans.offices import resolve_offices
from concordat.sources import csv_files
from concordat.sources.bindings import flatten_bindings, unreadable_downloads
from concordat.sources.borders import survey_csv
from concordat.sources.freshness import StaleInputError
from concordat.sources.inbox import load_input_files
from concordat.sources.result_files import read_result_files
from concordat.sources.schemas import TABLE_SCHEMAS, SchemaError
from concordat.sources.snapshot import Snapshot
from tests.support import (
    RUN_DATE,
    assert_rows,
    at,
    latest_output_dir,
    manifest,
    get_executed_plan,
    sheet_rows,
    written_plans,
)

NAME_SCHEMA = StructType().add("id", "long").add("name", "string")
SPLIT_BYTES = 4_000


@pytest.fixture
def small_splits(settings):
    settings({"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)})


def count_nonempty_partitions(df):
    return df.select(spark_partition_id()).distinct().count()


@given(st.text('";\na', max_size=14), st.booleans())
@trials(max_examples=2_000, deadline=None, database=None)
def test_csv_chunk_scan_matches_reference_parser(text, starts_in_quotes):
    state = "quoted" if starts_in_quotes else "start"
    record_ends = []
    for offset, char in enumerate(text + "\n", 1):
        if char == '"':
            state = {"quoted": "closed", "plain": "plain"}.get(state, "quoted")
        elif state != "quoted":
            state = "plain" if char == "a" else "start"
            record_ends += [offset] * (char == "\n")
    scan = survey_csv(f"{text}\n".encode(), False, ";")
    assert scan["ends_open"][starts_in_quotes] == (state == "quoted")
    assert not starts_in_quotes or scan["resumes_at"] == next(iter(record_ends), None)


@pytest.mark.parametrize(
    ("by_header", "style"),
    [(True, {"lineterminator": "\r\n"}), (False, {"quoting": csv.QUOTE_ALL})],
)
def test_multiline_csv_is_read_in_parallel(
    spark, tmp_path, small_splits, by_header, style
):
    rng = random.Random(by_header)
    names = [
        "".join(rng.choices('""\\;\r\n\n ä#', k=rng.randrange(1, 9)))
        for _ in range(3_000)
    ]
    # These values span entire input splits; the first contains text that looks like CSV records.
    names[700], names[1_500] = "7;inside\n" * SPLIT_BYTES, "long " * SPLIT_BYTES
    with open(tmp_path / "one.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, delimiter=";", **{"lineterminator": "\n", **style})
        writer.writerows([NAME_SCHEMA.names] * by_header + list(enumerate(names)))

    dialect = csv_files.Dialect(";", header=by_header)
    records_df = csv_files.read_records(
        spark, f"{tmp_path}/one.csv", NAME_SCHEMA, dialect, by_header
    )
    assert_rows(csv_files.fail_on_malformed_records(records_df), enumerate(names))
    assert count_nonempty_partitions(records_df) >= 8


def test_malformed_csv_records_are_isolated(spark, tmp_path, small_splits, monkeypatch):
    monkeypatch.setattr("concordat.sources.chunks.MAX_PAGE_BYTES", 5 * SPLIT_BYTES)
    lines = [f'{n};"a\nb"'.encode() for n in range(2_000)]
    lines[300], lines[600], lines[900] = b'300;5" disk', b'600;"a"b', b"900;K\xf6ln"
    lines[1_200], lines[1_500] = b'1200;"never closed', b"\r\n" * SPLIT_BYTES
    (tmp_path / "damaged.csv").write_bytes(b"\n".join([b"id;name", *lines]))
    (tmp_path / "endless.csv").write_bytes(b'id;name\n0;"' + b"1;x\n" * 9 * SPLIT_BYTES)

    records_df = csv_files.read_by_header(spark, str(tmp_path), NAME_SCHEMA)
    valid_df, malformed_df = csv_files.split_malformed_records(records_df)
    expected = {
        n: "a\nb" for n in range(2_000) if n not in (600, 900, 1_200, 1_201, 1_500)
    }
    assert_rows(valid_df, (expected | {300: '5" disk'}).items())
    assert_rows(
        malformed_df.drop("file_name"),
        [
            ("wrong_quoting", '600;"a"b'),
            ("wrong_encoding", "900;K\ufffdln"),
            ("wrong_quoting", '1200;"never closed\n1201;"a'),
            ("wrong_field_count", 'b"'),
            ("record_too_long", None),
        ],
    )


def test_csv_files_with_different_headers_are_read_in_one_scan(spark, tmp_path):
    file_contents = [
        "id;name\n0;a",
        "name;id\nb;1",
        'x;"id";y;name\n;2;;c',
        "\nid;name\n",
        "",
    ]
    for i, text in enumerate(file_contents):
        (tmp_path / f"{i}.csv").write_text(text)
    with written_plans() as plans:
        df = csv_files.fail_on_malformed_records(
            csv_files.read_by_header(spark, str(tmp_path), NAME_SCHEMA)
        )
    assert_rows(df, enumerate("abc"))
    assert "".join([*plans, get_executed_plan(df)]).count("FileScan text") == 1


def test_large_json_is_parsed_in_parallel_and_validated_per_file(
    spark, tmp_path, small_splits
):
    rng = random.Random(0)
    tokens = ["}},{", '"', "\\", "]", "[", "{", "ä", '"item":{']
    labels = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(250)]
    labels[100] = '}},{"label":{"value":"x"' * 400
    bindings = [
        {"label": {"value": label, "notes": [{"a": 1}, {"b": 2}]}} for label in labels
    ]
    non_bindings = [{"label": {"value": "not a binding"}}] * 700
    compact_json = json.dumps(
        {"head": {}, "results": {"bindings": bindings}}, separators=",:"
    )
    valid_docs = {
        0: compact_json,
        1: "\ufeff"
        + json.dumps({"results": {"bindings": bindings}, "head": {}}, indent=1)
        + "\n",
        2: json.dumps(
            {"head": {"link": non_bindings[:200]}, "results": {"bindings": bindings}}
        ),
    }
    few_bindings_json = json.dumps(
        {"results": {"other": non_bindings, "bindings": bindings[:30]}}
    )
    offset = compact_json.index("]}},{", len(compact_json) * 4 // 5)
    malformed_docs = [
        compact_json[:-1],
        compact_json + "}",
        compact_json[:offset] + "?" + compact_json[offset:],
        compact_json[: offset + 3],
    ]
    download_dir = tmp_path / "graph_downloads/roles + places"
    download_dir.mkdir(parents=True)
    for download_id, body in enumerate(
        [*valid_docs.values(), few_bindings_json, *malformed_docs]
    ):
        (download_dir / f"{download_id}.json").write_text(body, "utf-8")

    documents = read_result_files(spark, str(tmp_path))
    expected = [
        (download_id, n, label)
        for download_id in valid_docs
        for n, label in enumerate(labels, 1)
    ]
    expected += [(3, n, label) for n, label in enumerate(labels[:30], 1)]
    bindings_df = flatten_bindings(documents).where("query_name = 'roles + places'")
    assert_rows(bindings_df.select("download_id", "binding_no", "label"), expected)
    assert_rows(
        unreadable_downloads(documents).select("download_id"), [(4,), (5,), (6,), (7,)]
    )
    assert count_nonempty_partitions(bindings_df.where("download_id = 0")) >= 3


def test_input_files_are_loaded_into_snapshot_for_downstream_jobs(spark, tmp_path):
    def write_input(filename, text, minutes=0):
        (input_dir / filename).write_text(text, "utf-8")
        os.utime(input_dir / filename, (0, at(minutes).timestamp()))

    def load(**options):
        return load_input_files(spark, str(input_dir), tmp_path, RUN_DATE, **options)

    input_dir = tmp_path / "in"
    columns = TABLE_SCHEMAS["office_export"].names
    input_dir.mkdir()
    binding = {
        "item": {"value": "https://graph.example/entity/Q1"},
        "number": {"value": "old"},
    }
    document = json.dumps({"results": {"bindings": [binding]}})
    write_input("number_links.json", document)
    write_input("dioceses.json", document[:-2], minutes=-1)
    write_input(
        "register_all_links.csv", "a,b,c,d\nQ1,7,new,0\nNULL,8,,NULL\nQ2,x,n,0\n"
    )
    write_input("office_export.csv", ";".join(columns) + "\n5" + ";" * 14, minutes=-1)
    with pytest.raises(StaleInputError):
        load()

    assert_rows(
        load(allow_stale=True),
        [
            ("number_links", "Q1|<null>|old|<null>|<null>"),
            ("register_all_links", "Q1|7|new|0"),
            ("register_all_links", "<null>|8|<null>|<null>"),
            ("office_export", "5" + "|<null>" * 14),
        ],
    )
    snapshot_dir = latest_output_dir(tmp_path, "load_input_files")
    stale_files = [
        row["path"].split("/")[-1]
        for row in sheet_rows(next(snapshot_dir.glob("stale_files*")))
    ]
    assert sorted(stale_files) == ["dioceses.json", "office_export.csv"]
    for name, suffix in (
        ("register_all_links", "links.csv"),
        ("query_results", "dioceses.json"),
    ):
        (quarantined,) = spark.read.parquet(
            f"{snapshot_dir}/quarantine/{name}"
        ).collect()
        assert quarantined.file_name.endswith(suffix)
    metrics = manifest(tmp_path, "load_input_files")["inputs"]
    assert metrics["register_all_links"] == {"loaded": 2, "quarantined": 1}

    write_input("person_export.csv", "not;the;columns\n")
    with pytest.raises(SchemaError):
        load(allow_stale=True)
    assert latest_output_dir(tmp_path, "load_input_files") == snapshot_dir
    replacements_df = sync_graph_register_numbers(spark, str(snapshot_dir))
    assert_rows(
        replacements_df.select("graph_id", "old_no", "new_no"), [("Q1", "old", "new")]
    )


def test_zero_byte_download_is_not_treated_as_empty_result(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    for filename in ("person_links.json", "register_primary_ids.csv", "_hidden.json"):
        (input_dir / filename).touch()
    (input_dir / "dioceses.json").write_text(json.dumps({"results": {"bindings": []}}))
    assert load_input_files(spark, str(input_dir), tmp_path, RUN_DATE).isEmpty()

    snapshot_dir = latest_output_dir(tmp_path, "load_input_files")
    (quarantined,) = spark.read.parquet(
        f"{snapshot_dir}/quarantine/query_results"
    ).collect()
    assert quarantined.query_name == "person_links" and quarantined.file_name.endswith(
        "person_links.json"
    )
    assert manifest(tmp_path, "load_input_files")["inputs"] == {
        "register_primary_ids": {"loaded": 0, "quarantined": 0},
        "graph_bindings": {"loaded": 0, "quarantined": 1},
    }

    (input_dir / "office_export.csv").touch()
    with pytest.raises(SchemaError, match="office_export.csv is empty"):
        load_input_files(spark, str(input_dir), tmp_path, RUN_DATE)
    assert latest_output_dir(tmp_path, "load_input_files") == snapshot_dir


def test_job_rejects_zero_byte_export_but_accepts_header_only_file(
    spark, tmp_path, world
):
    def make_snapshot():
        valid_snapshot = Snapshot(spark, world)
        overrides = {
            name: valid_snapshot.table(name)
            for name in TABLE_SCHEMAS
            if name != "office_export"
        }
        return Snapshot(spark, str(tmp_path), overrides).for_run(
            RUN_DATE, allow_stale=True
        )

    (tmp_path / "office_export.csv").touch()
    with pytest.raises(SchemaError, match="office_export.csv is empty"):
        resolve_offices(spark, make_snapshot())
    (tmp_path / "office_export.csv").write_text(
        ";".join(TABLE_SCHEMAS["office_export"].names)
    )
    assert make_snapshot().office_export.isEmpty()
