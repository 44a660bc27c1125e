import shutil

import pytest
from pyspark.sql.functions import raise_error

from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sinks.text_files import write_lines
from concordat.storage import files
from concordat.storage.scratch import freeing_shuffles, materialize, scratch_scope
from concordat.storage.tables import StoredTable
from tests.support import (
    RUN_DATE,
    assert_rows,
    latest_output_dir,
    manifest,
    read_part_lines,
    sheet_rows,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k string, v int")


def with_failing_column(df):
    return df.withColumn("v", raise_error("stopped").cast("int"))


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert all(str(tmp_path) in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def create_scratch_file():
        return materialize(spark.range(1), "numbers").inputFiles()[0]

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        inner_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file),
        ]
    assert [files.exists(spark, path) for path in (outer_file, *inner_files)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize("compact_after", [64, 2])
def test_upsert_replaces_or_deletes_all_rows_for_key(
    spark, tmp_path, pairs, compact_after
):
    table = StoredTable(spark, str(tmp_path), ["k"], compact_after=compact_after)
    table.replace(pairs(("a", 1), ("b", 1), ("b", 2), ("c", 1), (None, 1)))
    table.upsert(pairs(("b", 3), ("d", 1), (None, 2)), remove=pairs(("c", 0)))
    table.upsert(pairs(("d", 2), ("d", 3)))
    table.upsert(pairs())
    assert_rows(table.read(), [("a", 1), ("b", 3), ("d", 2), ("d", 3), (None, 2)])
    assert_rows(table.read(matching=pairs(("b", 0), ("c", 0)).select("k")), [("b", 3)])


def test_labelled_writes_are_idempotent(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for label in ("a/1.csv", "a/1.csv", "a/2.csv"):
        table.append(pairs((label, 1)), label)
    assert_rows(table.read(), [("a/1.csv", 1), ("a/2.csv", 1)])


def test_appended_rows_are_never_rewritten(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), compact_after=1)
    for value in range(3):
        table.append(pairs(("a", value)))
    assert spark.read.parquet(f"{tmp_path}/data").count() == table.read().count() == 3


def test_read_by_key_prunes_buckets(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["k"], bucket_by=["k"])
    table.upsert(pairs(*((f"k{n}", 0) for n in range(40))))
    table.upsert(pairs(("k7", 1)))
    [target_bucket] = [
        bucket_dir.name for bucket_dir in tmp_path.glob("data/commit_no=2/key_bucket=*")
    ]
    other_files = [
        file
        for file in tmp_path.glob("data/*/*/part-*")
        if file.parent.name != target_bucket
    ]
    for file in other_files:
        file.write_text("made unreadable for the test")
    assert len(other_files) > 10
    assert_rows(table.read(matching=pairs(("k7", 0)).select("k")), [("k7", 1)])


def test_shuffle_cleanup_stays_enabled_until_outermost_context_exits(spark):
    def is_cleanup_enabled():
        return (
            spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
            == "true"
        )

    with freeing_shuffles(spark):
        with freeing_shuffles(spark):
            assert is_cleanup_enabled()
        assert is_cleanup_enabled()
    assert not is_cleanup_enabled()


def test_crash_during_non_atomic_rename_never_exposes_partial_output(
    spark, tmp_path, pairs
):
    def publish(df):
        with Delivery(spark, "job", tmp_path, RUN_DATE) as publisher:
            publisher.sheet("sheet", publisher.result(df))

    def count_published_rows():
        publisher = Delivery(spark, "job", tmp_path, RUN_DATE)
        csv_rows = sheet_rows(f"{publisher.path}/{publisher.dated('sheet', 'csv')}")
        assert (
            publisher.rows.count()
            == len(csv_rows)
            == manifest(tmp_path, "job")["row_count"]
        )
        return len(csv_rows)

    def crash_before_copy(spark, source, target):
        raise SystemExit

    def crash_before_delete(spark, source, target):
        """Simulate a crash mid-rename on an object store, which copies and then deletes."""
        shutil.copyfile(source, target)
        raise SystemExit

    publish(pairs(("a", 1)))
    original_df = Delivery(spark, "job", tmp_path, RUN_DATE).rows
    for failing_move, expected_count in (
        (crash_before_copy, 1),
        (crash_before_delete, 2),
    ):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(files, "move", failing_move)
            publish(pairs(("b", 1), ("c", 1)))
        assert count_published_rows() == expected_count
    publish(pairs())
    assert count_published_rows() == 0
    assert_rows(original_df, [("a", 1)])


def test_latest_version_ignores_uncommitted_writes_and_sorts_numerically(
    spark, tmp_path
):
    (tmp_path / "run-999-abc").mkdir()
    assert files.get_latest_published_version(spark, str(tmp_path)) is None
    (tmp_path / "run-999-abc" / files.MANIFEST_FILENAME).write_text("{}")
    with files.new_edition(spark, str(tmp_path), lambda: "{}") as version_dir:
        assert (
            files.get_latest_published_version(spark, str(tmp_path))
            == f"{tmp_path}/run-999-abc"
        )
    assert (
        files.get_latest_published_version(spark, str(tmp_path)) == version_dir
        and "run-1000-" in version_dir
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path), ["k"])
    table.replace(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(pairs(("a", 2))), "second")
    assert_rows(table.read(), [("a", 1)])
    table.upsert(pairs(("a", 2)), "second")
    assert_rows(table.read(), [("a", 2)])


def test_rerun_replaces_published_output_only_on_success(spark, tmp_path, pairs):
    def publish(result_df, sheet_df):
        with Delivery(spark, "job", tmp_path, RUN_DATE) as publisher:
            publisher.result(result_df)
            publisher.sheet("sheet", sheet_df)

    publish(pairs(("a", 1)), pairs())
    publish(pairs(("b", 1), ("c", 1)), pairs())
    with pytest.raises(Exception, match="stopped"):
        publish(pairs(("d", 1)), with_failing_column(pairs(("d", 1))))

    assert_rows(Delivery(spark, "job", tmp_path, RUN_DATE).rows, [("b", 1), ("c", 1)])
    assert manifest(tmp_path, "job")["row_count"] == 2
    versions = sorted(
        path.name[:7] for path in latest_output_dir(tmp_path, "job").parent.iterdir()
    )
    assert versions == ["run-001", "run-002"]


def test_each_part_file_has_header_footer_and_unsplit_blocks(spark, tmp_path, settings):
    settings({"spark.sql.files.maxRecordsPerFile": "3"})
    blocks_df = spark.range(50).selectExpr(
        "concat('open ', id, '\\nclose ', id) AS line"
    )
    write_lines(blocks_df, f"{tmp_path}/text", "zz first", "aa last", rows_per_file=10)
    parts = read_part_lines(tmp_path / "text")
    opening_lines = []
    assert len(parts) == 5
    for header, *body, footer in parts:
        assert (header, footer) == ("zz first", "aa last")
        assert [line.replace("open", "close") for line in body[::2]] == body[1::2]
        opening_lines += body[::2]
    assert sorted(opening_lines) == sorted(f"open {n}" for n in range(50))
