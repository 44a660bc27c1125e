"""Helpers for building test inputs and reading results and output files for comparison."""

import csv
import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from concordat.expected import load_expected_sql
from concordat.sources.schemas import TABLE_SCHEMAS

RUN_DATE = date(2025, 3, 10)
EXPECTED_SQL = load_expected_sql()


def at(minutes=0.0):
    """Return the UTC timestamp `minutes` after midnight on the run date."""
    return datetime(2025, 3, 10, tzinfo=UTC) + timedelta(minutes=minutes)


def make_triple(subj, pred, obj, lang=None, minutes=0):
    return {
        "subj": subj,
        "pred": pred,
        "obj": obj,
        "lang": lang,
        "edited_at": at(minutes),
    }


def make_response(
    response_id, requested_id, minutes, resolved_id=None, backlink=None, delay=0
):
    """Build a lookup response for the person `resolved_id`, or an HTTP 503 if none is given."""
    person = {"catalogueId": resolved_id, "identifier": {"Graph": backlink}}
    return {
        "response_id": response_id,
        "requested_id": requested_id,
        "http_status": 200 if resolved_id else 503,
        "fetched_at": at(minutes),
        "received_at": at(minutes + delay),
        "body": (
            json.dumps({"persons": [person]}) if resolved_id else "<html>Busy</html>"
        ),
    }


def make_arrow_table(table_name, records):
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )


def write_tables(data_dir, tables, base=None):
    """Write every input table as Parquet, appending the records to those in `base` if given."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        base_records = (
            pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        )
        table = make_arrow_table(name, [*base_records, *tables.get(name, [])])
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def load_duckdb(data_dir):
    """Load the tables in `data_dir` into an in-memory DuckDB and return the connection."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create(name)
    return connection


def row_multiset(table, columns=None):
    """Return the rows of a Spark or DuckDB result as a multiset of tuples."""
    table = (
        table.toArrow() if hasattr(table, "sparkSession") else table.to_arrow_table()
    )
    return Counter(
        tuple(
            f"{value:.9f}" if isinstance(value, float) else value
            for value in record.values()
        )
        for record in table.select(columns or table.column_names).to_pylist()
    )


def assert_rows(actual, expected):
    assert row_multiset(actual) == Counter(expected)


def assert_matches_sql(df, data_dir, query_name):
    expected = load_duckdb(data_dir).sql(EXPECTED_SQL[query_name])
    assert sorted(df.columns) == sorted(expected.columns)
    assert row_multiset(df) == row_multiset(expected, df.columns)


def latest_output_dir(output_dir, job):
    """Return the job's latest run directory with a manifest, or a nonexistent path if none."""
    job_dir = Path(output_dir) / str(RUN_DATE) / job
    return max(
        job_dir.glob("run-*/manifest.json"), default=job_dir / "none/manifest.json"
    ).parent


def manifest(output_dir, job):
    return json.loads(
        (latest_output_dir(output_dir, job) / "manifest.json").read_text("utf-8")
    )


def read_part_lines(output_dir):
    """Return a list of lines for each part file of a text output."""
    parts = sorted(Path(output_dir).glob("part-*"))
    return [part.read_bytes().decode().split("\n")[:-1] for part in parts]


def sheet_rows(output_dir):
    """Read the records from all part files of a CSV output with headers."""
    records = []
    for part in sorted(Path(output_dir).glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            records.extend(csv.DictReader(file))
    return records


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Collect the DataFrame and return the total shuffle records written by its plan."""

    def count_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return written + sum(
            count_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans():
    """Capture the physical plan of each Parquet, CSV or text write in the block, on any thread."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of Spark jobs started in the block."""
    sc = spark.sparkContext
    job_ids = []
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
