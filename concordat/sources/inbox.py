"""Load the manually saved input files for a run into one snapshot of typed tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from concordat.operators.joins import union_by_name
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sources.bindings import (
    flatten_bindings_with_metadata,
    unreadable_downloads,
)
from concordat.sources.csv_files import (
    NULL_AS_WORD,
    SEMICOLON,
    read_records,
    split_malformed_records,
)
from concordat.sources.freshness import check_file_freshness
from concordat.sources.result_files import empty_results, read_result_files
from concordat.sources.schemas import EXTRACT_SCHEMAS, TABLE_SCHEMAS
from concordat.sources.snapshot import Snapshot
from concordat.storage import files
from concordat.storage.scratch import observe_metrics

# Maps each supported CSV input to its target table and dialect. Catalogue exports are read
# by header name; database query results are read by column position.
_CSV_INPUTS = {
    "person_export": ("person_export", SEMICOLON),
    "office_export": ("office_export", SEMICOLON),
    "register_live_links": ("register_live_links", NULL_AS_WORD),
    "register_all_links": ("register_all_links", NULL_AS_WORD),
    "catalogue_role_export": ("role_export", NULL_AS_WORD),
    "catalogue_person_ids": (
        "catalogue_person_ids",
        replace(NULL_AS_WORD, header=False),
    ),
    "register_primary_ids": (
        "register_primary_ids",
        replace(NULL_AS_WORD, header=False),
    ),
}
_REQUIRED_COLUMNS = {"office_export": ["office_id"]}
_BINDING_VALUES = ["graph_id", "catalogue_id", "number_text", "label", "alias"]


def load_input_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    allow_stale: bool = False,
) -> DataFrame:
    """Load the CSV exports and JSON query results in `inbox` into a snapshot and list its rows.

    The published directory can be used as the input of any job. Each file is read once, with
    parallelism based on its size. Malformed records and unreadable documents are quarantined with
    their file name. Files that were not saved on the run date are listed in `stale_files`; a stale
    office export fails the load unless `allow_stale` is set.

    Failed downloads often leave zero-byte files. At the top level of `inbox`, an empty JSON file
    is quarantined, and an empty CSV export fails the load if a header is expected.

    Returns one row per stored record: its `input_name` and its values concatenated as `content`.
    """
    entry_names = files.list_names(spark, str(inbox))
    exports = [name for name in _CSV_INPUTS if f"{name}.csv" in entry_names]
    has_results = any(
        name.endswith(".json") or name == "graph_downloads" for name in entry_names
    )
    if not exports and not has_results:
        raise FileNotFoundError(f"There are no exports or query results in {inbox}")
    empty_files = files.list_empty_files(spark, str(inbox))
    failed = {
        f"{inbox}/{name}": mtime
        for name, mtime in empty_files.items()
        if name.endswith(".json")
    }

    with Delivery(spark, "load_input_files", output_dir, run_date) as out:
        if "office_export" in exports and not allow_stale:
            check_file_freshness(
                spark, f"{inbox}/office_export.csv", out.run_date, strict=True
            )
        freshness_df = check_file_freshness(spark, str(inbox), out.run_date)
        out.sheet("stale_files", freshness_df.where("is_stale"))
        loaders = {name: partial(_load_export, inbox, name, out) for name in exports}
        if has_results:
            loaders["graph_bindings"] = partial(_load_results, inbox, failed, out)
        out.report(
            inputs=dict(zip(loaders, run_concurrently(spark, *loaders.values())))
        )

    snapshot = Snapshot(spark, out.path)
    tables = {name: snapshot.table(_CSV_INPUTS[name][0]) for name in exports}
    listing_dfs = [
        _to_listing_rows(df, f"'{name}'", df.columns) for name, df in tables.items()
    ]
    if has_results:
        listing_dfs.append(
            _to_listing_rows(snapshot.graph_bindings, "query_name", _BINDING_VALUES)
        )
    return union_by_name(*listing_dfs)


def _load_export(inbox: str, name: str, out: Delivery) -> dict[str, int]:
    """Load one CSV export. The file is parsed a second time only if it has malformed records."""
    table, dialect = _CSV_INPUTS[name]
    read_args = (
        (TABLE_SCHEMAS | EXTRACT_SCHEMAS)[table],
        dialect,
        dialect == SEMICOLON,
        _REQUIRED_COLUMNS.get(name, ()),
    )
    records_df = read_records(out.spark, f"{inbox}/{name}.csv", *read_args)
    metrics = {"loaded": count_if(isnull("defect")), "quarantined": count("defect")}
    observed_df, observation = observe_metrics(records_df, **metrics)
    out.table(f"{table}.parquet", split_malformed_records(observed_df)[0])
    if observation.get["quarantined"]:
        malformed_df = split_malformed_records(records_df)[1].withColumnRenamed(
            "defect", "reason"
        )
        out.attach(f"quarantine/{name}", malformed_df)
    return observation.get


def _load_results(
    inbox: str, failed: dict[str, datetime], out: Delivery
) -> dict[str, int]:
    """Write the bindings of readable documents, partitioned by query, and quarantine the rest."""
    documents_df = read_result_files(out.spark, str(inbox))
    if failed:
        documents_df = union_by_name(documents_df, empty_results(out.spark, failed))
    bindings_df, load_observation = observe_metrics(
        flatten_bindings_with_metadata(documents_df), loaded=count("*")
    )
    unreadable_df, error_observation = observe_metrics(
        unreadable_downloads(documents_df), quarantined=count("*")
    )
    out.table("graph_bindings.parquet", bindings_df, partition_by="query_name")
    out.table(
        "quarantine/query_results",
        unreadable_df.withColumn("reason", lit("unreadable")),
    )
    return load_observation.get | error_observation.get


def _to_listing_rows(df: DataFrame, name: str, columns: list[str]) -> DataFrame:
    values_sql = ", ".join(f"string({column})" for column in columns)
    content_sql = f"array_join(array({values_sql}), '|', '<null>') AS content"
    return df.selectExpr(f"{name} AS input_name", content_sql)
