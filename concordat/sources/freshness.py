"""Detect inputs that were not saved on the run date, since stale exports revert newer edits."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    unix_seconds,
)

from concordat.sources.snapshot import Inputs, Snapshot


class StaleInputError(RuntimeError):
    """Raised when an input was not saved on the run date."""


def _utc_date(timestamp_col: str) -> Column:
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))


def check_freshness(
    inputs_df: DataFrame, run_date: date | None = None, strict: bool = False
) -> DataFrame:
    """Replace `saved_at` with its UTC date `saved_on`, and add `age_days` and `is_stale`.

    The run date defaults to that of the latest input. With `strict`, a stale input raises
    `StaleInputError`.
    """
    with_date_df = inputs_df.withColumn("saved_on", _utc_date("saved_at")).drop(
        "saved_at"
    )
    reference_date = (
        lit(run_date) if run_date else with_date_df.select(F.max("saved_on")).scalar()
    )
    with_age_df = with_date_df.withColumn(
        "age_days", datediff(reference_date, "saved_on")
    )
    report_df = with_age_df.withColumn("is_stale", col("age_days") != 0)
    if strict and (stale_row := report_df.where("is_stale").first()):
        raise StaleInputError(
            f"An input does not date from the day of the run: {stale_row.asDict()}"
        )
    return report_df


def check_file_freshness(
    spark: SparkSession,
    input_path: str,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run `check_freshness` on file modification times under `input_path`. No content is read."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_path)
    )
    timestamps_df = files_df.selectExpr("path", "modificationTime AS saved_at")
    return check_freshness(timestamps_df, run_date, strict)


def require_fresh_offices(
    tables: Snapshot, run_date: date | None = None, allow_stale: bool = False
) -> Snapshot:
    """Return the snapshot, raising if its office export is a CSV not saved on the run date.

    Every code path through step 4 runs this check. Omitted arguments fall back to the snapshot's
    `for_run` settings, and the date then to today (UTC). The returned snapshot is not checked again.
    """
    run_date = run_date or tables.run_date or datetime.now(UTC).date()
    if not (allow_stale or tables.allow_stale) and (
        export_path := tables.csv_path("office_export")
    ):
        check_file_freshness(tables.spark, export_path, run_date, strict=True)
    return tables.for_run(run_date, allow_stale=True)


def audit_input_freshness(
    spark: SparkSession,
    inputs: Inputs,
    run_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report the age of every saved graph download as of the run date."""
    downloads_df = Snapshot.of(spark, inputs).graph_downloads
    return check_freshness(downloads_df.drop("body"), run_date, strict)
