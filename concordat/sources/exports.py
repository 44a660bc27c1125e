"""Load the catalogue's per-chapter CSV exports into tables partitioned by chapter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from concordat.operators.ordering import top_n_per_group
from concordat.sources.csv_files import read_by_header, split_malformed_records
from concordat.sources.schemas import TABLE_SCHEMAS
from concordat.storage import files
from concordat.storage.scratch import materialize, scratch_scope
from concordat.storage.tables import StoredTable


def _repartition_by_chapter(df: DataFrame) -> DataFrame:
    """Rebalance so that each small chapter gets one file and large ones are split across tasks."""
    return df.hint("rebalance", "chapter")


def load_person_files(spark: SparkSession, input_dir: str, store_dir: str) -> DataFrame:
    """Overwrite the `persons` table with the person exports in `input_dir` and return it.

    Malformed records are written to the `rejected_persons` table with their file name.
    """
    records_df = read_by_header(spark, input_dir, TABLE_SCHEMAS["person_export"])
    persons_table = StoredTable(spark, f"{store_dir}/persons", partition_by=["chapter"])
    with scratch_scope(spark):
        valid_df, malformed_df = split_malformed_records(
            materialize(records_df, "records")
        )
        StoredTable(spark, f"{store_dir}/rejected_persons").replace(malformed_df)
        persons_table.replace(_repartition_by_chapter(valid_df))
    return persons_table.read()


def upsert_office_deliveries(
    spark: SparkSession,
    input_dir: str,
    store_dir: str,
    deliveries: Sequence[str] | None = None,
) -> DataFrame:
    """Upsert deliveries of office export files into the `offices` table and return it.

    A delivery is a file or directory in `input_dir`; by default, all are processed in name order.
    Later deliveries overwrite offices with the same ID, which are then flagged as `was_updated`.
    Deliveries that are already loaded are skipped, so a restart resumes with the unfinished one.
    Malformed records and those without an ID are written to the `rejected_offices` table.
    """
    offices_table = StoredTable(
        spark, f"{store_dir}/offices", ["office_id"], partition_by=["chapter"]
    )
    rejected_table = StoredTable(spark, f"{store_dir}/rejected_offices")
    for delivery in deliveries or files.list_names(spark, input_dir):
        if offices_table.has(delivery):
            continue
        path = f"{input_dir}/{delivery}"
        records_df = read_by_header(
            spark, path, TABLE_SCHEMAS["office_export"], required=["office_id"]
        )
        with scratch_scope(spark):
            valid_df, malformed_df = split_malformed_records(
                materialize(records_df, "records")
            )
            rejected_table.append(malformed_df, label=delivery)
            offices_table.upsert(
                _repartition_by_chapter(_build_upsert_rows(valid_df, offices_table)),
                label=delivery,
            )
    return offices_table.read()


def _build_upsert_rows(incoming_df: DataFrame, offices_table: StoredTable) -> DataFrame:
    """Deduplicate incoming rows by `office_id` and flag those that already exist in the table."""
    # Order by row hash so that retries pick the same row when a delivery has conflicting duplicates.
    deduplicated_df = top_n_per_group(
        incoming_df, ["office_id"], [xxhash64(*incoming_df.columns)], 1, "copy_no"
    )
    existing_df = (
        offices_table.read() if offices_table.exists() else incoming_df.where("false")
    )
    existing_df = existing_df.select("office_id", lit(True).alias("was_updated"))
    return (
        deduplicated_df.drop("copy_no")
        .join(existing_df, "office_id", "left")
        .fillna(False)
    )
