"""Build the upload file for each identifier change set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from concordat.links.changes import ChangeSets
from concordat.operators.joins import union_with_label
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sinks.uploads import (
    Upload,
    backlink_insert_script,
    register_update_script,
    replacement_sheet,
)
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop


def build_catalogue_id_script(updates: DataFrame) -> Upload:
    """Build the SQL script that updates catalogue ids in the register (step 1)."""
    return register_update_script(
        "register_catalogue_ids", updates, "catalogue_id", "new_id"
    )


def build_catalogue_id_sheet(replacements: DataFrame) -> Upload:
    """Build the sheet that replaces catalogue ids in the graph (step 2)."""
    column_mapping = {f"-{Prop.CATALOGUE_ID}": "old_id", Prop.CATALOGUE_ID: "new_id"}
    return replacement_sheet("graph_catalogue_ids", replacements, column_mapping)


def build_backlink_script(backlinks: DataFrame) -> Upload:
    """Build the SQL script that inserts backlinks into the catalogue (step 2)."""
    return backlink_insert_script("catalogue_backlinks", backlinks)


def build_graph_id_script(backfills: DataFrame) -> Upload:
    """Build the SQL script that backfills graph ids in the register (step 5)."""
    return register_update_script(
        "register_graph_ids", backfills, "graph_id", "graph_id"
    )


def build_register_number_sheet(replacements: DataFrame) -> Upload:
    """Build the sheet that replaces register numbers in the graph (step 6)."""
    column_mapping = {Prop.REGISTER_NO: "new_no", f"-{Prop.REGISTER_NO}": "old_no"}
    return replacement_sheet("graph_register_numbers", replacements, column_mapping)


def write_sql_scripts(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish only the three SQL scripts and return their statements."""
    changes = ChangeSets(Snapshot.of(spark, inputs))
    with Delivery(spark, "write_sql_scripts", output_dir, run_date) as out:
        scripts = run_concurrently(
            spark,
            lambda: build_catalogue_id_script(
                materialize(changes.register_catalogue_ids(), "updates")
            ),
            lambda: build_graph_id_script(
                materialize(changes.register_graph_ids(), "fills")
            ),
            lambda: build_backlink_script(
                materialize(changes.catalogue_backlinks(), "backlinks")
            ),
        )
        for script in scripts:
            out.upload(script)
        statements = {script.name: script.lines.toDF("statement") for script in scripts}
        out.result(union_with_label("script", statements))
    return out.rows


def write_replacement_files(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish only the two replacement sheets and return their data lines as written."""
    changes = ChangeSets(Snapshot.of(spark, inputs))
    with Delivery(spark, "write_replacement_files", output_dir, run_date) as out:
        sheets = run_concurrently(
            spark,
            lambda: build_catalogue_id_sheet(
                materialize(changes.graph_catalogue_ids(), "ids")
            ),
            lambda: build_register_number_sheet(
                materialize(changes.graph_register_numbers(), "numbers")
            ),
        )
        for sheet in sheets:
            out.upload(sheet)

    def read_sheet_lines(sheet: Upload) -> DataFrame:
        lines = spark.read.text(
            f"{out.path}/{out.dated(sheet.name, sheet.extension)}"
        ).toDF("line")
        return lines.where(col("line") != sheet.header)

    properties = (Prop.CATALOGUE_ID, Prop.REGISTER_NO)
    return union_with_label(
        "property", dict(zip(properties, map(read_sheet_lines, sheets)))
    )
