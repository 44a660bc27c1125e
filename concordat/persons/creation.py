"""Find catalogue persons without a graph item and build the commands that create one for each."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
)

from concordat.functions.text import has_tab_or_newline, concat_or_null, quoted
from concordat.operators.joins import flag_key_exists, semi_join, join
from concordat.operators.sieve import apply_bloom_filter
from concordat.persons.summaries import summarize_person_offices
from concordat.sinks.delivery import Delivery
from concordat.sinks.uploads import Upload
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Item, Prop


def new_persons(tables: Snapshot) -> DataFrame:
    """Return labels, descriptions and external ids for unlinked persons who hold an office."""
    passthrough_cols = ("library_no", "reg_no", "data_link", "article_title")
    unlinked = tables.person_export.where("graph_id IS NULL")
    unlinked = unlinked.select(
        "catalogue_id", "displayname", "biographical_dates", *passthrough_cols
    )
    candidate_offices = apply_bloom_filter(
        tables.office_export, unlinked, "catalogue_id"
    )
    matched_offices = semi_join(candidate_offices, unlinked, "catalogue_id")
    summaries = summarize_person_offices(
        tables.spark, tables.having(office_export=matched_offices)
    )
    return join(unlinked.distinct(), summaries, "catalogue_id").select(
        "catalogue_id",
        col("displayname").alias("label"),
        concat_or_null(", ", "biographical_dates", "summary").alias("description_de"),
        concat_or_null(", ", "biographical_dates", "top_group_en").alias(
            "description_en"
        ),
        *passthrough_cols,
        "role_groups",
    )


def _creation_block() -> Column:
    """Build a person's commands as a single string, since `LAST` refers to the item just created."""
    # Labels, descriptions, statements and site links, in upload order.
    values = {
        "Lde": quoted("label"),
        "Len": quoted("label"),
        "Lfr": quoted("label"),
        "Les": quoted("label"),
        "Dde": quoted("description_de"),
        "Den": quoted("description_en"),
        Prop.INSTANCE_OF: lit(Item.HUMAN),
        Prop.PROJECT: lit(Item.PROJECT),
        Prop.SEX: lit(Item.MALE),
        Prop.CATALOGUE_ID: quoted("catalogue_id"),
        Prop.LIBRARY_NO: quoted("library_no"),
        Prop.REGISTER_NO: quoted("reg_no"),
        "Swikidatawiki": quoted("data_link"),
        "Sdewiki": quoted("article_title"),
    }
    commands = [concat(lit(f"\nLAST\t{key}\t"), value) for key, value in values.items()]
    role_group_commands = regexp_replace(
        "role_groups", "([^,]+),?", f"\nLAST\t{Prop.OFFICE}\t$1"
    )
    return concat_ws("", lit("CREATE"), *commands, role_group_commands)


def is_unsafe(persons: DataFrame) -> Column:
    """Flag rows of `new_persons` containing a tab or newline, which would corrupt a command file."""
    return has_tab_or_newline(*persons.columns)


def build_creation_commands(persons: DataFrame) -> Upload:
    """Build the command file for the rows of `new_persons`."""
    has_unsafe_chars = is_unsafe(persons)
    command_blocks = persons.where(~has_unsafe_chars).select(
        "catalogue_id", _creation_block().alias("line")
    )
    return Upload(
        "create_persons", "v1", command_blocks, persons.where(has_unsafe_chars)
    )


def write_person_create_commands(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish a standalone command file for new persons and return each person's command block."""
    persons = new_persons(Snapshot.of(spark, inputs))
    line_count = regexp_count("commands", lit("\n")) + 1
    with Delivery(
        spark, "write_person_create_commands", output_dir, run_date
    ) as publisher:
        commands = build_creation_commands(materialize(persons, "persons"))
        publisher.upload(commands)
        command_blocks = commands.lines.withColumnRenamed("line", "commands")
        publisher.result(command_blocks.withColumn("line_count", line_count))
    return publisher.rows


def count_persons(tables: Snapshot, *group_cols: str) -> DataFrame:
    """Count exported persons, and unlinked persons with and without an office, per group."""
    persons = tables.person_export.groupBy(*group_cols, "catalogue_id").agg(
        count("*").alias("rows"), bool_or(isnull("graph_id")).alias("is_unlinked")
    )
    persons = flag_key_exists(
        persons, tables.office_export, "catalogue_id", into="has_office"
    )
    is_unlinked = col("is_unlinked")
    has_office = col("has_office")
    return persons.groupBy(*group_cols).agg(
        coalesce(F.sum("rows"), lit(0)).alias("rows_loaded"),
        count("*").alias("persons"),
        count_if(is_unlinked).alias("unlinked"),
        count_if(is_unlinked & has_office).alias("to_create"),
        count_if(is_unlinked & ~has_office).alias("without_office"),
    )


def person_import_funnel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report per chapter how many persons are linked, to be created, or skipped (no office)."""
    counts = count_persons(Snapshot.of(spark, inputs), "chapter")
    return counts.withColumn("linked_share", 1 - col("unlinked") / col("persons"))
