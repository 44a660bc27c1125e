"""Step 3: publish creation commands for persons missing from the graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from concordat.persons.creation import (
    count_persons,
    build_creation_commands,
    new_persons,
)
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot

STEP = 3


def create_missing_persons(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
    *,
    chapter: str | None = None,
) -> DataFrame:
    """Step 3: write descriptions and creation commands for catalogue persons with no graph item.

    The manifest counts the persons loaded, those unlinked, and those dropped for having no office.
    """
    tables = Snapshot.of(spark, inputs).of_chapter("person_export", chapter)
    persons = new_persons(tables)
    with Delivery(
        spark, "create_missing_persons", output_dir, run_date, STEP, chapter
    ) as out:
        out.meanwhile(lambda: out.report(**count_persons(tables).first().asDict()))
        out.upload(build_creation_commands(out.result(persons)))
    return out.rows
