"""Normalise office begin and end dates and convert them to graph claims with qualifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    explode,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from concordat.functions.dates import add_claim, qualifier_value, parse_dates
from concordat.offices.export import deduplicate_offices
from concordat.sources.snapshot import Inputs, Snapshot

_DATE_COLUMNS_BY_SIDE = {"begin": "date_begin", "end": "date_end"}


def _date_slot(side: Column) -> Column:
    """Return `side` if the office has both dates, otherwise "only".

    A single date indicates when the office was held, not when it began or ended.
    """
    return when(isnotnull("date_begin") & isnotnull("date_end"), side).otherwise("only")


def parse_periods(offices: DataFrame) -> DataFrame:
    """Parse both dates of each office into columns prefixed with `begin` and `end`."""
    return parse_dates(offices, **_DATE_COLUMNS_BY_SIDE)


def with_date_clauses(offices: DataFrame) -> DataFrame:
    """Apply `parse_periods` and add `begin_clause` and `end_clause`.

    A clause is null if its date is missing or invalid.
    """
    parsed = parse_periods(offices)
    for side, phrase_col in _DATE_COLUMNS_BY_SIDE.items():
        parsed = add_claim(
            parsed.withColumn("slot", _date_slot(lit(side))), side, phrase_col, "slot"
        )
    return parsed.drop("slot")


def verbatim_date_phrases() -> list[Column]:
    """Return one column per side: the date phrase if its clause includes it verbatim, else null.

    Requires the columns added by `parse_periods`.
    """
    return [
        when(col(f"{side}_is_verbatim"), col(phrase_col))
        for side, phrase_col in _DATE_COLUMNS_BY_SIDE.items()
    ]


def extract_office_dates(export: DataFrame) -> DataFrame:
    """Return one row per office and non-null date, with `side`, `phrase` and `date_*` columns."""
    dates_by_side = create_map(lit("begin"), "date_begin", lit("end"), "date_end")
    offices = deduplicate_offices(export, *_DATE_COLUMNS_BY_SIDE.values())
    dates = offices.select("*", explode(dates_by_side).alias("side", "phrase"))
    return parse_dates(dates.where("phrase IS NOT NULL"), date="phrase")


def _parse_distinct_phrases(spark: SparkSession, inputs: Inputs) -> DataFrame:
    export = Snapshot.of(spark, inputs).office_export
    phrases = export.select(
        explode(array(*_DATE_COLUMNS_BY_SIDE.values())).alias("phrase")
    )
    return parse_dates(phrases.where("phrase IS NOT NULL").distinct(), date="phrase")


def normalize_dates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the year, precision and bound of each date phrase, including rejected phrases."""
    return _parse_distinct_phrases(spark, inputs).selectExpr(
        "phrase",
        "date_status AS status",
        "date_year",
        "date_precision",
        "date_bound AS bound",
    )


def century_phrase_years(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the representative year for each phrase that gives only a century or part of one."""
    centuries = _parse_distinct_phrases(spark, inputs).where("date_century IS NOT NULL")
    return centuries.select(
        "phrase", "date_century", "date_portion", "date_stated_year"
    ).toDF("phrase", "century", "portion", "date_year")


def date_qualifiers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the numbered graph qualifiers that encode the uncertainty of each accepted phrase."""
    qualifiers = _parse_distinct_phrases(spark, inputs).select(
        "phrase", posexplode_outer("date_qualifiers").alias("position", "qualifier")
    )
    return qualifiers.where("qualifier IS NOT NULL").select(
        "phrase",
        (col("position") + 1).alias("qualifier_no"),
        "qualifier",
        qualifier_value("qualifier", "phrase").alias("qualifier_value"),
    )


def office_date_claims(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the graph claim for each date of each office."""
    dates = extract_office_dates(Snapshot.of(spark, inputs).office_export)
    claims = add_claim(
        dates.withColumn("slot", _date_slot(col("side"))), "date", "phrase", "slot"
    )
    fields = ("status", "property", "time_literal", "clause")
    return claims.select(
        "office_id",
        "side",
        "slot",
        *(col(f"date_{name}").alias(name) for name in fields),
    )
