"""Order the terms of each leading office and compute the gaps and overlaps between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, count_if, explode, when

from concordat.offices.periods import parse_periods
from concordat.offices.seats import match_offices
from concordat.operators.joins import join
from concordat.operators.ordering import number_rows
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import rules

_SEAT_KEY = "inst_role_qid"


def _cumulative_term_counts(terms: DataFrame) -> DataFrame:
    """Return running counts of begun and ended terms, with at most one row per seat and year."""
    is_begin = col("begin_year") == col("year")
    is_end = col("end_year") == col("year")
    events = (
        terms.withColumn(
            "year", explode(array_distinct(array("begin_year", "end_year")))
        )
        .groupBy(_SEAT_KEY, "year")
        .agg(
            count_if(is_begin).alias("beginning"),
            count_if(is_end).alias("ending"),
            count_if(is_begin & is_end).alias("within_year"),
        )
    )
    cumulative_window = Window.partitionBy(_SEAT_KEY).orderBy("year")
    return events.withColumns(
        {
            "begun_before": F.sum("beginning").over(cumulative_window)
            - col("beginning"),
            "ended_by": F.sum("ending").over(cumulative_window),
        }
    )


def order_terms(terms: DataFrame) -> DataFrame:
    """Number each seat's terms chronologically and count overlaps without a pairwise self-join.

    A term's overlap count (`rival_terms`) is the number of terms that began before its end year,
    minus those that had ended by its begin year.
    """
    sort_columns = ["begin_year", "end_year", "office_id"]
    ordered = number_rows(
        terms, [_SEAT_KEY], sort_columns, "seq_no", previous=["office_id", "end_year"]
    )
    timeline = _cumulative_term_counts(terms)
    end_counts = timeline.selectExpr(_SEAT_KEY, "year AS end_year", "begun_before")
    begin_counts = timeline.selectExpr(
        _SEAT_KEY, "year AS begin_year", "ended_by", "within_year"
    )
    with_counts = join(
        join(ordered, end_counts, [_SEAT_KEY, "end_year"]),
        begin_counts,
        [_SEAT_KEY, "begin_year"],
    )

    # A multi-year term counts itself, so subtract one. For a single-year term, add back that
    # year's single-year terms, which are included in `ended_by` but not in `begun_before`.
    correction = when(col("begin_year") < col("end_year"), -1).otherwise(
        col("within_year")
    )
    return with_counts.select(
        "office_id",
        _SEAT_KEY,
        "begin_year",
        "end_year",
        "seq_no",
        "previous_office_id",
        (col("begin_year") - col("previous_end_year")).alias("gap_years"),
        (col("begun_before") - col("ended_by") + correction).alias("rival_terms"),
    )


def office_succession(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the succession of each leading office from terms with a role item and both dates."""
    tables = Snapshot.of(spark, inputs)
    leading_offices = tables.office_export.where(
        col("role_group_qid").isin(*rules().leading_role_groups)
    )
    leading_offices = leading_offices.where(
        "date_begin IS NOT NULL AND date_end IS NOT NULL"
    )
    matched = match_offices(tables, leading_offices, "date_begin", "date_end").where(
        "candidates = 1"
    )
    terms = parse_periods(matched).where("begin_year <= end_year")
    terms = terms.select("office_id", _SEAT_KEY, "begin_year", "end_year")
    return order_terms(materialize(terms, "terms"))
