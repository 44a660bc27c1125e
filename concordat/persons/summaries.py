"""Summarize each person by their highest-ranked offices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    lit,
    sort_array,
    struct,
    when,
)

from concordat.functions.expressions import rank_in
from concordat.functions.text import concat_or_null
from concordat.operators.ordering import top_n_per_group, number_rows
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.vocabulary import rules

OFFICES_IN_SUMMARY = 2

_PRIORITY_COLUMNS = ("group_rank", "age", "office_id")


def _description() -> Column:
    period = coalesce(
        concat_or_null("-", "date_begin", "date_end"),
        "date_begin",
        concat(lit("bis "), "date_end"),
    )
    return concat_ws(" ", "role_name", coalesce("institution", "diocese"), period)


def _with_summary_columns(offices: DataFrame) -> DataFrame:
    return offices.where("catalogue_id IS NOT NULL").withColumns(
        {
            "group_rank": rank_in("role_group_qid", rules().ranked_role_groups),
            # Ascending `age` puts undated offices first, then the most recent. Unlike negation,
            # bitwise NOT cannot overflow.
            "age": bitwise_not("date_sort_key"),
            "description": _description(),
        }
    )


def rank_person_offices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each person's offices by role group and then by recency, and add their descriptions."""
    office_export = Snapshot.of(spark, inputs).office_export
    offices = _with_summary_columns(office_export).select(
        "catalogue_id", *_PRIORITY_COLUMNS, "description"
    )
    ranked = number_rows(
        offices.distinct(),
        ["catalogue_id"],
        _PRIORITY_COLUMNS,
        "office_rank",
        sized_by=offices,
    )
    return ranked.select(
        "office_id",
        "catalogue_id",
        "group_rank",
        col("office_rank").cast("int"),
        "description",
    )


def summarize_person_offices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each person's top two distinct office descriptions and exported role groups."""
    offices = _with_summary_columns(Snapshot.of(spark, inputs).office_export)
    descriptions = offices.groupBy("catalogue_id", "description").agg(
        F.min(struct(*_PRIORITY_COLUMNS, "role_group_en")).alias("best")
    )
    top_descriptions = (
        top_n_per_group(
            descriptions, ["catalogue_id"], ["best"], OFFICES_IN_SUMMARY, "place"
        )
        .groupBy("catalogue_id")
        .agg(sort_array(collect_list(struct("best", "description"))).alias("leading"))
    )
    role_group = col("role_group_qid")
    held_role_groups = (
        when(bool_or(role_group == qid), qid)
        for qid in sorted(rules().exported_role_groups)
    )
    totals = offices.groupBy("catalogue_id").agg(
        count_distinct("office_id").alias("offices"),
        concat_ws(",", *held_role_groups).alias("role_groups"),
    )
    return totals.join(top_descriptions, "catalogue_id").select(
        "catalogue_id",
        "offices",
        array_join("leading.description", ", ").alias("summary"),
        col("leading")[0]["best"]["role_group_en"].alias("top_group_en"),
        "role_groups",
    )
