"""Build the graph statement for each office from its holder, role item, source and dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, concat_ws, count, isnull, lit, when

from concordat.extracts.graph import graph_institution_roles, has_predicate
from concordat.functions.expressions import first_matching_label
from concordat.functions.text import has_tab_or_newline, quoted
from concordat.offices.periods import verbatim_date_phrases, with_date_clauses
from concordat.offices.resolution import resolved_offices
from concordat.operators.joins import flag_key_exists, union_by_name
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.vocabulary import Prop


def with_statements(resolved: DataFrame) -> DataFrame:
    """Add either a statement `line` or a rejection `reason` to each resolved office."""
    triple = ("graph_id", lit(Prop.OFFICE), "inst_role_qid")
    source = (lit(Prop.CATALOGUE_SOURCE), quoted("catalogue_id"))
    failure_conditions = {
        "no_catalogue_id": isnull("catalogue_id"),
        "tab_or_line_break": has_tab_or_newline(
            *triple, *source, *verbatim_date_phrases()
        ),
    }
    disposition = col("disposition")
    reason = when(
        disposition == "ready", first_matching_label(failure_conditions)
    ).otherwise(disposition)
    tsv_line = concat_ws("\t", *triple, *source, "begin_clause", "end_clause")
    line = when(isnull("reason"), tsv_line).alias("line")
    with_reason = with_date_clauses(resolved).withColumn("reason", reason)
    return with_reason.select(*resolved.columns, "reason", line)


def is_ready_for_statement() -> Column:
    """True if the office passed every validation check that precedes the date check."""
    return col("disposition").isin("ready", "bad_date")


def build_ready_statements(resolved: DataFrame) -> DataFrame:
    """Apply `with_statements` to the offices that satisfy `is_ready_for_statement`.

    These need no further graph items, so each is either uploaded or quarantined.
    """
    return with_statements(resolved.where(is_ready_for_statement()))


def office_statement_delta(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the ready offices with the graph's office statements, so only new ones are sent."""
    tables = Snapshot.of(spark, inputs)
    ready = resolved_offices(tables).where("disposition = 'ready'")
    existing_statements = tables.graph_triples.where(has_predicate(Prop.OFFICE))
    pairs = (
        union_by_name(
            ready.select("graph_id", "inst_role_qid", "office_id"),
            existing_statements.selectExpr("subj AS graph_id", "obj AS inst_role_qid"),
        )
        .groupBy("graph_id", "inst_role_qid")
        .agg(
            count("office_id").alias("offices"),
            bool_or(isnull("office_id")).alias("stated"),
        )
    )
    role_items = graph_institution_roles(spark, tables)
    pairs = flag_key_exists(pairs, role_items, "inst_role_qid", into="is_role_item")
    status = first_matching_label(
        {"only_graph": col("offices") == 0, "present": col("stated")}, "new"
    )
    return pairs.where("offices > 0 OR is_role_item").select(
        "graph_id", "inst_role_qid", status.alias("status"), "offices"
    )
