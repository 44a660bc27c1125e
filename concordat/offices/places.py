"""Resolve each office's institution and diocese to graph items."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from concordat.extracts.graph import (
    get_diocese_triples,
    extract_institution_claims,
    has_predicate,
)
from concordat.functions.expressions import first_matching_label, single_distinct_value
from concordat.offices.export import deduplicate_offices
from concordat.operators.joins import join
from concordat.parallel import run_concurrently
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop, rules

_DIOCESE_COLUMNS = ["diocese_id", "diocese"]


def institutions_by_id(triples: DataFrame) -> DataFrame:
    """Map each institution id in the graph to its QID, or to null if several items claim the id."""
    claims = extract_institution_claims(triples).where("institution_id IS NOT NULL")
    return claims.groupBy("institution_id").agg(
        single_distinct_value("institution_qid").alias("institution_qid")
    )


def attach_institutions(offices: DataFrame, institutions: DataFrame) -> DataFrame:
    """Add `institution_qid` from `institutions_by_id` and the `institution_is_known` flag."""
    lookup = institutions.withColumn("institution_is_known", lit(True))
    joined = join(offices, lookup, "institution_id", "left")
    return joined.fillna({"institution_is_known": False})


def resolve_dioceses(offices: DataFrame, dioceses: DataFrame) -> DataFrame:
    """Resolve each distinct diocese id and name pair in `offices` to a `diocese_qid`.

    `dioceses` is the output of `get_diocese_triples`. Matching tries the id first, then the name
    as a label, then as an alias, and records the match type in `diocese_tier`. Ties within a tier
    are broken by the minimum QID.
    """
    by_id = (
        dioceses.where(has_predicate(Prop.CATALOGUE_ID))
        .groupBy(col("obj").alias("diocese_id"))
        .agg(F.min("subj").alias("_by_id"))
    )
    by_name = (
        dioceses.where(has_predicate(Prop.LABEL, Prop.ALIAS))
        .groupBy(col("obj").alias("diocese"))
        .agg(
            F.min(when(has_predicate(Prop.LABEL), col("subj"))).alias("_by_label"),
            F.min(when(has_predicate(Prop.ALIAS), col("subj"))).alias("_by_alias"),
        )
    )
    tier_columns = {"id": "_by_id", "label": "_by_label", "alias": "_by_alias"}
    result_columns = {
        "diocese_qid": coalesce(*tier_columns.values()),
        "diocese_tier": first_matching_label(
            {tier: isnotnull(column) for tier, column in tier_columns.items()}
        ),
    }
    diocese_keys = offices.select(*_DIOCESE_COLUMNS).distinct()
    joined = join(
        join(diocese_keys, by_id, "diocese_id", "left"), by_name, "diocese", "left"
    )
    return materialize(
        joined.withColumns(result_columns).drop(*tier_columns.values()),
        "located_dioceses",
    )


def attach_dioceses(offices: DataFrame, resolved_dioceses: DataFrame) -> DataFrame:
    """Left-join offices to the output of `resolve_dioceses` using null-safe equality."""
    return join(offices, resolved_dioceses, _DIOCESE_COLUMNS, "left", match_nulls=True)


def _is_not_in(column: str, values: Sequence[str]) -> Column:
    return isnotnull(column) & ~col(column).isin(*values)


def lacks_institution() -> Column:
    """True if the office's role group requires an institution and none was resolved."""
    exempt_groups = (*rules().unbound_role_groups, *rules().diocesan_role_groups)
    return _is_not_in("role_group", exempt_groups) & isnull("institution_qid")


def lacks_diocese() -> Column:
    """True if the office's role group and role require a diocese and none was resolved."""
    is_diocesan = col("role_group").isin(*rules().diocesan_role_groups)
    requires_diocese = is_diocesan & _is_not_in(
        "role_name", rules().roles_without_diocese
    )
    return requires_diocese & isnull("diocese_qid")


def resolve_office_places(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resolve each office's institution and diocese, and report if a required one is missing."""
    tables = Snapshot.of(spark, inputs)
    export = tables.office_export
    institutions, dioceses = run_concurrently(
        spark,
        lambda: materialize(
            institutions_by_id(tables.graph_for("institutions")), "institutions"
        ),
        lambda: resolve_dioceses(
            export, get_diocese_triples(tables.graph_for("dioceses"))
        ),
    )
    offices = deduplicate_offices(
        export, "role_name", "role_group", "institution_id", *_DIOCESE_COLUMNS
    )
    offices = attach_institutions(attach_dioceses(offices, dioceses), institutions)
    failure_conditions = {
        "missing_institution": lacks_institution(),
        "missing_diocese": lacks_diocese(),
    }
    status = first_matching_label(failure_conditions, "ok").alias("place_status")
    return offices.select(
        "office_id", "institution_qid", "diocese_qid", "diocese_tier", status
    )
