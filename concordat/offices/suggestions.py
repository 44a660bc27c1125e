"""Suggest corrections for misspelt diocese and role names using fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, struct

from concordat.extracts.catalogue import get_role_export
from concordat.extracts.graph import get_diocese_triples, has_predicate
from concordat.functions.text import is_non_empty
from concordat.offices.places import attach_dioceses, resolve_dioceses
from concordat.operators.edit_distance import match_within_two_edits
from concordat.operators.joins import join, anti_join
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop


def _suggest_nearest_matches(
    offices: DataFrame, name_col: str, reference: DataFrame, id_col: str
) -> DataFrame:
    """Return the nearest `matched_name` in `reference` and its id for each value of `name_col`."""
    name_counts = offices.dropna(subset=[name_col]).groupBy(name_col)
    name_counts = materialize(
        name_counts.agg(count_distinct("office_id").alias("offices")), "unknown_names"
    )
    reference = reference.where(is_non_empty("matched_name")).groupBy("matched_name")
    reference = reference.agg(F.min(id_col).alias(id_col))
    candidates = match_within_two_edits(
        name_counts.select(name_col), reference.select("matched_name")
    )
    best_matches = (
        join(candidates, reference, "matched_name")
        .groupBy(name_col)
        .agg(F.min(struct("distance", id_col, "matched_name")).alias("best"))
    )
    return name_counts.join(best_matches, name_col, "left").select(
        name_col, "offices", f"best.{id_col}", "best.matched_name", "best.distance"
    )


def suggest_diocese_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest the nearest graph label or alias for each unresolved diocese name."""
    tables = Snapshot.of(spark, inputs)
    dioceses = get_diocese_triples(tables.graph_for("dioceses"))
    resolved_dioceses = resolve_dioceses(tables.office_export, dioceses)
    unresolved = attach_dioceses(tables.office_export, resolved_dioceses).where(
        "diocese_qid IS NULL"
    )
    names = dioceses.where(has_predicate(Prop.LABEL, Prop.ALIAS))
    names = names.selectExpr("subj AS diocese_qid", "obj AS matched_name")
    return _suggest_nearest_matches(unresolved, "diocese", names, "diocese_qid")


def suggest_role_matches(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Suggest the nearest catalogue role for each role name missing from the role export."""
    tables = Snapshot.of(spark, inputs)
    roles = materialize(get_role_export(tables), "roles")
    unresolved = anti_join(tables.office_export, roles, "role_name")
    names = roles.selectExpr("role_id", "role_name AS matched_name")
    return _suggest_nearest_matches(unresolved, "role_name", names, "role_id")
