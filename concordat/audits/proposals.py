"""Validate proposed changes before upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from concordat.extracts.graph import has_predicate
from concordat.functions.expressions import has_several, map_lookup
from concordat.functions.text import is_non_empty
from concordat.links.changes import ChangeSets
from concordat.operators.joins import semi_join, skew_safe_join, union_with_label
from concordat.operators.ordering import sample_groups
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Prop


def _proposals(
    changes: DataFrame, target_column: str, old_expr: str, new_expr: str
) -> DataFrame:
    columns = (
        f"string({target_column}) AS target_id",
        f"{old_expr} AS old_value",
        f"{new_expr} AS new_value",
    )
    return changes.selectExpr(*columns)


def proposed_changes(tables: Snapshot, with_backlinks: bool = False) -> DataFrame:
    """Return distinct proposals from the four id syncs and, optionally, the backlink backfill."""
    changes = ChangeSets(tables)
    register_updates = changes.register_catalogue_ids()
    graph_updates = changes.graph_catalogue_ids()
    graph_id_backfills = changes.register_graph_ids()
    number_updates = changes.graph_register_numbers()
    proposals_by_job = {
        "sync_register_catalogue_ids": _proposals(
            register_updates, "register_id", "old_id", "new_id"
        ),
        "sync_graph_catalogue_ids": _proposals(
            graph_updates, "graph_id", "old_id", "new_id"
        ),
        "sync_register_graph_ids": _proposals(
            graph_id_backfills, "register_id", "NULL", "graph_id"
        ),
        "sync_graph_register_numbers": _proposals(
            number_updates, "graph_id", "old_no", "new_no"
        ),
    }
    if with_backlinks:
        backlinks = changes.catalogue_backlinks()
        proposals_by_job["backfill_catalogue_links"] = _proposals(
            backlinks, "catalogue_id", "NULL", "graph_id"
        )
    return materialize(
        union_with_label("job_name", proposals_by_job).distinct(), "proposals"
    )


def assess_proposal_risks(proposals: DataFrame) -> DataFrame:
    """Return the risks per target for `(job_name, target_id, old_value, new_value)` proposals."""
    target_keys = ["job_name", "target_id"]
    value_keys = ["job_name", "new_value"]

    def find_multivalued_keys(keys: list[str], column: str) -> DataFrame:
        return (
            proposals.groupBy(*keys)
            .agg(has_several(column).alias("several"))
            .where("several")
        )

    removed_values = proposals.selectExpr(*target_keys, "old_value AS new_value")
    risks = {
        "competing": find_multivalued_keys(target_keys, "new_value"),
        "shared_value": semi_join(
            proposals, find_multivalued_keys(value_keys, "target_id"), *value_keys
        ),
        "undone": semi_join(proposals, removed_values, *removed_values.columns),
    }
    flagged = union_with_label(
        "risk", {name: df.select(*target_keys) for name, df in risks.items()}
    )
    return flagged.select(*target_keys, "risk").distinct()


def risky_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find targets whose proposals conflict, share another target's value or revert each other."""
    return assess_proposal_risks(proposed_changes(Snapshot.of(spark, inputs)))


def sample_proposed_changes(
    spark: SparkSession, inputs: Inputs, seed: int = 0, size: int = 3
) -> DataFrame:
    """Return a deterministic sample and row count of each change set for review before upload."""
    proposals = proposed_changes(Snapshot.of(spark, inputs), with_backlinks=True)
    key_columns = ["target_id", "old_value", "new_value"]
    return sample_groups(proposals, ["job_name"], key_columns, size, seed)


def duplicate_creation_guard(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find persons pending creation who match an existing graph item on any identifier."""
    tables = Snapshot.of(spark, inputs)
    id_fields = {
        Prop.CATALOGUE_ID: "catalogue_id",
        Prop.REGISTER_NO: "reg_no",
        Prop.LIBRARY_NO: "library_no",
    }
    unlinked_persons = tables.person_export.where("graph_id IS NULL")
    candidate_ids = semi_join(
        unlinked_persons, tables.office_export, "catalogue_id"
    ).unpivot(
        col("catalogue_id").alias("person"), list(id_fields.values()), "field", "value"
    )
    existing_ids = tables.graph_triples.where(
        has_predicate(*id_fields) & is_non_empty("obj")
    )
    existing_ids = existing_ids.select(
        "subj", map_lookup("pred", id_fields), "obj"
    ).toDF("graph_id", "field", "value")
    return (
        skew_safe_join(
            candidate_ids.distinct(), existing_ids.distinct(), "field", "value"
        )
        .groupBy(col("person").alias("catalogue_id"), "graph_id")
        .agg(
            *(
                bool_or(col("field") == name).alias(f"by_{name}")
                for name in id_fields.values()
            )
        )
    )
