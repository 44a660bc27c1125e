"""Simulate what the uploads of steps 2 to 4 would add to the graph, catalogue and its exports.

New graph items get placeholder ids, such as `new:role:17`, since only the graph can assign ids.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    format_string,
    left,
    lit,
    regexp_replace,
    right,
    split,
    split_part,
    when,
)

from concordat.extracts.catalogue import filter_links_by_authority
from concordat.functions.expressions import has_several, map_lookup
from concordat.functions.text import is_non_empty
from concordat.offices.passes import CreationLists
from concordat.offices.resolution import resolved_offices
from concordat.offices.statements import build_ready_statements
from concordat.operators.joins import (
    join,
    anti_join,
    skew_safe_join,
    union_by_name,
    union_with_label,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.persons.creation import build_creation_commands
from concordat.sources.snapshot import Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Authority, Prop

TRIPLE_COLUMNS = ["subj", "pred", "obj", "lang"]

# Command prefixes that set a label or a description when followed by a language code.
_TEXT_COMMANDS = {"L": Prop.LABEL, "D": Prop.DESCRIPTION}


class OfficeEffects(NamedTuple):
    """Step 4's `triples`, new `roles (role_id, graph_id)` and rejected records (`left_out`)."""

    triples: DataFrame
    roles: DataFrame
    left_out: DataFrame


def placeholder_id(kind: str, key_col: str) -> Column:
    """Build the placeholder id for a new item."""
    return format_string(f"new:{kind}:%s", key_col)


def person_triples(persons: DataFrame, existing_triples: DataFrame) -> DataFrame:
    """Parse the commands for `new_persons` into triples, skipping subjects that already exist."""
    commands = build_creation_commands(persons).lines
    commands = commands.withColumn("subj", placeholder_id("person", "catalogue_id"))
    commands = anti_join(
        commands, apply_bloom_filter(existing_triples, commands, "subj"), "subj"
    )
    lines = commands.select("subj", explode(split("line", "\n")))
    key, value = (split_part("col", lit("\t"), lit(position)) for position in (2, 3))
    text_predicate = map_lookup(left(key, lit(1)), _TEXT_COMMANDS)
    new_triples = lines.where("col <> 'CREATE'").select(
        "subj",
        coalesce(text_predicate, key),
        regexp_replace(value, r'(?s)\A"(.*)"\z', "$1"),
        when(text_predicate.isNotNull(), right(key, lit(2))),
    )
    return new_triples.toDF(*TRIPLE_COLUMNS).distinct()


def compute_office_effects(tables: Snapshot) -> OfficeEffects:
    """Compute the effect of uploading all four lists of step 4 at once."""
    resolved = materialize(resolved_offices(tables), "resolved")
    institutions, roles, role_items = CreationLists.of(resolved, materialize)
    statements = build_ready_statements(resolved).select(
        "office_id", "graph_id", "inst_role_qid", "reason"
    )
    statements = materialize(statements, "due")

    role_id = placeholder_id("role", "role_id")
    class_columns = {Prop.INSTANCE_OF: "class_qid"}
    place_columns = {Prop.PLACE: "institution_qid", Prop.COMPOSITE_KEY: "composite_key"}
    triples = union_by_name(
        _build_item_triples(
            institutions.where("NOT already_in_graph"),
            placeholder_id("institution", "institution_id"),
            {Prop.INSTITUTION_ID: "institution_id"},
        ),
        _build_item_triples(
            roles, role_id, class_columns | {Prop.SUBCLASS_OF: "parent_qid"}
        ),
        _build_item_triples(
            role_items.where("NOT unfindable"),
            placeholder_id("office", "label_de"),
            class_columns | {Prop.SUBCLASS_OF: "role_qid"} | place_columns,
        ),
        statements.where("reason IS NULL").selectExpr(
            "graph_id AS subj", f"'{Prop.OFFICE}' AS pred", "inst_role_qid AS obj"
        ),
    )
    existing_institutions = institutions.where("already_in_graph")
    rejection_specs = {
        "institution": (existing_institutions, "institution_id", "'already_in_graph'"),
        "institution_role": (
            role_items.where("unfindable"),
            "composite_key",
            "'unfindable'",
        ),
        "office": (statements.where("reason IS NOT NULL"), "office_id", "reason"),
    }
    rejected_by_kind = {
        kind: df.selectExpr(
            f"string({key_col}) AS record_id", f"{reason_expr} AS reason"
        )
        for kind, (df, key_col, reason_expr) in rejection_specs.items()
    }
    return OfficeEffects(
        triples.distinct(),
        roles.select("role_id", role_id.alias("graph_id")).distinct(),
        union_with_label("record_kind", rejected_by_kind),
    )


def inserted_links(
    backlinks: DataFrame, corpus: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the catalogue links to be inserted, and the back-links with no matching item."""
    items = corpus.where("item_id IS NOT NULL").selectExpr(
        "item_id", "id_public AS catalogue_id"
    )
    links = skew_safe_join(backlinks, items.distinct(), "catalogue_id").selectExpr(
        "item_id", f"{Authority.GRAPH_ID} AS authority_id", "graph_id AS link_value"
    )
    return links.distinct(), anti_join(backlinks, items, "catalogue_id")


def exported_links(links: DataFrame, corpus: DataFrame) -> DataFrame:
    """Per `catalogue_id`: the smallest `link` to the graph, and whether another is `contested`."""
    graph_links = filter_links_by_authority(links, Authority.GRAPH_ID).where(
        is_non_empty("link_value")
    )
    by_item = graph_links.groupBy("item_id").agg(
        F.min("link_value").alias("link"), has_several("link_value").alias("contested")
    )
    by_id = join(corpus, by_item, "item_id").groupBy(
        col("id_public").alias("catalogue_id")
    )
    has_conflict = bool_or("contested") | has_several("link")
    return by_id.agg(F.min("link").alias("link"), has_conflict.alias("contested"))


def _build_item_triples(
    items: DataFrame, item_id: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot each item's German label, project and given columns into triples, dropping nulls."""
    columns = {Prop.LABEL: "label_de", Prop.PROJECT: "project_qid", **columns}
    value_cols = (
        col(column).cast("string").alias(pred) for pred, column in columns.items()
    )
    triples = items.select(item_id.alias("subj"), *value_cols).unpivot(
        "subj", None, "pred", "obj"
    )
    return triples.dropna().withColumn("lang", when(col("pred") == Prop.LABEL, "de"))
