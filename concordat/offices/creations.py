"""List the institutions, roles and role items that offices require but the graph is missing.

Optional `by` columns produce a separate list per group and are retained in the output sheets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    format_string,
    isnotnull,
    lit,
    min_by,
)

from concordat.functions.expressions import any_of
from concordat.functions.text import concat_or_null, quoted
from concordat.offices.places import lacks_institution
from concordat.sinks.uploads import creation_sheet
from concordat.vocabulary import Item, Prop, rules

# Leading columns shared by both role sheets. Descriptions are left blank for manual entry.
_ROLE_SHEET_COLUMNS = {
    "Lde": "label_de",
    "Len": "label_en",
    "Dde": None,
    "Den": None,
    Prop.INSTANCE_OF: "class_qid",
    Prop.PROJECT: "project_qid",
}


def missing_institutions(offices: DataFrame, *by: str) -> DataFrame:
    """Return the unresolved institution ids that block offices.

    `offices` must already have institutions attached. An id flagged `already_in_graph` matches
    multiple items, so it needs a merge rather than a new item.
    """
    blocked = offices.where(lacks_institution() & isnotnull("institution_id"))
    return blocked.groupBy(*by, "institution_id").agg(
        min_by("institution", "office_id").alias("label_de"),
        lit(Item.PROJECT).alias("project_qid"),
        bool_or("institution_is_known").alias("already_in_graph"),
        count("*").alias("offices"),
    )


def missing_roles(resolved: DataFrame, *by: str) -> DataFrame:
    """Return referenced catalogue roles that have no graph item, one row per role and role group."""
    blocked = resolved.where("disposition = 'missing_role'")
    roles = blocked.dropna(
        subset=["role_name", "role_id", "role_group_qid"]
    ).selectExpr(
        *by, "role_name AS label_de", "role_id", "role_group_qid AS parent_qid"
    )
    constants = {"class_qid": lit(Item.ROLE), "project_qid": lit(Item.PROJECT)}
    return roles.distinct().withColumns(constants)


def missing_role_items(resolved: DataFrame, *by: str) -> DataFrame:
    """Return the institution-specific roles that have no matching label in the graph.

    Rows flagged `unfindable` are looked up by a synonym, so an item created with the listed label
    would still not match.
    """
    keys = ["role_name", "institution", "institution_id"]
    blocked = resolved.where("disposition = 'missing_inst_role'").dropna(subset=keys)
    missing_items = blocked.select(
        *by, *keys, "role_id", "role_qid", "institution_qid"
    ).distinct()
    return missing_items.select(
        *by,
        *keys,
        concat_or_null(" ", "role_name", "institution").alias("label_de"),
        "role_qid",
        "institution_qid",
        format_string("off%s_gsn%s", "role_id", "institution_id").alias(
            "composite_key"
        ),
        lit(Item.INSTITUTION_ROLE).alias("class_qid"),
        lit(Item.PROJECT).alias("project_qid"),
        any_of(map(col("role_name").contains, dict(rules().role_synonyms))).alias(
            "unfindable"
        ),
    )


def institution_sheet(institutions: DataFrame, *by: str) -> DataFrame:
    """Build the review sheet for `missing_institutions`."""
    column_mapping = {
        "Lde": "label_de",
        "Len": None,
        Prop.INSTITUTION_ID: "institution_id",
        "Dde": None,
        "Den": None,
        Prop.PROJECT: "project_qid",
    }
    return creation_sheet(institutions, column_mapping | {name: name for name in by})


def role_sheet(roles: DataFrame, *by: str) -> DataFrame:
    """Build the creation sheet for translated `missing_roles`."""
    column_mapping = {
        **_ROLE_SHEET_COLUMNS,
        "item_id": "role_id",
        Prop.SUBCLASS_OF: "parent_qid",
    }
    return creation_sheet(roles, column_mapping | {name: name for name in by})


def role_item_sheet(role_items: DataFrame, *by: str) -> DataFrame:
    """Build the creation sheet for translated `missing_role_items`."""
    column_mapping = {
        **_ROLE_SHEET_COLUMNS,
        Prop.SUBCLASS_OF: "role_qid",
        Prop.PLACE: "institution_qid",
        Prop.COMPOSITE_KEY: quoted("composite_key"),
    }
    return creation_sheet(role_items, column_mapping | {name: name for name in by})
