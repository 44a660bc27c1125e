"""Audit null, duplicate, malformed and orphan keys, which make a sync miss or mismatch records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    regexp_replace,
    when,
)

from concordat.extracts.catalogue import catalogue_person_ids, filter_links_by_authority
from concordat.extracts.graph import has_predicate
from concordat.extracts.register import register_primary_ids
from concordat.functions.text import is_non_empty
from concordat.operators.joins import anti_join, union_by_name, union_with_label
from concordat.operators.keys import find_rows_with_duplicate_key
from concordat.parallel import run_concurrently
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Authority, Prop, rules

# Regex patterns for valid identifiers in each system.
CATALOGUE_ID_FORMAT = "CAT-Pers-[A-Z]+-[0-9]{5,}-[0-9]{3}"
REGISTER_NO_FORMAT = "[0-9]{3}-[0-9]{5}-[0-9]{3}"
GRAPH_ID_FORMAT = "Q[0-9]+"

_WHITESPACE_PATTERN = r"[ \t\r\n\xA0]"


def register_key_findings(
    catalogue_ids: DataFrame, register_ids: DataFrame
) -> DataFrame:
    """Check both id extracts for null register numbers, and the catalogue's for duplicate keys."""
    catalogue = catalogue_ids.selectExpr("item_id AS row_id", "catalogue_id", "reg_no")
    register = register_ids.selectExpr(
        "register_id AS row_id", "catalogue_id", "reg_no"
    )
    in_sync_scope = isnull("reg_no") | ~col("reg_no").isin(
        *rules().ignored_register_numbers
    )
    checks = {
        "catalogue_null_number": catalogue.where("reg_no IS NULL"),
        "catalogue_repeated_number": find_rows_with_duplicate_key(
            catalogue.where(in_sync_scope), "reg_no"
        ),
        "catalogue_repeated_id": find_rows_with_duplicate_key(
            catalogue, "catalogue_id"
        ),
        "register_null_number": register.where("reg_no IS NULL"),
    }
    return union_with_label("check_name", checks)


def register_key_report(findings: DataFrame) -> DataFrame:
    """Sort the findings so that rows sharing a duplicate key are adjacent."""
    is_id_check = col("check_name") == "catalogue_repeated_id"
    sort_key = when(is_id_check, col("catalogue_id")).otherwise(col("reg_no"))
    return findings.orderBy(
        "check_name", sort_key.asc_nulls_last(), "row_id", "catalogue_id", "reg_no"
    )


def audit_register_keys(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the null and duplicate keys that must be fixed before the step 1 upload."""
    tables = Snapshot.of(spark, inputs)
    with Delivery(spark, "audit_register_keys", output_dir, run_date) as publisher:
        extracts = run_concurrently(
            spark,
            lambda: materialize(catalogue_person_ids(spark, tables), "catalogue_ids"),
            lambda: materialize(register_primary_ids(spark, tables), "register_ids"),
        )
        findings = publisher.result(register_key_findings(*extracts))
        publisher.sheet("key_findings", register_key_report(findings))
    return publisher.rows


def duplicate_key_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report identifiers shared by multiple records within any of the three systems."""
    tables = Snapshot.of(spark, inputs)

    def select_keys(df: DataFrame, key_column: str, owner_column: str) -> DataFrame:
        return df.selectExpr(
            f"{key_column} AS key_value", f"string({owner_column}) AS owner"
        )

    persons = tables.register_persons.where("deleted = 0")
    numbers = tables.register_numbers.where("deleted = 0")
    links = tables.catalogue_links
    relational_keys = {
        "register_number": select_keys(numbers, "reg_no", "item_id"),
        "register_catalogue_id": select_keys(persons, "catalogue_id", "register_id"),
        "register_graph_id": select_keys(persons, "graph_id", "register_id"),
        "catalogue_public_id": select_keys(
            tables.catalogue_corpus, "id_public", "item_id"
        ),
        "catalogue_number": select_keys(
            filter_links_by_authority(links, Authority.REGISTER_NO),
            "link_value",
            "item_id",
        ),
        "catalogue_graph_id": select_keys(
            filter_links_by_authority(links, Authority.GRAPH_ID),
            "link_value",
            "item_id",
        ),
    }
    graph_keys = tables.graph_triples.where(
        has_predicate(
            Prop.CATALOGUE_ID, Prop.REGISTER_NO, Prop.INSTITUTION_ID, Prop.LIBRARY_NO
        )
    ).selectExpr("pred AS key_name", "obj AS key_value", "subj AS owner")
    return (
        union_by_name(union_with_label("key_name", relational_keys), graph_keys)
        .where(is_non_empty("key_value") & isnotnull("owner"))
        .groupBy("key_name", "key_value")
        .agg(count_distinct("owner").alias("owners"), count("*").alias("row_count"))
        .where("owners > 1")
    )


def _find_malformed_values(df: DataFrame, column: str, pattern: str) -> DataFrame:
    value = col(column)
    anchored_pattern = rf"\A{pattern}\z"
    valid_without_whitespace = regexp_replace(value, _WHITESPACE_PATTERN, "").rlike(
        anchored_pattern
    )
    malformed = df.where(is_non_empty(value) & ~value.rlike(anchored_pattern))
    return malformed.select(
        value.alias("bad_value"), valid_without_whitespace.alias("only_spacing")
    )


def audit_identifier_formats(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find malformed, manually entered identifiers and flag those with only whitespace errors."""
    tables = Snapshot.of(spark, inputs)
    persons = tables.register_persons
    links = tables.catalogue_links
    sources = {
        "register_persons.catalogue_id": (persons, "catalogue_id", CATALOGUE_ID_FORMAT),
        "register_persons.graph_id": (persons, "graph_id", GRAPH_ID_FORMAT),
        "register_numbers.reg_no": (
            tables.register_numbers,
            "reg_no",
            REGISTER_NO_FORMAT,
        ),
        "catalogue_corpus.id_public": (
            tables.catalogue_corpus,
            "id_public",
            CATALOGUE_ID_FORMAT,
        ),
    }
    predicate_patterns = {
        Prop.CATALOGUE_ID: CATALOGUE_ID_FORMAT,
        Prop.REGISTER_NO: REGISTER_NO_FORMAT,
    }
    for predicate, pattern in predicate_patterns.items():
        sources[predicate] = (
            tables.graph_triples.where(has_predicate(predicate)),
            "obj",
            pattern,
        )
    authority_patterns = {
        Authority.REGISTER_NO: REGISTER_NO_FORMAT,
        Authority.GRAPH_ID: GRAPH_ID_FORMAT,
    }
    for authority, pattern in authority_patterns.items():
        sources[f"authority_{authority}"] = (
            filter_links_by_authority(links, authority),
            "link_value",
            pattern,
        )
    return (
        union_with_label(
            "origin",
            {name: _find_malformed_values(*source) for name, source in sources.items()},
        )
        .groupBy("origin", "bad_value")
        .agg(
            count("*").alias("row_count"), bool_or("only_spacing").alias("only_spacing")
        )
    )


def _find_orphan_keys(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    orphans = anti_join(child_df.groupBy(key).count(), parent_df, key)
    return orphans.selectExpr(f"string({key}) AS missing_key", "count AS row_count")


def audit_orphan_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find foreign keys with no parent record, whose rows the extracts would silently drop."""
    tables = Snapshot.of(spark, inputs)
    items = tables.catalogue_items.select("item_id")
    items_and_roles = items.union(tables.catalogue_roles.select("role_id"))
    foreign_keys = {
        "register_persons": (tables.register_items, "item_id"),
        "register_numbers": (tables.register_items, "item_id"),
        "catalogue_corpus": (items, "item_id"),
        "catalogue_links": (items_and_roles, "item_id"),
        "office_export": (tables.person_export, "catalogue_id"),
    }
    orphans = {
        name: _find_orphan_keys(tables.table(name), *reference)
        for name, reference in foreign_keys.items()
    }
    return union_with_label("origin", orphans)


def dangling_graph_targets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find referenced classes, offices and places that are not the subject of any triple."""
    triples = Snapshot.of(spark, inputs).graph_triples
    targets = (
        triples.where(
            has_predicate(Prop.INSTANCE_OF, Prop.SUBCLASS_OF, Prop.OFFICE, Prop.PLACE)
        )
        .groupBy("pred", col("obj").alias("missing_item"))
        .agg(count_distinct("subj").alias("subjects"))
    )
    return anti_join(
        targets, triples.selectExpr("subj AS missing_item"), "missing_item"
    )
