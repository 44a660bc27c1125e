"""Audit cross-system links for one-to-one violations, missing backlinks and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    when,
)

from concordat.extracts.catalogue import filter_links_by_authority
from concordat.extracts.graph import (
    graph_number_links,
    graph_person_links,
    is_label,
    has_predicate,
)
from concordat.extracts.register import get_active_persons
from concordat.functions.expressions import any_of, first_matching_label
from concordat.functions.text import empty_to_null, is_non_empty
from concordat.links.changes import ChangeSets
from concordat.operators.joins import (
    compare_sets,
    flag_key_exists,
    semi_join,
    join,
    anti_join,
    skew_safe_join,
    union_with_label,
)
from concordat.operators.keys import find_rows_with_duplicate_key
from concordat.sinks.delivery import Delivery
from concordat.sources.bindings import extract_links
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize
from concordat.vocabulary import Authority, Prop


def link_findings(links: DataFrame, persons: DataFrame) -> DataFrame:
    """The findings that depend on the graph's distinct `(graph_id, catalogue_id)` links."""
    linked_persons = persons.where("graph_id IS NOT NULL").select(
        "graph_id", "catalogue_id"
    )
    checks = {
        "item_with_several_ids": find_rows_with_duplicate_key(links, "graph_id"),
        "id_on_several_items": find_rows_with_duplicate_key(links, "catalogue_id"),
        "id_not_in_graph": anti_join(linked_persons, links, "catalogue_id").distinct(),
    }
    return union_with_label("check_name", checks)


def crosswalk_findings(links: DataFrame, persons: DataFrame) -> DataFrame:
    """Return `link_findings` plus the duplicate catalogue ids in the person export."""
    duplicates = find_rows_with_duplicate_key(
        persons.select("graph_id", "catalogue_id"), "catalogue_id"
    )
    duplicates = duplicates.distinct().withColumn(
        "check_name", lit("export_repeated_id")
    )
    return link_findings(links, persons).unionByName(duplicates)


def crosswalk_report(findings: DataFrame) -> DataFrame:
    """Sort the findings so that rows sharing a duplicate key are adjacent."""
    is_item_check = col("check_name") == "item_with_several_ids"
    sort_key = when(is_item_check, col("graph_id")).otherwise(col("catalogue_id"))
    return findings.orderBy("check_name", sort_key, "graph_id", "catalogue_id")


def audit_crosswalk(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Publish the links between graph and catalogue that must be fixed before step 2."""
    tables = Snapshot.of(spark, inputs)
    with Delivery(spark, "audit_crosswalk", output_dir, run_date) as publisher:
        links = materialize(graph_person_links(spark, tables), "links")
        findings = publisher.result(crosswalk_findings(links, tables.person_export))
        publisher.sheet("link_findings", crosswalk_report(findings))
    return publisher.rows


def compare_link_findings(
    before: DataFrame, after: DataFrame, persons: DataFrame
) -> DataFrame:
    """Label the link findings of two graph states as `fixed`, `remaining` or `introduced`."""
    findings = compare_sets(
        link_findings(before, persons), link_findings(after, persons)
    )
    outcome_conditions = {"fixed": ~col("in_after"), "introduced": ~col("in_before")}
    outcome = first_matching_label(outcome_conditions, "remaining")
    return findings.withColumn("outcome", outcome).drop("in_before", "in_after")


def recheck_crosswalk_after_upload(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Report which link findings the step 2 upload would fix, leave unresolved or introduce."""
    tables = Snapshot.of(spark, inputs)
    changes = ChangeSets(tables)
    after = materialize(changes.uploaded_links(), "links")
    return compare_link_findings(
        changes.verified_links.select(after.columns), after, tables.person_export
    )


def unexported_backlinks(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find graph ids stored in the catalogue for persons the export still shows as unlinked.

    These indicate a stale export, which would cause step 3 to create duplicate persons.
    """
    tables = Snapshot.of(spark, inputs)
    public_ids = tables.catalogue_corpus.selectExpr(
        "item_id", "id_public AS catalogue_id"
    )
    unlinked_persons = tables.person_export.where("graph_id IS NULL")
    items = semi_join(public_ids, unlinked_persons, "catalogue_id").distinct()
    backlinks = filter_links_by_authority(
        tables.catalogue_links, Authority.GRAPH_ID
    ).toDF("item_id", "graph_id")
    return skew_safe_join(
        items, backlinks.where(is_non_empty("graph_id")).distinct(), "item_id"
    )


def graph_link_drift(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find identifier links added to or removed from the graph since the saved query results."""
    tables = Snapshot.of(spark, inputs)
    current = {
        "person_links": graph_person_links(spark, tables).toDF(
            "graph_id", "link_value"
        ),
        "number_links": graph_number_links(spark, tables).toDF(
            "graph_id", "link_value"
        ),
    }
    item_keys = ["query_name", "graph_id"]
    bindings = tables.graph_bindings.where(col("query_name").isin(*current))
    previous = extract_links(bindings).select(*item_keys, "link_value")
    links = materialize(
        compare_sets(previous, union_with_label("query_name", current)), "links"
    )

    items = links.groupBy(*item_keys).agg(
        (F.max("in_before") & F.max("in_after")).alias("item_in_both")
    )
    drift_type = concat(
        when(col("in_after"), "new").otherwise("dropped"),
        when(col("item_in_both"), "_value").otherwise("_item"),
    )
    changed_links = join(links.where("in_before <> in_after"), items, item_keys)
    return changed_links.select(*item_keys, "link_value", drift_type.alias("drift"))


def three_way_link_status(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each catalogue person's reconciliation status across all three systems."""
    tables = Snapshot.of(spark, inputs)
    systems = {
        "catalogue": tables.person_export,
        "graph": graph_person_links(spark, tables),
        "register": get_active_persons(tables),
    }
    id_columns = ("catalogue_id", empty_to_null("graph_id").alias("graph_id"))
    records = union_with_label(
        "system", {name: df.select(*id_columns) for name, df in systems.items()}
    )
    system = col("system")
    persons = records.groupBy("catalogue_id").agg(
        bool_or(system == "catalogue").alias("is_exported"),
        count_if(system == "graph").alias("graph_items"),
        count_if(system == "register").alias("register_rows"),
        count_distinct("graph_id").alias("graph_ids"),
        bool_or((system != "graph") & isnull("graph_id")).alias("lacks_link"),
    )
    count_columns = ("graph_items", "register_rows", "graph_ids")
    no_graph_item = col("graph_items") == 0
    no_register_row = col("register_rows") == 0
    status_conditions = {
        "conflict": greatest(*count_columns) > 1,
        "catalogue_only": no_graph_item & no_register_row,
        "not_in_graph": no_graph_item,
        "not_in_register": no_register_row,
        "link_missing": col("lacks_link"),
    }
    status = first_matching_label(status_conditions, "consistent").alias("status")
    return persons.where("is_exported").select("catalogue_id", *count_columns, status)


def compare_person_attributes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find names and external ids of linked persons that are missing or different in the graph."""
    tables = Snapshot.of(spark, inputs)
    field_filters = {
        "displayname": is_label("de"),
        "reg_no": has_predicate(Prop.REGISTER_NO),
        "library_no": has_predicate(Prop.LIBRARY_NO),
    }
    triples = tables.graph_triples.withColumnRenamed("subj", "graph_id")
    graph_values = triples.where(any_of(field_filters.values())).select(
        "graph_id",
        first_matching_label(field_filters).alias("field_name"),
        col("obj").alias("export_value"),
    )
    export_values = tables.person_export.unpivot(
        ["catalogue_id", "graph_id"], list(field_filters), "field_name", "export_value"
    ).where("graph_id IS NOT NULL AND export_value IS NOT NULL")

    join_keys = ["graph_id", "field_name"]
    unmatched = anti_join(
        export_values, graph_values, *join_keys, "export_value"
    ).distinct()
    min_graph_values = graph_values.groupBy(*join_keys).agg(
        F.min("export_value").alias("graph_value")
    )
    comparison = join(unmatched, min_graph_values, join_keys, "left")
    comparison = flag_key_exists(comparison, triples, "graph_id", into="item_exists")
    checks = {"no_item": ~col("item_exists"), "absent": isnull("graph_value")}
    return comparison.withColumn(
        "finding", first_matching_label(checks, "different")
    ).drop("item_exists")
