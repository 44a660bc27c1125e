"""Extract persons, places and roles from a dump of the graph's triples."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, regexp_extract, when

from concordat.functions.expressions import any_of, has_several
from concordat.operators.joins import (
    flag_key_exists,
    semi_join,
    join,
    skew_safe_join,
    union_by_name,
)
from concordat.operators.keys import find_duplicate_keys
from concordat.operators.paths import (
    filter_to_subtree,
    find_descendants,
    shortest_paths,
)
from concordat.operators.sieve import apply_bloom_filter
from concordat.sinks.delivery import Delivery
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize, materialize_with_count
from concordat.vocabulary import Item, Prop

# Institution ids are unsigned 32-bit integers.
MAX_INSTITUTION_ID = 4_294_967_295

# Aliases with these prefixes are keys of other databases, not names.
NOISE_ALIAS_PREFIXES = ("BITECA", "BETA")


def has_predicate(*predicates: str) -> Column:
    """Return true for triples with one of the given predicates."""
    return col("pred").isin(*predicates)


def is_label(*languages: str) -> Column:
    """Return true for label triples in one of the given languages."""
    return has_predicate(Prop.LABEL) & col("lang").isin(*languages)


def is_instance_of(*classes: str) -> Column:
    """Return true for triples declaring their subject a direct instance of one of the classes."""
    return has_predicate(Prop.INSTANCE_OF) & col("obj").isin(*classes)


def statements(
    triples: DataFrame, condition: Column, subject: str, value: str
) -> DataFrame:
    """Return the distinct matching subject-object pairs, with the given column names."""
    return (
        triples.where(condition).select("subj", "obj").toDF(subject, value).distinct()
    )


def filter_instance_triples(triples: DataFrame, *classes: str) -> DataFrame:
    """Filter to triples whose subject is a direct instance of one of the classes."""
    return semi_join(triples, triples.where(is_instance_of(*classes)), "subj")


def graph_person_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the links from human items to catalogue ids."""
    persons = filter_instance_triples(
        Snapshot.of(spark, inputs).graph_for("person_links"), Item.HUMAN
    )
    return statements(
        persons, has_predicate(Prop.CATALOGUE_ID), "graph_id", "catalogue_id"
    )


def graph_number_links(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the links from items of any class to register numbers."""
    triples = Snapshot.of(spark, inputs).graph_for("number_links")
    return statements(triples, has_predicate(Prop.REGISTER_NO), "graph_id", "reg_no")


def graph_institution_roles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return institution-specific role items with their German labels."""
    triples = Snapshot.of(spark, inputs).graph_for("institution_roles")
    roles = filter_instance_triples(triples, Item.INSTITUTION_ROLE)
    return statements(roles, is_label("de"), "inst_role_qid", "label")


def graph_person_records(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Pivot triples to one row per human, taking the minimum of each multi-valued attribute."""
    identifiers = {
        "catalogue_id": has_predicate(Prop.CATALOGUE_ID),
        "reg_no": has_predicate(Prop.REGISTER_NO),
        "library_no": has_predicate(Prop.LIBRARY_NO),
    }
    attributes = {"label_de": is_label("de"), "label_en": is_label("en"), **identifiers}
    values = {
        name: when(condition, col("obj")) for name, condition in attributes.items()
    }
    is_human = is_instance_of(Item.HUMAN)
    is_office = has_predicate(Prop.OFFICE)
    return (
        Snapshot.of(spark, inputs)
        .graph_triples.where(any_of([is_human, is_office, *attributes.values()]))
        .groupBy(col("subj").alias("graph_id"))
        .agg(
            *(F.min(value).alias(name) for name, value in values.items()),
            count_distinct(when(is_office, col("obj"))).alias("office_links"),
            any_of(has_several(values[name]) for name in identifiers).alias(
                "has_rival_ids"
            ),
            bool_or(is_human).alias("is_human"),
        )
        .where("is_human")
        .drop("is_human")
    )


def extract_institution_claims(triples: DataFrame) -> DataFrame:
    """Extract institution ids as raw `id_text` and parsed `institution_id` (null if invalid)."""
    parsed_id = regexp_extract("obj", r"\A0*([0-9]{1,10})\z", 1).try_cast("long")
    return triples.where(has_predicate(Prop.INSTITUTION_ID)).select(
        col("subj").alias("institution_qid"),
        when(parsed_id <= MAX_INSTITUTION_ID, parsed_id).alias("institution_id"),
        col("obj").alias("id_text"),
    )


def graph_institutions(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Return items with an institution id, flagging duplicate ids and quarantining invalid ones."""
    claims = extract_institution_claims(
        Snapshot.of(spark, inputs).graph_for("institutions")
    )
    valid = claims.where("institution_id IS NOT NULL").drop("id_text").distinct()
    invalid = claims.where("institution_id IS NULL").drop("institution_id").distinct()
    duplicate_ids = find_duplicate_keys(valid, "institution_id")
    with Delivery(spark, "graph_institutions", output_dir, run_date) as publisher:
        publisher.quarantine("institution_ids", invalid, "not_an_institution_number")
        publisher.result(
            flag_key_exists(valid, duplicate_ids, "institution_id", into="is_shared")
        )
    return publisher.rows


def _subclass_edges(triples: DataFrame) -> DataFrame:
    return triples.where(has_predicate(Prop.SUBCLASS_OF)).selectExpr(
        "subj AS source", "obj AS target"
    )


def find_superclasses(triples: DataFrame) -> DataFrame:
    """Return each referenced class (`source`) with its ancestors (`target`) and their `depth`."""
    # Most subclass statements belong to unreferenced role items. These have no instances, and
    # filtering them out keeps the hierarchy small.
    used_classes = triples.where(
        has_predicate(Prop.INSTANCE_OF, Prop.SUBCLASS_OF)
    ).selectExpr("obj AS source")
    return shortest_paths(semi_join(_subclass_edges(triples), used_classes, "source"))


def graph_class_instances(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every class's direct and inherited instances, with the minimum subclass depth."""
    triples = Snapshot.of(spark, inputs).graph_triples
    instances = triples.where(has_predicate(Prop.INSTANCE_OF)).selectExpr(
        "subj AS item_qid", "obj AS source"
    )
    direct = instances.selectExpr("item_qid", "source AS target", "0 AS depth")
    inherited = join(instances, find_superclasses(triples), "source").drop("source")
    return (
        union_by_name(direct, inherited)
        .groupBy(col("target").alias("class_qid"), "item_qid")
        .agg(F.min("depth").alias("depth"))
    )


def diocese_items(triples: DataFrame) -> DataFrame:
    """Return the `subj` of each instance of the diocese class or a subclass, labelled or not."""
    edges, edge_count = materialize_with_count(_subclass_edges(triples), "subclasses")
    instances = triples.where(has_predicate(Prop.INSTANCE_OF))
    return (
        filter_to_subtree(instances, "obj", edges, Item.DIOCESE, size=edge_count)
        .select("subj")
        .distinct()
    )


def _get_description_triples(triples: DataFrame, items: DataFrame) -> DataFrame:
    """Return the labels, aliases and catalogue ids of `items`, which must be distinct.

    A Bloom filter is applied before the join to avoid shuffling other items' triples.
    """
    is_noise = has_predicate(Prop.ALIAS) & any_of(
        map(col("obj").startswith, NOISE_ALIAS_PREFIXES)
    )
    descriptions = triples.where(
        is_label("de", "en") | has_predicate(Prop.ALIAS, Prop.CATALOGUE_ID)
    ).select(
        "subj", "pred", when(is_noise, "").otherwise(col("obj")).alias("obj"), "lang"
    )
    return join(apply_bloom_filter(descriptions, items, "subj"), items, "subj")


def _filter_labelled_items(descriptions: DataFrame) -> DataFrame:
    descriptions = descriptions.select("subj", "pred", "obj")
    return semi_join(
        descriptions, descriptions.where(has_predicate(Prop.LABEL)), "subj"
    )


def get_diocese_triples(
    triples: DataFrame, dioceses: DataFrame | None = None
) -> DataFrame:
    """Return the labels, aliases and ids of the `diocese_items` with a German or English label."""
    dioceses = diocese_items(triples) if dioceses is None else dioceses
    return _filter_labelled_items(
        materialize(_get_description_triples(triples, dioceses), "dioceses")
    )


def graph_dioceses(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return one row per combination of label, alias and id for each diocese of any subclass."""
    descriptions = get_diocese_triples(Snapshot.of(spark, inputs).graph_for("dioceses"))
    dioceses = statements(
        descriptions, has_predicate(Prop.LABEL), "diocese_qid", "label"
    )
    for predicate, column in ((Prop.ALIAS, "alias"), (Prop.CATALOGUE_ID, "diocese_id")):
        values = statements(
            descriptions, has_predicate(predicate), "diocese_qid", column
        )
        dioceses = skew_safe_join(dioceses, values, "diocese_qid", how="left")
    return dioceses


class OfficeLookups(NamedTuple):
    """Lookup tables for offices: `get_diocese_triples` output, institution ids and role items."""

    dioceses: DataFrame
    institution_triples: DataFrame
    role_items: DataFrame

    @classmethod
    def of(cls, tables: Snapshot) -> OfficeLookups:
        """Build the lookups, scanning each predicate once and materializing no person rows."""
        triples = tables.graph_triples
        if tables.lacks_dump():
            dioceses = get_diocese_triples(tables.graph_for("dioceses"))
            role_items = graph_institution_roles(tables.spark, tables)
            return cls(dioceses, tables.graph_for("institutions"), role_items)

        lookup_triples = triples.where(
            has_predicate(Prop.SUBCLASS_OF, Prop.INSTITUTION_ID)
        )
        lookup_triples, row_count = materialize_with_count(
            lookup_triples.select("subj", "pred", "obj"), "outline"
        )
        classes, _ = find_descendants(
            _subclass_edges(lookup_triples), Item.DIOCESE, row_count
        )
        role_class = tables.spark.sql("SELECT ?, false", [Item.INSTITUTION_ROLE])
        classes = classes.selectExpr("node AS obj", "true AS is_diocese").union(
            role_class
        )
        instances = join(triples.where(has_predicate(Prop.INSTANCE_OF)), classes, "obj")
        descriptions = _get_description_triples(
            triples, instances.select("subj", "is_diocese").distinct()
        )
        descriptions = materialize(
            descriptions.where(col("is_diocese") | is_label("de")), "places"
        )
        role_items = statements(
            descriptions, ~col("is_diocese"), "inst_role_qid", "label"
        )
        return cls(
            _filter_labelled_items(descriptions.where("is_diocese")),
            lookup_triples,
            role_items,
        )
