"""Flatten saved pages of graph query results, which are JSON lists of variable bindings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    transform,
    when,
)

from concordat.functions.documents import extract_json
from concordat.functions.expressions import ColumnOrName, any_of
from concordat.functions.text import strip_prefix
from concordat.vocabulary import Item, Prop, rules

_LANGUAGE_TAGGED_VARIABLES = ("label", "alternative")
_VARIABLES = ("person", "item", "catalogue", "number", *_LANGUAGE_TAGGED_VARIABLES)
_TERM_SCHEMA = "struct<value: string, `xml:lang`: string>"
_BINDINGS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: {_TERM_SCHEMA}' for name in _VARIABLES)}>>"
)

# The column that each saved query requires for every item.
_MAIN_COLUMN_BY_QUERY = {
    "person_links": "catalogue_id",
    "number_links": "number_text",
    "institutions": "number_text",
    "dioceses": "label",
    "institution_roles": "label",
}


def with_bindings(downloads_df: DataFrame) -> DataFrame:
    """Add each document's parsed `bindings`: empty for an empty result, null if unreadable.

    Only unreadable documents keep their `body`. When a document spans multiple rows,
    `bindings_before` holds the number of bindings in its preceding rows.
    """
    parsed_df = extract_json(
        downloads_df, "body", ".results.bindings", _BINDINGS_SCHEMA, "bindings"
    )
    body = when(isnull("bindings"), col("body"))
    return parsed_df.withColumns({"body": body, "bindings_before": lit(0).cast("long")})


def unreadable_downloads(parsed_df: DataFrame) -> DataFrame:
    """Return the documents that `with_bindings` could not parse, which must be downloaded again."""
    return parsed_df.where("bindings IS NULL").drop("bindings", "bindings_before")


def _graph_id(binding: Column) -> Column:
    entity_uri = coalesce(binding["person"]["value"], binding["item"]["value"])
    return strip_prefix(entity_uri, rules().entity_url).alias("graph_id")


def _link_value(catalogue_id: Column, number_text: Column) -> Column:
    query_name = col("query_name")
    return coalesce(
        when(query_name.isin("person_links", "dioceses"), catalogue_id),
        when(query_name.isin("number_links", "institutions"), number_text),
    ).alias("link_value")


def flatten_bindings(parsed_df: DataFrame, *extra_cols: ColumnOrName) -> DataFrame:
    """Explode `with_bindings` output into one row per binding, with its variables as columns."""
    bindings_df = parsed_df.select(
        "*", posexplode("bindings").alias("position", "binding")
    )
    return bindings_df.select(
        "download_id",
        "query_name",
        (col("bindings_before") + col("position") + 1).cast("int").alias("binding_no"),
        _graph_id(col("binding")),
        col("binding.catalogue.value").alias("catalogue_id"),
        col("binding.number.value").alias("number_text"),
        col("binding.label.value").alias("label"),
        col("binding.alternative.value").alias("alias"),
        *extra_cols,
    )


def flatten_bindings_with_metadata(parsed_df: DataFrame) -> DataFrame:
    """Apply `flatten_bindings`, including the download timestamp and language tags."""
    language_tags = [
        col(f"binding.{name}.`xml:lang`").alias(f"{name}_tag")
        for name in _LANGUAGE_TAGGED_VARIABLES
    ]
    return flatten_bindings(parsed_df, "saved_at", *language_tags)


def extract_links(bindings_df: DataFrame) -> DataFrame:
    """Extract `graph_id` to external ID (`link_value`) links from `flatten_bindings_with_metadata`."""
    link_value = _link_value(col("catalogue_id"), col("number_text"))
    links_df = bindings_df.select(
        "download_id", "saved_at", "query_name", "graph_id", link_value
    )
    return links_df.dropna(subset=["graph_id", "link_value"])


def extract_distinct_page_links(parsed_df: DataFrame) -> DataFrame:
    """Extract links as in `extract_links`, deduplicated per `with_bindings` row without a shuffle."""

    def to_link_struct(binding: Column) -> Column:
        link_value = _link_value(
            binding["catalogue"]["value"], binding["number"]["value"]
        )
        return struct(_graph_id(binding), link_value)

    distinct_links = inline(array_distinct(transform("bindings", to_link_struct)))
    links_df = parsed_df.select("download_id", "saved_at", "query_name", distinct_links)
    return links_df.dropna(subset=["graph_id", "link_value"])


def bindings_to_triples(bindings_df: DataFrame, by_query: bool = False) -> DataFrame:
    """Convert `flatten_bindings_with_metadata` output to triples with the graph dump schema.

    Labels and aliases keep their language tag. Untagged labels default to German. With `by_query`,
    triples keep their `query_name`, and bindings whose main column is null are dropped.
    """

    def statements_for_query(
        query_name: str, statements: dict[str, ColumnOrName]
    ) -> Column:
        entries = map_from_arrays(lit(list(statements)), array(*statements.values()))
        return when(col("query_name") == query_name, entries)

    def instance_of(class_qid: str) -> dict[str, Column]:
        return {Prop.INSTANCE_OF: lit(class_qid)}

    link_props = {Prop.CATALOGUE_ID: "catalogue_id"}
    label_props = {Prop.LABEL: "label"}
    statement_map = coalesce(
        statements_for_query("person_links", instance_of(Item.HUMAN) | link_props),
        statements_for_query("number_links", {Prop.REGISTER_NO: "number_text"}),
        statements_for_query("institutions", {Prop.INSTITUTION_ID: "number_text"}),
        statements_for_query(
            "dioceses",
            instance_of(Item.DIOCESE)
            | link_props
            | label_props
            | {Prop.ALIAS: "alias"},
        ),
        statements_for_query(
            "institution_roles", instance_of(Item.INSTITUTION_ROLE) | label_props
        ),
    )
    language = when(col("pred") == Prop.LABEL, coalesce("label_tag", lit("de")))
    language = language.when(col("pred") == Prop.ALIAS, col("alternative_tag"))
    extra_group_cols = []
    if by_query:
        has_main_value = any_of(
            (col("query_name") == name) & isnotnull(column)
            for name, column in _MAIN_COLUMN_BY_QUERY.items()
        )
        bindings_df = bindings_df.where(has_main_value)
        extra_group_cols = ["query_name"]
    return (
        bindings_df.select("*", explode(statement_map).alias("pred", "obj"))
        .dropna(subset=["graph_id", "obj"])
        .groupBy(
            col("graph_id").alias("subj"),
            "pred",
            "obj",
            language.alias("lang"),
            *extra_group_cols,
        )
        .agg(F.min("saved_at").alias("edited_at"))
    )
