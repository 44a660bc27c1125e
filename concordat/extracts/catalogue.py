"""Extract identifiers and roles from the catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, spark_partition_id, when

from concordat.functions.expressions import rank_in
from concordat.functions.text import empty_to_null
from concordat.operators.joins import join, anti_join, skew_safe_join, union_by_name
from concordat.sinks.delivery import Delivery
from concordat.sources.csv_files import NULL_AS_WORD
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.vocabulary import Authority, rules


def filter_links_by_authority(links: DataFrame, authority: int) -> DataFrame:
    """Return the `item_id` and `link_value` of the links for the given authority."""
    return links.where(col("authority_id") == authority).select("item_id", "link_value")


def rank_public_ids(corpus: DataFrame) -> DataFrame:
    """Rank public ids in the person corpora; a lower `preference` means a higher priority."""
    corpus_with_id = when(isnotnull("id_public"), col("corpus_id"))
    return corpus.where(col("corpus_id").isin(*rules().corpus_priority)).select(
        "item_id",
        rank_in(corpus_with_id, rules().corpus_priority).alias("preference"),
        "id_public",
    )


def catalogue_person_ids(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each online person's highest-priority public ids joined to their register numbers."""
    tables = Snapshot.of(spark, inputs)
    if tables.provides("catalogue_person_ids"):
        return tables.catalogue_person_ids
    persons = tables.catalogue_items.where("is_online = 1 AND size(name_role_ids) > 0")
    ranked_ids = rank_public_ids(tables.catalogue_corpus)
    top_ranks = ranked_ids.groupBy("item_id").agg(
        F.min("preference").alias("preference")
    )
    top_ranks = top_ranks.join(persons, "item_id", "left_semi")
    public_ids = join(
        ranked_ids, top_ranks, ["item_id", "preference"], "left_semi"
    ).select("item_id", empty_to_null("id_public").alias("catalogue_id"))
    register_numbers = filter_links_by_authority(
        tables.catalogue_links, Authority.REGISTER_NO
    ).select("item_id", empty_to_null("link_value").alias("reg_no"))
    return skew_safe_join(public_ids.distinct(), register_numbers.distinct(), "item_id")


def get_role_export(tables: Snapshot) -> DataFrame:
    """Return the snapshot's role export if present, otherwise derive it from the catalogue.

    A linked role has one row per graph link, so a role with two links has an ambiguous name.
    """
    if tables.provides("role_export"):
        return tables.role_export
    null_tokens = ("", NULL_AS_WORD.null_token)
    roles = tables.catalogue_roles.withColumns(
        {
            name: when(~col(name).isin(*null_tokens), col(name))
            for name in ("role_name", "graph_id")
        }
    )
    links = filter_links_by_authority(
        tables.catalogue_links, Authority.GRAPH_ID
    ).selectExpr("item_id AS role_id")
    linked_roles = join(links, roles, "role_id")
    return union_by_name(linked_roles, anti_join(roles, linked_roles, "role_id"))


def catalogue_role_export(
    spark: SparkSession,
    inputs: Inputs,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the role export as CSV, with nulls as the string NULL, and return the exported rows."""
    roles = get_role_export(Snapshot.of(spark, inputs))
    # The secondary sort key reduces skew by spreading a heavily linked role over several tasks.
    sorted_roles = roles.withColumn("part", spark_partition_id()).orderBy(
        "role_id", "part"
    )
    with Delivery(spark, "catalogue_role_export", output_dir, run_date) as publisher:
        publisher.result(publisher.export("role_export", sorted_roles.drop("part")))
    return publisher.rows
