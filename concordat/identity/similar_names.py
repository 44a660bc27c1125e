"""Fuzzy-match catalogue person names to catch possible duplicates before they are created."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lower

from concordat.operators.joins import join, salted_join, union_by_name
from concordat.operators.keys import find_duplicate_keys
from concordat.operators.trigrams import HASHES_PER_BAND, find_similar_texts
from concordat.sources.snapshot import Inputs, Snapshot
from concordat.storage.scratch import materialize


def similar_person_names(
    spark: SparkSession,
    inputs: Inputs,
    threshold: float = 0.7,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Return id pairs whose lower-cased names have a trigram similarity of at least `threshold`.

    Names are deduplicated before comparison. Exact matches are always reported; about 1% of
    fuzzy matches are missed.
    """
    persons = (
        Snapshot.of(spark, inputs)
        .person_export.groupBy("catalogue_id")
        .agg(lower(F.min("displayname")).alias("text"))
    )
    persons = materialize(persons.where(length("text") >= 3), "names")
    duplicate_names = find_duplicate_keys(persons, "text")
    names = persons.select("text").distinct()
    name_pairs = union_by_name(
        find_similar_texts(names, threshold, hashes_per_band=hashes_per_band),
        duplicate_names.selectExpr(
            "text AS text_a", "text AS text_b", "double(1) AS similarity"
        ),
    )
    pairs_with_left_id = join(name_pairs, persons.toDF("one", "text_a"), "text_a")
    id_pairs = salted_join(
        pairs_with_left_id, persons.toDF("other", "text_b"), "text_b"
    )
    return id_pairs.where("text_a <> text_b OR one < other").selectExpr(
        "least(one, other) AS id_a", "greatest(one, other) AS id_b", "similarity"
    )
