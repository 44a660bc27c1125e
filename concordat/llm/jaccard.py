"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple token orderings.

Based on Rong et al. (2013). Under any global ordering of shingles, the prefixes of two similar sets
must overlap. The first ordering, rarest first, is used to build an inverted index. Candidate pairs
from the index must also pass the prefix filter for every other ordering before they are verified.

A document's set holds its distinct `width`-word shingles, or a single shingle of all its words if
it is shorter. Text is split on ASCII whitespace, and A-Z are lowercased. Shingles are compared by
64-bit hash. Null and blank texts have an empty set and match nothing. Rows with the same `doc_id`
and `text` count as one document; all other rows are distinct, even with null or duplicate ids.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    col,
    count,
    expr,
    first,
    forall,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    zip_with,
)
from xxhash import xxh3_128_digest

from concordat.llm.batches import offsets, mix64, count_by_key
from concordat.llm.corpus_counts import (
    CountLookup,
    document_key,
    map_with_corpus_counts,
)
from concordat.llm.features import hash_words, hash_word_ngrams
from concordat.llm.steps import materialize_step
from concordat.operators.components import connected_components
from concordat.operators.joins import join, salted_join
from concordat.storage.scratch import materialize

# `shared` holds the shingles that also occur in other documents, rarest first. `prefixes` holds
# those in the prefix for each additional ordering. `digest` is null if no prefix shingle is shared.
_PROFILE_SCHEMA = (
    "size long, digest binary, shared array<long>, prefixes array<array<int>>"
)


class SimilarityConfig(NamedTuple):
    """Shingle `width` in words, Jaccard threshold in `percent`, and number of token orderings."""

    width: int = 5
    percent: int = 75
    orders: int = 3

    def is_met(self, overlap: Column, total_size: Column) -> Column:
        """Check the Jaccard threshold, given two sets' intersection size and summed sizes."""
        return (100 + self.percent) * overlap.cast("long") >= self.percent * total_size


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each document.

    Clusters are connected components of the similarity graph, labelled by their smallest id. They
    are found without enumerating all pairs within a group of duplicates or near-duplicates. Long
    texts are not truncated, other columns are ignored, and empty input produces an empty result.
    """
    clusters = materialize_step(
        docs.sparkSession, "classes", lambda: _assign_clusters(docs, similarity)
    )
    return clusters.selectExpr(
        "doc.doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster from `cluster_near_duplicates`.

    If rows have the same id and text but differ in other columns, an arbitrary one is kept.
    """
    clusters = materialize_step(
        docs.sparkSession, "classes", lambda: _assign_clusters(docs, similarity)
    )
    keyed_docs = docs.select(document_key().alias("doc"), struct("*").alias("row"))
    deduplicated = keyed_docs.dropDuplicates(["doc"]).join(
        clusters.where("doc = first"), "doc", "left_semi"
    )
    return deduplicated.select("row.*")


def find_jaccard_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `other_id` and `jaccard` for every matching pair of distinct sets.

    Documents with identical sets are represented by their smallest id.
    """

    def build() -> DataFrame:
        sets = _deduplicate_sets(_build_profiles(docs, similarity))
        postings = _build_postings(sets, similarity).withColumn(
            "component", col("node")
        )
        edges = _verify_candidates(
            _find_cross_component_pairs(postings, similarity), sets, similarity
        )
        return _join_pair_attributes(edges, sets, "doc_id").selectExpr(
            "if(a_doc_id < b_doc_id, a_doc_id, b_doc_id) AS doc_id",
            "if(a_doc_id < b_doc_id, b_doc_id, a_doc_id) AS other_id",
            "jaccard",
        )

    return materialize_step(docs.sparkSession, "pairs", build)


def _assign_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    profiles = _build_profiles(docs, similarity)
    components = _find_components(_deduplicate_sets(profiles), similarity)
    documents = profiles.select("doc", "size", "digest").distinct()
    members = materialize(join(documents, components, "digest"), "members")
    representatives = members.groupBy("component").agg(
        min_by("doc", struct(isnull("doc.doc_id"), "doc")).alias("first"),
        count("*").alias("component_size"),
    )
    clustered = join(members, representatives, "component").select(
        "doc", "size", "first", "component_size"
    )
    return clustered.union(
        documents.where("digest IS NULL").select("doc", "size", "doc", lit(1))
    )


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `(digest, component)` for every set.

    The first pass compares each set only with the hub of each of its prefix shingles: the set with
    the highest fraction of shared shingles. This connects near-duplicates at linear cost. The
    second pass verifies all candidate pairs that are still in different components.
    """
    postings = _build_postings(sets, similarity)
    hubs = postings.groupBy("shingle").agg(
        max_by("node", struct("typicality", "node")).alias("hub"),
        count("*").alias("sets"),
    )
    postings = materialize(
        join(postings, hubs.where("sets > 1"), "shingle"), "postings"
    )
    hub_pairs = postings.where("node <> hub").selectExpr("node AS a", "hub AS b")
    components = connected_components(
        sets.select("node", "digest"), _verify_candidates(hub_pairs, sets, similarity)
    )
    components = materialize(components, "near")

    labelled = join(postings, components.drop("digest"), "node")
    cross_edges = _verify_candidates(
        _find_cross_component_pairs(labelled, similarity), sets, similarity
    )
    cross_edges = materialize(cross_edges, "bridges")
    if cross_edges.isEmpty():
        return components.drop("node")
    cross_edges = _join_pair_attributes(cross_edges, components, "component")
    components = components.selectExpr("digest", "component AS node")
    merged = connected_components(
        components.select("node").distinct(),
        cross_edges.selectExpr("a_component AS a", "b_component AS b"),
    )
    return join(components, merged, "node").drop("node")


def _build_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    if (
        not 0 < similarity.percent <= 100
        or min(similarity.width, similarity.orders) < 1
    ):
        raise ValueError(f"Cannot join by {similarity}")
    profiles = map_with_corpus_counts(
        docs,
        lambda texts: np.concatenate(
            [_hash_shingles(text, similarity.width) for text in texts]
        ),
        partial(_profile_texts, similarity),
        _PROFILE_SCHEMA,
    )
    return materialize(profiles, "profiles")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    first_values = [first(name).alias(name) for name in ("size", "shared", "prefixes")]
    sets = profiles.where("digest IS NOT NULL").groupBy("digest")
    sets = sets.agg(F.min("doc.doc_id").alias("doc_id"), *first_values)
    return materialize(sets.withColumn("node", monotonically_increasing_id()), "sets")


def _build_postings(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build the inverted index of prefixes. `rest` is the suffix length, including this shingle."""
    min_overlap = expr(f"(size * {similarity.percent} + 99) DIV 100")
    prefix = F.slice("shared", 1, (size("shared") - min_overlap + 1).cast("int"))
    entries = sets.select(
        "node", "size", size("shared").alias("shared"), posexplode(prefix)
    )
    return entries.selectExpr(
        "col AS shingle",
        "node",
        "size",
        "shared - pos AS rest",
        "shared / size AS typicality",
    )


def _find_cross_component_pairs(
    postings: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Generate candidate pairs `(a, b)` from different components.

    Each shingle's largest component (`host`) is excluded from the left side of the join, so its
    internal pairs are never generated. Sets that cannot meet the threshold even with the smallest
    set in the posting list are pruned as well.
    """
    postings = postings.select("shingle", "node", "size", "rest", "component")
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("sets"), F.min("size").alias("size")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        max_by("component", struct("sets", "component")).alias("host"),
        F.min("size").alias("least_size"),
        count("*").alias("parties"),
    )
    eligible = join(postings, shingle_stats.where("parties > 1"), "shingle")
    eligible = eligible.where(
        similarity.is_met(col("rest"), col("size") + col("least_size"))
    )
    eligible = materialize(eligible, "disputed")
    right = eligible.selectExpr(
        "shingle",
        "node AS b",
        "size AS b_size",
        "rest AS b_rest",
        "component AS b_component",
    )
    pairs = salted_join(eligible.where("component <> host"), right, "shingle")
    # Positional filter: both suffixes from the first common shingle must be long enough to match.
    can_match = similarity.is_met(least("rest", "b_rest"), col("size") + col("b_size"))
    is_canonical_pair = expr("b_component = host OR component < b_component")
    return pairs.where(is_canonical_pair & can_match).selectExpr("node AS a", "b")


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return matches `(a, b, jaccard)`, joining full sets only for pairs that pass all filters."""
    pairs = candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
    pairs = _join_pair_attributes(pairs, sets, "size", "prefixes")
    total_size = col("a_size") + col("b_size")
    prefixes_overlap = forall(
        zip_with("a_prefixes", "b_prefixes", arrays_overlap), lambda x: x
    )
    pairs = pairs.where(
        similarity.is_met(least("a_size", "b_size"), total_size) & prefixes_overlap
    )
    pairs = _join_pair_attributes(
        pairs.select("a", "b", total_size.alias("sizes")), sets, "shared"
    )
    pairs = pairs.withColumn("common", size(array_intersect("a_shared", "b_shared")))
    edges = pairs.where(similarity.is_met(col("common"), col("sizes")))
    return edges.selectExpr("a", "b", "common / (sizes - common) AS jaccard")


def _join_pair_attributes(
    pairs: DataFrame, nodes: DataFrame, *columns: str
) -> DataFrame:
    """Join node columns onto both sides of each pair, as `a_<name>` and `b_<name>`."""
    for side in "ab":
        attributes = nodes.selectExpr(
            f"node AS {side}", *(f"{name} AS {side}_{name}" for name in columns)
        )
        pairs = join(pairs, attributes, side)
    return pairs


def _hash_shingles(text: str, width: int) -> np.ndarray:
    """Return the text's distinct shingle hashes in ascending order."""
    words = hash_words(text.encode().lower())
    return (
        count_by_key(hash_word_ngrams(words, min(width, len(words))))[0]
        if len(words)
        else words
    )


def _profile_texts(
    similarity: SimilarityConfig, texts: list[str], count_of: CountLookup
) -> tuple:
    sets = [_hash_shingles(text, similarity.width) for text in texts]
    sizes = [len(shingles) for shingles in sets]
    all_counts = count_of(np.concatenate(sets))
    columns = {name: [None] * len(sets) for name in ("digest", "shared", "prefixes")}
    for row, (start, stop) in enumerate(pairwise(offsets(sizes))):
        counts = all_counts[start:stop]
        # Unique shingles sort first in every ordering, so they use prefix slots but never match.
        min_overlap = -(-sizes[row] * similarity.percent // 100)
        prefix_length = np.count_nonzero(counts > 1) - min_overlap + 1
        if prefix_length < 1 or not min_overlap:
            continue
        shared = sets[row][counts > 1][np.argsort(counts[counts > 1], kind="stable")]
        orderings = (
            np.sort(mix64(shared + seed)) for seed in range(1, similarity.orders)
        )
        columns["digest"][row] = xxh3_128_digest(sets[row])
        columns["shared"][row] = shared.view(np.int64)
        columns["prefixes"][row] = [
            hashes[:prefix_length].astype(np.int32) for hashes in orderings
        ]
    return np.arange(len(sets)), {"size": sizes, **columns}
