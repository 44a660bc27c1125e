import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from concordat.llm.merkle import (
    FIELDS,
    PROOF_PLACEHOLDER,
    compute_root_from_proof,
    leaf_digest,
    build_merkle_manifest,
)
from concordat.operators.ordering import MAX_GROUP_ROWS
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import row_multiset, get_executed_plan

DOC_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_reference_tree(nodes, arity):
    """Build a Merkle tree level by level; return its root and each leaf's concatenated siblings."""
    siblings, positions = [""] * len(nodes), range(len(nodes))
    while len(nodes) > 1:
        for leaf_index, pos in enumerate(positions):
            start = pos - pos % arity
            siblings[leaf_index] += "".join(
                nodes[start:pos] + nodes[pos + 1 : start + arity]
            )
        nodes = [
            digest(*nodes[start : start + arity])
            for start in range(0, len(nodes), arity)
        ]
        positions = [pos // arity for pos in positions]
    return nodes[0], siblings


def brute_force_proofs(rows, arity=2):
    """Return the expected `(doc_id, leaf, subroot, root, siblings)` of each row as a multiset."""

    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [
        build_reference_tree([leaf(row) for row in group], arity) for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return Counter(
        (row[0], leaf(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    )


def collect_verified_proofs(manifest):
    siblings_expr = f"replace(array_join(proof, ''), '{PROOF_PLACEHOLDER}')"
    return row_multiset(
        manifest.where("verified").selectExpr(
            "doc_id", "leaf", "subroot", "root", siblings_expr
        )
    )


def sample(lang_counts):
    rng = random.Random(0)
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    ids = rng.sample(range(-50, 10 * len(langs)), len(langs))
    return [(i, "web", lang, i % 90, prose(rng, 3)) for i, lang in zip(ids, langs)]


@pytest.mark.parametrize(("arity", "superblock_nodes"), [(2, 4096), (2, 4), (3, 10)])
def test_manifest_matches_in_memory_reference(spark, arity, superblock_nodes):
    # The last two language names sort in the opposite order in UTF-16.
    lang_counts = {
        None: 17,
        "": 1,
        "de": 2,
        "en": 65,
        "es": 16,
        "fr": 5,
        "ａ": 3,
        "\U0001f9ec": 4,
    }
    rows = sample(lang_counts)
    docs = spark.createDataFrame(rows, DOC_SCHEMA)
    manifest = build_merkle_manifest(
        docs, arity=arity, superblock_nodes=superblock_nodes
    )
    assert collect_verified_proofs(manifest) == brute_force_proofs(rows, arity)
    assert "FlatMapCoGroupsInPandas" in get_executed_plan(manifest)


def test_handles_skewed_language_distribution(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = sample({"en": MAX_GROUP_ROWS // 2, "de": 9})
    rows += rows[:1] * (MAX_GROUP_ROWS // 2 + 1)
    assert collect_verified_proofs(
        build_merkle_manifest(spark.createDataFrame(rows, DOC_SCHEMA))
    ) == brute_force_proofs(rows)


def test_verification_fails_only_for_missing_or_modified_rows(spark):
    rows = sample({"en": 20, "de": 7})
    # Simulate corruption: drop one row, change the text of a second and the language of a third.
    modified_rows = [(*rows[1][:4], "other"), (*rows[2][:2], "fr", *rows[2][3:])]
    docs, replica_df = (
        spark.createDataFrame(data, DOC_SCHEMA)
        for data in (rows, modified_rows + rows[3:])
    )
    manifest = build_merkle_manifest(docs, replica_df, superblock_nodes=8)
    failed_roots = {
        row.doc_id: row.folded_root for row in manifest.where("NOT verified").collect()
    }
    assert (
        set(failed_roots) == {row[0] for row in rows[:3]}
        and failed_roots.pop(rows[0][0]) is None
    )

    recomputed_df = replica_df.join(manifest, "doc_id").withColumn(
        "folded", compute_root_from_proof(leaf_digest())
    )
    assert (
        dict(recomputed_df.where("folded <> root").select("doc_id", "folded").collect())
        == failed_roots
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (doc_id, None, "en", None, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (None,) * 5,
        (None,) * 5,
        (None, "-", "en", 1, "-"),
        rows[3],
        (3, "1:a", "en", -1, ""),
    ]
    colliding_columns = dict.fromkeys(
        ("node", "tree", "block", "position", "proof", "root"), lit("x")
    )
    docs = spark.createDataFrame(rows, DOC_SCHEMA).withColumns(colliding_columns)
    assert collect_verified_proofs(
        build_merkle_manifest(docs, docs)
    ) == brute_force_proofs(rows)


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    row = (1, "web", "en", 1, "x")
    docs = spark.createDataFrame([row], FIELDS)
    assert collect_verified_proofs(build_merkle_manifest(docs)) == {
        (1, leaf(row), leaf(row), leaf(row), ""): 1
    }
    assert build_merkle_manifest(docs.where("false"), docs).collect() == []
