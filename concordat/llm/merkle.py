"""Build a Merkle manifest: a root digest for a dataset and an inclusion proof for each row.

Each group of rows has its own tree, whose root is a subroot; the subroots are the leaves of a
top-level tree. Each tree is split into tiers of several levels, and each tier into superblocks,
which are whole subtrees of bounded size. The bottom-up pass reduces each superblock to one node in
the next tier. The top-down pass cogroups each superblock with that node's proof (the siblings on
its path to the root) and extends the proof to the superblock's own nodes.

A proof has one step per level: the concatenated digests of the node's sibling group, with
`PROOF_PLACEHOLDER` in place of the node's own digest.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from hashlib import sha256
from itertools import batched

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    sha2,
)

from concordat.llm.steps import materialize_step
from concordat.operators.joins import flag_key_exists, join
from concordat.operators.ordering import number_rows
from concordat.storage.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF_PLACEHOLDER = "*"

# Maximum nodes per superblock. A task holds one superblock's nodes and proofs in memory.
SUPERBLOCK_NODES = 4_096

# Trees with more leaves than this are sorted across multiple tasks.
_SMALL_TREE_SIZE = 256

_SUPERBLOCK_KEY_COLUMNS = ["tree", "block"]
_PROOF_SCHEMA = "subroot string, root string, proof array<string>"


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's SHA-256, encoding each field as `<byte length>:<text>`, or `-` if null."""
    texts = (col(field).cast("string") for field in fields)
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def compute_root_from_proof(leaf: Column, proof: Column | str = "proof") -> Column:
    """Compute the root from a leaf and its proof, so a single row can be verified on its own."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(replace(step, lit(PROOF_PLACEHOLDER), node), 256),
    )


def build_merkle_manifest(
    docs: DataFrame,
    copy: DataFrame | None = None,
    fields: Sequence[str] = FIELDS,
    group: str = "lang",
    arity: int = 2,
    superblock_nodes: int = SUPERBLOCK_NODES,
) -> DataFrame:
    """Return each row's `doc_id`, `tree`, `position`, `leaf`, `subroot`, `root` and `proof`.

    Rows with the same `group` value form a tree, ordered by `doc_id` (nulls first, ties broken by
    leaf). While a level has multiple nodes, each group of `arity` nodes, including a shorter final
    group, is hashed into one parent. Trees are ordered bytewise by name, nulls first. Duplicate rows
    each get a leaf, texts of any length are hashed in full, columns outside `fields` are not hashed,
    and empty input produces an empty manifest.

    Each proof is also verified against `copy`, the dataset as received: `folded_root` is the root
    recomputed from the received row, and `verified` is whether it equals `root`. If the copy lacks
    the exact row, its smallest leaf with that `doc_id` is used; if it has none, `folded_root` is
    null.
    """
    if not 2 <= arity <= superblock_nodes:
        raise ValueError("arity must be at least 2 and fit into a superblock")
    levels = max(n for n in range(1, 64) if arity**n <= superblock_nodes)
    build_leaves = partial(_build_leaves, docs, copy, fields, group)
    lower_tiers = _build_tiers(
        materialize_step(docs.sparkSession, "leaves", build_leaves), arity, levels
    )

    subroots = number_rows(lower_tiers[-1], [], ["tree"], "number").selectExpr(
        "tree AS name",
        "string(NULL) AS tree",
        "node",
        "number - 1 AS position",
        f"{lower_tiers[-1].count()}L AS width",
    )
    upper_tiers = _build_tiers(materialize(subroots, "subroots"), arity, levels)
    proofs = upper_tiers[-1].selectExpr(
        "*",
        "string(NULL) AS subroot",
        "node AS root",
        "CAST(array() AS array<string>) AS proof",
    )
    for tier in reversed(upper_tiers[:-1]):
        proofs = _with_proofs(tier, proofs, arity, levels)
    proofs = proofs.selectExpr(
        "name AS tree", "0L AS position", "node AS subroot", "root", "proof"
    )
    for tier in reversed(lower_tiers[:-1]):
        proofs = _with_proofs(tier, proofs, arity, levels)
    columns = "doc_id", "tree", "position", "node AS leaf", "subroot", "root", "proof"
    return proofs.selectExpr(
        *columns, "folded_root", "folded_root <=> root AS verified"
    )


def _build_leaves(
    docs: DataFrame, copy: DataFrame | None, fields: Sequence[str], group: str
) -> DataFrame:
    """Build the leaf tier, with each row's `position`, tree `width` and `received` leaf digest."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    leaf = leaf_digest(fields).alias("node")
    # The row number is a tiebreaker, so even many identical rows can be sorted across tasks.
    row_no = monotonically_increasing_id().alias("row_no")
    tree = col(group).cast("string").alias("tree")
    leaves = materialize(docs.select(doc_id, tree, leaf, row_no), "digests")
    widths = materialize(
        leaves.groupBy("tree").agg(count("*").alias("width")), "widths"
    )
    sort_keys = ["doc_id", "node", "row_no"]
    leaves = number_rows(
        leaves, ["tree"], sort_keys, "position", max_group_rows=_SMALL_TREE_SIZE
    )
    leaves = join(leaves.drop("row_no"), widths, "tree", match_nulls=True)
    leaves = leaves.withColumn("position", col("position") - 1)
    if copy is None:
        return leaves.withColumn("received", col("node"))
    received_leaves = materialize(copy.select(doc_id, leaf), "arrived")
    fallback_leaves = received_leaves.groupBy("doc_id").agg(
        F.min("node").alias("received")
    )
    leaves = flag_key_exists(leaves, received_leaves, "node", into="is_intact")
    leaves = join(leaves, fallback_leaves, "doc_id", "left", match_nulls=True)
    return leaves.withColumn("received", expr("IF(is_intact, node, received)")).drop(
        "is_intact"
    )


def _build_tiers(nodes: DataFrame, arity: int, levels: int) -> list[DataFrame]:
    """Return `nodes` and every tier above it, ending with a tier that has one node per tree."""

    def compute_block_root(block: pd.DataFrame) -> pd.DataFrame:
        tree, block_index, width = block[[*_SUPERBLOCK_KEY_COLUMNS, "width"]].iloc[0]
        node, _ = _reduce_superblock(
            block.sort_values("position")["node"].tolist(), width, arity, levels
        )
        return pd.DataFrame([(tree, -(-width // arity**levels), block_index, node)])

    tiers = [nodes]
    max_width = nodes.agg(F.max("width")).first()[0] or 1
    while len(tiers) == 1 or max_width > 1:
        blocks = _group_by_superblock(
            tiers[-1].select("tree", "width", "position", "node"), arity**levels
        )
        block_roots = blocks.applyInPandas(
            compute_block_root, "tree string, width long, position long, node string"
        )
        tiers.append(materialize_step(nodes.sparkSession, "tier", lambda: block_roots))
        max_width = -(-max_width // arity**levels)
    return tiers


def _group_by_superblock(tier: DataFrame, size: int) -> GroupedData:
    return tier.withColumn("block", expr(f"position DIV {size}")).groupBy(
        *_SUPERBLOCK_KEY_COLUMNS
    )


def _with_proofs(
    tier: DataFrame, parent_tier: DataFrame, arity: int, levels: int
) -> DataFrame:
    """Add proofs and roots to a tier's nodes, derived from those of the parent tier."""
    has_leaves = "received" in tier.columns
    schema = f"{tier.schema.toDDL()}, {_PROOF_SCHEMA}" + (
        ", folded_root string" if has_leaves else ""
    )

    def add_block_proofs(block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        block, (subroot, root, parent_proof) = (
            block.sort_values("position"),
            parent.iloc[0, -3:],
        )
        _, steps = _reduce_superblock(
            block["node"].tolist(), block["width"].iloc[0], arity, levels
        )
        spans = [(level, arity**height) for height, level in enumerate(steps)]
        proofs = [
            [*(level[i // span] for level, span in spans), *parent_proof]
            for i in range(len(block))
        ]
        block = block.drop(columns="block").assign(
            subroot=subroot, root=root, proof=proofs
        )
        if has_leaves:
            block["folded_root"] = list(map(_apply_proof, block["received"], proofs))
        return block

    parent_proofs = parent_tier.selectExpr(
        "tree", "position AS block", "subroot", "root", "proof"
    )
    cogrouped = _group_by_superblock(tier, arity**levels).cogroup(
        parent_proofs.groupBy(*_SUPERBLOCK_KEY_COLUMNS)
    )
    return cogrouped.applyInPandas(add_block_proofs, schema)


def _reduce_superblock(
    nodes: list[str], width: int, arity: int, levels: int
) -> tuple[str, list[list[str]]]:
    """Return a superblock's root and the proof steps of the nodes below it, grouped by level.

    `width` is the node count of the whole tree level, not just this superblock. Hashing continues,
    for up to `levels` levels, while the whole level has more than one node.
    """
    steps = []
    while width > 1 and len(steps) < levels:
        sibling_groups = list(batched(nodes, arity))
        positions = ((group, i) for group in sibling_groups for i in range(len(group)))
        steps.append(
            [
                "".join((*group[:i], PROOF_PLACEHOLDER, *group[i + 1 :]))
                for group, i in positions
            ]
        )
        nodes = [_hash("".join(group)) for group in sibling_groups]
        width = -(-width // arity)
    return nodes[0], steps


def _apply_proof(node: str | None, proof: list[str]) -> str | None:
    if pd.isna(node):
        return None
    for step in proof:
        node = _hash(step.replace(PROOF_PLACEHOLDER, node))
    return node


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()
