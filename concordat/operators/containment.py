"""Match strings against many "starts with A, then contains B" patterns using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    sequence,
    substring,
)

from concordat.operators.joins import join
from concordat.operators.sieve import apply_bloom_filter

# The join key is the prefix truncated to the longest length that fits; a full comparison follows.
_PREFIX_LENGTHS = (0, 1, 2, 4, 8, 16, 32, 64, 128)


def match_prefix_and_infix(
    df: DataFrame, text_col: str, patterns: DataFrame
) -> DataFrame:
    """Join each row of `df` to every distinct `(prefix, infix)` pattern that `text_col` matches.

    A string matches if it starts with the prefix and the rest contains the infix, both literally.
    Rows are first joined to their prefixes, then exploded into the substrings whose first
    character and length occur among that prefix's infixes. These are semi-joined to the patterns,
    so the cost scales with rows rather than rows times patterns. Each row produces many join keys
    and substrings and few of them match, so a Bloom filter prunes them before any shuffle.
    """
    prefix, text = col("prefix"), col(text_col)
    key_lengths_sql = ", ".join(
        f"if(length(prefix) >= {n}, {n}, 0)" for n in _PREFIX_LENGTHS
    )
    prefixes = patterns.groupBy("prefix").agg(
        expr(f"left(prefix, greatest({key_lengths_sql}))").alias("_head"),
        collect_set(substring("infix", 1, 1)).alias("_initials"),
        collect_set(length("infix")).alias("_lengths"),
    )
    join_keys_sql = ", ".join(f"left(`{text_col}`, {n})" for n in _PREFIX_LENGTHS)
    with_keys = df.selectExpr(
        "*", f"explode(array_distinct(array({join_keys_sql}))) AS _head"
    )
    candidates = join(
        apply_bloom_filter(with_keys, prefixes, "_head"), prefixes, "_head"
    )

    # Include the position just past the end so that an empty infix can match.
    start = col("_start")
    substrings = (
        candidates.where(text.startswith(prefix))
        .withColumn("_start", explode(sequence(length(prefix) + 1, length(text) + 1)))
        .where(array_contains("_initials", text.substr(start, lit(1))))
        .withColumn("_length", explode("_lengths"))
        .where(start + col("_length") <= length(text) + 1)
        .select(*df.columns, prefix, text.substr(start, col("_length")).alias("infix"))
    )
    substrings = apply_bloom_filter(substrings, patterns, "infix")
    return join(substrings, patterns, ["prefix", "infix"], "left_semi").distinct()
