"""Find all string pairs within Levenshtein distance two using an equi-join on blocking keys.

Each reference string is split into eight segments. Two edits affect at most two of them, so any
match contains the other six, shifted by at most one character per edited segment. Those six cover
three quarters of the string and form a selective join key. The number of keys per string is
independent of its length, and there are no false negatives.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    left,
    length,
    levenshtein,
    lit,
    right,
    xxhash64,
)

from concordat.operators.joins import join_without_broadcast

MAX_EDITS = 2

_NUM_SEGMENTS = 8


def _with_blocking_keys(
    df: DataFrame, text_col: str, length_deltas: list[int]
) -> DataFrame:
    """Generate a blocking key for each pair of edited segments and each pair of length deltas."""
    segment_pairs_sql = ", ".join(
        f"struct({i} AS i, {j} AS j)" for i, j in combinations(range(_NUM_SEGMENTS), 2)
    )
    variants = (
        df.selectExpr(text_col, f"inline(array({segment_pairs_sql}))")
        .withColumn("growth_i", explode(lit(length_deltas)))
        .withColumn("growth_j", explode(lit(length_deltas)))
    )
    text = col(text_col)
    i = col("i")
    j = col("j")
    shift = col("growth_i")
    reference_length = length(text) - shift - col("growth_j")

    def get_offset(segment: Column) -> Column:
        return floor(segment * reference_length / _NUM_SEGMENTS).cast("int")

    prefix = left(text, get_offset(i))
    middle = text.substr(
        get_offset(i + 1) + shift + 1, get_offset(j) - get_offset(i + 1)
    )
    suffix = right(text, reference_length - get_offset(j + 1))
    return variants.select(
        text_col, xxhash64(reference_length, i, j, prefix, middle, suffix).alias("_key")
    )


def match_within_two_edits(wanted: DataFrame, reference: DataFrame) -> DataFrame:
    """Return all string pairs within two edits of each other, with their `distance`.

    Both inputs must be single-column DataFrames of distinct strings.
    """
    (left_col,), (right_col,) = wanted.columns, reference.columns
    probes = _with_blocking_keys(wanted, left_col, [-1, 0, 1])
    index = _with_blocking_keys(reference, right_col, [0])
    pairs = join_without_broadcast(probes, index, "_key")
    distance = levenshtein(left_col, right_col, MAX_EDITS).alias("distance")
    return (
        pairs.select(left_col, right_col)
        .distinct()
        .select("*", distance)
        .where("distance >= 0")
    )
