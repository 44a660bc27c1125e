"""Prefilter a large table with a Bloom filter, so that a join shuffles few non-matching rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, isnotnull

# The filter is broadcast as at most this many rows of two integers, regardless of the key count.
# The false positive rate is about 1 in 5,000 for a million keys, and 1 in 30 for eight million.
FILTER_WORDS = 1 << 20

# Each key sets four bits in one word. These shifts extract the bit positions from its hash.
_BIT_SHIFTS = (40, 46, 52, 58)


def apply_bloom_filter(
    df: DataFrame, wanted: DataFrame, key: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return all rows whose key exists in `wanted`, plus a few false positives.

    Uses a blocked Bloom filter and does not shuffle `df`. `num_words` must be a power of two. The
    filter is part of the query plan, so building it triggers no job. If `wanted` is the result of
    a `distinct`, a subsequent `join` reuses its shuffle.
    """
    key_hash = f"xxhash64(CAST(`{key}` AS {df.schema[key].dataType.simpleString()}))"
    word_index = f"({key_hash} & {num_words - 1})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in _BIT_SHIFTS
    )
    by_word = wanted.where(isnotnull(key)).groupBy(expr(f"{word_index} AS _word"))
    # Without the count, the optimizer would drop the `distinct` on `wanted` and recompute its input.
    bloom_filter = by_word.agg(
        expr(f"IF(count(*) > 0, bit_or({bit_mask}), 0) AS _marks")
    )
    might_contain = expr(f"{word_index} = _word AND (({bit_mask}) & ~_marks) = 0")
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")
