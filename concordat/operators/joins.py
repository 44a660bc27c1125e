"""Equi-joins that handle data skew in the join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# `skew_safe_join` salts at most this many keys, which bounds its broadcast size. The most frequent
# keys are chosen, and the rest are joined unsalted.
MAX_TILED_KEYS = 10_000


def join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named columns so that AQE can split hot keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from
    the join's own shuffle and no downstream step relies on its partitioning. A plain join before
    or after an aggregation breaks that rule and leaves the hot key in one task. Null-safe equality
    shuffles on derived expressions that no adjacent step shares, so the split is always possible.

    No broadcast is forced: Spark decides from the measured size. Null keys never match unless
    `match_nulls` is set.

    Sorting is fast only when keys differ in their first eight bytes, and ids and labels often
    share a prefix. String keys are therefore compared by hash first.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if not match_nulls:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
        right = right.where(keys_not_null)
        if how in ("inner", "left_semi"):
            left = left.where(keys_not_null)
    right_aliases = {key: f"_partner_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    if string_keys := [
        key for key in keys if (key, "string") in set(left.dtypes) & set(right.dtypes)
    ]:
        left_cols, right_cols = (
            "`, `".join(names)
            for names in (string_keys, map(right_aliases.get, string_keys))
        )
        condition = (
            f"xxhash64(`{left_cols}`) = xxhash64(`{right_cols}`) AND {condition}"
        )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def join_without_broadcast(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run an inner `join` as a sort-merge join, so that exploded inputs are never broadcast.

    Spark estimates an exploded table at the size of its input, and could broadcast gigabytes.
    """
    return join(left.hint("merge"), right.hint("merge"), on)


def semi_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key exists in `right`."""
    return join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `left` whose key is null or does not exist in `right`."""
    return join(left, right.select(*keys).distinct(), keys, "left_anti")


def flag_key_exists(
    left: DataFrame, right: DataFrame, *keys: str, into: str
) -> DataFrame:
    """Add a boolean column `into` to `left` that is true where the key exists in `right`."""
    right_keys = right.select(*keys).distinct().withColumn(into, lit(True))
    return join(left, right_keys, keys, "left").withColumn(into, isnotnull(into))


def outer_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a full outer join, adding a `sides` column: `both`, `left_only` or `right_only`.

    Spark cannot split the hot keys of a full outer join, so this unions a left join with the
    unmatched rows of the right side.
    """
    joined = skew_safe_join(
        left, right.withColumn("sides", lit("both")), key, how="left"
    )
    return union_by_name(
        joined.fillna({"sides": "left_only"}),
        anti_join(right, left, key).withColumn("sides", lit("right_only")),
    )


def salted_join(
    left: DataFrame, right: DataFrame, key: str, block_size: int = 1_000
) -> DataFrame:
    """Run a salted inner join for keys that are frequent on both sides.

    Such keys turn a small input into a huge output, which Spark cannot predict. Each key's right
    rows are therefore salted into blocks, and its left rows are replicated to every block.
    """
    block_counts = right.groupBy(key).agg(ceil(count("*") / block_size).alias("_block"))
    salt = pmod(xxhash64(*right.columns), "_block") + 1
    all_salts = explode(sequence(lit(1), "_block"))
    salted_right = join(right, block_counts, key).withColumn("_block", salt)
    replicated_left = join(left, block_counts, key).withColumn("_block", all_salts)
    return join_without_broadcast(replicated_left, salted_right, [key, "_block"]).drop(
        "_block"
    )


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    how: str = "inner",
    block_size: int = 100,
) -> DataFrame:
    """Run an inner or left join on nominally unique keys that placeholders may skew on both sides.

    The rows of a hot key are salted into blocks on each side, and each pair of blocks (a tile) is
    joined separately. Identical rows get the same salt.

    Hot keys are detected within the same query plan. Building the join triggers no job, and every
    upstream shuffle is reused for both the key count and the join.
    """
    # Tiles have small inputs, so without an explicit count Spark would coalesce them into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = left.dropna(subset=keys) if how == "inner" else left
    # A generator blocks pushdown, so both reads of each side keep an identical plan.
    pushdown_barrier = expr("inline(array(struct(*)))")
    sides = {
        "_row": left.select(pushdown_barrier),
        "_column": right.dropna(subset=keys).select(pushdown_barrier),
    }

    all_keys = union_with_label(
        "_side", {name: df.select(*keys) for name, df in sides.items()}
    )
    block_counts = (
        expr(
            f"least(ceil(count_if(_side = '{name}') / {block_size}), {4 * num_partitions}) AS {name}s"
        )
        for name in sides
    )
    hot_keys = all_keys.groupBy(*keys).agg(count("*").alias("_size"), *block_counts)
    hot_keys = hot_keys.where("_rows > 1 OR _columns > 1").orderBy(desc("_size"), *keys)
    hot_keys = broadcast(hot_keys.limit(MAX_TILED_KEYS).drop("_size"))

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salted = join(sides[side], hot_keys, keys, "left", match_nulls=True).select(
            *sides[side].columns,
            expr(f"greatest({other_side}s, 1) AS {side}_visits"),
            pmod(xxhash64(*sides[side].columns), expr(f"greatest({side}s, 1)")).alias(
                side
            ),
            expr(
                f"explode(sequence(0L, greatest({other_side}s, 1) - 1)) AS {other_side}"
            ),
        )
        return salted.repartition(num_partitions, *keys, *sides).hint("merge")

    joined = salt_and_replicate("_row", "_column").join(
        salt_and_replicate("_column", "_row"), [*keys, *sides], how
    )
    # A replicated left row always has a match, so drop the unmatched copies from empty blocks.
    joined = joined.where("_row_visits = 1 OR _column_visits IS NOT NULL")
    return joined.select(*dict.fromkeys([*left.columns, *right.columns]))


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Apply `union_by_name`, adding each table's name as the first column, `label_col`."""
    return union_by_name(
        *(df.select(lit(name).alias(label_col), "*") for name, df in tables.items())
    )


def compare_sets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return both tables' distinct rows, flagged `in_before` and `in_after`, in one shuffle."""
    combined = union_by_name(
        before.withColumn("_is_after", lit(False)),
        after.withColumn("_is_after", lit(True)),
    )
    return combined.groupBy(*before.columns).agg(
        (~F.min("_is_after")).alias("in_before"), F.max("_is_after").alias("in_after")
    )
