"""Row numbering, top-N selection and sampling within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from concordat.functions.expressions import ColumnOrName
from concordat.operators.joins import join
from concordat.storage.scratch import materialize

# Groups with more rows than this are sorted across multiple tasks.
MAX_GROUP_ROWS = 20_000


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    into: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in the column `into`.

    Spark limits each group to `n` rows per task before the shuffle, so hot keys cause no skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(into, row_number).where(col(into) <= n)


def sample_groups(
    df: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Sample `sample_size` rows per group, adding `sample_no` and `group_size`.

    Rows are ordered by a seeded hash of `id_cols`, which must be a unique key. The sample is
    uniform and does not depend on row order or partitioning.
    """
    group_sizes = df.groupBy(*keys).agg(count("*").alias("group_size"))
    order_by = [xxhash64(lit(seed), *id_cols), *id_cols]
    return join(
        top_n_per_group(df, keys, order_by, sample_size, "sample_no"),
        group_sizes,
        keys,
        match_nulls=True,
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    into: str,
    previous: Sequence[str] = (),
    max_group_rows: int = MAX_GROUP_ROWS,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Number each group's rows from 1, and lag the `previous` columns as `previous_<name>`.

    `order_by` sorts ascending with nulls first and must not have ties. Without `keys`, the whole
    table is one group. A window sorts each group in a single task, so large groups are range
    partitioned instead. Pass `sized_by` to count group sizes from a superset of the rows that is
    cheaper to read.
    """
    numbering_args = (keys, order_by, into, previous)
    if not keys:
        return _number_by_range_partitions(df, *numbering_args)
    group_sizes = (df if sized_by is None else sized_by).groupBy(*keys).count()
    hot_keys = materialize(
        group_sizes.where(col("count") > max_group_rows).drop("count"), "hot_keys"
    )
    if hot_keys.isEmpty():
        return _number_by_window(df, *numbering_args)
    small_groups = join(df, hot_keys, keys, "left_anti", match_nulls=True)
    large_groups = join(df, hot_keys, keys, "left_semi", match_nulls=True)
    return _number_by_window(small_groups, *numbering_args).unionByName(
        _number_by_range_partitions(large_groups, *numbering_args)
    )


def _number_by_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    into: str,
    previous: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    lag_cols = {f"previous_{name}": lag(name).over(window) for name in previous}
    return df.withColumns({into: F.row_number().over(window).cast("long"), **lag_cols})


def _number_by_range_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    into: str,
    previous: Sequence[str],
) -> DataFrame:
    """Number rows within each range partition, then adjust groups that span partitions."""
    # Range boundaries come from sampling, so materialize the partitions to keep them stable.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    last_row = struct(struct(*order_by).alias("_order"), *previous)
    partition_stats = partitioned.groupBy("_slice", *keys).agg(
        count("*").alias("_rows"), F.max(last_row).alias("_last")
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = partition_stats.select(
        "_slice",
        *keys,
        (F.sum("_rows").over(window) - col("_rows")).alias("_rows_before"),
        lag("_last").over(window).alias("_row_before"),
    ).where("_rows_before > 0")

    numbered = _number_by_window(
        partitioned, ["_slice", *keys], order_by, into, previous
    )
    # At most one group continues into each partition, so the broadcast has at most one row per
    # shuffle partition.
    numbered = join(
        numbered, broadcast(offsets), ["_slice", *keys], "left", match_nulls=True
    )
    adjusted_cols = {into: col(into) + coalesce("_rows_before", lit(0))}
    for name in previous:
        boundary_lag = when(col(into) == 1, col("_row_before")[name])
        adjusted_cols[f"previous_{name}"] = boundary_lag.otherwise(
            col(f"previous_{name}")
        )
    return numbered.withColumns(adjusted_cols).drop(
        "_slice", "_rows_before", "_row_before"
    )
