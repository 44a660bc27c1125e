"""Read large files in parallel, even when their records contain separators.

Each file split is read once and persisted as chunks with per-chunk statistics. A running sum of
those statistics gives the parser state at the start of each chunk, and hence its first record
boundary. Text before that boundary is appended to the chunk in which its record started. The result
is pages of complete records. Only the statistics and these fragments are shuffled to find them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    timestamp_micros,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from concordat.operators.joins import join
from concordat.sources.borders import gather
from concordat.storage.scratch import materialize, observe_metrics, scratch_path, store

# Longer spans without a record boundary (e.g. from a missing quote) are not assembled in memory.
MAX_PAGE_BYTES = 64 << 20

_SPLIT_SELECT_EXPRS = (
    "_metadata.file_path AS file_name",
    "_metadata.file_size AS file_size",
    "unix_micros(_metadata.file_modification_time) AS saved_at",
    "_metadata.file_block_start AS split",
    "binary(value) AS piece",
)
_CHUNK_SCHEMA = (
    "file_name string, file_size long, saved_at long, split long, "
    "is_first boolean, size long, data binary"
)

# Rows this large need small row groups, or a reader would hold thousands of them at once.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
}


def file_chunk_window() -> WindowSpec:
    """Return a window partitioned by file and ordered by chunk position."""
    return Window.partitionBy("file_name").orderBy("split", "chunk")


def sum_preceding_chunks(column: Column | str) -> Column:
    """Sum a column over the preceding chunks of the same file."""
    preceding_window = file_chunk_window().rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def read_chunks(
    spark: SparkSession,
    path: str,
    separator: str,
    stats_fn: Callable[[bytes, bool], dict],
    stats_schema: str,
    **options: str,
) -> DataFrame:
    """Read all files under `path` as chunks that end with `separator`, even if the file does not.

    `stats_fn(data, is_first)` returns a chunk's statistics, matching `stats_schema`. The chunks are
    persisted because Spark may split the files differently when it reads them again.
    """
    schema = StructType.fromDDL(f"{_CHUNK_SCHEMA}, {stats_schema}")
    reader = spark.read.options(recursiveFileLookup=True, **options)
    pieces_df = reader.text(path, lineSep=separator).selectExpr(*_SPLIT_SELECT_EXPRS)
    build_chunks = partial(
        gather, separator.encode(), stats_fn, to_arrow_schema(schema)
    )
    chunks_df = pieces_df.mapInArrow(build_chunks, schema).withColumns(
        {
            "saved_at": timestamp_micros("saved_at"),
            "chunk": monotonically_increasing_id(),
        }
    )
    return store(chunks_df, scratch_path(spark, "chunks"), **_LARGE_ROW_PARQUET_OPTIONS)


def split_into_pages(
    chunks_df: DataFrame, boundaries_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the pages between record boundaries, both with and without their `text`.

    `boundaries_df` has the columns of `chunks_df` except `data`, plus `border`, the chunk's first
    record boundary or null. A page inherits the columns of the chunk in which it starts. It also
    has a 1-based `page_no`, an `is_last` flag and the `total_size` of its file's chunks. Its text
    is null if it exceeds `MAX_PAGE_BYTES`.
    """
    over_clause = "OVER (PARTITION BY file_name ORDER BY split, chunk)"
    offsets_df = boundaries_df.withColumns(
        {
            "border": expr("IF(is_first, 0, border)"),
            "offset": sum_preceding_chunks("size"),
            "total_size": expr("sum(size) OVER (PARTITION BY file_name)"),
        }
    )
    page_start = "offset + border"
    next_start = f"coalesce(lead({page_start}) IGNORE NULLS {over_clause}, total_size)"
    prev_start = f"lag({page_start}) IGNORE NULLS {over_clause}"
    prev_page_fits = (
        f"coalesce({page_start}, {next_start}) - {prev_start} <= {MAX_PAGE_BYTES}"
    )
    plan_df = offsets_df.selectExpr(
        "*",
        f"count(border) {over_clause} AS page_no",
        f"lead(border) IGNORE NULLS {over_clause} IS NULL AS is_last",
        f"{next_start} - ({page_start}) <= {MAX_PAGE_BYTES} AS fits",
        f"IF({prev_page_fits}, coalesce(border, size), 0) AS handed_back",
    )
    plan_df, observation = observe_metrics(plan_df, handed_back=F.sum("handed_back"))
    plan_df = materialize(plan_df, "plan")
    data_df = chunks_df.select("chunk", "data")

    pages_df = plan_df.where("border IS NOT NULL")
    if observation.get["handed_back"]:
        fragments_df = join(
            data_df, plan_df.where("handed_back > 0"), "chunk"
        ).selectExpr(
            "file_name",
            "IF(border IS NULL, page_no, page_no - 1) AS page_no",
            "struct(offset, string(substring(data, 1, int(handed_back))) AS text) AS head",
        )
        continuation = expr(
            "array_join(sort_array(collect_list(head)).text, '') AS rest"
        )
        continuations_df = fragments_df.groupBy("file_name", "page_no").agg(
            continuation
        )
        pages_df = materialize(
            join(pages_df, continuations_df, ["file_name", "page_no"], "left"), "seams"
        )
    else:
        pages_df = pages_df.withColumn("rest", lit(""))
    text = expr(
        "IF(fits, concat_ws('', string(substring(data, int(border) + 1)), rest), NULL)"
    )
    return (
        join(data_df, pages_df, "chunk").withColumn("text", text).drop("data", "rest"),
        pages_df,
    )
