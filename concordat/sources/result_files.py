"""Read saved graph query results from JSON files of any size.

A large document is split into pages at element boundaries of its longest array at depth 3, the
depth of `results.bindings`. Inner pages are parsed as lists of elements. The first and last pages
are parsed together, with a placeholder replacing the inner pages. The document is valid if and only
if all these parts are, and the placeholder marks where the inner pages belong in the bindings.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    substr,
    try_url_decode,
    when,
    xxhash64,
)

from concordat.operators.joins import join, union_by_name
from concordat.sources.bindings import with_bindings
from concordat.sources.borders import survey_json
from concordat.sources.chunks import (
    split_into_pages,
    file_chunk_window,
    read_chunks,
    sum_preceding_chunks,
)
from concordat.storage.scratch import materialize, observe_metrics

_BINDING_DEPTH = 3
_CHUNK_STATS_SCHEMA = (
    "quotes long, nesting array<struct<rise: long, low: long, comma: long>>"
)
_FILE_COLUMNS = ["file_name", "saved_at"]
_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json"}


def list_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the JSON files under `folder` using the downloads table schema, plus `file_name`.

    A file is opened only if the `body` column is used.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **_JSON_READ_OPTIONS
    )
    columns = (
        "path AS file_name",
        "modificationTime AS saved_at",
        "string(content) AS body",
    )
    return _with_download_identifiers(reader.load(folder).selectExpr(*columns))


def read_result_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the JSON files under `folder` into the `with_bindings` schema, plus `file_name`.

    A large document produces multiple rows. An invalid document produces a single row with no
    bindings, whose `body` is the first page that failed to parse.
    """
    chunks_df = read_chunks(
        spark, folder, "}", survey_json, _CHUNK_STATS_SCHEMA, **_JSON_READ_OPTIONS
    )
    pages_df, _ = split_into_pages(chunks_df, _with_boundaries(chunks_df.drop("data")))
    # The reader strips any 3-byte BOM and appends a closing brace unless the file ends with one.
    is_padded = "is_last AND total_size - file_size IN (1, 1 - 3)"
    pages_df = pages_df.withColumn(
        "text", expr(f"IF({is_padded}, left(text, length(text) - 1), text)")
    )

    placeholder = uuid.uuid4().hex
    is_first = col("is_first")
    wrapped_json = concat(
        lit('{"results":{"bindings":['), substr("text", lit(2)), lit("]}}")
    )
    body = when(is_first, col("text")).otherwise(wrapped_json).alias("body")
    standalone_pages_df = pages_df.where("is_first = is_last").select(
        *_FILE_COLUMNS, "page_no", body
    )
    head, tail = (
        F.max(when(condition, col("text"))) for condition in (is_first, ~is_first)
    )
    body = concat(
        head, lit("," + json.dumps({"item": {"value": placeholder}})), tail
    ).alias("body")
    outer_pages = pages_df.where("is_first <> is_last").groupBy(*_FILE_COLUMNS)
    outer_pages = outer_pages.agg(F.min("page_no").alias("page_no"), body)

    placeholder_position = array_position("bindings.item.value", placeholder).cast(
        "int"
    )
    parsed_df = with_bindings(
        union_by_name(standalone_pages_df, outer_pages)
    ).withColumns({"count": array_size("bindings"), "gap": placeholder_position})
    parsed_df, observation = observe_metrics(
        parsed_df, is_cut=expr("any(page_no > 1 OR gap > 0)")
    )
    parsed_df = materialize(parsed_df, "pages")
    if observation.get["is_cut"]:
        parsed_df = _validate_document_pages(parsed_df)
    return _with_download_identifiers(
        parsed_df.select(*_FILE_COLUMNS, "body", "bindings", "bindings_before")
    )


def empty_results(spark: SparkSession, mtime_by_path: dict[str, datetime]) -> DataFrame:
    """Build documents with no bindings from the paths and modification times of zero-byte files."""
    files_df = spark.createDataFrame(
        list(mtime_by_path.items()), "file_name string, saved_at timestamp"
    )
    return _with_download_identifiers(files_df.withColumn("body", lit("")))


def _with_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Add a split offset (`border`) to the chunks inside each file's longest array at depth 3."""
    nesting = col("nesting")[(sum_preceding_chunks("quotes") % 2).cast("int")]
    min_depth = sum_preceding_chunks("nesting.rise") + col("nesting.low")
    chunks_df = chunks_df.withColumn("nesting", nesting).withColumn("floor", min_depth)
    chunks_df = chunks_df.withColumns(
        {
            "array_no": count_if(col("floor") < _BINDING_DEPTH).over(
                file_chunk_window()
            ),
            "border": when(col("floor") == _BINDING_DEPTH, col("nesting.comma")),
        }
    )
    boundary_count = count("border").over(Window.partitionBy("file_name", "array_no"))
    longest_array = F.max(struct("length", "array_no")).over(
        Window.partitionBy("file_name")
    )
    boundary = when(col("array_no") == longest_array["array_no"], col("border"))
    return chunks_df.withColumn("length", boundary_count).withColumn("border", boundary)


def _validate_document_pages(pages_df: DataFrame) -> DataFrame:
    """Validate each file's parsed pages as a whole and compute file-level binding offsets."""
    file_window = "OVER (PARTITION BY file_name)"
    inner_count = "IF(page_no > 1, count, 0)"
    validation_df = pages_df.selectExpr(
        "file_name",
        "page_no",
        f"min(IF(count IS NULL, page_no, NULL)) {file_window} AS first_fault",
        f"max(gap) {file_window} AS gap",
        f"sum({inner_count}) OVER (PARTITION BY file_name ORDER BY page_no) - count AS inner_before",
        f"sum({inner_count}) {file_window} AS inner_total",
    )
    # If the bindings contain no placeholder, the inner pages were split from a different array.
    validation_df = validation_df.where(
        "coalesce(page_no = first_fault, page_no = 1 OR gap > 0)"
    )
    retained_df = join(
        pages_df.drop("gap"),
        materialize(validation_df, "verdicts"),
        ["file_name", "page_no"],
    )

    def build_segment_sql(bindings: str, offset: str) -> str:
        return (
            f"named_struct('bindings', {bindings}, 'bindings_before', bigint({offset}))"
        )

    head_sql = build_segment_sql("slice(bindings, 1, gap - 1)", "0")
    tail_sql = build_segment_sql(
        "slice(bindings, gap + 1, count)", "gap - 1 + inner_total"
    )
    segments_sql = f"""CASE
        WHEN first_fault IS NOT NULL OR gap = 0 THEN array({build_segment_sql("bindings", "0")})
        WHEN page_no > 1 THEN array({build_segment_sql("bindings", "gap - 1 + inner_before")})
        ELSE array({head_sql}, {tail_sql})
    END"""
    return retained_df.selectExpr(*_FILE_COLUMNS, "body", f"inline({segments_sql})")


def _with_download_identifiers(documents_df: DataFrame) -> DataFrame:
    """Derive `download_id` and `query_name` from `QUERY.json` or `graph_downloads/QUERY/PAGE.json`.

    A numeric file stem is used as the ID; otherwise the ID is a hash of the query and file name.
    """
    query_dir = regexp_extract(
        "file_name", "/graph_downloads/(?:.*/)?([^/]+)/[^/]+$", 1
    )
    stem = regexp_extract("file_name", r"([^/]*)\.json$", 1)
    query_name = coalesce(nullif(query_dir, lit("")), stem)
    query_name = coalesce(
        try_url_decode(replace(query_name, lit("+"), lit("%2B"))), query_name
    )
    numeric_id = regexp_extract(stem, "^[0-9]+$", 0).try_cast("long")
    download_id = coalesce(numeric_id, xxhash64(query_name, concat(stem, lit(".json"))))
    return documents_df.select(
        download_id.alias("download_id"), query_name.alias("query_name"), "*"
    )
