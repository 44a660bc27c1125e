"""Read CSV exports of any size while preserving their text exactly.

Values may contain line breaks, so parsing a line depends on every preceding quote. `chunks`
propagates that state across splits, which allows one large file to be read in parallel. Records and
fields are then parsed with native Spark expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    first,
    get,
    is_valid_utf8,
    isnotnull,
    isnull,
    last,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    raise_error,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from concordat.functions.expressions import any_of, evaluate_once, first_matching_label
from concordat.sources.borders import (
    OPEN_QUOTED_VALUE_PATTERN,
    literal_quote_pattern,
    survey_csv,
)
from concordat.sources.chunks import (
    split_into_pages,
    file_chunk_window,
    read_chunks,
    sum_preceding_chunks,
)
from concordat.sources.schemas import SchemaError
from concordat.storage.files import is_empty_file

_CHUNK_STATS_SCHEMA = "ends_open array<boolean>, resumes_at long, header string"
_PROVENANCE_COLUMNS = ("file_name", "saved_at", "defect", "record")


@dataclass(frozen=True)
class Dialect:
    """A UTF-8 CSV dialect. All dialects escape quotes by doubling them and preserve whitespace."""

    separator: str = ","
    header: bool = True
    null_token: str = ""

    @property
    def options(self) -> dict[str, str | bool]:
        """The options shared by Spark's CSV reader and writer."""
        return {
            "sep": self.separator,
            "header": self.header,
            "nullValue": self.null_token,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }


COMMA = Dialect()
HEADERLESS = Dialect(header=False)
NULL_AS_WORD = Dialect(null_token="NULL")
SEMICOLON = Dialect(separator=";")


def read_by_position(
    spark: SparkSession, path: str, schema: StructType, dialect: Dialect = COMMA
) -> DataFrame:
    """Read CSV files, matching columns to `schema` by position and ignoring any header.

    A malformed record fails the job.
    """
    return fail_on_malformed_records(
        read_records(spark, path, schema, dialect, by_header=False)
    )


def read_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = SEMICOLON,
    required: Sequence[str] = (),
) -> DataFrame:
    """Call `read_records`, matching columns by name. Each file may reorder or add columns."""
    return read_records(spark, path, schema, dialect, by_header=True, required=required)


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect,
    by_header: bool,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read the records of all files under `path` in one scan, regardless of their column layouts.

    Returns the columns of `schema` plus `file_name`, `saved_at`, `defect` (null for a valid record)
    and `record` (the raw text of a malformed one). Empty fields and the null token become null,
    which is invalid in a `required` field. Blank lines are skipped. With `by_header`, a file that
    is missing a declared column raises `SchemaError`. So does a `path` that is a zero-byte file
    when a header is expected, as this indicates a failed download rather than an empty table.
    """
    if dialect.header and is_empty_file(spark, path):
        raise SchemaError(f"{path} is empty and lacks even its header")
    stats_fn = partial(survey_csv, separator=dialect.separator)
    chunks_df = read_chunks(spark, path, "\n", stats_fn, _CHUNK_STATS_SCHEMA)
    boundaries_df = _with_boundaries(chunks_df.drop("data"))
    if by_header:
        header = first(coalesce("header", lit(""))).over(file_chunk_window())
        column_names = transform(
            _fields(_strip_carriage_return(col("header")), dialect), _unquote
        )
        boundaries_df = boundaries_df.withColumn("header", header).withColumn(
            "header", column_names
        )
    else:
        boundaries_df = boundaries_df.withColumn("header", lit(schema.names))
    column_indices = transform(
        lit(schema.names), lambda name: array_position("header", name) - 1
    )
    layout_cols = {"places": column_indices.cast("array<int>"), "width": size("header")}
    pages_df, page_metadata_df = split_into_pages(
        chunks_df, boundaries_df.withColumns(layout_cols).drop("header")
    )

    if by_header and (
        invalid_page := page_metadata_df.where("array_contains(places, -1)").first()
    ):
        missing_col = schema.names[invalid_page.places.index(-1)]
        raise SchemaError(
            f"{unquote(invalid_page.file_name)} lacks the column {missing_col}"
        )
    return _cast_to_schema(
        _split_into_records(pages_df, dialect), schema, dialect, required
    )


def split_malformed_records(records_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `read_records` output into valid rows and malformed records with their file names."""
    valid_df = records_df.where("defect IS NULL").drop(*_PROVENANCE_COLUMNS)
    return valid_df, records_df.where("defect IS NOT NULL").select(
        "file_name", "defect", "record"
    )


def fail_on_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the rows of `read_records`, failing at execution time on the first malformed one."""
    error_expr = raise_error(concat_ws(": ", "file_name", "defect", "record"))
    return records_df.where(when(isnull("defect"), True).otherwise(error_expr)).drop(
        *_PROVENANCE_COLUMNS
    )


def _with_boundaries(chunks_df: DataFrame) -> DataFrame:
    """Add each chunk's first record boundary as `border`, based on whether it starts inside quotes.

    A chunk either preserves the quote state, flips it, or resets it to a fixed value. The state
    follows from the parity of flips since the last reset, so a stray quote only has a local effect.
    """
    from_unquoted, from_quoted = (
        col("ends_open")[start_state].cast("int") for start_state in (0, 1)
    )
    chunks_df = chunks_df.withColumn(
        "flips", sum_preceding_chunks((from_unquoted > from_quoted).cast("int"))
    )
    reset_state = when(from_unquoted == from_quoted, from_unquoted + col("flips"))
    preceding_window = file_chunk_window().rowsBetween(Window.unboundedPreceding, -1)
    state = coalesce(
        last(reset_state, ignorenulls=True).over(preceding_window), lit(0)
    ) + col("flips")
    return chunks_df.withColumn(
        "border", when(state % 2 == 0, 0).otherwise(col("resumes_at"))
    )


def _split_into_records(pages_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Return one row per `record`, with its `fields`. An oversized page yields one null record."""
    record_pattern = rf'(?:[^"\n]++|{literal_quote_pattern(dialect.separator)}|{OPEN_QUOTED_VALUE_PATTERN}"?)++'
    lines = array_remove(regexp_extract_all("text", lit(record_pattern), 0), "\r")
    metadata_cols = ["file_name", "saved_at", "places", "width", "is_first", "is_utf8"]
    exploded_records = posexplode(coalesce(lines, array(lit(None)))).alias(
        "number", "record"
    )
    records_df = pages_df.withColumn("is_utf8", is_valid_utf8("text")).select(
        *metadata_cols, exploded_records
    )
    if dialect.header:
        records_df = records_df.where("NOT is_first OR number > 0 OR record IS NULL")
    records_df = records_df.withColumn("record", _strip_carriage_return(col("record")))
    return records_df.withColumn(
        "fields", evaluate_once(_fields(col("record"), dialect))
    )


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _fields(record: Column, dialect: Dialect) -> Column:
    """Split a record into fields, keeping quotes and stopping at the first badly quoted field."""
    separator = re.escape(dialect.separator)
    field_pattern = (
        rf'\G({OPEN_QUOTED_VALUE_PATTERN}"|(?!")[^{separator}]*+){separator}'
    )
    matched_fields = regexp_extract_all(
        concat(record, lit(dialect.separator)), lit(field_pattern), 1
    )
    return when(record.contains('"'), matched_fields).otherwise(
        split(record, separator)
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _cast_to_schema(
    records_df: DataFrame, schema: StructType, dialect: Dialect, required: Sequence[str]
) -> DataFrame:
    temp_cols = {name: f"_cell_{index}" for index, name in enumerate(schema.names)}
    fields = (get("fields", col("places")[index]) for index in range(len(temp_cols)))
    records_df = records_df.withColumns(
        dict(zip(temp_cols.values(), map(_unquote, fields)))
    )
    raw_values = {
        name: when(~col(temp_col).isin("", dialect.null_token), col(temp_col))
        for name, temp_col in temp_cols.items()
    }
    cast_values = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in schema
    }
    non_string_cols = [field.name for field in schema if field.dataType != StringType()]
    record = col("record")
    rebuilt_record = array_join("fields", dialect.separator)
    error_code = first_matching_label(
        {
            "record_too_long": record.isNull(),
            "wrong_encoding": ~col("is_utf8")
            & record.contains("\N{REPLACEMENT CHARACTER}"),
            "wrong_quoting": octet_length(rebuilt_record) != octet_length(record),
            "wrong_field_count": size("fields") != col("width"),
            "wrong_type": any_of(
                raw_values[name].isNotNull() & cast_values[name].isNull()
                for name in non_string_cols
            ),
            "missing_value": any_of(raw_values[name].isNull() for name in required),
        }
    )
    return records_df.withColumn("defect", evaluate_once(error_code)).select(
        *(value.alias(name) for name, value in cast_values.items()),
        "file_name",
        "saved_at",
        "defect",
        when(isnotnull("defect"), record).alias("record"),
    )
