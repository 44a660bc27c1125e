"""Text expressions for cleaning values and rendering them in upload formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    when,
)

from concordat.functions.expressions import ColumnOrName, as_column


def is_non_empty(text: ColumnOrName) -> Column:
    """Return true if the text is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    text = as_column(text)
    return when(text != "", text)


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one leading `prefix` from the text, if present."""
    return regexp_replace(text, rf"^\Q{prefix}\E", "")


def concat_or_null(separator: str, first: ColumnOrName, second: ColumnOrName) -> Column:
    """Concatenate two strings with a separator; return null if either is null."""
    return concat(first, lit(separator), second)


def quoted(text: ColumnOrName) -> Column:
    """Wrap the text in double quotes without escaping it; null stays null."""
    return concat(lit('"'), text, lit('"'))


def has_tab_or_newline(*columns: ColumnOrName) -> Column:
    """Return true if any column has a tab or line break, which would corrupt a line-based file."""
    return concat_ws("", *columns).rlike(r"[\t\r\n]")


def sql_literal(text: ColumnOrName) -> Column:
    """Format the text as a SQL string literal, doubling single quotes and backslashes."""
    return concat(lit("'"), regexp_replace(text, r"(['\\])", "$1$1"), lit("'"))


def csv_record(*fields: ColumnOrName) -> Column:
    """Format a CSV record, quoting only where needed and writing nulls as empty fields."""

    def format_field(field: Column) -> Column:
        escaped = quoted(replace(field, lit('"'), lit('""')))
        return when(field.rlike(r'[,"\r\n]'), escaped).otherwise(
            coalesce(field, lit(""))
        )

    return concat_ws(
        ",", *(format_field(as_column(field).cast("string")) for field in fields)
    )
