"""Render change sets in the formats accepted by the databases and the graph's batch editor."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import format_string, lit

from concordat.functions.expressions import ColumnOrName
from concordat.functions.text import has_tab_or_newline, csv_record, quoted, sql_literal
from concordat.vocabulary import Authority


@dataclass(frozen=True)
class Upload:
    """Upload file contents: rendered `line` rows, plus rows rejected for tabs or line breaks."""

    name: str
    extension: str
    lines: DataFrame
    unsafe: DataFrame
    header: str | None = None
    footer: str | None = None


def _render_lines(changes_df: DataFrame, line: Column) -> tuple[DataFrame, DataFrame]:
    is_unsafe = has_tab_or_newline(line)
    return changes_df.where(~is_unsafe).select(
        line.alias("line")
    ).distinct(), changes_df.where(is_unsafe)


def _sql_script(
    name: str, changes_df: DataFrame, statement: Column, *tables: str
) -> Upload:
    locks = ", ".join(f"{table} WRITE" for table in tables)
    lines_df, unsafe_df = _render_lines(changes_df, statement)
    return Upload(
        name, "sql", lines_df, unsafe_df, f"LOCK TABLES {locks};", "UNLOCK TABLES;"
    )


def register_update_script(
    name: str, changes_df: DataFrame, target_col: str, value_col: str
) -> Upload:
    """Build SQL setting `target_col` to `value_col` per `register_id`, with `reg_no` as a comment."""
    statement = format_string(
        f"UPDATE register_persons SET {target_col} = %s WHERE register_id = %s; -- id: %s",
        sql_literal(value_col),
        "register_id",
        "reg_no",
    )
    return _sql_script(name, changes_df, statement, "register_persons")


def backlink_insert_script(name: str, backlinks_df: DataFrame) -> Upload:
    """SQL that gives the catalogue items with each `catalogue_id` a link to its `graph_id`."""
    statement = format_string(
        "INSERT INTO catalogue_links (item_id, link_value, authority_id) "
        f"SELECT item_id, %s, {Authority.GRAPH_ID} FROM catalogue_corpus WHERE id_public = %s;",
        sql_literal("graph_id"),
        sql_literal("catalogue_id"),
    )
    return _sql_script(
        name, backlinks_df, statement, "catalogue_links", "catalogue_corpus"
    )


def replacement_sheet(
    name: str, changes_df: DataFrame, column_map: Mapping[str, str]
) -> Upload:
    """Build a CSV upload that updates the text statements of each `graph_id`.

    `column_map` maps headers to columns: a property adds the value, and a minus prefix removes it.
    The batch editor requires text to be quoted in addition to the CSV quoting.
    """
    lines_df, unsafe_df = _render_lines(
        changes_df, csv_record("graph_id", *map(quoted, column_map.values()))
    )
    return Upload(name, "csv", lines_df, unsafe_df, ",".join(["qid", *column_map]))


def creation_sheet(
    items_df: DataFrame, column_map: Mapping[str, ColumnOrName | None]
) -> DataFrame:
    """Build a sheet with a null `qid` so each row creates an item. None leaves a column blank."""
    null_string = lit(None).cast("string")
    columns = [
        null_string if column is None else column for column in column_map.values()
    ]
    return items_df.select(null_string, *columns).toDF("qid", *column_map)
