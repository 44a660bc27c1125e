"""A point-in-time snapshot of the three source systems, stored as a directory of tables."""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType, DataType, IntegralType, NullType, StructType

from concordat.sources import csv_files
from concordat.sources.bindings import (
    bindings_to_triples,
    flatten_bindings_with_metadata,
    with_bindings,
)
from concordat.sources.result_files import list_result_files, read_result_files
from concordat.sources.schemas import EXTRACT_SCHEMAS, TABLE_SCHEMAS, SchemaError
from concordat.storage import files
from concordat.storage.scratch import application_scope, materialize

_SCHEMAS = TABLE_SCHEMAS | EXTRACT_SCHEMAS
_CHAPTER_EXPORTS = ("person_export", "office_export")

# CSV dialect of each extract. Columns are read by position.
EXTRACT_DIALECTS = {
    "catalogue_person_ids": csv_files.HEADERLESS,
    "register_primary_ids": csv_files.HEADERLESS,
    "register_live_links": csv_files.COMMA,
    "register_all_links": csv_files.COMMA,
    "role_export": csv_files.NULL_AS_WORD,
}


class Snapshot:
    """Expose a directory's input tables as attributes: `Snapshot(spark, folder).graph_triples`.

    Table NAME is read from the file or directory `NAME.parquet` and validated against its declared
    schema on first access. The person and office exports and the extracts may instead be a file or
    directory `NAME.csv`, and the downloads a `graph_downloads` directory of JSON files. If there is
    no graph dump, the downloads are used as a fallback. DataFrames in `tables` override the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.run_date: date | None = None
        self.allow_stale = False
        self._tables = dict(tables or {})

    @classmethod
    def of(cls, spark: SparkSession, inputs: Inputs) -> Snapshot:
        """Create a snapshot from a directory path, or return an existing snapshot unchanged."""
        return inputs if isinstance(inputs, Snapshot) else cls(spark, str(inputs))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in _SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        """Return the named table with its declared columns, loading it on first access."""
        if name not in self._tables:
            with application_scope():
                self._tables[name] = self._load(name)
        return self._tables[name]

    @property
    def graph_results(self) -> DataFrame:
        """The downloads parsed by `with_bindings`. Files are read once, large ones in chunks."""
        if "file_name" not in self.graph_downloads.columns:
            return with_bindings(self.graph_downloads)
        if "graph_results" not in self._tables:
            with application_scope():
                downloads_dir = f"{self.folder}/graph_downloads"
                self._tables["graph_results"] = read_result_files(
                    self.spark, downloads_dir
                )
        return self._tables["graph_results"]

    def require(self, *names: str) -> None:
        """Eagerly validate that the named tables exist and match their schemas."""
        for name in names:
            self.table(name)

    def having(self, **tables: DataFrame) -> Snapshot:
        """Return a copy with the given tables overridden."""
        snapshot = copy(self)
        snapshot._tables = self._tables | tables
        return snapshot

    def for_run(self, run_date: date | None, allow_stale: bool = False) -> Snapshot:
        """Return a copy that requires office files saved on `run_date`, unless `allow_stale`."""
        snapshot = copy(self)
        snapshot.run_date, snapshot.allow_stale = run_date, allow_stale
        return snapshot

    def of_chapter(self, name: str, chapter: str | None) -> Snapshot:
        """Return a snapshot with one export filtered to a cathedral chapter; None keeps all."""
        if chapter is None:
            return self
        return self.having(**{name: self.table(name).where(col("chapter") == chapter)})

    def without_dump(self) -> Snapshot:
        """Return a copy that derives its triples from saved downloads instead of the graph dump."""
        triples_df = bindings_to_triples(self.graph_bindings, by_query=True)
        with application_scope():
            return self.having(graph_triples=materialize(triples_df, "triples"))

    def lacks_dump(self) -> bool:
        """Return whether the graph triples come from saved downloads."""
        return "query_name" in self.graph_triples.columns

    def graph_for(self, query_name: str) -> DataFrame:
        """Return the triples for a graph query: the full dump, or that query's downloaded results.

        Labels in downloaded results were already selected by the query, so all are tagged German.
        """
        triples_df = self.graph_triples
        if not self.lacks_dump():
            return triples_df
        return triples_df.where(col("query_name") == query_name).withColumn(
            "lang", lit("de")
        )

    def provides(self, name: str) -> bool:
        """Return whether the table is available as a DataFrame, Parquet or CSV."""
        return name in self._tables or bool(
            self._find(name, "parquet") or self._find(name, "csv")
        )

    def csv_path(self, name: str) -> str | None:
        """Return the path of the table's CSV export, or None if it is not read from CSV."""
        return None if self._find(name, "parquet") else self._find(name, "csv")

    def _find(self, name: str, extension: str) -> str | None:
        path = f"{self.folder}/{name}.{extension}"
        return path if self.folder and files.exists(self.spark, path) else None

    def _load(self, name: str) -> DataFrame:
        schema = _SCHEMAS[name]
        if path := self._find(name, "parquet"):
            # Bindings are partitioned, so an empty table has no files to infer the schema from.
            reader = (
                self.spark.read.schema(schema)
                if name == "graph_bindings"
                else self.spark.read
            )
            return conform_to_schema(reader.parquet(path), schema, path)
        path = self._find(name, "csv")
        if path and name in _CHAPTER_EXPORTS:
            return csv_files.fail_on_malformed_records(
                csv_files.read_by_header(self.spark, path, schema)
            )
        if path and name in EXTRACT_DIALECTS:
            return csv_files.read_by_position(
                self.spark, path, schema, EXTRACT_DIALECTS[name]
            )
        downloads_dir = f"{self.folder}/graph_downloads"
        has_downloads_dir = bool(self.folder) and files.exists(
            self.spark, downloads_dir
        )
        if name == "graph_downloads" and has_downloads_dir:
            return list_result_files(self.spark, downloads_dir)
        if name == "graph_bindings":
            return flatten_bindings_with_metadata(self.graph_results).select(
                schema.names
            )
        has_results = has_downloads_dir or any(
            map(self.provides, ("graph_downloads", "graph_bindings"))
        )
        if name == "graph_triples" and has_results:
            return self.without_dump().graph_triples
        raise FileNotFoundError(f"There is no table {name} in {self.folder}")


# Input type of every job and report: a directory of tables or a snapshot.
Inputs = str | Snapshot


def conform_to_schema(df: DataFrame, schema: StructType, source: str) -> DataFrame:
    """Select and cast columns to match `schema`, or raise a `SchemaError` that names `source`."""
    actual_types = {field.name: field.dataType for field in df.schema}
    for field in schema:
        if field.name not in actual_types:
            raise SchemaError(f"{source} lacks the column {field.name}")
        if not _is_compatible_type(actual_types[field.name], field.dataType):
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise SchemaError(
                f"{source} holds {field.name} as {actual}, not as {expected}"
            )
    return df.to(schema)


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    both_integers = isinstance(actual, IntegralType) and isinstance(
        expected, IntegralType
    )
    return actual == expected or both_integers or isinstance(actual, NullType)
