"""A Parquet table with atomic appends and upserts."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, isnull, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from concordat.operators.joins import semi_join, join
from concordat.storage import files

NUM_BUCKETS = 32

_BUCKET_COL = "key_bucket"
_COMMIT_COL = "commit_no"
_TOMBSTONE_COL = "is_removal"
_BASE, _CHANGE = "base", "change"


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def marker(self) -> str:
        return f"{self.number:010d}.{self.kind}.{quote(self.label, safe='')}"


def _commits_since_snapshot(commits: list[_Commit]) -> list[_Commit]:
    snapshot_index = max(
        (i for i, commit in enumerate(commits) if commit.kind == _BASE), default=0
    )
    return commits[snapshot_index:]


@dataclass(frozen=True)
class StoredTable:
    """A single-writer, merge-on-read table stored as a base snapshot plus incremental changes.

    Each write goes to a new directory and is committed only once its marker file exists, so
    readers never see a partial write. Write cost scales with the rows written, not the table size.
    A write whose `label` is already committed is skipped, which makes retries idempotent. After
    `compact_after` upserts, the table is compacted into a new snapshot; appended rows are never
    rewritten. Directories are never deleted.

    With `bucket_by`, rows are partitioned by a hash of those columns, and a read that matches on
    them scans only the relevant buckets.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    compact_after: int = 64
    bucket_by: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return bool(self._commits())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(label) and any(commit.label == label for commit in self._commits())

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table with `df`."""
        self._write(df, _BASE, label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Append rows to a table without keys."""
        if self.keys:
            raise ValueError("A table with keys takes upserts, not appends")
        self._write(df, _CHANGE, label)

    def upsert(
        self, df: DataFrame, label: str = "", remove: DataFrame | None = None
    ) -> None:
        """Upsert `df`, replacing all rows with matching keys, and delete the keys in `remove`."""
        if not self.keys:
            raise ValueError("A table without keys takes appends, not upserts")
        if remove is not None:
            tombstones_df = remove.select(*self.keys, lit(True).alias(_TOMBSTONE_COL))
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        self._write(df, _CHANGE, label)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table as of its latest commit.

        If given, `matching` filters the table with a semi join on all of its columns, which must
        be key columns if the table has keys. Non-matching rows are then never shuffled.
        """
        commits = _commits_since_snapshot(self._commits())
        if not commits:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        schema_json = files.read_text_file(
            self.spark, f"{self.path}/log/{commits[-1].marker}"
        )
        schema = StructType.fromJson(json.loads(schema_json))
        storage_schema = (
            StructType(list(schema))
            .add(_TOMBSTONE_COL, "boolean")
            .add(_COMMIT_COL, "long")
        )
        bucket_filter = lit(True)
        if self.bucket_by:
            storage_schema.add(_BUCKET_COL, "long")
            if matching is not None and set(self.bucket_by) <= set(matching.columns):
                bucket_rows = matching.select(self._bucket()).distinct().collect()
                bucket_filter = col(_BUCKET_COL).isin(
                    [bucket for (bucket,) in bucket_rows]
                )

        def scan_commits(selected_commits: list[_Commit]) -> DataFrame:
            reader = self.spark.read.schema(storage_schema).option(
                "basePath", f"{self.path}/data"
            )
            df = reader.parquet(
                *(self._folder(commit.number) for commit in selected_commits)
            )
            df = df.where(bucket_filter)
            return (
                df if matching is None else semi_join(df, matching, *matching.columns)
            )

        if self.keys and len(commits) > 1:
            df = self._overlay(
                scan_commits(commits[:1]), scan_commits(commits[1:]), len(commits) > 2
            )
        else:
            df = scan_commits(commits)
        return df.where(isnull(_TOMBSTONE_COL)).select(schema.names)

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, may_overlap: bool
    ) -> DataFrame:
        changed_keys_df = changes_df.select(*self.keys).distinct()
        unchanged_df = join(
            base_df, changed_keys_df, self.keys, "left_anti", match_nulls=True
        )
        if may_overlap:
            commit_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc(_COMMIT_COL))
            )
            changes_df = (
                changes_df.withColumn("_age", commit_rank)
                .where("_age = 1")
                .drop("_age")
            )
        return unchanged_df.unionByName(changes_df)

    def _commits(self) -> list[_Commit]:
        marker_names = files.list_names(self.spark, f"{self.path}/log")
        marker_parts = (name.split(".", 2) for name in marker_names)
        return [
            _Commit(int(commit_number), kind, unquote(label))
            for commit_number, kind, label in marker_parts
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(*self.bucket_by), lit(NUM_BUCKETS))

    def _folder(self, commit_number: int) -> str:
        return f"{self.path}/data/{_COMMIT_COL}={commit_number}"

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        commits = self._commits()
        if label and any(commit.label == label for commit in commits):
            return
        commit_number = max((commit.number for commit in commits), default=0) + 1
        while files.exists(self.spark, self._folder(commit_number)):
            commit_number += 1
        output_df = df
        partition_columns = list(self.partition_by)
        if self.bucket_by:
            partition_columns.append(_BUCKET_COL)
            output_df = df.withColumn(_BUCKET_COL, self._bucket()).hint(
                "rebalance", *partition_columns
            )
        output_df.write.parquet(
            self._folder(commit_number), partitionBy=partition_columns or None
        )
        commit = _Commit(commit_number, kind, label)
        marker_path = f"{self.path}/log/{commit.marker}"
        files.write_text_atomically(
            self.spark, marker_path, df.drop(_TOMBSTONE_COL).schema.json()
        )
        if (
            self.keys
            and len(_commits_since_snapshot([*commits, commit])) > self.compact_after
        ):
            self.replace(self.read())
