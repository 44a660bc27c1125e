"""Atomically publish a job's output to a dated directory."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, date, datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from concordat.parallel import submit
from concordat.sinks.text_files import read_written_csv, write_csv, write_lines
from concordat.sinks.uploads import Upload
from concordat.sources.schemas import EXTRACT_SCHEMAS
from concordat.sources.snapshot import EXTRACT_DIALECTS
from concordat.storage import files
from concordat.storage.scratch import (
    observe_metrics,
    scratch_path,
    scratch_scope,
    store,
)

logger = logging.getLogger(__name__)

MANIFEST_SCHEMA = "job_name string, step_no int, row_count bigint, output_path string"


def resolve_destination(
    spark: SparkSession, output_dir: str | None, run_date: date | None
) -> tuple[str, date]:
    """Return the output directory and run date, defaulting to a scratch path and today (UTC)."""
    return (
        str(output_dir or scratch_path(spark, "output")),
        run_date or datetime.now(UTC).date(),
    )


class Delivery:
    """Stages a job's files and publishes them under `<output_dir>/<run_date>/<job_name>`.

    Inside a `with` block, files are written to a new version directory, concurrently unless their
    result is needed. Exiting the block writes `manifest.json`, which commits the version and
    supersedes any earlier one for the same date. Scratch tables created in the block are removed.
    Without `output_dir`, the job is a dry run whose files last only as long as the application.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        output_dir: str | None = None,
        run_date: date | None = None,
        step_no: int | None = None,
        chapter: str | None = None,
    ):
        self.spark = spark
        self.output_dir, self.run_date = resolve_destination(
            spark, output_dir, run_date
        )
        self.name = (
            job_name if chapter is None else f"{job_name}-{quote(chapter, safe='')}"
        )
        self._target = f"{self.output_dir}/{self.run_date}/{self.name}"
        self._manifest = {"job_name": job_name, "step_no": step_no}
        self._published: str | None = None
        self._writes: list[Future] = []
        self._reader = spark.read

    def __enter__(self) -> Delivery:
        self._publication = self._publish()
        return self._publication.__enter__()

    def __exit__(self, *exc_info) -> bool | None:
        return self._publication.__exit__(*exc_info)

    @contextmanager
    def _publish(self) -> Iterator[Delivery]:
        def serialize_manifest() -> str:
            return json.dumps(self._manifest, ensure_ascii=False, sort_keys=True)

        new_version = files.new_edition(self.spark, self._target, serialize_manifest)
        with scratch_scope(self.spark), new_version as self._staging:
            with ThreadPoolExecutor() as self._pool:
                yield self
            for future in self._writes:
                future.result()
        self._published = self._staging
        logger.info("Delivered %s: %s", self._published, serialize_manifest())

    def is_complete(self) -> bool:
        """Return whether this job's output has been published for the run date."""
        self._published = self._published or files.get_latest_published_version(
            self.spark, self._target
        )
        return self._published is not None

    @property
    def path(self) -> str:
        """The published directory, cached once resolved so that reads never mix in a later run."""
        if not self.is_complete():
            raise FileNotFoundError(f"Nothing has been delivered in {self._target}")
        return self._published

    @property
    def manifest_path(self) -> str:
        """The path of the published manifest."""
        return f"{self.path}/{files.MANIFEST_FILENAME}"

    @property
    def rows(self) -> DataFrame:
        """The published result table."""
        return self._reader.parquet(f"{self.path}/rows")

    def folders(self, name: str) -> dict[str, str]:
        """Map each entry in the published subdirectory `name` to its path."""
        directory = f"{self.path}/{name}"
        return {
            entry: f"{directory}/{entry}"
            for entry in files.list_names(self.spark, directory)
        }

    def dated(self, name: str, extension: str) -> str:
        """Return a file name with the run date. On disk, it is a directory of part files."""
        return f"{name}_{self.run_date}.{extension}"

    def staging_path(self, name: str) -> str:
        """Return the staging path for the output to be published as `name`."""
        return f"{self._staging}/{name}"

    def report(self, **metrics: object) -> None:
        """Record metrics in the manifest."""
        self._manifest.update(metrics)

    def table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table synchronously and return it for use within the block."""
        return store(df, self.staging_path(name), partition_by)

    def result(
        self, df: DataFrame, partition_by: str | None = None, **metrics: Column
    ) -> DataFrame:
        """Write the job's result table synchronously and return it for use within the block.

        The row count and the aggregates in `metrics` are collected for the manifest in the same pass.
        """
        df, observation = observe_metrics(df, row_count=count("*"), **metrics)
        stored_df = self.table("rows", df, partition_by)
        self._reader.schema(df.schema)
        self.meanwhile(
            lambda: self.report(
                output_path=self.staging_path("rows"), **observation.get
            )
        )
        return stored_df

    def export(self, name: str, df: DataFrame) -> DataFrame:
        """Write an extract as CSV and read it back, so the job uses exactly what it publishes."""
        path = self.staging_path(f"{name}.csv")
        dialect = EXTRACT_DIALECTS[name]
        write_csv(df, path, dialect)
        return read_written_csv(self.spark, path, EXTRACT_SCHEMAS[name], dialect)

    def attach(self, name: str, df: DataFrame) -> None:
        """Write an additional Parquet table asynchronously."""
        self.meanwhile(lambda: df.write.parquet(self.staging_path(name)))

    def sheet(self, name: str, df: DataFrame) -> None:
        """Write a dated CSV with a header asynchronously."""
        self.meanwhile(
            lambda: write_csv(df, self.staging_path(self.dated(name, "csv")))
        )

    def upload(self, upload: Upload) -> None:
        """Write a dated upload file asynchronously and quarantine rows with tabs or line breaks."""
        path = self.staging_path(self.dated(upload.name, upload.extension))
        self.meanwhile(
            lambda: write_lines(upload.lines, path, upload.header, upload.footer)
        )
        self.quarantine(upload.name, upload.unsafe, "tab_or_line_break")

    def quarantine(self, name: str, df: DataFrame, reason: str) -> None:
        """Write rows to `quarantine/<name>`, adding a `reason` column if they lack one."""
        quarantined_df = (
            df if "reason" in df.columns else df.withColumn("reason", lit(reason))
        )
        self.attach(f"quarantine/{name}", quarantined_df)

    def meanwhile(self, write_fn: Callable[[], None]) -> None:
        """Submit a background write that is awaited before the output is published."""
        self._writes.append(submit(self.spark, self._pool, write_fn))
