"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

MANIFEST_FILENAME = "manifest.json"

_VERSION_PATTERN = re.compile(r"run-([0-9]+)-[0-9a-f]+")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _hidden_sibling_path(path: str, prefix: str) -> str:
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, f"_{prefix}-{uuid.uuid4().hex[:12]}-{name}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return filesystem.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if `folder` is missing."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def is_empty_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a zero-byte file."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        filesystem.isFile(hadoop_path)
        and not filesystem.getFileStatus(hadoop_path).getLen()
    )


def list_empty_files(spark: SparkSession, folder: str) -> dict[str, datetime]:
    """Map non-hidden zero-byte files to their modification times. Spark readers skip such files."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    mtime_by_name = {
        status.getPath().getName(): datetime.fromtimestamp(
            status.getModificationTime() / 1000, UTC
        )
        for status in filesystem.listStatus(hadoop_path)
        if status.isFile() and not status.getLen()
    }
    return {
        name: mtime
        for name, mtime in mtime_by_name.items()
        if not name.startswith(("_", "."))
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a temporary directory in `parent` that is deleted when the application exits."""
    temp_dir = posixpath.join(parent, f"concordat-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return temp_dir


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising `FileExistsError` if the target exists."""
    filesystem, target_path = _get_filesystem_and_path(spark, target)
    if filesystem.exists(target_path):
        raise FileExistsError(target)
    if not filesystem.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Cannot move {source} to {target}")


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = _hidden_sibling_path(path, "draft")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_text_atomically`."""
    filesystem, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


@contextmanager
def borrowed_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a temporary directory in `parent` and delete it when the block exits."""
    temp_dir = posixpath.join(parent, f"borrowed-{uuid.uuid4().hex}")
    filesystem, hadoop_path = _get_filesystem_and_path(spark, temp_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        filesystem.delete(hadoop_path, True)


def _list_versions(spark: SparkSession, target: str) -> list[tuple[int, str]]:
    """Return the number and directory of every version, published or not, newest first."""
    matches = filter(None, map(_VERSION_PATTERN.fullmatch, list_names(spark, target)))
    return sorted(
        ((int(match[1]), f"{target}/{match[0]}") for match in matches), reverse=True
    )


@contextmanager
def new_edition(
    spark: SparkSession, target: str, manifest: Callable[[], str]
) -> Iterator[str]:
    """Yield the next version directory in `target` and publish it if the block succeeds.

    Publishing only writes a small manifest file. No directory is renamed, so it is atomic on
    object stores too. Earlier versions are retained because they may have been uploaded.
    """
    next_version = (
        max((version for version, _ in _list_versions(spark, target)), default=0) + 1
    )
    version_dir = f"{target}/run-{next_version:03d}-{uuid.uuid4().hex[:6]}"
    filesystem, hadoop_path = _get_filesystem_and_path(spark, version_dir)
    filesystem.mkdirs(hadoop_path)
    try:
        yield version_dir
    except Exception:
        filesystem.delete(hadoop_path, True)
        raise
    write_text_atomically(spark, f"{version_dir}/{MANIFEST_FILENAME}", manifest())


def get_latest_published_version(spark: SparkSession, target: str) -> str | None:
    """Return the latest version directory in `target` that has a manifest, or None."""
    version_dirs = (path for _, path in _list_versions(spark, target))
    return next(
        (path for path in version_dirs if exists(spark, f"{path}/{MANIFEST_FILENAME}")),
        None,
    )
