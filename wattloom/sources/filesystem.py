"""Directory listing and small state files on any Hadoop file system that Spark is configured for."""

import json
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_TEMP_SUFFIX = ".draft"

# Opening a file costs about as much as reading this many bytes of it.
_SMALL_FILE_BYTES = 4 << 20


class FolderSize(NamedTuple):
    """The file count and total size of a directory, including its subdirectories."""

    n_files: int
    n_bytes: int

    @property
    def has_small_files(self) -> bool:
        """Whether the average file is small enough that compaction would speed up reads."""
        return self.n_bytes < self.n_files * _SMALL_FILE_BYTES


def _hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _read_json(fs, hadoop_path) -> Any:
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def existing_child_paths(
    spark: SparkSession, directory: str, children: list[str]
) -> list[str]:
    """Return the full path of each relative path in ``children`` that exists under ``directory``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return [
        f"{directory}/{child}"
        for child in children
        if fs.exists(hadoop_path.suffix(f"/{child}"))
    ]


def filter_existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return the paths that exist. All paths must be on the same file system."""
    if not paths:
        return []
    fs = _get_filesystem_and_path(spark, paths[0])[0]
    path_class = _hadoop_class(spark, "Path")
    return [path for path in paths if fs.exists(path_class(path))]


def folder_sizes(
    spark: SparkSession, directory: str, children: list[str]
) -> list[FolderSize]:
    """Return the size of each relative path under ``directory``. Missing paths are treated as empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)

    def get_size(child) -> FolderSize:
        if not fs.exists(child):
            return FolderSize(0, 0)
        summary = fs.getContentSummary(child)
        return FolderSize(summary.getFileCount(), summary.getLength())

    return [get_size(hadoop_path.suffix(f"/{child}")) for child in children]


def qualify_path(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the fully qualified path, both in Spark's string format and as a URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.toString().rstrip("/"), hadoop_path.toUri().toASCIIString()


def _list_visible_entries(spark: SparkSession, directory: str) -> Iterator:
    """Yield directory entries, skipping the hidden marker files and temporary directories that readers ignore."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if fs.exists(hadoop_path):
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next()
            if not entry.getPath().getName().startswith(("_", ".")):
                yield entry


def has_data(spark: SparkSession, directory: str) -> bool:
    """Return whether a directory contains any non-hidden entries."""
    return next(_list_visible_entries(spark, directory), None) is not None


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Search a directory recursively for any non-hidden file and return its relative path, or None if there is none."""
    pending_dirs = [""]
    while pending_dirs:
        parent = pending_dirs.pop()
        for entry in _list_visible_entries(spark, f"{directory}/{parent}"):
            if entry.isFile():
                return parent + entry.getPath().getName()
            pending_dirs.append(f"{parent}{entry.getPath().getName()}/")
    return None


@dataclass(frozen=True)
class StateFile:
    """A JSON file that persists a single value, such as a cursor, between job runs."""

    spark: SparkSession
    path: str

    def load(self, default: Any = None) -> Any:
        """Return the saved value, or ``default`` if none has been saved."""
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self.path)
        if fs.exists(hadoop_path):
            return _read_json(fs, hadoop_path)
        # Rename is not atomic on some file systems. A crash midway leaves the value only in the completed temp file.
        temp_path = hadoop_path.suffix(_TEMP_SUFFIX)
        if fs.exists(temp_path):
            with suppress(json.JSONDecodeError):
                return _read_json(fs, temp_path)
        return default

    def save(self, value: Any) -> None:
        """Write the value to a temp file and rename it into place, so a crash never leaves a partial state file."""
        fs, hadoop_path = _get_filesystem_and_path(self.spark, self.path)
        temp_path = hadoop_path.suffix(_TEMP_SUFFIX)
        stream = fs.create(temp_path, True)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return
        rename_enum = _hadoop_class(self.spark, "Options").Rename
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = _hadoop_class(self.spark, "FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        context.rename(temp_path, hadoop_path, options)
