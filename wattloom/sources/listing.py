"""List a directory tree into a DataFrame on the executors, without collecting file names to the driver.

Tasks use PyArrow, which supports local and mounted file systems, HDFS, S3, Google Cloud Storage and Azure.
"""

import logging
import re
import sys
from collections import deque
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import to_utc_ntz
from wattloom.operators.partitioning import repartition_across_tasks
from wattloom.sources.filesystem import filter_existing_paths, qualify_path
from wattloom.workspace import materialize

logger = logging.getLogger(__name__)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, n_bytes long, arrived_at timestamp_ntz"


def list_files(
    spark: SparkSession, root: str, folders_per_step: int = 128
) -> DataFrame:
    """Recursively list files, including empty ones, as ``path``, ``n_bytes`` and ``arrived_at`` (mtime in UTC).

    As in Spark, names starting with '.' or '_' are ignored. Each task scans up to ``folders_per_step`` folders per
    assigned subtree and returns the rest for repartitioning, which balances a large tree across tasks.
    If PyArrow cannot open the file system, this falls back to Spark's own listing, which skips empty files.
    """
    if not filter_existing_paths(spark, [root]):
        raise FileNotFoundError(f"there is no folder {root}")
    root, uri = qualify_path(spark, root)
    uri = re.sub("^s3[an]:", "s3:", uri)
    try:
        file_system, base = fs.FileSystem.from_uri(uri)
        file_system.get_file_info(base)
    except (pa.ArrowException, OSError) as error:
        logger.warning(
            "listing %s in one process, and without empty files: %s", root, error
        )
        files = spark.read.load(
            literal_path(root), "binaryFile", recursiveFileLookup=True
        )
        arrived_at = to_utc_ntz(F.col("modificationTime"))
        return materialize(
            files.select(
                "path", F.col("length").alias("n_bytes"), arrived_at.alias("arrived_at")
            )
        )

    def scan_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["name"].to_pylist():
                yield from _scan_subtree(
                    *fs.FileSystem.from_uri(uri), folder, folders_per_step
                )

    listings = []
    pending_folders = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while not listings or not listings[-1].filter("n_bytes is null").isEmpty():
        listings.append(
            materialize(
                pending_folders.mapInArrow(
                    scan_folders, "name string, n_bytes long, changed long"
                )
            )
        )
        pending_folders = repartition_across_tasks(
            listings[-1].filter("n_bytes is null").select("name"), ["name"]
        )
    path = F.concat(F.lit(root), "name")
    arrived_at = to_utc_ntz(F.timestamp_micros("changed"))
    files = reduce(DataFrame.union, listings).filter("n_bytes is not null")
    return files.select(path.alias("path"), "n_bytes", arrived_at.alias("arrived_at"))


def _scan_subtree(
    file_system: fs.FileSystem, base: str, folder: str, n_folders: int
) -> Iterator[pa.RecordBatch]:
    """Scan up to ``n_folders`` folders breadth-first, yielding their files, then unvisited folders with a null size."""
    schema = pa.schema(
        {"name": pa.string(), "n_bytes": pa.int64(), "changed": pa.int64()}
    )
    pending_folders = deque([folder])
    while pending_folders and n_folders:
        folder = pending_folders.popleft()
        files = []
        n_folders = n_folders - 1
        for entry in file_system.get_file_info(
            fs.FileSelector(base + folder, allow_not_found=True)
        ):
            if entry.base_name.startswith((".", "_")) or entry.base_name.endswith(
                "._COPYING_"
            ):
                continue
            name = f"{folder}/{entry.base_name}"
            if entry.type == fs.FileType.Directory:
                pending_folders.append(name)
            elif entry.is_file:
                files.append(
                    {
                        "name": name,
                        "n_bytes": entry.size,
                        "changed": entry.mtime_ns // 1000,
                    }
                )
        yield pa.RecordBatch.from_pylist(files, schema)
    yield pa.RecordBatch.from_pylist(
        [{"name": name} for name in pending_folders], schema
    )


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
