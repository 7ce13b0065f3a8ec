"""Compact the small files left by frequent merges without changing the data."""

import math
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from wattloom.defaults import SPARE_FILES
from wattloom.sources.dataset import Dataset
from wattloom.sources.filesystem import find_data_file
from wattloom.sources.maintenance import commit_staged_rewrite, rewrite_partitions

ROWS_PER_FILE = 1_000_000


def open_or_infer_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open the dataset at ``path`` after completing any interrupted rewrite.

    Externally written Parquet files have no dataset metadata. Their partition keys are inferred from the directory
    layout and always typed as strings. The remaining columns are discovered by ``compact``.
    """
    # The staging path depends on whether the dataset is partitioned. A crash may leave no file to tell, so try both.
    for partition_keys in ((), ("any",)):
        commit_staged_rewrite(spark, Dataset(path, StructType(), keys=partition_keys))
    if dataset := Dataset.open(spark, path):
        return dataset
    folders = (find_data_file(spark, path) or "").split("/")[:-1]
    if not all("=" in folder for folder in folders):
        raise ValueError(
            f"{path} is not one store: its folder {'/'.join(folders)} is not of the form name=value"
        )
    partition_keys = [folder.partition("=")[0] for folder in folders]
    return Dataset(
        path,
        StructType([StructField(key, StringType()) for key in partition_keys]),
        keys=partition_keys,
        described=False,
    )


def compact(
    spark: SparkSession,
    dataset: Dataset,
    start: date | None = None,
    end: date | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Compact each partition overlapping a time range into the fewest files needed, preserving all columns.

    Partitions that are already compact are skipped. If interrupted, readers still see every row exactly once, and the
    next change to the dataset completes the rewrite.
    """
    commit_staged_rewrite(spark, dataset)
    _compact_partitions(
        dataset, dataset.census(spark, start, end), rows_per_file, spare_files=0
    )


def compact_if_needed(
    dataset: Dataset, written_df: DataFrame, spare_files: int = SPARE_FILES
) -> None:
    """Compact the partitions affected by ``written_df`` that have more than ``spare_files`` excess files.

    This is cheap enough to call after every merge. It inspects no other partitions and skips those with large files,
    so it rewrites at most a few megabytes per added file.
    """
    spark = written_df.sparkSession
    sizes = dataset.folder_sizes(spark, dataset.partition_sizes(written_df))
    if fragmented := [
        partition
        for partition, size in sizes.items()
        if size.n_files > spare_files + 1 and size.has_small_files
    ]:
        _compact_partitions(
            dataset,
            dataset.census(spark, partitions=fragmented),
            ROWS_PER_FILE,
            spare_files,
        )


@contextmanager
def staying_compact(
    dataset: Dataset, touched: DataFrame, spare_files: int = SPARE_FILES
) -> Iterator[None]:
    """Run ``compact_if_needed`` on the partitions of ``touched`` after the enclosed write, except on the initial load.

    ``touched`` is evaluated after the block and must not be derived from the dataset.
    """
    commit_staged_rewrite(touched.sparkSession, dataset)
    is_first_load = not dataset.has_data(touched.sparkSession)
    yield
    if not is_first_load:
        compact_if_needed(dataset, touched, spare_files)


def append_to_log(
    log: Dataset, df: DataFrame, clustered: bool = False, spare_files: int = SPARE_FILES
) -> None:
    """Append a run's or batch's rows to a log table and compact the affected partitions if needed.

    ``df`` is evaluated twice and must not be derived from the log. DataFrames that read the log must be recreated.
    """
    with staying_compact(log, df, spare_files):
        log.append(df, clustered)


def _compact_partitions(
    dataset: Dataset,
    partition_stats_df: DataFrame,
    rows_per_file: int,
    spare_files: int,
) -> None:
    spark, rows_per_file = partition_stats_df.sparkSession, min(
        rows_per_file, dataset.max_records_per_file or rows_per_file
    )
    candidates = (
        (stats, math.ceil(stats.n_rows / rows_per_file))
        for stats in partition_stats_df.collect()
    )
    target_file_counts = {
        tuple(stats.partition): target
        for stats, target in candidates
        if stats.n_files > target + spare_files
    }
    if not target_file_counts:
        return
    if dataset.file_format == "parquet":
        # Merge file schemas to preserve columns missing from the dataset metadata. Spark cannot merge Parquet footers
        # if a column's type was widened, but in that case the metadata already includes the column.
        with suppress(*([Py4JJavaError] if dataset.described else [])):
            dataset = dataset.with_columns_in(
                spark, dataset.stored_paths(spark, target_file_counts)
            )
    rewrite_partitions(
        spark, dataset, target_file_counts, lambda df: df, n_files=target_file_counts
    )
