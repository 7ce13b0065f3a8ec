"""Merge, overwrite and delete operations on stored datasets.

Each operation reads and writes only the affected partitions, and can be retried after a failure without losing or
duplicating rows. The stored rows are the only state, so late-arriving records are always accepted.
"""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import SPARE_FILES
from wattloom.operators.cleaning import in_period
from wattloom.operators.joins import join_skewed
from wattloom.sources.dataset import Dataset, Partition
from wattloom.sources.filesystem import StateFile
from wattloom.sources.schemas import align_to_schema
from wattloom.workspace import cached, materialize


def merge_unique(dataset: Dataset, incoming: DataFrame) -> None:
    """Append the distinct incoming records that are not already in the dataset, using null-safe equality.

    Records are compared on all columns, so a revision is stored alongside the earlier version. Existing files are never
    rewritten. For an indexed dataset, only the hours covered by the incoming records are read.
    """
    with unseen_records(dataset, incoming) as new_records:
        dataset.append(new_records)


@contextmanager
def unseen_records(dataset: Dataset, incoming: DataFrame) -> Iterator[DataFrame]:
    """Yield the records that ``merge_unique`` would append. Consume them before the dataset changes."""
    spark = incoming.sparkSession
    incoming = incoming.select(*dataset.schema.names).distinct()
    commit_staged_rewrite(spark, dataset)
    if not dataset.has_data(spark):
        yield incoming
        return

    dataset = dataset.widened(spark)
    columns = dataset.schema.names
    with cached(align_to_schema(incoming, dataset.schema)) as batch:
        # Prefilter existing rows by hash. Caching gives Spark the size statistics to decide on a broadcast join.
        row_hashes = batch.select(F.xxhash64(*columns).alias("_fingerprint"))
        existing = dataset.read_same_hours(batch).join(
            row_hashes, F.xxhash64(*columns) == F.col("_fingerprint"), "semi"
        )
        yield join_skewed(batch, existing, columns, "left_anti", match_nulls=True)


def append_new(dataset: Dataset, incoming: DataFrame, keys: Sequence[str]) -> None:
    """Append incoming rows whose key does not exist yet. Keys must be unique, non-null and never change partition."""
    commit_staged_rewrite(incoming.sparkSession, dataset)
    dataset.append(
        incoming.join(
            dataset.read_around(incoming).select(*keys), list(keys), "left_anti"
        )
    )


def is_loaded(spark: SparkSession, dataset: Dataset) -> bool:
    """Return whether the dataset's initial load has completed, even if it wrote no rows."""
    return not _initial_load_state(spark, dataset).load(
        default=not dataset.has_data(spark)
    )


def _initial_load_state(spark: SparkSession, dataset: Dataset) -> StateFile:
    return StateFile(spark, f"{dataset.path}/_first_load.json")


def load_once(dataset: Dataset, df: DataFrame) -> None:
    """Run the dataset's initial load, unless it has already completed."""
    if not is_loaded(df.sparkSession, dataset):
        in_progress = _initial_load_state(df.sparkSession, dataset)
        in_progress.save(True)
        dataset.replace_partitions(df)
        in_progress.save(False)


def overwrite_groups(
    dataset: Dataset,
    incoming: DataFrame,
    groups: DataFrame,
    spare_files: int = SPARE_FILES,
) -> None:
    """Replace the existing rows that match a row of ``groups`` with ``incoming``, which must fall within those groups.

    A partition is rewritten only if it has rows to delete or more than ``spare_files`` small files. Otherwise its new
    rows are appended in a single write. Neither ``incoming`` nor ``groups`` may read from the dataset.
    """

    def split(existing: DataFrame) -> tuple[DataFrame, ...]:
        return tuple(
            join_skewed(existing, groups, groups.columns, how, match_nulls=True)
            for how in ("semi", "anti")
        )

    _overwrite_rows(dataset, incoming, groups, split, spare_files)


def overwrite_range(
    dataset: Dataset,
    incoming: DataFrame,
    start: date | None,
    end: date | None,
    spare_files: int = SPARE_FILES,
) -> None:
    """Overwrite rows with ``start <= time < end``, as in ``overwrite_groups``. ``incoming`` must be in that range."""
    incoming = incoming.select(*dataset.schema.names)
    in_range = F.coalesce(in_period(dataset.time_column, start, end), F.lit(False))
    commit_staged_rewrite(incoming.sparkSession, dataset)
    affected_rows = dataset.read_range(incoming.sparkSession, start, end).union(
        incoming
    )
    _overwrite_rows(
        dataset,
        incoming,
        affected_rows,
        lambda df: (df.filter(in_range), df.filter(~in_range)),
        spare_files,
    )


def _overwrite_rows(
    dataset: Dataset,
    incoming: DataFrame,
    affected_rows: DataFrame,
    split: Callable[[DataFrame], tuple[DataFrame, ...]],
    spare_files: int,
) -> None:
    """Write ``incoming`` to the partitions of ``affected_rows``, replacing their stale rows.

    ``split`` divides existing rows into (stale, retained). Rows written by an interrupted run count as stale on retry,
    so they are not duplicated.
    """
    spark, incoming = incoming.sparkSession, incoming.select(*dataset.schema.names)
    commit_staged_rewrite(spark, dataset)
    partitions = (
        dataset.partition_sizes(affected_rows) if dataset.has_data(spark) else {}
    )
    sizes = dataset.folder_sizes(spark, partitions)
    if not sizes:
        rewrite_partitions(spark, dataset, [], lambda _: incoming)
        return

    dataset = dataset.widened(spark)
    to_compact = (
        partition
        for partition, size in sizes.items()
        if size.n_files > spare_files and size.has_small_files
    )
    to_rewrite = {
        *dataset.partition_sizes(split(dataset.read_partitions(spark, sizes))[0]),
        *to_compact,
    }
    merge_rows, append_rows = dataset.split_by_partition(
        align_to_schema(incoming, dataset.schema), to_rewrite
    )
    if to_rewrite:
        rewrite_partitions(
            spark,
            dataset,
            to_rewrite,
            lambda df: split(df)[1].unionByName(merge_rows),
            may_empty=True,
        )
    if len(to_rewrite) < len(partitions):
        dataset.append(append_rows)


@dataclass(frozen=True)
class DeleteResult:
    """The IDs and count of the deleted rows."""

    ids: DataFrame
    count: int


def delete_range(
    spark: SparkSession,
    dataset: Dataset,
    start: date,
    end: date,
    id_column: str,
    report_path: str | None = None,
) -> DeleteResult:
    """Delete the rows with ``start <= time < end``, identified by ``id_column``. Rows with a null time are kept.

    Their IDs are first merged into the table at ``report_path``, so a failure cannot lose or duplicate report entries.
    """
    commit_staged_rewrite(spark, dataset)
    to_delete = dataset.read_range(spark, start, end)
    to_delete = materialize(
        to_delete.select(
            id_column, dataset.time_column, *dataset.keys, *dataset.sub_keys
        )
    )
    ids = to_delete.select(id_column)
    if report_path:
        merge_unique(Dataset(report_path, ids.schema), ids)
    rewrite(
        dataset,
        to_delete,
        lambda df: df.join(ids, id_column, "left_anti"),
        may_empty=True,
    )
    return DeleteResult(ids, ids.count())


def rewrite(
    dataset: Dataset,
    affected_rows: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    may_empty: bool = False,
) -> None:
    """Run ``rewrite_partitions`` on the partitions that ``affected_rows`` belong to."""
    spark = affected_rows.sparkSession
    commit_staged_rewrite(spark, dataset)
    partitions = (
        dataset.partition_sizes(affected_rows) if dataset.has_data(spark) else []
    )
    rewrite_partitions(spark, dataset, partitions, transform, may_empty)


def rewrite_partitions(
    spark: SparkSession,
    dataset: Dataset,
    partitions: Collection[Partition],
    transform: Callable[[DataFrame], DataFrame],
    may_empty: bool = False,
    n_files: Mapping[Partition, int] | None = None,
) -> None:
    """Rewrite the given partitions by applying ``transform`` to their rows, read with all stored columns.

    Spark overwrites partitions one at a time, so a failure partway could lose data. The output is therefore staged
    first. Readers use the staged data until it is committed, and the next write completes an interrupted commit.
    Set ``may_empty`` if ``transform`` can leave a partition empty, and pass ``n_files`` to limit the number of files
    per partition.
    """
    commit_staged_rewrite(spark, dataset)
    dataset = dataset.widened(spark)
    transformed = align_to_schema(
        transform(dataset.read_partitions(spark, partitions)), dataset.schema
    )
    if not dataset.stored_paths(spark, partitions):
        if dataset.folders or not dataset.has_data(spark):
            dataset.replace_partitions(transformed)
        return

    staging, pending_commit = dataset.draft(spark)
    staging.overwrite(transformed)
    non_empty = (
        dataset.partition_sizes(staging.read(spark)) if may_empty else partitions
    )
    pending_commit.save(
        {
            "dataset": dataset.description(),
            "partitions": list(partitions),
            "emptied": [
                partition for partition in partitions if partition not in non_empty
            ],
            "n_files": n_files and list(n_files.items()),
        }
    )
    commit_staged_rewrite(spark, dataset)
    staging.overwrite(staging.read_partitions(spark, []))


def commit_staged_rewrite(spark: SparkSession, dataset: Dataset) -> None:
    """Commit the staged output of a pending rewrite, if there is one."""
    pending_commit = dataset.draft(spark)[1]
    plan = pending_commit.load()
    if plan is not None:
        # The staged data may have columns that are missing from the caller's schema.
        dataset = Dataset.from_description(dataset.path, plan["dataset"])
        staged = dataset.draft(spark)[0].read(spark)
        n_files = {tuple(key): n for key, n in plan["n_files"] or ()}
        dataset.replace_partitions(
            dataset.in_files(staged, n_files) if n_files else staged,
            clustered=bool(n_files),
        )
        truncate_partitions(spark, dataset, list(map(tuple, plan["emptied"])))
        pending_commit.save(None)


def truncate_partitions(
    spark: SparkSession, dataset: Dataset, partitions: Collection[Partition]
) -> None:
    """Remove all rows from the given partitions."""
    for partition in partitions:
        if dataset.folders:
            _truncate_partition(spark, dataset, partition)
        else:
            dataset.overwrite(dataset.read_partitions(spark, []))


def _truncate_partition(
    spark: SparkSession, dataset: Dataset, partition: Partition
) -> None:
    """Truncate a partition with a static overwrite, since a dynamic overwrite skips partitions that receive no rows."""

    def to_sql_literal(text: str | None) -> str:
        return (
            "null"
            if text is None
            else "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
        )

    if not dataset.stored_paths(spark, [partition]):
        return
    data_fields = [
        field for field in dataset.schema if field.name not in dataset.folders
    ]
    columns = [
        f"`{field.name}` {field.dataType.simpleString()}" for field in data_fields
    ]
    columns += [f"`{name}` string" for name in dataset.folders]
    spec = ", ".join(
        f"`{name}` = {to_sql_literal(value)}"
        for name, value in zip(dataset.folders, partition)
    )
    view = f"dataset_{uuid4().hex}"
    spark.sql(
        f"CREATE TEMPORARY VIEW {view} ({', '.join(columns)}) USING {dataset.file_format} "
        f"OPTIONS (path {to_sql_literal(dataset.path)}, partitionOverwriteMode 'static')"
    )
    try:
        spark.sql(
            f"INSERT OVERWRITE {view} PARTITION ({spec}) SELECT {', '.join(['null'] * len(data_fields))} LIMIT 0"
        )
    finally:
        spark.catalog.dropTempView(view)
