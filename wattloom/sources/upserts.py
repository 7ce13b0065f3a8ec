"""Merge-on-read tables that keep the latest row per key, with write cost proportional to the size of the change.

``base`` holds one row per key. Rows for existing partitions are appended to a separate ``changes`` dataset, and reads
resolve the latest row for each key. A partition's changes are periodically compacted into the base.

The latest row is determined by a fixed ordering, so out-of-order and duplicate changes do not affect the result. This
makes every step idempotent: replayed batches and changes left behind after compaction are deduplicated.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.cleaning import filter_period
from wattloom.operators.partitioning import key_hash
from wattloom.operators.selection import last_per_key
from wattloom.sources.dataset import Dataset, Partition
from wattloom.sources.filesystem import StateFile
from wattloom.sources.maintenance import (
    truncate_partitions,
    commit_staged_rewrite,
    rewrite_partitions,
)
from wattloom.sources.schemas import merge_schemas
from wattloom.workspace import cached

# Maximum number of changed keys to broadcast, as 8-byte hashes.
MAX_BROADCAST_KEYS = 2_000_000


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction thresholds. An upsert compacts an affected partition once it has over ``max_files`` change files.

    Changes that reach ``min_share`` of the base size in bytes are merged into the base (major compaction), which bounds
    the cost to a fixed multiple of the data received since the last one. Otherwise only the change files are compacted
    and the base is left untouched (minor compaction).
    """

    max_files: int = 16
    min_share: float = 0.25


@dataclass(frozen=True)
class UpsertTable:
    """A table that keeps, per ``keys``, the row ranked highest by ``order``. Nulls rank lowest; keys are null-safe.

    ``keys`` must include the partition columns of ``base``. Reading ``base`` directly gives one row per key as of each
    partition's last major compaction. Keys, ordering and schema are saved alongside it, so ``open`` needs only a path.
    """

    base: Dataset
    keys: Sequence[str]
    order: Sequence[str]
    schedule: CompactionPolicy = CompactionPolicy()

    def __post_init__(self) -> None:
        partition_columns = {
            *self.base.keys,
            *self.base.sub_keys,
            self.base.time_column,
        } - {None}
        if not partition_columns <= set(self.keys):
            raise ValueError(
                f"a key could move between folders: {sorted(partition_columns)} must all be keys"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "UpsertTable | None":
        """Load the table whose base is at ``path``, with all writers' schemas merged. Return None if there is none."""
        saved = _definition_file(spark, path).load()
        return saved and cls(
            Dataset.from_description(path, saved["base"]), saved["keys"], saved["order"]
        )

    @property
    def changes(self) -> Dataset:
        """The change rows received since each partition's last major compaction, partitioned like the base."""
        return replace(self.base, path=f"{self.base.path.rstrip('/')}.changes")

    def read(
        self, spark: SparkSession, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Return the current rows with ``start <= time < end``. Partitions without changes skip the merge."""
        change_counts = self._changed(spark, start, end)
        unchanged_rows = self.base.read_range(
            spark, start, end, without=list(change_counts)
        )
        if not change_counts:
            return unchanged_rows
        stored, changes = (
            filter_period(
                dataset.read_partitions(spark, change_counts),
                dataset.time_column,
                start,
                end,
            )
            for dataset in (self.base, self.changes)
        )
        return unchanged_rows.unionByName(
            self._merge(stored, changes, sum(change_counts.values()))
        )

    def declare(self, spark: SparkSession) -> None:
        """Save the definition for ``open``, as every upsert does. Keys, order and types must match any saved ones."""
        saved = UpsertTable.open(spark, self.base.path)
        current = saved or self
        if (list(current.keys), list(current.order)) != (
            list(self.keys),
            list(self.order),
        ):
            raise ValueError(
                f"{self.base.path} keeps the row of each {current.keys} that is highest in {current.order}"
            )
        base = self.base.widened(spark)
        base = replace(base, schema=merge_schemas(current.base.schema, base.schema))
        if saved is None or saved.base.description() != base.description():
            definition = {
                "base": base.description(),
                "keys": list(self.keys),
                "order": list(self.order),
            }
            _definition_file(spark, base.path).save(definition)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert the latest of ``rows`` per key. Existing rows are only read or rewritten when compaction is due."""
        spark = rows.sparkSession
        self._finish_rewrites(spark)
        self.declare(spark)
        latest_rows = last_per_key(
            rows.select(*self.base.schema.names), self.keys, self.order
        )
        if not self.base.has_data(spark):
            self.base.append(latest_rows)
            return

        with cached(latest_rows):
            affected_partitions = self.base.partition_sizes(latest_rows)
            base_sizes = self.base.folder_sizes(spark, affected_partitions)
            change_rows, new_partition_rows = self.base.split_by_partition(
                latest_rows, base_sizes
            )
            if len(base_sizes) < len(affected_partitions):
                self.base.append(new_partition_rows)
            if base_sizes:
                self.changes.append(
                    change_rows if self.base.folders else change_rows.hint("rebalance")
                )

        change_sizes = self.changes.folder_sizes(spark, base_sizes)
        candidates = [
            p
            for p, size in change_sizes.items()
            if size.n_files > self.schedule.max_files
        ]
        major = [
            p
            for p in candidates
            if change_sizes[p].n_bytes
            >= self.schedule.min_share * base_sizes[p].n_bytes
        ]
        self._fold(spark, major)
        if minor := [
            p for p in candidates if p not in major and change_sizes[p].has_small_files
        ]:
            rewrite_partitions(
                spark,
                self.changes,
                minor,
                lambda df: last_per_key(df, self.keys, self.order),
            )

    def fold(
        self, spark: SparkSession, start: date | None = None, end: date | None = None
    ) -> None:
        """Compact all changes into the base for partitions overlapping a time range. Read results are unaffected."""
        self._finish_rewrites(spark)
        self._fold(spark, self._changed(spark, start, end))

    def _fold(self, spark: SparkSession, partitions: Collection[Partition]) -> None:
        """Compact changes into the base: rewrite partitions with updates or many small files, and append to the rest.

        On retry, keys appended by an interrupted compaction are treated as updates, so they are not duplicated.
        """
        if not partitions:
            return
        changes = self.changes.widened(spark)
        change_rows = changes.read_partitions(spark, partitions)
        base = replace(self.base, schema=changes.schema)
        n_changes = change_rows.count()
        base_sizes = base.folder_sizes(spark, partitions)

        matched = self._join_changed(
            base.read_partitions(spark, partitions), change_rows, n_changes, "semi"
        )
        over_file_limit = (
            p
            for p, size in base_sizes.items()
            if size.n_files > self.schedule.max_files
        )
        to_rewrite = {
            *base.partition_sizes(matched),
            *(p for p in over_file_limit if base_sizes[p].has_small_files),
        }
        rows_to_merge, rows_to_append = base.split_by_partition(change_rows, to_rewrite)
        if to_rewrite:
            rewrite_partitions(
                spark,
                base,
                to_rewrite,
                lambda stored: self._merge(stored, rows_to_merge, n_changes),
            )
        if len(to_rewrite) < len(partitions):
            base.append(last_per_key(rows_to_append, self.keys, self.order))
        truncate_partitions(spark, changes, partitions)

    def _merge(
        self, stored: DataFrame, changes: DataFrame, n_changes: int
    ) -> DataFrame:
        """Merge ``changes`` into ``stored``. If the changed keys can be broadcast, unmatched rows avoid a shuffle."""

        def apply_changes(base_rows: DataFrame) -> DataFrame:
            return last_per_key(
                base_rows.unionByName(changes, allowMissingColumns=True),
                self.keys,
                self.order,
            )

        if n_changes > MAX_BROADCAST_KEYS:
            return apply_changes(stored)
        unmatched, matched = (
            self._join_changed(stored, changes, n_changes, how)
            for how in ("anti", "semi")
        )
        return unmatched.unionByName(apply_changes(matched))

    def _join_changed(
        self, stored: DataFrame, changes: DataFrame, n_changes: int, how: str
    ) -> DataFrame:
        hashes = changes.select(key_hash(self.keys).alias("_changed"))
        hashes = F.broadcast(hashes) if n_changes <= MAX_BROADCAST_KEYS else hashes
        return stored.join(hashes, key_hash(self.keys) == F.col("_changed"), how)

    def _changed(
        self, spark: SparkSession, start: date | None, end: date | None
    ) -> dict[Partition, int]:
        """Count the change rows per partition in a time range, omitting partitions without any."""
        if (
            not self.changes.has_data(spark)
            and self.changes.draft(spark)[1].load() is None
        ):
            return {}
        return self.changes.partition_sizes(self.changes.read_range(spark, start, end))

    def _finish_rewrites(self, spark: SparkSession) -> None:
        for dataset in (self.base, self.changes):
            commit_staged_rewrite(spark, dataset)


def _definition_file(spark: SparkSession, path: str) -> StateFile:
    """Return the table definition file, stored next to the base because an unpartitioned base is replaced entirely."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return StateFile(spark, f"{parent}{slash}_{name}.upserts.json")
