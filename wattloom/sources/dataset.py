"""Stored datasets: Parquet or JSON files in folders such as ``year=2021/month=03/day=07``.

A dataset describes itself in the JSON file ``_DATASET``: how it is filed, and every column that any write has brought.
Plain files have no locks, so a dataset must have one writer at a time.
"""

import re
import secrets
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from wattloom.functions.json_values import PARSER_LIMITS
from wattloom.functions.times import (
    HOUR,
    ISO_FRACTION,
    timestamp_ntz_lit,
    list_month_starts,
    time_bucket_index,
)
from wattloom.operators.cleaning import filter_period, recode
from wattloom.operators.partitioning import ROWS_PER_TASK
from wattloom.session import temporary_settings
from wattloom.sources import filesystem
from wattloom.sources.filesystem import FolderSize, StateFile
from wattloom.sources.schemas import merge_schemas

# The partition column values of one partition, formatted as in its path.
Partition = tuple[str | None, ...]

_TIME_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.day,
    "hour": F.hour,
    "minute": F.minute,
}

# Spark does not push TIMESTAMP_NTZ predicates down to Parquet, so an index column stores the hour as an integer.
_HOUR_INDEX_COLUMN = "_hour"

_READ_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST", **PARSER_LIMITS}}
_WRITE_OPTIONS = {
    "parquet": {"compression": "snappy"},
    "json": {"ignoreNullFields": "false", "timestampNTZFormat": ISO_FRACTION},
}

# Opening a file costs more than writing a few rows to it, so even a small write should use every core.
_USE_ALL_CORES = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}

# A task keeps one writer open per output partition, and falls back to sorting its rows beyond these limits.
_OPEN_FILES, _OPEN_COLUMNS = 48, 1024


class Resolution(IntEnum):
    """Time partition granularity, expressed as the number of directory levels starting from the year."""

    NONE = 0
    YEAR = 1
    MONTH = 2
    DAY = 3
    HOUR = 4
    MINUTE = 5

    @classmethod
    def named(cls, name: str) -> "Resolution":
        """Look up a resolution by its case-insensitive name, such as 'day'."""
        if name.upper() not in cls.__members__:
            raise ValueError(f"no resolution is called {name!r}")
        return cls[name.upper()]

    def period_of(self, time: date) -> tuple[datetime, datetime]:
        """Return the start and exclusive end of the year, month, day, hour or minute containing ``time``."""
        if self is Resolution.NONE:
            return datetime.min, datetime.max
        start = datetime(*(*time.timetuple()[:self], *(1, 1, 1)[self:]))
        if self is Resolution.YEAR:
            return start, start.replace(year=start.year + 1)
        if self is Resolution.MONTH:
            return start, (start + timedelta(days=31)).replace(day=1)
        return start, start + timedelta(**{f"{self.name.lower()}s": 1})


@dataclass(frozen=True)
class Dataset:
    """A table's storage location, schema and partition layout.

    The partition columns are ``keys``, then the parts of ``time_column`` down to ``resolution``, then ``sub_keys``.
    Key columns must not contain null or ``__HIVE_DEFAULT_PARTITION__``. ``folder_prefix`` prefixes the time partition
    columns to avoid collisions with data columns such as ``month``.

    ``indexed_by`` names a timestamp column whose hour is used to sort and index the Parquet files. This lets
    ``read_same_hours`` skip the other hours in a partition, regardless of ``resolution``.

    ``schema`` defines the columns this instance reads and writes, and may differ between writers. Adding a column never
    rewrites existing files; missing columns are read as null. ``described`` controls whether the metadata file is
    written, and is false for staging data and externally managed directories.
    """

    path: str
    schema: StructType
    time_column: str | None = None
    resolution: Resolution = Resolution.NONE
    keys: Sequence[str] = ()
    sub_keys: Sequence[str] = ()
    file_format: str = "parquet"
    max_records_per_file: int = 0
    folder_prefix: str = ""
    indexed_by: str | None = None
    described: bool = True

    def __post_init__(self) -> None:
        if self.resolution and self.time_column not in self.schema.names:
            raise ValueError(
                f"cannot file by {self.resolution.name}: there is no column {self.time_column!r}"
            )
        collisions = {name.lower() for name in self.schema.names} & set(
            self._time_folders
        )
        if collisions:
            raise ValueError(
                f"the columns {sorted(collisions)} clash with folder names: set a folder_prefix"
            )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Dataset | None":
        """Open a dataset with its full schema without scanning data files. Return None if it has no metadata file."""
        metadata = _get_metadata_file(spark, path).load()
        return metadata and cls.from_description(path, metadata)

    @classmethod
    def from_description(cls, path: str, metadata: Mapping) -> "Dataset":
        """Build a dataset from the metadata returned by ``description``."""
        schema = StructType.fromJson(metadata["schema"])
        resolution = Resolution.named(metadata["resolution"])
        return cls(path, **{**metadata, "schema": schema, "resolution": resolution})

    def description(self) -> dict:
        """Return all fields except ``path`` as a JSON-serializable dict."""
        serialized = {
            "schema": self.schema.jsonValue(),
            "resolution": self.resolution.name.lower(),
        }
        key_lists = {"keys": list(self.keys), "sub_keys": list(self.sub_keys)}
        return {
            name: value
            for name, value in {**vars(self), **serialized, **key_lists}.items()
            if name != "path"
        }

    def widened(self, spark: SparkSession) -> "Dataset":
        """Return a copy with the stored schema merged in. The file format and partition layout must match."""
        existing = Dataset.open(spark, self.path)
        if existing is None:
            should_infer_schema = (
                self.described
                and self.file_format == "parquet"
                and self.has_data(spark)
            )
            return self.with_columns_in(
                spark, [self.path] if should_infer_schema else []
            )
        if existing._filing != self._filing:
            raise ValueError(
                f"{self.path} is filed as {existing._filing}, not as {self._filing}"
            )
        return replace(self, schema=merge_schemas(existing.schema, self.schema))

    def with_columns_in(self, spark: SparkSession, paths: Sequence[str]) -> "Dataset":
        """Return a copy with the schemas of all Parquet files under ``paths`` merged in. Executors read the footers."""
        inferred = StructType()
        if any(filesystem.find_data_file(spark, path) for path in paths):
            inferred = (
                spark.read.parquet(*paths, mergeSchema=True, recursiveFileLookup=True)
                .drop(_HOUR_INDEX_COLUMN)
                .schema
            )
        return replace(self, schema=merge_schemas(inferred, self.schema))

    @property
    def folders(self) -> list[str]:
        """The partition column names, outermost first."""
        return [*self.keys, *self._time_folders, *self.sub_keys]

    @property
    def _time_folders(self) -> list[str]:
        return [
            self.folder_prefix + part for part in list(_TIME_PARTS)[: self.resolution]
        ]

    @property
    def _filing(self) -> str:
        return f"{self.file_format} in {self.folders}" + (
            f" by {self.time_column}" if self.resolution else ""
        )

    @property
    def _open_files(self) -> int:
        return (
            0
            if self.indexed_by
            else min(_OPEN_FILES, _OPEN_COLUMNS // max(len(self.schema), 1))
        )

    def folder_of(self, partition: Partition) -> str:
        """Return a partition's path relative to the dataset root."""
        return "/".join(map(_partition_dir_name, self.folders, partition))

    def period_start(self) -> Column:
        """Return the start timestamp of each row's time partition."""
        return _period_start_from_parts(
            [
                part(self.time_column)
                for part in list(_TIME_PARTS.values())[: self.resolution]
            ]
        )

    def has_data(self, spark: SparkSession) -> bool:
        """Return whether any data has been written."""
        return filesystem.has_data(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows. Return an empty DataFrame if the dataset has never been written."""
        return self.read_range(spark)

    def read_range(
        self,
        spark: SparkSession,
        start: date | None = None,
        end: date | None = None,
        without: Sequence[Partition] = (),
    ) -> DataFrame:
        """Read rows with ``start <= time < end``, pruning partitions outside the range or listed in ``without``."""
        df = self._in_periods(
            self._with_draft(self._scan(spark, self._roots_of(spark, start, end))),
            start,
            end,
        )
        if without:
            df = df.filter(~self._is_in(without))
        return filter_period(df, self.time_column, start, end).drop(
            *self._time_folders, _HOUR_INDEX_COLUMN
        )

    def read_period(
        self, spark: SparkSession, time: date, resolution: Resolution | None = None
    ) -> DataFrame:
        """Read the year, month, day, hour or minute containing ``time``. Defaults to the dataset's resolution."""
        resolution = self.resolution if resolution is None else resolution
        return (
            self.read_range(spark, *resolution.period_of(time))
            if resolution
            else self.read(spark)
        )

    def read_partitions(
        self, spark: SparkSession, partitions: Collection[Partition]
    ) -> DataFrame:
        """Read the given partitions without listing any others. Missing partitions are treated as empty."""
        stored_df = self._scan(spark, self.stored_paths(spark, partitions))
        return self._with_draft(stored_df, partitions).drop(
            *self._time_folders, _HOUR_INDEX_COLUMN
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the existing rows in the target partitions of ``df``."""
        spark = df.sparkSession
        return self.read_partitions(
            spark, list(self.partition_sizes(df)) if self.has_data(spark) else []
        )

    def read_same_hours(self, df: DataFrame) -> DataFrame:
        """Like ``read_around``, but skip data using the hour index. May still return rows from hours not in ``df``."""
        spark = df.sparkSession
        if not self.indexed_by or not self.has_data(spark):
            return self.read_around(df)
        grouped = self._with_time_parts(df).groupBy(
            *map(self._folder_text, self.folders)
        )
        # The collect is bounded: one row per partition, with at most one value per calendar hour.
        partition_hours = {
            row[:-1]: row[-1]
            for row in grouped.agg(F.collect_set(self._hour_number())).collect()
        }
        hours_sql = (
            ", ".join(
                {str(hour) for hours in partition_hours.values() for hour in hours}
            )
            or "null"
        )
        stored_df = self._with_draft(
            self._scan(spark, self.stored_paths(spark, partition_hours)),
            partition_hours,
        )
        return stored_df.filter(
            f"{_HOUR_INDEX_COLUMN} is null or {_HOUR_INDEX_COLUMN} in ({hours_sql})"
        ).drop(*self._time_folders, _HOUR_INDEX_COLUMN)

    def stored_paths(
        self, spark: SparkSession, partitions: Collection[Partition]
    ) -> list[str]:
        """Return the paths of the given partitions, omitting those that do not exist."""
        return filesystem.existing_child_paths(
            spark, self.path, list(map(self.folder_of, partitions))
        )

    def folder_sizes(
        self, spark: SparkSession, partitions: Collection[Partition]
    ) -> dict[Partition, FolderSize]:
        """Return the file count and byte size of each given partition, omitting those with no files."""
        sizes = filesystem.folder_sizes(
            spark, self.path, list(map(self.folder_of, partitions))
        )
        return {
            partition: size
            for partition, size in zip(partitions, sizes)
            if size.n_files
        }

    def partition_sizes(self, df: DataFrame) -> dict[Partition, int]:
        """Count the rows of ``df`` by target partition, collecting one entry per partition."""
        counts_df = (
            self._with_time_parts(df)
            .groupBy(*self.folders)
            .agg(F.count("*").alias("_size"))
            .filter("_size > 0")
        )
        return {
            row[:-1]: row[-1]
            for row in counts_df.select(
                *map(self._folder_text, self.folders), "_size"
            ).collect()
        }

    def is_clustered(self, df: DataFrame) -> bool:
        """Check if ``df`` can be written without a shuffle: each task has few output partitions or few rows to sort."""
        keyed_df = self._with_time_parts(df).withColumn("_task", F.spark_partition_id())
        counts_df = keyed_df.groupBy("_task", *self.folders).agg(
            F.count("*").alias("_size")
        )
        exceeds_limits = (F.count("*") >= self._open_files) & (
            F.sum("_size") > ROWS_PER_TASK
        )
        return (
            counts_df.groupBy("_task")
            .agg(exceeds_limits.alias("_is_crowded"))
            .filter("_is_crowded")
            .isEmpty()
        )

    def split_by_partition(
        self, df: DataFrame, partitions: Collection[Partition]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows that belong to ``partitions`` and the remaining rows."""
        keyed_df = self._with_time_parts(df)
        in_partitions = self._is_in(partitions)
        return keyed_df.filter(in_partitions).select(*df.columns), keyed_df.filter(
            ~in_partitions
        ).select(*df.columns)

    def census(
        self,
        spark: SparkSession,
        start: date | None = None,
        end: date | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Return ``partition``, ``period_start``, ``n_files`` and ``n_rows`` for each partition overlapping the range.

        If ``partitions`` is given, only those are listed. For Parquet files, only the footers are read.
        """
        paths = (
            self._roots_of(spark, start, end)
            if partitions is None
            else self.stored_paths(spark, partitions)
        )
        df = self._in_periods(self._scan(spark, paths), start, end)
        file_stats_df = df.groupBy(*self.folders, F.input_file_name()).agg(
            F.count("*").alias("_size")
        )
        period = (
            _period_start_from_parts([F.col(name) for name in self._time_folders])
            if self.resolution
            else F.lit(None)
        )
        return file_stats_df.groupBy(
            F.array(*map(self._folder_text, self.folders))
            .cast("array<string>")
            .alias("partition"),
            period.cast("timestamp_ntz").alias("period_start"),
        ).agg(F.count("*").alias("n_files"), F.sum("_size").alias("n_rows"))

    def append(self, df: DataFrame, clustered: bool = False) -> None:
        """Append rows. Set ``clustered`` to skip the shuffle if each task writes to only a few partitions."""
        self._describe(df.sparkSession)
        self._write(df, "append", clustered)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the whole dataset. Existing data is deleted first, so this is best for staging data and copies."""
        self._write(df, "overwrite", clustered, partitionOverwriteMode="static")
        if self.described:
            _get_metadata_file(df.sparkSession, self.path).save(self.description())

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df``. See ``append`` for ``clustered``."""
        if not self.folders:
            self.overwrite(df, clustered)
            return
        self._describe(df.sparkSession)
        # Prefer append: dynamic overwrite adds a sequential rename of each partition, which is a copy on object stores.
        mode = "overwrite" if self.has_data(df.sparkSession) else "append"
        self._write(df, mode, clustered, partitionOverwriteMode="dynamic")

    def in_files(
        self, stored_df: DataFrame, n_files: Mapping[Partition, int]
    ) -> DataFrame:
        """Repartition rows read from Parquet so that a write produces at most ``n_files`` files for each partition."""
        multi_file_counts = {
            _encode_partition_key(partition): n
            for partition, n in n_files.items()
            if n > 1
        }
        # File path and row index distinguish duplicate rows and are deterministic across task retries.
        row_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        salt = (
            F.pmod(row_hash, recode(self._folder_key(), multi_file_counts, 1))
            if multi_file_counts
            else F.lit(0)
        )
        return self._with_time_parts(stored_df).repartition(*self.folders, salt)

    def draft(self, spark: SparkSession) -> tuple["Dataset", StateFile]:
        """Return the staging dataset and plan file for a rewrite. Reads use the staged data while the plan exists."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        # An unpartitioned dataset is overwritten in full, so its staging directory must be outside the dataset root.
        staging_dir = (
            f"{self.path}/_rewrite"
            if self.folders
            else f"{parent}{slash}_{name}.rewrite"
        )
        return Dataset(f"{staging_dir}/rows", self.schema, described=False), StateFile(
            spark, f"{staging_dir}/pending.json"
        )

    def _describe(self, spark: SparkSession) -> None:
        """Update the metadata before a write, so a crash may leave an all-null column but never an unregistered one."""
        if self.described:
            metadata_file = _get_metadata_file(spark, self.path)
            metadata = self.widened(spark).description()
            if metadata_file.load() != metadata:
                metadata_file.save(metadata)

    def _write(
        self, df: DataFrame, mode: str, clustered: bool = False, **options: str
    ) -> None:
        df = self._with_time_parts(df.select(*self.schema.names))
        if self.folders and not clustered:
            # Rebalance to write each small partition as one file and split large ones across tasks.
            df = df.hint("rebalance", *self.folders)
        df = df.withColumns(
            {name: self._folder_text(name) for name in self._time_folders[1:]}
        )
        if self.indexed_by:
            df = df.withColumn(
                _HOUR_INDEX_COLUMN, self._hour_number()
            ).sortWithinPartitions(*self.folders, _HOUR_INDEX_COLUMN)
        options = {
            **_WRITE_OPTIONS[self.file_format],
            "maxRecordsPerFile": self.max_records_per_file,
            **options,
        }
        # Writes share a temporary directory by default, so a commit would pick up files orphaned by a killed write.
        options["mapreduce.job.application.attempt.id"] = secrets.randbelow(2**31)
        settings = {
            **_USE_ALL_CORES,
            "spark.sql.maxConcurrentOutputFileWriters": str(self._open_files),
        }
        with temporary_settings(df.sparkSession, settings if self.folders else {}):
            df.write.save(self.path, self.file_format, mode, self.folders, **options)

    def _hour_number(self) -> Column:
        return time_bucket_index(F.col(self.indexed_by), HOUR)

    def _with_time_parts(self, df: DataFrame) -> DataFrame:
        extractors = zip(self._time_folders, _TIME_PARTS.values())
        return df.withColumns(
            {name: extract(self.time_column) for name, extract in extractors}
        )

    def _folder_text(self, column: str) -> Column:
        """Cast a partition column to string, zero-padding month, day, hour and minute so paths sort chronologically."""
        if column in self._time_folders[1:]:
            return F.lpad(F.col(column).cast("string"), 2, "0")
        return F.col(column).cast("string")

    def _folder_key(self) -> Column:
        """Return each row's partition key, in the same encoding as ``_encode_partition_key``."""
        return F.concat_ws(
            "\0",
            *(F.coalesce(self._folder_text(name), F.lit("")) for name in self.folders),
        )

    def _is_in(self, partitions: Collection[Partition]) -> Column:
        return self._folder_key().isin(*map(_encode_partition_key, partitions))

    def _in_periods(
        self, df: DataFrame, start: date | None, end: date | None
    ) -> DataFrame:
        """Prune partitions by start timestamp, since separate year, month and day bounds break at year boundaries."""
        if self.resolution:
            partition_start = _period_start_from_parts(
                [F.col(name) for name in self._time_folders]
            )
            if start is not None:
                df = df.filter(
                    partition_start
                    >= timestamp_ntz_lit(self.resolution.period_of(start)[0])
                )
            if end is not None:
                df = df.filter(partition_start < timestamp_ntz_lit(end))
        return df

    def _roots_of(
        self, spark: SparkSession, start: date | None, end: date | None
    ) -> list[str]:
        """Return the paths to scan for a range. Spark prunes only after listing, which is slow for years of files."""
        if (
            start is None
            or end is None
            or self.keys
            or self.resolution < Resolution.MONTH
        ):
            return [self.path] if self.has_data(spark) else []
        year_column, month_column = self._time_folders[:2]
        months = list_month_starts(
            date(start.year, start.month, 1), date(end.year, end.month, 2)
        )
        children = [
            f"{year_column}={month.year}/{month_column}={month.month:02}"
            for month in months
        ]
        return filesystem.existing_child_paths(spark, self.path, children)

    def _scan(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *(StructField(name, IntegerType()) for name in self._time_folders),
            ]
        )
        if self.indexed_by:
            schema.add(_HOUR_INDEX_COLUMN, "long")
        if not paths:
            return spark.createDataFrame([], schema).limit(0)
        df = spark.read.load(
            paths,
            self.file_format,
            schema,
            basePath=self.path,
            **_READ_OPTIONS[self.file_format],
        )
        # Spark reads empty-string partition values back as null.
        string_keys = [
            name for name in self.folders if schema[name].dataType == StringType()
        ]
        return df.withColumns(
            {name: F.coalesce(name, F.lit("")) for name in string_keys}
        ).select(*schema.names)

    def _with_draft(
        self, df: DataFrame, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Use staged data for partitions with a pending rewrite, since their own files may be stale, new or missing."""
        staging, plan_file = self.draft(df.sparkSession)
        plan = plan_file.load()
        if plan is None:
            return df
        staged_df = self._with_time_parts(
            staging._scan(df.sparkSession, [staging.path])
        )
        if partitions is not None:
            staged_df = staged_df.filter(self._is_in(partitions))
        return df.filter(~self._is_in(plan["partitions"])).unionByName(
            staged_df, allowMissingColumns=True
        )


def _get_metadata_file(spark: SparkSession, path: str) -> StateFile:
    return StateFile(spark, f"{path}/_DATASET")


def _period_start_from_parts(parts: list[Column]) -> Column:
    """Build a period's start timestamp from its leading parts: year, year and month, and so on."""
    return F.make_timestamp_ntz(*parts, *map(F.lit, (1, 1, 1, 0, 0, 0)[len(parts) :]))


def _encode_partition_key(partition: Partition) -> str:
    return "\0".join(value or "" for value in partition)


def _partition_dir_name(column: str, value: str | None) -> str:
    """Return the escaped directory name that Spark uses for a partition value."""
    escaped = re.sub(
        r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""",
        lambda match: f"%{ord(match[0]):02X}",
        value or "",
    )
    return f"{column}={escaped or '__HIVE_DEFAULT_PARTITION__'}"
