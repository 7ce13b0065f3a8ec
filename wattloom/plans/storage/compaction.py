"""Compaction jobs for datasets partitioned by event time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.operators.partitioning import estimate_num_partitions
from wattloom.sources.compaction import ROWS_PER_FILE, compact, open_or_infer_dataset
from wattloom.sources.dataset import Dataset
from wattloom.sources.upserts import UpsertTable
from wattloom.workspace import materialize


def compact_store(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact the small files in each partition of ``data_dir`` and return the file counts before and after.

    All rows and stored columns are preserved, and already compacted partitions are skipped. ``start`` and ``end``
    restrict compaction to the partitions overlapping that range. Must not run concurrently with the dataset's writer.

    For an upsert table, change files are included in ``files_before`` and merged into the base dataset, so that any
    Parquet reader sees the current rows there.
    """
    upsert_table = UpsertTable.open(spark, data_dir)
    dataset = _open_base_dataset(spark, data_dir)
    if (start or end) and not dataset.resolution:
        raise ValueError(
            f"{data_dir} does not say that it is filed by time, so it can only be compacted whole"
        )
    file_stats = dataset.census(spark, start, end)
    file_stats = (
        file_stats.union(upsert_table.changes.census(spark, start, end))
        if upsert_table
        else file_stats
    )
    before = materialize(
        file_stats.groupBy("partition").agg(F.sum("n_files").alias("files_before"))
    )
    if upsert_table:
        upsert_table.fold(spark, start, end)
    compact(spark, dataset, start, end, rows_per_file)
    after = dataset.census(spark, start, end).withColumnRenamed(
        "n_files", "files_after"
    )
    return after.join(before, "partition").select(
        "partition", "period_start", "n_rows", "files_before", "files_after"
    )


def _open_base_dataset(spark: SparkSession, path: str) -> Dataset:
    """Open a dataset, or an upsert table's base, whose partitioning and schema are known even before it is written."""
    dataset = open_or_infer_dataset(spark, path)
    upsert_table = UpsertTable.open(spark, path)
    return upsert_table.base if upsert_table else dataset


def compact_telemetry_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the day-partitioned telemetry in ``data_dir`` and return daily control totals and file counts."""
    file_counts = compact_store(spark, data_dir).selectExpr(
        "date(period_start) as event_day", "files_before", "files_after"
    )
    return _compute_daily_totals(
        open_or_infer_dataset(spark, data_dir).read(spark)
    ).join(file_counts, "event_day")


def _compute_daily_totals(samples: DataFrame) -> DataFrame:
    """Compute daily control totals. Ids are nearly unique, so they are repartitioned and counted separately."""
    dated_samples = samples.withColumn("event_day", F.col("ts").cast("date"))
    partitioned_ids = dated_samples.select("event_day", "id").repartition(
        estimate_num_partitions(samples.sparkSession, samples.count()), "id"
    )
    id_counts = partitioned_ids.groupBy("event_day").agg(
        F.count_distinct("id").alias("n_ids")
    )
    totals = dated_samples.groupBy("event_day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(F.col("inserted_at").cast("date")).alias("n_loads"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        total("reading").alias("reading_sum"),
    )
    return totals.join(id_counts, "event_day").select(
        "event_day", "n_rows", "n_ids", *totals.columns[2:]
    )


def compact_gas_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table of current gas quantities in ``data_dir`` and return daily control totals and file counts.

    Totals are computed from the base dataset only, so they match what any Parquet reader sees after compaction.
    """
    file_counts = compact_store(spark, data_dir).selectExpr(
        "date(period_start) as gas_day", "files_before", "files_after"
    )
    totals = (
        _open_base_dataset(spark, data_dir)
        .read(spark)
        .groupBy("gas_day")
        .agg(
            F.count("*").alias("n_rows"),
            total("quantity_kwh").alias("quantity_kwh"),
            F.max("rev_date").alias("last_revised"),
        )
    )
    return totals.join(file_counts, "gas_day")
