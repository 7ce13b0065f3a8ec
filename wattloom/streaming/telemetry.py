"""Incrementally updated telemetry tables: hourly statistics and the latest value per tag."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF, FILES_PER_BATCH, SPARE_FILES
from wattloom.functions.times import HOUR, timestamp_ntz_lit, time_bucket_index
from wattloom.operators.partitioning import ROWS_PER_TASK, estimate_num_partitions
from wattloom.plans.telemetry.series import (
    ARRIVAL_ORDER,
    drop_incomplete_rows,
    deduplicate_samples,
    compute_hourly_statistics,
)
from wattloom.sources.compaction import append_to_log
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.tables import stream_table
from wattloom.sources.upserts import UpsertTable
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import resolve_job_folder


def _repartition_by_time_range(batch_df: DataFrame) -> DataFrame:
    """Range-partition a batch so each write task gets few days and few enough rows to sort. Skip small batches."""
    n_rows = batch_df.count()
    if n_rows <= ROWS_PER_TASK:
        return batch_df
    return batch_df.repartitionByRange(
        estimate_num_partitions(batch_df.sparkSession, n_rows), "ts", "tag"
    )


def _aggregate_corrected_hours(rows: DataFrame) -> DataFrame:
    """Deduplicate samples and compute hourly statistics.

    Duplicates are rare, so large inputs are first repartitioned by tag and hour. Both steps reuse that shuffle.
    """
    n_rows = rows.count()
    if n_rows <= ROWS_PER_TASK:
        return compute_hourly_statistics(deduplicate_samples(rows))
    with_hour_df = rows.withColumn("hour_no", time_bucket_index(F.col("ts"), HOUR))
    partitioned_df = with_hour_df.repartition(
        estimate_num_partitions(rows.sparkSession, n_rows), "tag", "hour_no"
    )
    return compute_hourly_statistics(
        deduplicate_samples(partitioned_df, ["hour_no"]), ["hour_no"]
    ).drop("hour_no")


def stream_telemetry_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Incrementally update and return hourly statistics per tag, handling duplicate and corrected samples.

    A correction can retract an hour's minimum, which a running aggregate cannot handle. Rows are therefore appended to
    a log, and each batch recomputes and overwrites only the affected hours. A retried batch only appends duplicates,
    which are deduplicated like any others. A daily log partition is compacted when its excess file count passes the
    ``spare_files`` threshold.
    """
    job_folder = resolve_job_folder(spark, out_dir, "telemetry_hours")
    rows = drop_incomplete_rows(
        stream_table(spark, data_dir, "telemetry", files_per_batch)
    )
    sample_log = Dataset(
        f"{job_folder}/samples", rows.schema, "ts", Resolution.DAY, indexed_by="ts"
    )
    hourly_stats = Dataset(
        f"{job_folder}/records",
        compute_hourly_statistics(rows).schema,
        "hour_utc",
        Resolution.HOUR,
    )

    def update_hourly_stats(batch_df: DataFrame, _: int) -> None:
        append_to_log(
            sample_log,
            _repartition_by_time_range(batch_df),
            clustered=True,
            spare_files=spare_files,
        )
        hourly_stats.replace_partitions(
            _aggregate_corrected_hours(sample_log.read_same_hours(batch_df))
        )

    process_available_batches(rows, job_folder, update_hourly_stats)
    return hourly_stats.read(spark)


def stream_latest_tag_values(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    stale_after: timedelta = HOUR,
    files_per_batch: int = FILES_PER_BATCH,
    fold: bool = False,
) -> DataFrame:
    """Upsert and return the latest value per tag, flagging tags with no recent samples as stale.

    The table has one row per tag regardless of history length, and each batch writes one row per tag it contains.
    If ``fold`` is set, all upserts are compacted into the base table at the end of the run.
    """
    job_folder = resolve_job_folder(spark, out_dir, "latest_tag_values")
    rows = drop_incomplete_rows(
        stream_table(spark, data_dir, "telemetry", files_per_batch)
    )
    latest_values = UpsertTable(
        Dataset(f"{job_folder}/records", rows.schema), ["tag"], ["ts", *ARRIVAL_ORDER]
    )
    process_available_batches(
        rows, job_folder, lambda batch_df, _: latest_values.upsert(batch_df)
    )
    if fold:
        latest_values.fold(spark)
    is_stale = F.col("ts") < timestamp_ntz_lit(as_of - stale_after)
    return latest_values.read(spark).select(
        "tag", "id", "ts", "reading", is_stale.alias("is_stale")
    )
