"""Publish the latest delivery of the telemetry tag master."""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import FILES_PER_BATCH
from wattloom.functions.times import timestamp_ntz_lit
from wattloom.plans.masterdata.tags import rename_tag_columns
from wattloom.sources.dataset import Dataset
from wattloom.sources.filesystem import StateFile
from wattloom.sources.snapshots import Snapshot, publish_snapshot
from wattloom.sources.tables import stream_table
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import resolve_job_folder


def tag_master_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Publish the latest tag master delivery as a snapshot with readable column names.

    A delivery may span several batches, and older deliveries may arrive late. Each batch therefore stages its part of
    the latest delivery under its batch ID, and the snapshot is built from all staged parts of that delivery. The stored
    snapshot keeps any extra columns in the source files; the returned DataFrame has only the declared columns.
    """
    job_folder = resolve_job_folder(spark, out_dir, "tag_master")
    deliveries_df = stream_table(spark, data_dir, "telemetry_tags", files_per_batch)
    publish_state = StateFile(spark, f"{job_folder}/published.json")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Collects only one row per file in the batch.
        latest_ts_by_path = dict(
            batch_df.dropna().groupBy("file_path").agg(F.max("delivered_at")).collect()
        )
        latest_ts = max(latest_ts_by_path.values(), default=None)
        if latest_ts is None or latest_ts < datetime.fromisoformat(
            publish_state.load(latest_ts.isoformat())
        ):
            return
        paths = [
            unquote(path)
            for path, delivered_at in latest_ts_by_path.items()
            if delivered_at == latest_ts
        ]
        extra_fields = (
            spark.read.parquet(*paths, mergeSchema=True)
            .drop(*deliveries_df.columns)
            .schema
        )
        source_df = spark.read.schema(
            StructType([*deliveries_df.schema, *extra_fields])
        ).parquet(*paths)
        part_df = source_df.filter(
            F.col("delivered_at") == timestamp_ntz_lit(latest_ts)
        )
        staging_folder = f"{job_folder}/parts/{latest_ts:%Y%m%dT%H%M%S.%f}"
        Dataset(
            f"{staging_folder}/{batch_id}", part_df.schema, described=False
        ).overwrite(part_df)
        snapshot_df = rename_tag_columns(
            spark.read.parquet(
                staging_folder, mergeSchema=True, recursiveFileLookup=True
            )
        )
        publish_snapshot(snapshot_df, f"{job_folder}/records")
        publish_state.save(latest_ts.isoformat())

    process_available_batches(
        deliveries_df.select("delivered_at", "_metadata.file_path"),
        job_folder,
        publish_batch,
    )
    return Snapshot(
        Dataset(f"{job_folder}/records", rename_tag_columns(deliveries_df).schema)
    ).read(spark)
