"""Repartition records from arrival order to event time, with deduplication and no limit on late data."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import BYTES_PER_BATCH, FILES_PER_BATCH, SPARE_FILES
from wattloom.functions.json_values import to_canonical_json, field, extract_string
from wattloom.functions.times import parse_time
from wattloom.operators.partitioning import spread
from wattloom.plans.gas.records import get_event_store, gas_day
from wattloom.sources.compaction import staying_compact
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import filter_existing_paths
from wattloom.sources.landing import read_landed_records
from wattloom.sources.maintenance import merge_unique, unseen_records
from wattloom.sources.quarantine import write_quarantine
from wattloom.sources.tables import stream_table
from wattloom.sources.uploads import (
    UPLOAD_FEEDS,
    UploadFeed,
    event_time,
    parse_file_elements,
    parse_upload_records,
)
from wattloom.streaming.folders import process_new_files, staging_dataset
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import (
    cached,
    resolve_job_folder,
    materialize,
    new_scratch_folder,
)

# Partition path format for one arrival hour within a landing folder.
ARRIVAL_FOLDER = "year=%Y/month=%m/day=%d/hour=%H"

_LANDED_EVENTS = """
    path string, record_no long, record string, broken_text string, arrived_at timestamp_ntz,
    event_time timestamp_ntz"""


def ingest_to_event_time(
    stream_df: DataFrame,
    store: Dataset,
    job_folder: str,
    arrival_column: str,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Merge a stream into ``store`` and return its contents. Rows without an event time are quarantined.

    Rows are deduplicated on the store's columns only. A partition is compacted when a batch leaves it with more than
    ``spare_files`` files in excess of what its row count requires.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            _ingest_batch(batch_df, store, job_folder, arrival_column, spare_files)

    process_available_batches(stream_df, job_folder, process_batch)
    return store.read(stream_df.sparkSession)


def _ingest_batch(
    batch_df: DataFrame,
    store: Dataset,
    job_folder: str,
    arrival_column: str,
    spare_files: int,
) -> None:
    has_event_time = F.col(store.time_column).isNotNull()
    _merge_and_compact(store, batch_df.filter(has_event_time), spare_files)
    write_quarantine(job_folder, batch_df.filter(~has_event_time), arrival_column)


def _merge_and_compact(store: Dataset, records_df: DataFrame, spare_files: int) -> None:
    with staying_compact(store, records_df, spare_files):
        merge_unique(store, records_df)


def upload_events(files: DataFrame, feeds: Sequence[UploadFeed]) -> DataFrame:
    """Parse uploads with ``parse_upload_records``, add ``event_time`` and serialize ``record`` as canonical JSON."""
    events_df = parse_upload_records(files).withColumn("event_time", event_time(feeds))
    return events_df.withColumn("record", to_canonical_json(F.col("record")))


def landed_events(files: DataFrame, time_key: str, time_format: str) -> DataFrame:
    """Read files with ``read_landed_records``, add ``event_time`` and serialize ``record`` as canonical JSON."""
    return _build_event_parser(time_key, time_format)(files)


def _build_event_parser(
    time_key: str, time_format: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a parser to reuse across batches, since building its expressions is slower than reading a small batch."""
    record_col = F.col("record")
    elements = parse_file_elements()
    event_time_col = parse_time(
        extract_string(field(record_col, time_key)), time_format
    )
    columns = {"event_time": event_time_col, "record": to_canonical_json(record_col)}
    return lambda files: read_landed_records(files, elements=elements).withColumns(
        columns
    )


def _event_dataset(path: str, resolution: Resolution) -> Dataset:
    schema = StructType.fromDDL("event_time timestamp_ntz, record string")
    return Dataset(path, schema, "event_time", resolution, indexed_by="event_time")


def refile_json_folder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_key: str,
    time_format: str,
    resolution: Resolution,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int = BYTES_PER_BATCH,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Deduplicate records from the JSON array files in the landing folder ``data_dir`` and store them by event time.

    Every new file is ingested, regardless of directory depth, age or size. The full record is stored as canonical JSON
    in ``record``, along with its ``event_time``. Malformed files, empty files and records without a timestamp matching
    ``time_format`` are quarantined.

    Each batch appends to a staging dataset before checkpointing. Staged records are merged after the last batch, so a
    large backlog is compared with the store only once. A retried batch only adds duplicates, which the merge drops.
    """
    job_folder = resolve_job_folder(spark, out_dir, "landed_events")
    store = _event_dataset(f"{job_folder}/records", resolution)
    staging = staging_dataset(job_folder, StructType.fromDDL(_LANDED_EVENTS))
    parse_events = _build_event_parser(time_key, time_format)

    def stage_batch(files: DataFrame) -> None:
        staging.append(parse_events(files))

    def merge_staged() -> None:
        _ingest_batch(staging.read(spark), store, job_folder, "arrived_at", spare_files)

    process_new_files(
        spark,
        data_dir,
        job_folder,
        stage_batch,
        files_per_batch,
        bytes_per_batch,
        finish=merge_staged,
    )
    return store.read(spark)


def replay_json_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    time_key: str,
    time_format: str,
    resolution: Resolution,
    hour: str,
    hour_folder: str = ARRIVAL_FOLDER,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Merge all files from one arrival hour, given as yyyy-MM-ddTHH, into the store written by ``refile_json_folder``.

    That job tracks files by name, so a replay picks up files that were redelivered under an already processed name.
    Only new records are appended; existing data files and that job's checkpoint are unchanged. An hour without files
    adds nothing. Returns the full store, with ``is_replayed`` set on the records added by this run.
    """
    job_folder = resolve_job_folder(spark, out_dir, "landed_events")
    store = _event_dataset(f"{job_folder}/records", resolution)
    appended_dfs = [spark.createDataFrame([], store.schema).limit(0)]

    def replay_batch(files: DataFrame) -> None:
        with cached(landed_events(files, time_key, time_format)) as events_df:
            with unseen_records(
                store, events_df.filter("event_time is not null")
            ) as new_records_df:
                appended_dfs.append(materialize(new_records_df))
            store.append(appended_dfs[-1])
            write_quarantine(job_folder, events_df.filter("event_time is null"))

    for path in filter_existing_paths(
        spark, [f"{data_dir}/{datetime.strptime(hour, '%Y-%m-%dT%H'):{hour_folder}}"]
    ):
        process_new_files(
            spark,
            path,
            new_scratch_folder(spark),
            replay_batch,
            files_per_batch,
            bytes_per_batch,
        )
    replayed_df = reduce(DataFrame.union, appended_dfs).withColumn(
        "is_replayed", F.lit(True)
    )
    return (
        store.read(spark)
        .join(replayed_df, store.schema.names, "left")
        .fillna({"is_replayed": False})
    )


def refile_gas_by_event_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Store deduplicated gas records by dataset and gas day. Revisions are kept alongside earlier versions."""
    job_folder = resolve_job_folder(spark, out_dir, "gas_events")
    gas_df = stream_table(
        spark, data_dir, "gas_records", files_per_batch, bytes_per_batch
    )
    store = get_event_store(job_folder, gas_df)
    return ingest_to_event_time(
        gas_df.withColumn("event_day", gas_day()),
        store,
        job_folder,
        "arrived_at",
        spare_files,
    )


def refile_telemetry_by_event_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    resolution: Resolution = Resolution.DAY,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Deduplicate extracted telemetry and store it partitioned by sample day, or by month for a sparse series."""
    job_folder = resolve_job_folder(
        spark, out_dir, f"telemetry_by_{resolution.name.lower()}"
    )
    telemetry_df = stream_table(
        spark, data_dir, "telemetry", files_per_batch, bytes_per_batch
    )
    telemetry_df = telemetry_df.selectExpr(
        "id", "cast(ts as date) as event_day", "ts", "tag", "reading", "inserted_at"
    )
    store = Dataset(
        f"{job_folder}/records", telemetry_df.schema, "ts", resolution, indexed_by="ts"
    )
    return ingest_to_event_time(
        telemetry_df, store, job_folder, "inserted_at", spare_files
    )


def refile_uploads_by_event_time(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feeds: Sequence[UploadFeed] = UPLOAD_FEEDS,
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int | None = None,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Store deduplicated JSON upload records by event time and return record counts per feed and period.

    Each feed has its own time key, format and resolution. The full record is stored so that fields added to the source
    schema later are not lost.
    """
    job_folder = resolve_job_folder(spark, out_dir, "upload_events")
    files = stream_table(
        spark, data_dir, "source_files", files_per_batch, bytes_per_batch
    ).drop("file_bytes")
    files = files.filter(F.col("feed").isin(*(feed.name for feed in feeds)))
    stores = {
        feed.name: _event_dataset(f"{job_folder}/{feed.name}", feed.resolution)
        for feed in feeds
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(upload_events(spread(batch_df), feeds)) as events_df:
            valid_df = events_df.filter("event_time is not null")
            for feed_name, store in stores.items():
                _merge_and_compact(
                    store, valid_df.filter(F.col("feed") == feed_name), spare_files
                )
            write_quarantine(
                job_folder, events_df.filter("event_time is null").drop("event_time")
            )

    process_available_batches(files, job_folder, process_batch)
    feed_dfs = (
        store.read(spark).withColumns(
            {
                "feed": F.lit(feed_name),
                "bucket_start": store.period_start().cast("date"),
            }
        )
        for feed_name, store in stores.items()
    )
    return (
        reduce(DataFrame.unionByName, feed_dfs)
        .groupBy("feed", "bucket_start")
        .agg(
            F.count("*").alias("n_records"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
    )
