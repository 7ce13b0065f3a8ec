"""Upload ingestion jobs: validate JSON records, export them to CSV and land binary files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import FILES_PER_BATCH
from wattloom.functions.json_values import field, number_value
from wattloom.functions.times import HOUR, floor_time
from wattloom.operators.partitioning import spread
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.exports import read_export, write_csv
from wattloom.sources.maintenance import append_new
from wattloom.sources.quarantine import write_quarantine, quarantine_dataset
from wattloom.sources.tables import read_feed, stream_table
from wattloom.sources.uploads import (
    UPLOAD_FEEDS,
    UploadFeed,
    parse_upload_records,
    validate_records,
)
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder


def validate_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feeds: Sequence[UploadFeed] = UPLOAD_FEEDS,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Validate uploads against their feed's schema, land the valid records and quarantine the rest with a reason.

    Only new files are parsed. Valid records are stored in full, including any extra fields, partitioned by feed and
    arrival hour. Returns the validation results of all runs.
    """
    folder = resolve_job_folder(spark, out_dir, "uploads")
    files = stream_table(spark, data_dir, "source_files", files_per_batch).drop(
        "file_bytes"
    )
    files = files.filter(F.col("feed").isin(*(feed.name for feed in feeds)))
    metadata = StructType.fromDDL(
        "file_id long, record_no int, feed string, arrived_at timestamp_ntz"
    )
    valid_schema = StructType([*metadata]).add("record", "variant")
    rejected_schema = StructType([*metadata]).add("verdict", "string")
    landing = Dataset(
        f"{folder}/records",
        valid_schema,
        "arrived_at",
        Resolution.HOUR,
        ["feed"],
        file_format="json",
    )

    def validate_batch(batch: DataFrame, _: int) -> None:
        text_expr = "coalesce(to_json(record), broken_text) as text"
        with cached(
            validate_records(batch, feeds).drop("time", "name", "measure")
        ) as validated:
            append_new(
                landing, validated.filter("verdict = 'ok'"), ["file_id", "record_no"]
            )
            write_quarantine(
                folder,
                validated.filter("verdict != 'ok'").selectExpr(
                    *metadata.names, text_expr, "verdict"
                ),
            )

    process_available_batches(files, folder, validate_batch)
    valid_results = landing.read(spark).select(
        *metadata.names, F.lit("ok").alias("verdict")
    )
    return valid_results.union(
        quarantine_dataset(folder, rejected_schema).read(spark)
    ).drop("arrived_at")


def export_uploads_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all uploaded spot-price records, including invalid ones, to CSV and return the exported rows."""
    records = parse_upload_records(
        spread(read_feed(spark, data_dir, "spot_price"))
    ).filter("record_no > 0")

    def get_string_field(name: str) -> Column:
        return F.nullif(field(F.col("record"), name).cast("string"), F.lit(""))

    prices = records.select(
        "file_id",
        get_string_field("_dp_datetime_utc").alias("time_text"),
        get_string_field("area").alias("area"),
        number_value(field(F.col("record"), "price")).alias("price"),
        get_string_field("quality").alias("quality"),
    )
    path = f"{resolve_job_folder(spark, out_dir, 'spot_price_export')}/csv"
    write_csv(prices, path)
    return read_export(spark, path, prices.schema)


def land_binary_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Land non-JSON uploads unchanged, partitioned by feed and arrival hour, and return a manifest of stored files.

    Each new file is stored as a Parquet row along with its checksum at ingestion. The manifest is computed from the
    stored content, and evaluating it fails on a checksum mismatch.
    """
    folder = resolve_job_folder(spark, out_dir, "binary_files")
    files = stream_table(spark, data_dir, "source_files", files_per_batch).filter(
        "file_bytes is not null"
    )
    checksum = F.sha2("file_bytes", 256)
    files = files.select(
        "file_id",
        "feed",
        "source_id",
        "arrived_at",
        "file_bytes",
        checksum.alias("sent_sha256"),
    )
    landing = Dataset(
        f"{folder}/records", files.schema, "arrived_at", Resolution.HOUR, ["feed"]
    )
    process_available_batches(
        files, folder, lambda batch, _: append_new(landing, batch, ["file_id"])
    )

    checksum_error = F.raise_error(
        F.concat(F.lit("stored content differs from the upload in file "), "file_id")
    )
    return landing.read(spark).select(
        "file_id",
        "feed",
        floor_time(F.col("arrived_at"), HOUR).alias("arrival_hour"),
        F.octet_length("file_bytes").cast("long").alias("n_bytes"),
        F.when(checksum == F.col("sent_sha256"), F.col("sent_sha256"))
        .otherwise(checksum_error)
        .alias("sha256"),
    )
