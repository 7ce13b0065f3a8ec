"""Jobs on stored tables: range reads, deliveries, pagination, a full export with control totals, and month deletion."""

import logging
from collections.abc import Mapping
from dataclasses import replace
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import LOCAL_ZONE
from wattloom.functions.numbers import total
from wattloom.functions.times import month_start, get_utc_bounds
from wattloom.operators.cleaning import filter_period
from wattloom.operators.pages import SortKey, paginate
from wattloom.operators.partitioning import spread
from wattloom.plans.production.published import read_published
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.exports import read_export, write_csv
from wattloom.sources.filesystem import find_data_file
from wattloom.sources.maintenance import delete_range, load_once
from wattloom.sources.snapshots import current_version
from wattloom.sources.tables import read_table
from wattloom.sources.upserts import UpsertTable
from wattloom.workspace import resolve_job_folder

logger = logging.getLogger(__name__)

# One request for each supported kind of range query, as (start, exclusive end).
STANDARD_REQUESTS = {
    "year_end": (datetime(2020, 12, 31, 20), datetime(2021, 1, 1, 4)),
    "month": Resolution.MONTH.period_of(date(2021, 10, 1)),
    "open_start": (None, datetime(2021, 1, 1)),
    "open_end": (datetime(2021, 11, 1, 6), None),
    "all": (None, None),
}


def read_stored_range(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    requests: Mapping[str, tuple[datetime | None, datetime | None]] = STANDARD_REQUESTS,
) -> DataFrame:
    """Write all meter readings partitioned by day, then aggregate each requested range using partition pruning."""
    readings = read_table(spark, data_dir, "meter_readings")
    dataset = Dataset(
        resolve_job_folder(spark, out_dir, "meter_readings"),
        readings.schema,
        "timestamp_utc",
        Resolution.DAY,
    )
    dataset.replace_partitions(readings)
    range_dfs = (
        dataset.read_range(spark, start, end).withColumn("request_name", F.lit(name))
        for name, (start, end) in requests.items()
    )
    return (
        reduce(DataFrame.unionByName, range_dfs)
        .groupBy("request_name", "dataset")
        .agg(
            F.count("*").alias("n_rows"),
            total("qnt").alias("total_qnt"),
            F.min("timestamp_utc").alias("first_time"),
            F.max("timestamp_utc").alias("last_time"),
        )
    )


def deliver_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime | None = None,
    end: datetime | None = None,
    zone: str = LOCAL_ZONE,
    time_column: str | None = None,
    resolution: Resolution | None = None,
) -> DataFrame:
    """Export a local time range of the event-time dataset in ``data_dir`` as JSON and return the exported records.

    ``start`` and the exclusive ``end`` are local times in ``zone``. Records use the merged schema of all loads. Only
    partitions overlapping the range are read, the source is not modified, and an empty dataset returns no rows.
    Datasets written by other programs have no metadata, so they require ``time_column`` and ``resolution``.

    Upsert tables export the latest row per key, including unmerged changes. Snapshots export their current version.
    """
    utc_bounds = get_utc_bounds(spark, start, end, zone)
    upsert_table = UpsertTable.open(spark, data_dir)
    managed_dataset = (
        upsert_table.base
        if upsert_table
        else Dataset.open(spark, data_dir) or current_version(spark, data_dir)
    )
    dataset = managed_dataset or _infer_parquet_dataset(
        spark, data_dir, time_column, resolution, utc_bounds
    )
    dataset = replace(dataset, time_column=dataset.time_column or time_column)
    if time_column not in (None, dataset.time_column) or resolution not in (
        None,
        dataset.resolution,
    ):
        raise ValueError(
            f"{data_dir} is filed by the {dataset.resolution.name.lower()} of {dataset.time_column}"
        )
    if dataset.time_column is None and utc_bounds != (None, None):
        raise ValueError(
            f"{data_dir} is not filed by time: give the time column that the period applies to"
        )

    if upsert_table is None:
        records = dataset.read_range(spark, *utc_bounds)
    elif upsert_table.base.time_column:
        records = upsert_table.read(spark, *utc_bounds)
    else:
        # The time column is not part of the key, so a superseded row may be in range while the latest row is not.
        records = filter_period(
            upsert_table.read(spark), dataset.time_column, *utc_bounds
        )
    delivery = Dataset(
        resolve_job_folder(spark, out_dir, "delivery"),
        dataset.schema,
        file_format="json",
        described=False,
    )
    delivery.overwrite(records)
    return delivery.read(spark)


def _infer_parquet_dataset(
    spark: SparkSession,
    path: str,
    time_column: str | None,
    resolution: Resolution | None,
    utc_bounds: tuple,
) -> Dataset:
    """Infer a dataset from a Parquet directory, merging the schemas of all files in the time range."""
    sample_file = find_data_file(spark, path)
    if sample_file is None:
        time_column = time_column or "event_time"
        return Dataset(
            path,
            StructType().add(time_column, "timestamp_ntz"),
            time_column,
            resolution or Resolution.NONE,
        )
    if time_column is None or resolution is None:
        raise ValueError(
            f"{path} does not describe itself: give its time column and resolution"
        )
    # census() reads no columns, so the time column's type does not matter.
    dataset = Dataset(
        path, StructType().add(time_column, "timestamp_ntz"), time_column, resolution
    )
    partitions = [
        tuple(row.partition) for row in dataset.census(spark, *utc_bounds).collect()
    ]
    paths = dataset.stored_paths(spark, partitions) or [f"{path}/{sample_file}"]
    return replace(
        dataset, schema=Dataset(path, StructType()).with_columns_in(spark, paths).schema
    )


def telemetry_archive_page(
    spark: SparkSession, data_dir: str, *, position: float = 0.5, page_size: int = 1000
) -> DataFrame:
    """Return the page of the telemetry archive, sorted newest first, at ``position`` from 0 (top) to 1 (bottom).

    ``position`` maps to a scroll bar position. Offsets are multiples of ``page_size``, and null timestamps sort last.
    """
    samples = read_table(spark, data_dir, "telemetry")
    n_rows = samples.count()
    offset = max(min(int(position * n_rows), n_rows - 1), 0) // page_size * page_size
    return paginate(
        samples,
        [SortKey("ts", descending=True, nulls_first=False), SortKey("id")],
        page_size,
        offset,
    )


def export_control_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all meter readings as CSV, then read the files back to compute monthly control totals."""
    readings = read_table(spark, data_dir, "meter_readings")
    path = f"{resolve_job_folder(spark, out_dir, 'meter_readings_export')}/csv"
    write_csv(spread(readings), path)
    exported = read_export(spark, path, readings.schema)
    return exported.groupBy(
        "dataset", month_start(F.col("timestamp_utc")).alias("month_start")
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("qnt").isNull()).alias("n_null_qnt"),
        total("qnt").alias("total_qnt"),
        F.min("qnt").alias("min_qnt"),
        F.max("qnt").alias("max_qnt"),
    )


def delete_published_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = date(2021, 7, 31),
    end: date = date(2021, 9, 1),
) -> DataFrame:
    """Delete rows with ``start <= month_start < end`` from the stored municipality table and return the remaining rows.

    The first run loads the table. Deleted row ids are appended to ``deleted_ids``, and their count is logged.
    """
    job_dir = resolve_job_folder(spark, out_dir, "municipality_months")
    monthly_production = read_published(spark, data_dir, "municipality_month")
    table = Dataset(
        f"{job_dir}/records", monthly_production.schema, "month_start", Resolution.MONTH
    )
    load_once(table, monthly_production)

    deletion = delete_range(
        spark, table, start, end, "row_id", report_path=f"{job_dir}/deleted_ids"
    )
    logger.info(
        "deleted %d rows with %s <= month_start < %s from %s",
        deletion.count,
        start,
        end,
        table.path,
    )
    return table.read(spark)
