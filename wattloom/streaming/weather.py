"""Transform landed weather model files into a single time series."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.cleaning import filter_values
from wattloom.operators.partitioning import spread, estimate_num_partitions
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.quarantine import write_quarantine
from wattloom.sources.tables import stream_table
from wattloom.sources.upserts import UpsertTable
from wattloom.sources.weather import (
    DEPLOYED_MODEL,
    FORECAST_ORDER,
    SERIES_HOUR_KEYS,
    parse_weather_fields,
    explode_weather_values,
)
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder


def _to_series_rows(fields_df: DataFrame) -> DataFrame:
    return explode_weather_values(fields_df).selectExpr(
        *SERIES_HOUR_KEYS, "value as weather_value", *FORECAST_ORDER
    )


def _repartition_by_series_hour(fields_df: DataFrame) -> DataFrame:
    """Repartition valid fields by weather type and hour while still arrays, to avoid shuffling the exploded values."""
    valid_df = fields_df.filter("problem is null")
    (n_values,) = valid_df.selectExpr("sum(size(entries))").first()
    return valid_df.repartition(
        estimate_num_partitions(fields_df.sparkSession, n_values or 0),
        "weather_type",
        "hour_utc",
    )


def transform_weather_forecasts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    model: str = DEPLOYED_MODEL,
    resolution: Resolution = Resolution.MONTH,
    files_per_batch: int = 5,
    fold: bool = False,
) -> DataFrame:
    """Upsert and return one model's latest forecast per weather type, grid point and hour, partitioned by month.

    Model runs overlap, and the latest takes precedence regardless of arrival order. A redelivered file corrects the
    earlier one, but missing values never overwrite existing ones. Malformed files and fields are quarantined. Each
    model has its own table and checkpoint. A batch writes only its own values; if ``fold`` is set, all upserts are
    compacted into the base table at the end of the run.
    """
    job_folder = resolve_job_folder(spark, out_dir, f"weather/{model}")
    files = filter_values(
        stream_table(spark, data_dir, "weather_files", files_per_batch),
        {"model": model},
    )
    dataset = Dataset(
        f"{job_folder}/records",
        _to_series_rows(parse_weather_fields(files)).schema,
        "hour_utc",
        resolution,
    )
    forecast_table = UpsertTable(dataset, SERIES_HOUR_KEYS, FORECAST_ORDER)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(parse_weather_fields(spread(batch_df))) as fields_df:
            forecast_table.upsert(
                _to_series_rows(_repartition_by_series_hour(fields_df))
            )
            rejected_df = fields_df.filter("problem is not null")
            write_quarantine(
                job_folder,
                rejected_df.select(
                    "file_id", "arrived_at", "field_no", "problem", "text"
                ),
            )

    process_available_batches(files, job_folder, upsert_batch)
    if fold:
        forecast_table.fold(spark)
    return forecast_table.read(spark).drop("field_no", "point")
