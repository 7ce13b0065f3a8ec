"""Jobs that aggregate metered production and losses by category, location and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import LOCAL_ZONE
from wattloom.functions.numbers import total
from wattloom.functions.times import HOUR, local_to_utc, intervals_between, utc_to_local
from wattloom.operators.aggregates import resample
from wattloom.plans.production import series
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.exports import publish_summary
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder


def sum_by_local_day(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Sum each series by price area and local day. The UTC offset of ``zone`` must be a whole number of hours.

    Readings are pre-aggregated by hour, so the time zone conversion runs on hourly totals instead of every reading.
    """
    hourly = resample(
        readings,
        ["dataset", "price_area"],
        "timestamp_utc",
        HOUR,
        total("qnt").alias("kwh"),
    )
    local_day = (
        utc_to_local(F.col("timestamp_utc"), zone).cast("date").alias("local_day")
    )
    daily = hourly.groupBy(local_day, "dataset", "price_area").agg(
        F.count("*").cast("int").alias("n_hours"), F.sum("kwh").alias("total_kwh")
    )
    start, end = (
        local_to_utc(F.date_add("local_day", day_offset).cast("timestamp_ntz"), zone)
        for day_offset in (0, 1)
    )
    return daily.select(
        *("local_day", "dataset", "price_area"),
        start.alias("day_start_utc"),
        intervals_between(start, end, HOUR).cast("int").alias("day_hours"),
        *("n_hours", "total_kwh"),
    )


def production_by_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum production and losses by local calendar day, with the expected and observed number of hours."""
    return sum_by_local_day(read_table(spark, data_dir, "meter_readings"))


def plant_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write readings of identified plants to monthly partitions for declarations. Other partitions are preserved."""
    plant_output = series.select_plant_output(
        read_table(spark, data_dir, "meter_readings")
    )
    table = Dataset(
        resolve_job_folder(spark, out_dir, "plant_readings"),
        plant_output.schema,
        "hour_utc",
        Resolution.MONTH,
    )
    table.replace_partitions(plant_output)
    return plant_output


def wind_by_size(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export wind production by timestamp and municipality in four size classes, with totals."""
    report = series.aggregate_wind_by_size(
        read_table(spark, data_dir, "meter_readings")
    )
    return publish_summary(
        report, resolve_job_folder(spark, out_dir, "wind_by_size"), series.WIND_SIZES
    )


def wind_by_shore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export offshore and onshore wind production by timestamp and price area."""
    report = series.aggregate_wind_output(read_table(spark, data_dir, "meter_readings"))
    return publish_summary(report, resolve_job_folder(spark, out_dir, "wind_by_shore"))


def plant_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export central, decentral and commercial plant production by timestamp and price area, with totals."""
    report = series.aggregate_by_plant_category(
        read_table(spark, data_dir, "meter_readings")
    )
    measures = list(series.PLANT_CATEGORIES.values())
    return publish_summary(
        report, resolve_job_folder(spark, out_dir, "plant_by_category"), measures
    )


def grid_loss_by_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export net grid losses by timestamp, price area and grid category, with totals."""
    report = series.aggregate_grid_losses(read_table(spark, data_dir, "meter_readings"))
    return publish_summary(
        report,
        resolve_job_folder(spark, out_dir, "grid_loss_by_category"),
        series.GRID_LOSS_CATEGORIES,
    )


def hydro_by_area(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export hydropower production by timestamp and price area."""
    report = series.aggregate_hydro_output(
        read_table(spark, data_dir, "meter_readings")
    )
    return publish_summary(report, resolve_job_folder(spark, out_dir, "hydro_by_area"))


def solar_by_area(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export solar production by timestamp and price area, overall and for 10-40 kW plants, with totals."""
    report = series.aggregate_solar_output(
        read_table(spark, data_dir, "meter_readings"), {"solar_10_40": "10-40 kW"}
    )
    return publish_summary(
        report,
        resolve_job_folder(spark, out_dir, "solar_by_area"),
        ["solar", "solar_10_40"],
    )
