"""Build the hourly settlement table of production by category and price area from meter readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import LOCAL_ZONE
from wattloom.functions.times import HOUR, floor_time, get_utc_bounds
from wattloom.operators.aggregates import compute_control_totals, pivot_sum
from wattloom.operators.cleaning import classify, filter_period, filter_values, recode
from wattloom.plans.production.published import SETTLEMENT_MEASURES
from wattloom.plans.production.series import HYDRO_LABEL, classify_wind_size
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.exports import write_csv
from wattloom.sources.maintenance import overwrite_range
from wattloom.sources.tables import PRODUCTION_DATASETS, read_table
from wattloom.workspace import resolve_job_folder, materialize

# Solar self-consumption is not metered.
METERED_MEASURES = [name for name in SETTLEMENT_MEASURES if name != "solar_self_mwh"]

# Output columns for plant product types and solar size categories. Other solar categories default to the smallest.
PLANT_COLUMNS = {"CEN": "central_mwh", "DEC": "decentral_mwh", "COM": "commercial_mwh"}
SOLAR_COLUMNS = {"> 40 kW": "solar_ge40_mwh", "10-40 kW": "solar_10_40_mwh"}
SMALLEST_SOLAR = "solar_lt10_mwh"

KWH_PER_MWH = 1000


def classify_settlement_measure() -> Column:
    """Classify a meter reading as one of ``METERED_MEASURES``, or null if none applies."""
    plant_measure = classify(
        {name: F.col("product_type") == code for code, name in PLANT_COLUMNS.items()}
    )
    dataset = F.col("dataset")
    return (
        F.when((dataset == "plant") & (F.col("gsrn") != "null"), plant_measure)
        .when(dataset == "wind", F.concat(classify_wind_size(), F.lit("_mwh")))
        .when(
            dataset == "solar",
            recode(F.col("production_category"), SOLAR_COLUMNS, SMALLEST_SOLAR),
        )
        .when((dataset == "hydro") & (F.col("main_energy") == HYDRO_LABEL), "hydro_mwh")
    )


def aggregate_hourly_settlement(readings: DataFrame) -> DataFrame:
    """Sum each measure in MWh by price area and hour, using one scan and one shuffle of partial aggregates."""
    production = filter_values(readings, {"dataset": PRODUCTION_DATASETS})
    with_hour = production.withColumn(
        "hour_utc", floor_time(F.col("timestamp_utc"), HOUR)
    )
    hourly_kwh = pivot_sum(
        with_hour,
        ["price_area", "hour_utc"],
        classify_settlement_measure(),
        METERED_MEASURES,
        "qnt",
    )
    return hourly_kwh.withColumns(
        {name: F.col(name) / KWH_PER_MWH for name in METERED_MEASURES}
    )


def publish_settlement_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Publish hourly production by category and price area, for all history or the local days in ``[start, end)``.

    Each run overwrites its period, deleting hours that no longer have readings, and leaves all other hours unchanged.
    It exports the period's control totals and returns the full table.
    """
    folder = resolve_job_folder(spark, out_dir, "settlement")
    utc_bounds = get_utc_bounds(spark, start, end, zone)
    readings = filter_period(
        read_table(spark, data_dir, "meter_readings"), "timestamp_utc", *utc_bounds
    )
    hourly = materialize(aggregate_hourly_settlement(readings))
    table = Dataset(f"{folder}/records", hourly.schema, "hour_utc", Resolution.MONTH)
    overwrite_range(table, hourly, *utc_bounds)
    write_csv(
        compute_control_totals(table.read_range(spark, *utc_bounds), METERED_MEASURES),
        f"{folder}/totals",
    )
    return table.read(spark)
