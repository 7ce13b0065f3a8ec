"""Incrementally update daily emissions as plant readings arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF, FILES_PER_BATCH
from wattloom.plans.emissions.amounts import aggregate_emissions
from wattloom.plans.emissions.declarations import read_declarations
from wattloom.plans.production.series import select_plant_output
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import rewrite
from wattloom.sources.tables import stream_table
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder

AREA_DAY_KEYS = ["price_area", "reading_day"]
MEASURE_COLUMNS = ["n_pairs", "ellev", "co2_125"]


def _add_batch_totals_once(
    stored: DataFrame, batch_totals: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's totals to the stored daily totals, skipping rows that already include the batch."""
    unapplied = batch_totals.join(
        stored.filter(F.col("last_batch") >= batch_id), AREA_DAY_KEYS, "left_anti"
    )
    sums = (F.sum(name).alias(name) for name in MEASURE_COLUMNS)
    return (
        stored.unionByName(unapplied)
        .groupBy(*AREA_DAY_KEYS)
        .agg(*sums, F.max("last_batch").alias("last_batch"))
    )


def stream_area_emissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update and return delivered power and allocated CO2 per price area and UTC day.

    Each batch is joined and aggregated separately, so Spark can split skewed plant keys, and then added to the stored
    totals. Each stored row tracks the last batch applied to it, which makes batch replays idempotent.
    """
    job_dir = resolve_job_folder(spark, out_dir, "area_emissions")
    declarations = read_declarations(spark, data_dir)

    def aggregate_daily(plant_output: DataFrame, batch_id: int) -> DataFrame:
        output_with_day = plant_output.withColumn(
            "reading_day", F.col("hour_utc").cast("date")
        )
        daily_totals = aggregate_emissions(
            output_with_day, declarations, as_of, AREA_DAY_KEYS, MEASURE_COLUMNS
        )
        return daily_totals.withColumn("last_batch", F.lit(batch_id).cast("long"))

    readings = select_plant_output(
        stream_table(spark, data_dir, "meter_readings", files_per_batch)
    )
    table = Dataset(
        f"{job_dir}/records",
        aggregate_daily(readings, 0).schema,
        "reading_day",
        Resolution.YEAR,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate_daily(batch, batch_id)) as batch_totals:
            rewrite(
                table,
                batch_totals,
                lambda stored: _add_batch_totals_once(stored, batch_totals, batch_id),
            )

    process_available_batches(readings, job_dir, process_batch)
    return table.read(spark).drop("last_batch")
