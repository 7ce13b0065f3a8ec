"""Revisions of gas quantities: latest values, deltas between revisions and the resulting imbalances."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.defaults import FILES_PER_BATCH
from wattloom.functions.numbers import total
from wattloom.functions.times import (
    HOUR,
    MICROSECOND,
    local_to_utc,
    month_start,
    time_bucket_index,
    wall_clock_kind,
)
from wattloom.operators.cleaning import filter_period, filter_values
from wattloom.operators.selection import last_per_key
from wattloom.operators.sequences import add_position_and_prior_max
from wattloom.plans.gas.records import (
    REVISION_ORDER,
    SERIES_KEYS,
    gas_day,
    has_position_keys,
    to_keyed_records,
)
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.quarantine import write_quarantine
from wattloom.sources.tables import read_table, stream_table
from wattloom.sources.upserts import UpsertTable
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder


def compute_revision_deltas(keyed_records: DataFrame) -> DataFrame:
    """Return each revision of a series after the first, with its number and its delta from the previous revision."""
    revisions = keyed_records.filter("rev_date is not null").distinct()
    hour_bucket = time_bucket_index(F.col("rev_date"), HOUR)
    return (
        add_position_and_prior_max(
            revisions,
            SERIES_KEYS,
            REVISION_ORDER,
            hour_bucket,
            F.struct(*REVISION_ORDER),
        )
        .filter("position > 1")
        .selectExpr(
            *SERIES_KEYS,
            "cast(position as int) as revision_no",
            *REVISION_ORDER,
            "highest_before.quantity_kwh as previous_kwh",
            "quantity_kwh - highest_before.quantity_kwh as delta_kwh",
        )
    )


def compute_player_imbalances(keyed_records: DataFrame) -> DataFrame:
    """Compare the latest nominations and allocations per player and gas day, with a month-to-date imbalance."""
    datasets = {"nominated_kwh": "nomination", "allocated_kwh": "allocation"}
    latest = last_per_key(
        filter_values(keyed_records, {"dataset": list(datasets.values())}),
        SERIES_KEYS,
        REVISION_ORDER,
    )
    daily_totals = latest.groupBy("player_code", "gas_day").agg(
        *(
            total(F.when(F.col("dataset") == dataset, F.col("quantity_kwh"))).alias(
                name
            )
            for name, dataset in datasets.items()
        )
    )
    month_to_date_window = Window.partitionBy(
        "player_code", month_start(F.col("gas_day"))
    ).orderBy("gas_day")
    daily_totals = daily_totals.withColumn(
        "imbalance_kwh", F.col("allocated_kwh") - F.col("nominated_kwh")
    )
    return daily_totals.withColumn(
        "month_to_date_kwh", F.sum("imbalance_kwh").over(month_to_date_window)
    )


def upsert_latest_gas_revision(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    n_batches: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
    fold: bool = False,
) -> DataFrame:
    """Upsert the latest revision of every gas quantity into a table, and return the table.

    Progress is checkpointed per file, so a late file is processed regardless of its arrival timestamps. New records
    are upserted in ``n_batches`` intervals of arrival time. Arrival order does not affect which revision is kept.
    Each batch writes only its own rows. ``fold`` compacts all batches into the base table at the end of the run.
    """
    folder = resolve_job_folder(spark, out_dir, "gas_current")
    records = stream_table(spark, data_dir, "gas_records", files_per_batch)
    base_dataset = Dataset(
        f"{folder}/records", to_keyed_records(records).schema, "gas_day", Resolution.DAY
    )
    table = UpsertTable(base_dataset, SERIES_KEYS, REVISION_ORDER)
    table.declare(spark)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            min_arrival, max_arrival = batch_df.agg(
                F.min("arrived_at"), F.max("arrived_at")
            ).first()
            if min_arrival is None:
                return
            write_quarantine(
                folder,
                batch_df.withColumn("gas_day", gas_day()).filter(~has_position_keys()),
            )
            interval = (max_arrival - min_arrival) // n_batches + MICROSECOND
            for start in (min_arrival + i * interval for i in range(n_batches)):
                table.upsert(
                    to_keyed_records(
                        filter_period(batch_df, "arrived_at", start, start + interval)
                    )
                )

    process_available_batches(records, folder, upsert_batch)
    if fold:
        table.fold(spark)
    return table.read(spark)


def gas_revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each gas quantity between consecutive revisions."""
    return compute_revision_deltas(
        to_keyed_records(read_table(spark, data_dir, "gas_records"))
    )


def gas_nomination_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gas player's allocated and nominated quantities per day, with a running monthly imbalance."""
    return compute_player_imbalances(
        to_keyed_records(read_table(spark, data_dir, "gas_records"))
    )


def gas_revision_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local revision times to UTC, and flag those that are ambiguous or skipped at a DST transition."""
    local_time = F.col("rev_date")
    counts_by_time = (
        read_table(spark, data_dir, "gas_records")
        .filter(local_time.isNotNull())
        .groupBy("rev_date")
        .count()
    )
    return counts_by_time.select(
        local_time,
        local_to_utc(local_time).alias("rev_utc"),
        wall_clock_kind(local_time).alias("time_kind"),
        F.col("count").alias("n_records"),
    )
