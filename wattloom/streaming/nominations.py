"""Match a stream of gas nominations with a stream of allocations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.defaults import FILES_PER_BATCH, SPARE_FILES
from wattloom.functions.times import HOUR, floor_time
from wattloom.operators.aggregates import drop_null_keys
from wattloom.operators.cleaning import filter_values
from wattloom.operators.joins import join_within_interval, join_skewed
from wattloom.plans.gas.records import POSITION_KEYS, REVISION_ORDER, to_keyed_records
from wattloom.sources.compaction import staying_compact
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import merge_unique
from wattloom.sources.tables import stream_table
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder

MATCH_SCHEMA = """
    gas_day date, point_code string, player_code string, nominated_at timestamp_ntz, allocated_at timestamp_ntz,
    nominated_kwh bigint, allocated_kwh bigint, deviation_kwh bigint"""


def match_versions(
    nominations: DataFrame, allocations: DataFrame, within: timedelta
) -> DataFrame:
    """Filter each input to its record type, then join nominations to allocations made up to ``within`` later."""
    nominated = filter_values(nominations, {"dataset": "nomination"})
    allocated = filter_values(allocations, {"dataset": "allocation"})
    pairs = join_within_interval(
        nominated.selectExpr(
            *POSITION_KEYS, "rev_date as nominated_at", "quantity_kwh as nominated_kwh"
        ),
        allocated.selectExpr(
            *POSITION_KEYS, "rev_date as allocated_at", "quantity_kwh as allocated_kwh"
        ),
        POSITION_KEYS,
        "nominated_at",
        "allocated_at",
        within,
    )
    return pairs.withColumn(
        "deviation_kwh", F.col("allocated_kwh") - F.col("nominated_kwh")
    )


def _candidate_match_hours(versions: DataFrame, within: timedelta) -> DataFrame:
    """Return the gas days and revision hours that may hold matches: later for nominations, earlier for allocations."""
    hours = versions.select(
        "gas_day", "dataset", floor_time(F.col("rev_date"), HOUR).alias("hour")
    ).distinct()
    steps = hours.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(within // HOUR + 1)))
    )
    offset = F.lit(HOUR) * F.expr("if(dataset = 'nomination', step, -step)")
    return steps.select("gas_day", (F.col("hour") + offset).alias("rev_date"))


def match_streams(
    nominations: DataFrame,
    allocations: DataFrame,
    job_dir: str,
    within: timedelta,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Write each match between two gas record streams once, regardless of arrival order, and return all matches.

    A stream-stream join without a watermark would keep unbounded state on the executors. Instead, past versions are
    stored in a history table, and each batch is joined to those with the same gas day inside the match interval.
    A daily partition of either table is compacted once it has ``spare_files`` excess small files.
    """
    versions = drop_null_keys(
        to_keyed_records(nominations.unionByName(allocations)), REVISION_ORDER
    )
    history = Dataset(
        f"{job_dir}/versions",
        versions.schema,
        "gas_day",
        Resolution.DAY,
        indexed_by="rev_date",
    )
    schema = StructType.fromDDL(MATCH_SCHEMA)
    matches = Dataset(
        f"{job_dir}/records",
        schema,
        "gas_day",
        Resolution.DAY,
        indexed_by="allocated_at",
    )

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(batch.distinct()) as new, staying_compact(
            history, new, spare_files
        ):
            stored = join_skewed(
                history.read_same_hours(_candidate_match_hours(new, within)),
                new,
                POSITION_KEYS,
                "left_semi",
            )
            new_nomination_matches = match_versions(
                new, new.unionByName(stored), within
            )
            with staying_compact(matches, new, spare_files):
                merge_unique(
                    matches,
                    new_nomination_matches.unionByName(
                        match_versions(stored, new, within)
                    ),
                )
            merge_unique(history, new)

    process_available_batches(versions, job_dir, process_batch)
    return matches.read(nominations.sparkSession)


def stream_nomination_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    within: timedelta = timedelta(hours=72),
    files_per_batch: int = FILES_PER_BATCH,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Match each version of a gas nomination with subsequent allocations and compute their deviation."""
    records = stream_table(spark, data_dir, "gas_records", files_per_batch)
    nominations, allocations = (
        filter_values(records, {"dataset": name})
        for name in ("nomination", "allocation")
    )
    job_dir = resolve_job_folder(spark, out_dir, "nomination_matches")
    return match_streams(nominations, allocations, job_dir, within, spare_files)
