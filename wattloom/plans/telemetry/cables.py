"""Daily monitoring of oil-filled cables: persisted minute and daily series, and a leak score per completed day.

Both jobs share one directory. Stale days are recorded before any table is modified and cleared only afterwards, so
the next run can recover from an interruption at any point.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF, FILES_PER_BATCH
from wattloom.functions.times import DAY, MINUTE, date_array_lit
from wattloom.operators.aggregates import resample
from wattloom.operators.cleaning import filter_values
from wattloom.operators.joins import join_skewed
from wattloom.plans.masterdata.tags import read_current_tags
from wattloom.plans.telemetry.leaks import (
    COMPONENT_KEYS,
    SENSOR_UNITS,
    select_component_sensors,
    resample_component_series,
    compute_daily_leak_scores,
)
from wattloom.plans.telemetry.series import drop_incomplete_rows, deduplicate_samples
from wattloom.sources.compaction import append_to_log
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import StateFile
from wattloom.sources.maintenance import rewrite
from wattloom.sources.snapshots import Snapshot
from wattloom.sources.tables import read_table, stream_table
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import cached, resolve_job_folder, materialize

# The component type for cables in the tag master data.
CABLE_LABEL = "Kabel"

# Maps ``resample_component_series`` output columns to their names in the minute table.
_PUBLISHED_COLUMN_NAMES = {
    "ts": "minute_utc",
    "pressure": "pressure_bar",
    "temperature": "temperature_c",
}


@dataclass(frozen=True)
class _DaySetState:
    """A set of dates persisted in a state file."""

    state: StateFile

    def load(self) -> set[date]:
        return set(map(date.fromisoformat, self.state.load([])))

    def save(self, days: Iterable[date]) -> None:
        self.state.save(sorted(day.isoformat() for day in days))

    def add_days_of(self, df: DataFrame) -> None:
        self.save(
            self.load()
            | {
                row[0]
                for row in df.select(F.col("ts").cast("date")).distinct().collect()
            }
        )


def _open_day_set(spark: SparkSession, job_dir: str, name: str) -> _DaySetState:
    return _DaySetState(StateFile(spark, f"{job_dir}/{name}_days.json"))


def _days_to_dataframe(
    spark: SparkSession, table: Dataset, days: Iterable[date]
) -> DataFrame:
    return spark.tvf.explode(date_array_lit(sorted(days))).toDF(table.time_column)


def _overwrite_days(
    path: str, df: DataFrame, time_column: str, days: set[date]
) -> Dataset:
    """Overwrite the table's partitions for ``days`` with ``df``."""
    table = Dataset(path, df.schema, time_column, Resolution.DAY)
    if days:
        rewrite(
            table,
            _days_to_dataframe(df.sparkSession, table, days),
            lambda _: df,
            may_empty=True,
        )
    return table


def _update_minute_table(
    spark: SparkSession, data_dir: str, job_dir: str, files_per_batch: int
) -> Dataset:
    """Append new cable sensor rows to the sample log, apply tag master changes, and rebuild the affected days."""
    cable_tags = filter_values(
        read_current_tags(spark, data_dir), {"component_type": CABLE_LABEL}
    )
    sensors = materialize(select_component_sensors(cable_tags))
    archive = drop_incomplete_rows(read_table(spark, data_dir, "telemetry"))
    sample_log = Dataset(f"{job_dir}/samples", archive.schema, "ts", Resolution.DAY)
    sensor_snapshot = Snapshot(Dataset(f"{job_dir}/sensors", sensors.schema))
    stale_state = _open_day_set(spark, job_dir, "stale")
    unscored_state = _open_day_set(spark, job_dir, "unscored")

    def filter_by_tags(df: DataFrame, tags: DataFrame) -> DataFrame:
        return join_skewed(df, tags.select("tag"), ["tag"], "left_semi")

    previous_sensors = sensor_snapshot.read(spark)
    changed_sensors = materialize(
        sensors.subtract(previous_sensors).union(previous_sensors.subtract(sensors))
    )
    if not changed_sensors.isEmpty():
        new_sensors = materialize(sensors.join(previous_sensors, "tag", "left_anti"))
        # Files processed by earlier runs are not replayed, so backfill new sensors from the archive.
        if stale_state.state.load() is not None and not new_sensors.isEmpty():
            append_to_log(sample_log, filter_by_tags(archive, new_sensors))
        stale_state.add_days_of(filter_by_tags(sample_log.read(spark), changed_sensors))
        sensor_snapshot.publish(sensors)

    def process_batch(batch: DataFrame, _: int) -> None:
        with cached(filter_by_tags(batch, sensors)) as cable_samples:
            stale_state.add_days_of(cable_samples)
            append_to_log(sample_log, cable_samples)

    process_available_batches(
        drop_incomplete_rows(
            stream_table(spark, data_dir, "telemetry", files_per_batch)
        ),
        job_dir,
        process_batch,
    )

    stale_days = stale_state.load()
    series = resample_component_series(
        deduplicate_samples(
            sample_log.read_around(_days_to_dataframe(spark, sample_log, stale_days))
        ),
        sensors,
        MINUTE,
    )
    minute_table = _overwrite_days(
        f"{job_dir}/minutes",
        series.withColumnsRenamed(_PUBLISHED_COLUMN_NAMES),
        "minute_utc",
        stale_days,
    )
    unscored_state.save(unscored_state.load() | stale_days)
    stale_state.save([])
    return minute_table


def cable_minute_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update and return each oil-filled cable's corrected pressure and temperature per minute.

    Late samples and corrections cause their minute to be recomputed. The latest tag master applies to all history.
    """
    return _update_minute_table(
        spark,
        data_dir,
        resolve_job_folder(spark, out_dir, "cable_leaks"),
        files_per_batch,
    ).read(spark)


def cable_leak_detection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    window_days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Update the minute and daily series of all oil-filled cables and compute a leak probability per completed day.

    Each run scores only the days whose window includes a day completed or changed since the last run, and returns all
    stored scores. Cables with insufficient history get a row with null estimates.
    """
    job_dir = resolve_job_folder(spark, out_dir, "cable_leaks")
    minute_table = _update_minute_table(spark, data_dir, job_dir, files_per_batch)
    unscored_state = _open_day_set(spark, job_dir, "unscored")
    pending_days = {day for day in unscored_state.load() if day < as_of.date()}

    def expand_pending_days(offsets: range) -> set[date]:
        return {
            day + offset * DAY
            for day in pending_days
            for offset in offsets
            if day + offset * DAY < as_of.date()
        }

    def read_minute_series(days: set[date]) -> DataFrame:
        series = minute_table.read_around(_days_to_dataframe(spark, minute_table, days))
        return series.withColumnsRenamed(
            {published: name for name, published in _PUBLISHED_COLUMN_NAMES.items()}
        )

    daily_aggs = [
        F.count("*").alias("n_minutes"),
        *(F.avg(metric).alias(metric) for metric in SENSOR_UNITS),
    ]
    _overwrite_days(
        f"{job_dir}/days",
        resample(
            read_minute_series(pending_days), COMPONENT_KEYS, "ts", DAY, *daily_aggs
        ),
        "ts",
        pending_days,
    )

    days_to_score = expand_pending_days(range(window_days))
    scores = compute_daily_leak_scores(
        read_minute_series(expand_pending_days(range(1 - window_days, window_days))),
        window_days,
    )
    scores = scores.filter(
        F.array_contains(date_array_lit(sorted(days_to_score)), F.col("score_day"))
    )
    score_table = _overwrite_days(
        f"{job_dir}/scores", scores, "score_day", days_to_score
    )
    unscored_state.save(unscored_state.load() - pending_days)
    return score_table.read(spark)
