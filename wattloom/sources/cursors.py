"""Incremental extraction by ID or time range, tracked with a persisted cursor.

A catch-up run reads all pending ranges in one filtered scan instead of querying the source once per range. It labels
each row with its range and writes each range to its own partition. The cursor advances only after that write.
Retries are idempotent: they overwrite the same partitions, so rows are neither lost nor duplicated.

An initial scan of the cursor column checks whether the source is clustered by range. If each task reads few ranges, no
shuffle is needed. Otherwise rows are repartitioned by range, because a task with many ranges would sort all its input.
"""

import calendar
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import timestamp_ntz_lit, intervals_between
from wattloom.operators.cleaning import filter_period
from wattloom.operators.partitioning import spread
from wattloom.sources.dataset import Dataset
from wattloom.sources.filesystem import StateFile


@dataclass(frozen=True)
class Months:
    """A calendar-month interval. Addition clamps the day to month end, and later additions start from that day."""

    count: int

    def __radd__(self, time: datetime) -> datetime:
        year, month = divmod(12 * time.year + time.month - 1 + self.count, 12)
        return time.replace(
            year, month + 1, min(time.day, calendar.monthrange(year, month + 1)[1])
        )


@dataclass(frozen=True)
class IdExtract:
    """Configuration for extracting by an identity column, in consecutive ranges of ``span`` IDs above ``start``."""

    column: str
    start: int
    span: int
    records_per_file: int = 0


@dataclass(frozen=True)
class TimeExtract:
    """Configuration for extracting by a time column, in ranges ``cursor <= time < cursor + span``.

    Extraction lags the current time by ``delay``.
    """

    column: str
    start: datetime
    span: timedelta | Months
    delay: timedelta = timedelta(0)
    records_per_file: int = 0


def extract_by_id(
    source_df: DataFrame, config: IdExtract, folder: str, max_ranges: int | None = None
) -> Dataset:
    """Write the rows above the cursor with their ``range_start`` and ``range_end``, and return the landing dataset.

    ``max_ranges`` limits the ranges per run, counting from the first non-empty one. The cursor is the highest ID
    written, and its range may still be incomplete. Each run therefore writes to a ``landed_after`` subpartition keyed
    by its starting cursor, so committed rows are never rewritten.

    Each run records its ID bounds in a write-ahead intent file. After an interruption, the next run first replays
    exactly those IDs into the same partitions, regardless of source growth or its own limit.
    """
    spark = source_df.sparkSession
    id_col = F.col(config.column)
    span = config.span
    cursor_file = StateFile(spark, f"{folder}/cursor.json")
    intent_file = StateFile(spark, f"{folder}/intent.json")

    offset = F.pmod(id_col - config.start - 1, F.lit(span)) + 1
    labelled_df = source_df.withColumn("range_start", id_col - offset).withColumn(
        "range_end", F.col("range_start") + span
    )

    def select_batch(after: int, through: int) -> DataFrame:
        batch_df = labelled_df.filter((id_col > after) & (id_col <= through))
        return batch_df.withColumn("landed_after", F.lit(after).cast("long"))

    def commit_batch(after: int, through: int) -> None:
        _write_ranges(landing_dataset, select_batch(after, through))
        cursor_file.save({"last_id": through})

    last_id = cursor_file.load({"last_id": config.start})["last_id"]
    landing_dataset = replace(
        _get_landing_dataset(
            folder, select_batch(last_id, last_id), config.records_per_file
        ),
        sub_keys=["landed_after"],
    )
    last_intent = intent_file.load()
    if last_intent and last_intent["after"] == last_id:
        commit_batch(**last_intent)
        last_id = last_intent["through"]

    min_id, max_id = (
        source_df.filter(id_col > last_id).agg(F.min(id_col), F.max(id_col)).first()
    )
    if min_id is not None:
        if max_ranges is not None:
            limit = min_id - 1 - (min_id - config.start - 1) % span + max_ranges * span
            max_id = (
                source_df.filter(id_col.between(min_id, limit))
                .agg(F.max(id_col))
                .first()[0]
            )
        intent_file.save({"after": last_id, "through": max_id})
        commit_batch(last_id, max_id)
    return landing_dataset


def extract_by_time(
    source_df: DataFrame,
    config: TimeExtract,
    folder: str,
    as_of: datetime,
    max_ranges: int | None = None,
) -> Dataset:
    """Write the rows from the cursor up to ``as_of`` minus the delay, with their ``range_start`` and ``range_end``.

    ``max_ranges`` limits the ranges per run. Returns the landing dataset.
    """
    cursor_file = StateFile(source_df.sparkSession, f"{folder}/cursor.json")
    cursor = datetime.fromisoformat(
        cursor_file.load({"cursor": config.start.isoformat()})["cursor"]
    )
    compute_ranges = (
        _month_ranges if isinstance(config.span, Months) else _fixed_span_ranges
    )
    cutoff, range_start, range_end = compute_ranges(
        F.col(config.column), cursor, config.span, as_of - config.delay, max_ranges
    )

    pending_df = filter_period(source_df, config.column, cursor, cutoff)
    labelled_df = pending_df.withColumns(
        {
            "range_start": range_start,
            "range_end": F.least(range_end, timestamp_ntz_lit(cutoff)),
        }
    )
    landing_dataset = _get_landing_dataset(folder, labelled_df, config.records_per_file)
    if cursor < cutoff:
        _write_ranges(landing_dataset, labelled_df)
        cursor_file.save({"cursor": cutoff.isoformat()})
    return landing_dataset


def _fixed_span_ranges(
    time: Column,
    cursor: datetime,
    span: timedelta,
    limit: datetime,
    max_ranges: int | None,
) -> tuple[datetime, Column, Column]:
    """Return this run's cutoff and the bounds of the fixed-length range containing ``time``."""
    range_start = timestamp_ntz_lit(cursor) + F.lit(span) * intervals_between(
        timestamp_ntz_lit(cursor), time, span
    )
    return (
        limit if max_ranges is None else min(limit, cursor + max_ranges * span),
        range_start,
        range_start + F.lit(span),
    )


def _month_ranges(
    time: Column,
    cursor: datetime,
    span: Months,
    limit: datetime,
    max_ranges: int | None,
) -> tuple[datetime, Column, Column]:
    """Return this run's cutoff and the bounds of the month-based range containing ``time``.

    The bounds are precomputed because each one depends on all previous steps.
    """
    bounds = [cursor]
    while bounds[-1] < limit and len(bounds) - 1 != max_ranges:
        bounds.append(bounds[-1] + span)
    bounds_array = F.split(
        F.lit(",".join(bound.isoformat() for bound in bounds)), ","
    ).cast("array<timestamp_ntz>")
    month_offset = 12 * (F.year(time) - cursor.year) + F.month(time) - cursor.month
    candidate_index = F.floor(month_offset / span.count).cast("int")
    index = F.when(
        time < F.get(bounds_array, candidate_index), candidate_index - 1
    ).otherwise(candidate_index)
    return (
        min(limit, bounds[-1]),
        F.get(bounds_array, index),
        F.get(bounds_array, index + 1),
    )


def _get_landing_dataset(
    folder: str, labelled_df: DataFrame, records_per_file: int
) -> Dataset:
    return Dataset(
        f"{folder}/records",
        labelled_df.schema,
        keys=["range_start"],
        file_format="json",
        max_records_per_file=records_per_file,
    )


def _write_ranges(landing_dataset: Dataset, labelled_df: DataFrame) -> None:
    is_clustered = landing_dataset.is_clustered(labelled_df)
    landing_dataset.replace_partitions(
        spread(labelled_df) if is_clustered else labelled_df, is_clustered
    )
