"""Telemetry data quality checks: duplicates, outages, stuck sensors and outliers."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.times import DAY, HOUR, seconds_between, time_bucket_index
from wattloom.operators.cleaning import filter_period
from wattloom.operators.joins import join_skewed
from wattloom.operators.partitioning import key_hash
from wattloom.operators.quantiles import median_and_deviation
from wattloom.operators.selection import find_duplicates
from wattloom.plans.telemetry.series import (
    ARRIVAL_ORDER,
    SAMPLE_KEYS,
    drop_incomplete_rows,
    deduplicate_samples,
    read_samples,
)
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder, materialize

# Scales a median absolute deviation to the standard deviation of a normal distribution.
MAD_TO_SIGMA = 1.4826


def find_gaps(samples: DataFrame, longer_than: timedelta) -> DataFrame:
    """Find gaps between a tag's consecutive timestamps that exceed ``longer_than``.

    Such a gap cannot fit in a time bucket of that size, so only each bucket's min and max are shuffled and sorted.
    """
    buckets = samples.groupBy("tag", time_bucket_index(F.col("ts"), longer_than))
    buckets = buckets.agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_ts"))
    tag_window = Window.partitionBy(key_hash(["tag"]), "tag").orderBy("last_ts")
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        buckets.withColumn("gap_start", F.lag("last_ts").over(tag_window))
        .filter(end - start > F.lit(longer_than))
        .select("tag", start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def find_flatlines(
    samples: DataFrame, min_samples: int, min_duration: timedelta
) -> DataFrame:
    """Find runs of identical readings that have at least ``min_samples`` samples and last at least ``min_duration``.

    Runs are first detected within each hour. Only an hour's first and last runs can cross its boundaries, so the others
    are filtered immediately. This leaves at most two short runs per tag and hour to merge across hours.
    """
    if min_samples < 2:
        raise ValueError("a flatline has at least two samples")
    duration = F.col("run_end") - F.col("run_start")
    is_flatline = (F.col("n_samples") >= min_samples) & (
        duration >= F.lit(min_duration)
    )
    candidate_runs = _find_runs_within_hours(samples).filter(
        F.col("opens_hour") | F.col("closes_hour") | is_flatline
    )

    tag_window = Window.partitionBy("hash", "tag").orderBy("run_start")
    cumulative_window = tag_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        candidate_runs.withColumn("hash", key_hash(["tag"]))
        .withColumn(
            "continues",
            F.col("opens_hour")
            & F.col("reading").eqNullSafe(F.lag("reading").over(tag_window)),
        )
        .withColumn("run", F.count_if(~F.col("continues")).over(cumulative_window))
        .groupBy("hash", "tag", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("n_samples").alias("n_samples"),
            F.min("reading").alias("reading"),
        )
        .filter(is_flatline)
        .drop("hash", "run")
    )


def _find_runs_within_hours(samples: DataFrame) -> DataFrame:
    """Find runs per tag and hour, dropping single-sample runs (most samples) unless first or last in the hour."""
    hour_window = Window.partitionBy("hash", "tag", "hour").orderBy("ts")
    reading = F.col("reading")
    is_run_start = F.col("starts")
    is_run_end = F.col("ends")
    flagged_samples = (
        samples.withColumn("hour", time_bucket_index(F.col("ts"), HOUR))
        .withColumn("hash", key_hash(["tag", "hour"]))
        .withColumns(
            {
                "place": F.row_number().over(hour_window),
                "starts": ~reading.eqNullSafe(F.lag(reading).over(hour_window)),
                "following": F.lead(reading).over(hour_window),
            }
        )
        .withColumn("ends", ~reading.eqNullSafe(F.col("following")))
    )
    run_boundaries = flagged_samples.filter(
        (is_run_start != is_run_end)
        | (is_run_start & F.expr("place = 1 or following is null"))
    )

    def get_run_end_value(column: str) -> Column:
        return F.when(is_run_end, F.col(column)).otherwise(
            F.lead(column).over(hour_window)
        )

    runs = run_boundaries.select(
        *("tag", "reading", "starts"),
        F.col("ts").alias("run_start"),
        get_run_end_value("ts").alias("run_end"),
        (get_run_end_value("place") - F.col("place") + 1).alias("n_samples"),
        (F.col("place") == 1).alias("opens_hour"),
        get_run_end_value("following").isNull().alias("closes_hour"),
    )
    return runs.filter(is_run_start).drop("starts")


def compute_baselines(telemetry: DataFrame, min_samples: int) -> DataFrame:
    """Compute each tag's exact median as ``baseline`` and its scaled median absolute deviation as ``spread``.

    Unlike mean and standard deviation, these statistics are robust to the outliers being detected. Tags with too few
    samples or zero spread are excluded.
    """
    tag_stats = materialize(
        median_and_deviation(deduplicate_samples(telemetry), ["tag"], "reading")
    )
    valid_stats = tag_stats.filter(
        (F.col("n") >= min_samples) & (F.col("deviation") > 0)
    )
    return valid_stats.select(
        "tag",
        F.col("median").alias("baseline"),
        (MAD_TO_SIGMA * F.col("deviation")).alias("spread"),
    )


def score_samples(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add ``score``, each sample's absolute robust z-score based on its tag's baseline and spread."""
    score = F.expr("try_divide(abs(reading - baseline), spread)")
    return join_skewed(samples, baselines, ["tag"]).withColumn("score", score)


def telemetry_duplicate_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """List rows that duplicate the tag and timestamp of an earlier row, optionally restricted to one ``day``."""
    telemetry = read_table(spark, data_dir, "telemetry").filter("ts is not null")
    if day is not None:
        telemetry = filter_period(telemetry, "ts", day, day + DAY)
    duplicates = find_duplicates(telemetry, SAMPLE_KEYS, ARRIVAL_ORDER).withColumn(
        "audit_day", F.col("ts").cast("date")
    )
    path = resolve_job_folder(spark, out_dir, "telemetry_duplicates")
    sort_columns = [*SAMPLE_KEYS, *ARRIVAL_ORDER, "copy_no"]
    return publish_snapshot(duplicates, path, sort_columns, file_format="json").select(
        "audit_day", "ts", "tag", "id", "reading"
    )


def telemetry_gaps(
    spark: SparkSession, data_dir: str, *, longer_than: timedelta = HOUR
) -> DataFrame:
    """Find the outages in every tag's series."""
    return find_gaps(
        drop_incomplete_rows(read_table(spark, data_dir, "telemetry")), longer_than
    )


def telemetry_flatlines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_samples: int = 5,
    min_duration: timedelta = 6 * HOUR,
) -> DataFrame:
    """Detect stuck sensors by finding long runs of identical readings."""
    return find_flatlines(read_samples(spark, data_dir), min_samples, min_duration)


def telemetry_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = datetime(2021, 11, 10),
    min_samples: int = 50,
    threshold: float = 4.0,
) -> DataFrame:
    """Fit per-tag baselines on data before ``train_until`` and return the later samples scoring above ``threshold``."""
    telemetry = read_table(spark, data_dir, "telemetry")
    baselines = compute_baselines(
        filter_period(telemetry, "ts", end=train_until), min_samples
    )
    samples_to_score = deduplicate_samples(
        filter_period(telemetry, "ts", start=train_until)
    )
    return score_samples(samples_to_score, baselines).filter(F.col("score") > threshold)
