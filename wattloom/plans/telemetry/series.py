"""Build regular time series from irregular raw samples that contain duplicates and corrections."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.functions.times import (
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    time_bucket_index,
    time_bucket_start,
    intervals_between,
)
from wattloom.operators.aggregates import resample, sum_by, drop_null_keys
from wattloom.operators.partitioning import key_hash
from wattloom.plans.masterdata.tags import read_current_tags
from wattloom.sources.tables import read_table

SAMPLE_KEYS = ["tag", "ts"]

# The order in which the archive received rows.
ARRIVAL_ORDER = ["inserted_at", "id"]


def drop_incomplete_rows(telemetry: DataFrame) -> DataFrame:
    """Drop rows with a null tag, timestamp or reading."""
    return drop_null_keys(telemetry, [*SAMPLE_KEYS, "reading"])


def deduplicate_samples(
    telemetry: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Keep the ``reading`` of the last complete row to arrive for each ``tag``, ``ts`` and ``extra_keys``."""
    # Pack arrival time and id into one exact decimal. This allows hash aggregation, whereas a struct needs two sorts.
    delay = intervals_between(F.col("ts"), F.col("inserted_at"), MICROSECOND).cast(
        "decimal(18,0)"
    )
    arrival_key = delay * F.lit(Decimal(2**64)) + F.col("id")
    return (
        drop_incomplete_rows(telemetry)
        .groupBy(*SAMPLE_KEYS, *extra_keys)
        .agg(F.max_by("reading", arrival_key).alias("reading"))
    )


def compute_hourly_statistics(
    samples: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of each tag's samples per ``hour_utc`` and ``extra_keys``."""
    aggregates = (
        F.count("*").alias("n_samples"),
        F.avg("reading").alias("mean_reading"),
        F.min("reading").alias("min_reading"),
        F.max("reading").alias("max_reading"),
    )
    return resample(
        samples, ["tag", *extra_keys], "ts", HOUR, *aggregates
    ).withColumnRenamed("ts", "hour_utc")


def compute_hourly_time_weighted_means(samples: DataFrame) -> DataFrame:
    """Compute hourly means, weighting each reading by the time until the next sample, capped at one hour.

    Only an hour's last sample can extend past that hour, and only into the next one. Each hour is therefore aggregated
    independently, and its last sample is then carried forward.
    """
    micros_per_hour = HOUR // MICROSECOND
    bucketed_samples = samples.select(
        "tag", "reading", time_bucket_index(F.col("ts"), MICROSECOND).alias("at")
    ).selectExpr(
        "tag",
        "reading",
        f"at div {micros_per_hour} as hour",
        f"at % {micros_per_hour} as since",
    )
    hour_window = Window.partitionBy("hash", "tag", "hour").orderBy("since")
    hourly_totals = (
        bucketed_samples.withColumn("hash", key_hash(["tag", "hour"]))
        .withColumn(
            "held",
            F.lead("since", default=micros_per_hour).over(hour_window) - F.col("since"),
        )
        .groupBy("hash", "tag", "hour")
        .agg(
            F.sum("held").alias("own_time"),
            F.sum(F.col("reading") * F.col("held")).alias("own_area"),
            F.max("since").alias("overhang"),
            F.max_by("reading", "since").alias("last_reading"),
        )
    )
    contributions = hourly_totals.selectExpr(
        "tag",
        "stack(2, hour, own_time, own_area, 0L, 0D, hour + 1, 0L, 0D, overhang, last_reading)"
        " as (hour, own_time, own_area, overhang, carried_reading)",
    )
    merged = sum_by(
        contributions,
        ["tag", "hour"],
        ["own_time", "own_area", "overhang", "carried_reading"],
    )

    carried_micros = F.least("overhang", micros_per_hour - F.col("own_time"))
    covered_micros = F.col("own_time") + carried_micros
    return merged.filter(covered_micros > 0).select(
        "tag",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_utc"),
        (covered_micros / 1e6).alias("covered_seconds"),
        (
            (F.col("own_area") + F.col("carried_reading") * carried_micros)
            / covered_micros
        ).alias("weighted_mean"),
    )


def compute_hourly_station_statistics(samples: DataFrame, tags: DataFrame) -> DataFrame:
    """Compute hourly statistics per station and unit, pre-aggregating by tag to avoid joining individual samples."""
    station_lookup = (
        drop_null_keys(tags, ["tag", "station", "unit"])
        .select("tag", "station", "unit")
        .distinct()
    )
    return (
        compute_hourly_statistics(samples)
        .join(station_lookup, "tag")
        .groupBy("station", "unit", "hour_utc")
        .agg(
            F.count("*").alias("n_tags"),
            F.sum("n_samples").alias("n_samples"),
            (
                F.sum(F.col("mean_reading") * F.col("n_samples")) / F.sum("n_samples")
            ).alias("mean_reading"),
            F.min("min_reading").alias("min_reading"),
            F.max("max_reading").alias("max_reading"),
        )
    )


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate all telemetry, keeping the latest version of each sample."""
    return deduplicate_samples(read_table(spark, data_dir, "telemetry"))


def resample_quarter_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum each tag's raw rows in 15-minute buckets."""
    aggregates = (
        F.count("*").alias("n_rows"),
        F.count("reading").alias("n_readings"),
        total("reading").alias("total"),
    )
    buckets = resample(
        read_table(spark, data_dir, "telemetry"),
        ["tag"],
        "ts",
        QUARTER_HOUR,
        *aggregates,
    )
    return buckets.withColumnRenamed("ts", "quarter_start")


def telemetry_time_weighted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted means, so that bursts of samples do not bias the result."""
    return compute_hourly_time_weighted_means(read_samples(spark, data_dir))


def station_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated telemetry by station, unit and hour, using the current tag master data."""
    return compute_hourly_station_statistics(
        read_samples(spark, data_dir), read_current_tags(spark, data_dir)
    )
