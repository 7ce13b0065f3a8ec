"""Lightweight monitors for the full archive. Each scans the data once and shuffles only bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import month_start, seconds_between
from wattloom.operators.aggregates import drop_null_keys
from wattloom.sources.tables import read_table

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

# A frequent-items sketch of this size has an error below 0.1% of the total row count.
_MAX_TRACKED_TAGS = 8192


def _approx_quantiles(
    column: str, quantiles: dict[str, float], rank_error: float
) -> list[Column]:
    """Build quantile aggregates that share one sketch, with error well below ``rank_error`` to allow for merging."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), round(4 / rank_error)
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def approx_tag_quantiles(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.01
) -> DataFrame:
    """Estimate each tag's normal operating range: the 5th, 50th and 95th percentiles of all its readings."""
    telemetry = drop_null_keys(
        read_table(spark, data_dir, "telemetry"), ["tag", "reading"]
    )
    reading_quantiles = _approx_quantiles(
        "reading", {"p05": 0.05, "p50": 0.5, "p95": 0.95}, rank_error
    )
    return telemetry.groupBy("tag").agg(
        F.count("*").alias("n_readings"), *reading_quantiles
    )


def approx_arrival_delays(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.002
) -> DataFrame:
    """Estimate daily percentiles of telemetry arrival delay in seconds, for tuning how long extracts wait."""
    telemetry = drop_null_keys(read_table(spark, data_dir, "telemetry"), ["ts"])
    delay_quantiles = _approx_quantiles(
        "delay", {"p50_delay": 0.5, "p95_delay": 0.95, "p99_delay": 0.99}, rank_error
    )
    return (
        telemetry.withColumn(
            "delay", seconds_between(F.col("ts"), F.col("inserted_at"))
        )
        .groupBy(F.col("inserted_at").cast("date").alias("arrival_day"))
        .agg(
            F.count("*").alias("n_rows"),
            *delay_quantiles,
            F.max("delay").alias("max_delay")
        )
    )


def approx_distinct_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active tag and distinct sample counts per day and month, to monitor coverage and duplication.

    Monthly sketches are unions of the daily sketches, which avoids a second scan.
    """
    telemetry = drop_null_keys(read_table(spark, data_dir, "telemetry"), ["tag", "ts"])
    daily_sketches = telemetry.groupBy(F.col("ts").cast("date").alias("day")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("tag"), _HLL_PRECISION).alias("tags"),
        F.hll_sketch_agg(F.xxhash64("tag", "ts"), _HLL_PRECISION).alias("samples"),
    )
    periods = F.create_map(
        F.lit("day"), F.col("day"), F.lit("month"), month_start(F.col("day"))
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("tags")).alias("approx_tags"),
            F.hll_sketch_estimate(F.hll_union_agg("samples")).alias("approx_samples"),
        )
    )


def approx_chatty_tags(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.015
) -> DataFrame:
    """Find heavy hitters: tags whose estimated share of all rows is at least ``min_share``."""
    telemetry = drop_null_keys(read_table(spark, data_dir, "telemetry"), ["tag"])
    # At most 1 / min_share tags can reach the threshold.
    top_tags = F.call_function(
        "approx_top_k",
        F.col("tag"),
        F.lit(round(2 / min_share)),
        F.lit(_MAX_TRACKED_TAGS),
    )
    return (
        telemetry.agg(top_tags.alias("tags"), F.count("*").alias("total_rows"))
        .select(F.inline("tags").alias("tag", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )
