"""Slow leak detection for pressurised components such as oil-filled cables and gas-insulated switchgear.

Pressure varies with temperature, which masks leaks. Regressing pressure on both temperature and time reveals a leak
as a negative time trend.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.functions.times import (
    DAY,
    HOUR,
    timestamp_ntz_lit,
    seconds_between,
    intervals_between,
)
from wattloom.operators.aggregates import resample, drop_null_keys
from wattloom.operators.cleaning import filter_values
from wattloom.operators.regression import fit_two_predictor_ols
from wattloom.plans.masterdata.tags import read_current_tags
from wattloom.plans.telemetry.series import drop_incomplete_rows
from wattloom.sources.tables import read_table
from wattloom.sources.uploads import SF6_DENSITIES, get_latest_measures

# The unit of each sensor type, as spelled in the tag master data.
SENSOR_UNITS = {"pressure": "bar", "temperature": "°C"}

# A pressure trend below this threshold, in bar per day, indicates a leak.
LEAK_TREND_THRESHOLD = -0.02

# A fit needs at least one full day/night cycle.
MIN_HOURS = 24

COMPONENT_KEYS = ["station", "component"]

# A recent time origin keeps the regression inputs small. It does not affect the slopes.
_FIT_ORIGIN = date(2020, 1, 1)


def select_component_sensors(tags: DataFrame) -> DataFrame:
    """Return the pressure and temperature tags of each component, with their ``unit``."""
    sensors = filter_values(
        drop_null_keys(tags, [*COMPONENT_KEYS, "tag"]),
        {"unit": list(SENSOR_UNITS.values())},
    )
    return sensors.select(*COMPONENT_KEYS, "tag", "unit").distinct()


def resample_component_series(
    samples: DataFrame, sensors: DataFrame, interval: timedelta
) -> DataFrame:
    """Compute mean ``pressure`` and ``temperature``, with counts, per component and time bucket starting at ``ts``."""
    partial_aggs = F.sum("reading").alias("sum"), F.count("*").alias("count")
    buckets = resample(
        drop_incomplete_rows(samples), ["tag"], "ts", interval, *partial_aggs
    ).join(sensors, "tag")

    def sum_for_metric(metric: str, column: str) -> Column:
        return total(F.when(F.col("unit") == SENSOR_UNITS[metric], F.col(column)))

    counts = (
        sum_for_metric(metric, "count").alias(f"n_{metric}") for metric in SENSOR_UNITS
    )
    means = (
        F.try_divide(
            sum_for_metric(metric, "sum"), sum_for_metric(metric, "count")
        ).alias(metric)
        for metric in SENSOR_UNITS
    )
    return buckets.groupBy(*COMPONENT_KEYS, "ts").agg(*counts, *means)


def fit_pressure_trends(hourly_series: DataFrame, keys: list[str]) -> DataFrame:
    """Regress pressure on temperature and time per key, using hourly ``resample_component_series`` output.

    Returns ``bar_per_degree``, ``bar_per_day`` and the latter's standard error, ``trend_error``. All three are null
    for keys with fewer than ``MIN_HOURS`` observations.
    """
    observations = drop_null_keys(hourly_series, list(SENSOR_UNITS))
    observations = observations.withColumn(
        "days",
        intervals_between(timestamp_ntz_lit(_FIT_ORIGIN), F.col("ts"), HOUR) / 24,
    )
    aliases = {
        "first_slope": "bar_per_degree",
        "second_slope": "bar_per_day",
        "second_error": "trend_error",
    }
    estimates = (
        F.when(F.col("n") >= MIN_HOURS, F.col(column)).alias(alias)
        for column, alias in aliases.items()
    )
    return fit_two_predictor_ols(
        observations, keys, "pressure", "temperature", "days"
    ).select(*keys, F.expr("n as n_hours"), *estimates)


def compute_daily_leak_scores(minute_series: DataFrame, window_days: int) -> DataFrame:
    """Estimate the leak probability for each component and day with data, from its trend over a trailing window."""
    hourly_series = resample(
        minute_series,
        COMPONENT_KEYS,
        "ts",
        HOUR,
        *(F.avg(metric).alias(metric) for metric in SENSOR_UNITS),
    )
    day = F.col("ts").cast("date")
    windows = hourly_series.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    trends = fit_pressure_trends(
        windows.withColumn("score_day", day + F.col("ahead")),
        [*COMPONENT_KEYS, "score_day"],
    )
    component_days = hourly_series.select(
        *COMPONENT_KEYS, day.alias("score_day")
    ).distinct()
    daily_trends = component_days.join(trends, component_days.columns, "left").fillna(
        0, "n_hours"
    )

    z_score = (LEAK_TREND_THRESHOLD - F.col("bar_per_day")) / F.greatest(
        "trend_error", F.lit(1e-12)
    )
    # Spark has no normal CDF, so use a logistic approximation that is accurate to within 0.01.
    return daily_trends.withColumn(
        "leak_probability", 1 / (1 + F.exp(-1.702 * z_score))
    )


def fit_density_trends(densities: DataFrame) -> DataFrame:
    """Fit a linear trend to ``get_latest_measures`` output per compartment and derive the annual percentage loss."""
    elapsed_days = (
        seconds_between(timestamp_ntz_lit(_FIT_ORIGIN), F.col("time"))
        / DAY.total_seconds()
    )
    spans_full_day = F.max("time") - F.min("time") >= F.lit(DAY)
    by_compartment = densities.filter("measure is not null").groupBy(
        F.col("name").alias("compartment")
    )
    trends = by_compartment.agg(
        F.count("*").alias("n_readings"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.avg("measure").alias("mean_density"),
        F.when(spans_full_day, F.regr_slope("measure", elapsed_days)).alias(
            "density_per_day"
        ),
    )
    yearly_loss = F.try_divide(-100 * 365 * F.col("density_per_day"), "mean_density")
    return trends.withColumn("percent_lost_per_year", yearly_loss)


def sf6_density_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each switchgear compartment's SF6 loss rate. The rate is null if its readings span less than a day."""
    return fit_density_trends(
        get_latest_measures(read_table(spark, data_dir, "source_files"), SF6_DENSITIES)
    )


def pressure_leak_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect slow leaks by regressing each component's full hourly pressure history on temperature and time."""
    sensors = select_component_sensors(read_current_tags(spark, data_dir))
    trends = fit_pressure_trends(
        resample_component_series(
            read_table(spark, data_dir, "telemetry"), sensors, HOUR
        ),
        COMPONENT_KEYS,
    )
    valid_trends = trends.filter(F.col("n_hours") >= MIN_HOURS).drop("trend_error")
    return valid_trends.withColumn(
        "is_leaking", F.col("bar_per_day") < LEAK_TREND_THRESHOLD
    )
