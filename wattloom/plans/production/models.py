"""Models trained on metered production: an hour-ahead wind forecast and plant clustering by daily profile."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.numbers import deterministic_sum
from wattloom.functions.times import HOUR
from wattloom.operators.aggregates import resample
from wattloom.operators.cleaning import filter_period
from wattloom.operators.clustering import k_means
from wattloom.operators.regression import fit_two_predictor_ols
from wattloom.plans.production.series import select_plant_output
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import read_table
from wattloom.workspace import checkpoint, resolve_job_folder


def build_wind_lag_features(readings: DataFrame) -> DataFrame:
    """Aggregate wind production by price area and hour, and add lag features.

    ``last_kwh`` and ``before_last_kwh`` are null unless both preceding hours exist.
    """
    wind = readings.filter("dataset = 'wind' and qnt is not null").withColumnRenamed(
        "timestamp_utc", "hour_utc"
    )
    hourly = resample(
        wind,
        ["price_area"],
        "hour_utc",
        HOUR,
        deterministic_sum("qnt").alias("actual_kwh"),
    )
    # After resampling, each window partition has one row per hour, regardless of the number of readings.
    area_window = Window.partitionBy("price_area").orderBy("hour_utc")
    is_consecutive = F.lag("hour_utc", 2).over(area_window) == F.col(
        "hour_utc"
    ) - F.lit(2 * HOUR)
    return hourly.withColumns(
        {
            "last_kwh": F.when(
                is_consecutive, F.lag("actual_kwh", 1).over(area_window)
            ),
            "before_last_kwh": F.when(
                is_consecutive, F.lag("actual_kwh", 2).over(area_window)
            ),
        }
    )


def train_wind_model(features: DataFrame) -> DataFrame:
    """Regress each price area's hourly production on the two preceding hours.

    ``method`` is 'least_squares'. If the fit is not unique, it falls back to 'last_hour', a persistence forecast that
    repeats the previous hour.
    """
    coefficients = fit_two_predictor_ols(
        features.filter("last_kwh is not null"),
        ["price_area"],
        "actual_kwh",
        "last_kwh",
        "before_last_kwh",
    )
    return (
        features.select("price_area")
        .distinct()
        .join(coefficients, "price_area", "left")
        .selectExpr(
            "price_area",
            "if(intercept is null, 'last_hour', 'least_squares') as method",
            "coalesce(intercept, 0) as intercept",
            "coalesce(first_slope, 1) as last_weight",
            "coalesce(second_slope, 0) as before_last_weight",
        )
    )


def forecast_wind(features: DataFrame, model: DataFrame) -> DataFrame:
    """Predict production for every hour that has both lag features and a price area present in ``model``."""
    return (
        features.filter("last_kwh is not null")
        .join(model, "price_area")
        .selectExpr(
            *("price_area", "hour_utc", "actual_kwh"),
            "greatest(intercept + last_weight * last_kwh + before_last_weight * before_last_kwh, 0) as predicted_kwh",
        )
    )


def compute_daily_profiles(readings: DataFrame) -> DataFrame:
    """Compute each plant's mean output for the 24 UTC hours as a ``profile`` array, normalized to sum to 1.

    Values are rounded to remove floating-point noise, so plants that differ only in size have identical profiles.
    """
    plant_output = select_plant_output(readings).filter("kwh is not null")
    hourly_means = plant_output.groupBy("gsrn", F.hour("hour_utc").alias("hour")).agg(
        F.count("*").alias("n_readings"),
        (deterministic_sum("kwh") / F.count("*")).alias("mean"),
    )
    plants = hourly_means.groupBy("gsrn").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"].alias("means"),
    )
    return (
        plants.withColumn(
            "day_total", F.aggregate("means", F.lit(0.0), lambda acc, mean: acc + mean)
        )
        .filter("size(means) = 24 and day_total > 0")
        .selectExpr(
            "gsrn",
            "n_readings",
            "transform(means, mean -> round(mean / day_total, 12)) as profile",
        )
    )


def wind_next_hour_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    train_until: datetime = datetime(2021, 11, 1)
) -> DataFrame:
    """Train and save an hour-ahead wind model per price area, then score all hours from ``train_until`` onward."""
    features = checkpoint(
        build_wind_lag_features(read_table(spark, data_dir, "meter_readings"))
    )
    model = train_wind_model(filter_period(features, "hour_utc", end=train_until))
    saved_model = publish_snapshot(
        model, resolve_job_folder(spark, out_dir, "wind_model")
    )
    return forecast_wind(
        filter_period(features, "hour_utc", start=train_until), saved_model
    )


def plant_profile_clusters(
    spark: SparkSession, data_dir: str, *, n_clusters: int = 4
) -> DataFrame:
    """Cluster plants by daily production profile, such as base load or daytime, regardless of their size."""
    profiles = compute_daily_profiles(read_table(spark, data_dir, "meter_readings"))
    return k_means(profiles, "gsrn", "profile", n_clusters).drop("profile")
