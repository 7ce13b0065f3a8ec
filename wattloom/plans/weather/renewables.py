"""Day-ahead prediction of wind and solar production per price area from weather forecasts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.numbers import deterministic_sum
from wattloom.functions.times import (
    DAY,
    HOUR,
    floor_time,
    timestamp_ntz_lit,
    intervals_between,
)
from wattloom.operators.aggregates import resample
from wattloom.operators.cleaning import filter_period, filter_values, recode
from wattloom.operators.partitioning import spread
from wattloom.operators.regression import fit_two_predictor_ols
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import read_table
from wattloom.sources.weather import (
    DEPLOYED_MODEL,
    parse_weather_fields,
    explode_weather_values,
)
from wattloom.workspace import checkpoint, resolve_job_folder

# Maps each weather type to the production dataset it predicts.
DATASET_BY_WEATHER_TYPE = {"wind_speed": "wind", "radiation_global": "solar"}

# The price areas west and east of the dividing longitude.
WEST, EAST, DIVIDING_LONGITUDE = "DK1", "DK2", 11

SERIES_KEYS = ["dataset", "price_area"]
SERIES_HOUR_KEYS = [*SERIES_KEYS, "hour_utc"]

# Maximum gap between forecast steps, in hours, that can be interpolated reliably.
_MAX_STEP_GAP = 6


def aggregate_hourly_production(readings_df: DataFrame) -> DataFrame:
    """Sum wind and solar readings into ``actual_kwh`` per price area and hour."""
    production_df = filter_values(
        readings_df,
        {"dataset": list(DATASET_BY_WEATHER_TYPE.values()), "price_area": [WEST, EAST]},
    )
    production_df = production_df.filter("qnt is not null").withColumnRenamed(
        "timestamp_utc", "hour_utc"
    )
    return resample(
        production_df,
        SERIES_KEYS,
        "hour_utc",
        HOUR,
        deterministic_sum("qnt").alias("actual_kwh"),
    )


def aggregate_tile_forecasts(values_df: DataFrame) -> DataFrame:
    """Compute the mean weather value (``level``) and point count (``n_points``) per file, series and hour.

    A run's later steps are several hours apart. The hours between them are linearly interpolated within each file.
    """
    price_area = F.when(F.col("lon") < DIVIDING_LONGITUDE, WEST).otherwise(EAST)
    labelled_df = values_df.withColumns(
        {
            "dataset": recode(F.col("weather_type"), DATASET_BY_WEATHER_TYPE),
            "price_area": price_area,
        }
    )
    file_keys = [*SERIES_KEYS, "file_id", "run_at", "arrived_at"]
    mean_level = (deterministic_sum("value") / F.count("*")).alias("level")
    steps_df = resample(
        labelled_df,
        file_keys,
        "hour_utc",
        HOUR,
        mean_level,
        F.count("*").alias("n_points"),
    )

    file_window = Window.partitionBy(*file_keys).orderBy("hour_utc")
    gap_hours = intervals_between(
        F.col("hour_utc"), F.lead("hour_utc").over(file_window), HOUR
    )
    level_delta = F.coalesce(
        F.lead("level").over(file_window) - F.col("level"), F.lit(0.0)
    )
    intervals_df = steps_df.withColumns(
        {
            "gap": F.when(gap_hours <= _MAX_STEP_GAP, gap_hours).otherwise(1),
            "change": level_delta,
        }
    )
    hourly_df = intervals_df.withColumn(
        "ahead", F.explode(F.expr("sequence(0, gap - 1)"))
    )
    forecast_hour = (F.col("hour_utc") + F.lit(HOUR) * F.col("ahead")).alias("hour_utc")
    return hourly_df.select(
        *file_keys,
        forecast_hour,
        F.expr("level + change * ahead / gap as level"),
        "n_points",
    )


def get_latest_area_forecasts(tiles_df: DataFrame, arrival_cutoff: Column) -> DataFrame:
    """Return the latest run's ``level`` per series and hour, using files that arrived before ``arrival_cutoff``."""
    available_df = tiles_df.filter(F.col("arrived_at") < arrival_cutoff).withColumn(
        "weighted", F.expr("level * n_points")
    )
    runs_df = available_df.groupBy(*SERIES_HOUR_KEYS, "run_at").agg(
        (deterministic_sum("weighted") / F.sum("n_points")).alias("level")
    )
    return runs_df.groupBy(*SERIES_HOUR_KEYS).agg(
        F.max_by("level", "run_at").alias("level")
    )


def train_renewables_model(hourly_df: DataFrame) -> DataFrame:
    """Fit a quadratic regression of production on ``level`` for each series.

    The model also includes ``usual_kwh``, a baseline of mean production by hour of day.
    """
    features_df = hourly_df.filter("level is not null").withColumn(
        "squared", F.col("level") ** 2
    )
    # Each series has one row per calendar hour, so sorting makes the regression sums deterministic.
    features_df = features_df.repartition(*SERIES_KEYS).sortWithinPartitions(
        *SERIES_HOUR_KEYS
    )
    coefficients_df = fit_two_predictor_ols(
        features_df, SERIES_KEYS, "actual_kwh", "level", "squared"
    ).selectExpr(
        *SERIES_KEYS,
        "intercept",
        "first_slope as per_level",
        "second_slope as per_squared_level",
    )
    by_hour = hourly_df.groupBy(*SERIES_KEYS, F.hour("hour_utc").alias("hour"))
    by_hour = by_hour.agg(
        (deterministic_sum("actual_kwh") / F.count("*")).alias("mean")
    )
    baseline = F.map_from_entries(F.collect_list(F.struct("hour", "mean"))).alias(
        "usual_kwh"
    )
    return (
        by_hour.groupBy(*SERIES_KEYS)
        .agg(baseline)
        .join(coefficients_df, SERIES_KEYS, "left")
    )


def predict_renewables(hourly_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Predict hourly production for trained series, using the baseline if weather or coefficients are missing."""
    regression_expr = "intercept + level * (per_level + level * per_squared_level)"
    prediction_expr = f"greatest(coalesce({regression_expr}, try_element_at(usual_kwh, hour(hour_utc))), 0) as predicted_kwh"
    return hourly_df.join(model_df, SERIES_KEYS).selectExpr(
        *SERIES_HOUR_KEYS, "actual_kwh", prediction_expr
    )


def renewables_from_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    weather_model: str = DEPLOYED_MODEL,
    train_until: datetime = datetime(2021, 11, 1),
) -> DataFrame:
    """Train a wind and solar production model on weather forecasts, save it and predict later hours a day ahead.

    Each prediction uses only the weather files that arrived before the start of its UTC day.
    """
    fields_df = parse_weather_fields(
        spread(
            read_table(spark, data_dir, "weather_files").filter(
                F.col("model") == weather_model
            )
        )
    )
    tiles_df = checkpoint(
        aggregate_tile_forecasts(
            explode_weather_values(
                filter_values(
                    fields_df, {"weather_type": list(DATASET_BY_WEATHER_TYPE)}
                )
            )
        )
    )
    production_df = checkpoint(
        aggregate_hourly_production(read_table(spark, data_dir, "meter_readings"))
    )

    def join_forecasts(hourly_df: DataFrame, arrival_cutoff: Column) -> DataFrame:
        return hourly_df.join(
            get_latest_area_forecasts(tiles_df, arrival_cutoff),
            SERIES_HOUR_KEYS,
            "left",
        )

    train_df = filter_period(production_df, "hour_utc", end=train_until)
    test_df = filter_period(production_df, "hour_utc", train_until)
    model_df = train_renewables_model(
        join_forecasts(train_df, timestamp_ntz_lit(train_until))
    )
    saved_model_df = publish_snapshot(
        model_df, resolve_job_folder(spark, out_dir, "renewables_model")
    )
    return predict_renewables(
        join_forecasts(test_df, floor_time(F.col("hour_utc"), DAY)), saved_model_df
    )
