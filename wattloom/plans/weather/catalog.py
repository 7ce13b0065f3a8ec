"""Catalog of available weather series and their coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, intervals_between
from wattloom.operators.partitioning import spread
from wattloom.sources.tables import read_table
from wattloom.sources.weather import (
    DEPLOYED_MODEL,
    SERIES_HOUR_KEYS,
    parse_weather_fields,
    explode_weather_values,
)


def compute_series_coverage(values_df: DataFrame) -> DataFrame:
    """Compute the first and last hour and the present and missing hour counts per weather type, grid point and year.

    ``values_df`` is the output of ``explode_weather_values``.
    """
    hours_df = values_df.select(*SERIES_HOUR_KEYS).distinct()
    first_hour = F.min("hour_utc")
    last_hour = F.max("hour_utc")
    return hours_df.groupBy(
        "weather_type", "lat", "lon", F.year("hour_utc").alias("data_year")
    ).agg(
        F.count("*").alias("n_hours"),
        (intervals_between(first_hour, last_hour, HOUR) + 1 - F.count("*")).alias(
            "n_missing"
        ),
        first_hour.alias("first_hour"),
        last_hour.alias("last_hour"),
    )


def weather_series_catalog(
    spark: SparkSession, data_dir: str, *, model: str = DEPLOYED_MODEL
) -> DataFrame:
    """List a model's available coordinates and years per weather type, with the completeness of each series."""
    files_df = read_table(spark, data_dir, "weather_files").filter(
        F.col("model") == model
    )
    return compute_series_coverage(
        explode_weather_values(parse_weather_fields(spread(files_df)))
    )
