"""Filter the time series in ``meter_readings`` and aggregate them by timestamp and location.

Timestamps are never truncated here, so 15-minute resolution is preserved. Use ``operators.aggregates.resample`` to
downsample.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.codes import is_below_limit
from wattloom.functions.numbers import total
from wattloom.operators.aggregates import pivot_sum, sum_by, drop_null_keys
from wattloom.operators.cleaning import classify, filter_values, normalize_nulls

# Source values for hydropower and for a flag that is set.
HYDRO_LABEL = "Vandkraft"
FLAG_SET = "X"

# Maps plant product types to report columns.
PLANT_CATEGORIES = {
    "CEN": "central_production",
    "DEC": "decentral_production",
    "COM": "commercial_production",
}

# Flag columns of a loss reading. If several are set, the first takes precedence.
GRID_LOSS_CATEGORIES = [
    "grid_area_interconnector",
    "grid_area_tso_net",
    "grid_area_market",
]

WIND_SIZES = ["offshore_ge100", "offshore_lt100", "onshore_ge50", "onshore_lt50"]

AREA_TIME_KEYS = ["hour_utc", "price_area"]


def filter_identified_plants(readings: DataFrame) -> DataFrame:
    """Return the plant readings that have a ``gsrn``."""
    return normalize_nulls(
        filter_values(readings, {"dataset": "plant"}), required=["gsrn"]
    )


def select_plant_output(readings: DataFrame) -> DataFrame:
    """Select ``gsrn``, ``hour_utc``, ``price_area`` and ``kwh`` from the readings of identified plants."""
    return filter_identified_plants(readings).selectExpr(
        "gsrn", "timestamp_utc as hour_utc", "price_area", "qnt as kwh"
    )


def aggregate_hydro_output(readings: DataFrame) -> DataFrame:
    """Sum hydropower production as ``hydro`` by timestamp and price area."""
    hydro = filter_values(readings, {"dataset": "hydro", "main_energy": HYDRO_LABEL})
    return sum_by(
        hydro.withColumnsRenamed({"timestamp_utc": "hour_utc", "qnt": "hydro"}),
        AREA_TIME_KEYS,
        ["hydro"],
    )


def aggregate_solar_output(
    readings: DataFrame, size_classes: dict[str, str] | None = None
) -> DataFrame:
    """Sum solar production as ``solar`` by timestamp and price area.

    ``size_classes`` maps each additional output column to the production category that it sums.
    """
    kwh = F.coalesce("qnt", F.lit(0.0))
    size_aggs = [
        F.sum(F.when(F.col("production_category") == category, kwh)).alias(name)
        for name, category in (size_classes or {}).items()
    ]
    solar = filter_values(readings, {"dataset": "solar"}).withColumnRenamed(
        "timestamp_utc", "hour_utc"
    )
    return (
        drop_null_keys(solar, AREA_TIME_KEYS)
        .groupBy(*AREA_TIME_KEYS)
        .agg(total("qnt").alias("solar"), *size_aggs)
    )


def aggregate_wind_output(readings: DataFrame) -> DataFrame:
    """Sum ``offshore`` and ``onshore`` wind by timestamp and price area, excluding rows with a null ``is_offshore``."""
    wind = filter_values(readings, {"dataset": "wind"}).withColumnRenamed(
        "timestamp_utc", "hour_utc"
    )
    rules = {"offshore": F.col("is_offshore"), "onshore": ~F.col("is_offshore")}
    return pivot_sum(wind, AREA_TIME_KEYS, classify(rules), list(rules), "qnt")


def classify_wind_size() -> Column:
    """Classify a wind reading as one of ``WIND_SIZES``. Anything not labelled 'Onshore' is treated as offshore."""
    is_onshore = F.col("offshore_label") == "Onshore"
    return classify(
        {
            "offshore_ge100": F.lit(True),
            "offshore_lt100": is_below_limit(F.col("offshore_label")),
            "onshore_ge50": is_onshore,
            "onshore_lt50": is_onshore & is_below_limit(F.col("production_category")),
        }
    )


def aggregate_wind_by_size(readings: DataFrame) -> DataFrame:
    """Sum wind production by timestamp and municipality, pivoted into four size classes."""
    wind = filter_values(readings, {"dataset": "wind"})
    return pivot_sum(
        wind,
        ["timestamp_utc", "municipality_code"],
        classify_wind_size(),
        WIND_SIZES,
        "qnt",
    )


def aggregate_by_plant_category(readings: DataFrame) -> DataFrame:
    """Sum central, decentral and commercial production of identified plants by timestamp and price area."""
    rules = {
        name: F.col("product_type") == code for code, name in PLANT_CATEGORIES.items()
    }
    return pivot_sum(
        filter_identified_plants(readings),
        ["timestamp_utc", "price_area"],
        classify(rules),
        list(rules),
        "qnt",
    )


def aggregate_grid_losses(readings: DataFrame) -> DataFrame:
    """Sum net losses by timestamp and price area, pivoted by grid category. Readings with no flag set are excluded."""
    category = classify(
        {flag: F.col(flag) == FLAG_SET for flag in reversed(GRID_LOSS_CATEGORIES)}
    )
    losses = filter_values(readings, {"dataset": "loss"})
    return pivot_sum(
        losses, ["timestamp_utc", "price_area"], category, GRID_LOSS_CATEGORIES, "qnt"
    )
