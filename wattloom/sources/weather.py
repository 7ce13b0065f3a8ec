"""Parse weather model files. Each contains the forecast of one model run for one map tile, as JSON::

    {"lats": [54.5, 54.6], "lons": [8.9, 9.1], "fields": [{"type": "wind_speed", "step": 0, "values": [7, 8, 7, null]}]}

``step`` is the lead time in hours from the start of the run. ``values`` is in row-major order, one row per latitude.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.json_values import (
    allow_duplicate_json_keys,
    field,
    number_value,
    parse_object,
    extract_string,
)
from wattloom.functions.times import HOUR, floor_time

DEPLOYED_MODEL = "harmonie"

SERIES_HOUR_KEYS = ["weather_type", "lat", "lon", "hour_utc"]

# Deduplication order for values of the same hour: latest run, then latest file, then last position in that file.
FORECAST_ORDER = ["run_at", "file_id", "field_no", "point"]

_SOURCE_COLUMNS = ["file_id", "model", "run_at", "arrived_at"]


def parse_weather_fields(files: DataFrame) -> DataFrame:
    """Return one row per field of each file, with a 1-based ``field_no``. ``problem`` is null for valid fields.

    ``problem`` is 'bad_type' if the type is not a string, 'bad_step' if the step is not a non-negative integer, and
    'bad_values' unless there is exactly one entry per grid point. A file that is not valid JSON, or lacks a numeric
    axis, its fields or its run timestamp, produces one row with ``field_no`` 0 and 'bad_file'. Invalid rows keep the
    offending input in ``text``.
    """
    allow_duplicate_json_keys(files.sparkSession)
    content = parse_object(
        F.col("file_text"),
        "lats: array<double>, lons: array<double>, fields: array<variant>",
    )
    parsed = files.withColumn("content", content).select(
        *_SOURCE_COLUMNS, "file_text", "content.*"
    )
    has_axes = "forall(concat(lats, lons), degrees -> degrees is not null)"
    is_malformed = F.expr(f"run_at is null or fields is null or {has_axes} is not true")
    flagged = parsed.select(
        *(*_SOURCE_COLUMNS, "lats", "lons"),
        is_malformed.alias("is_broken"),
        F.when(is_malformed, F.col("file_text")).alias("broken_text"),
        F.when(~is_malformed, F.col("fields")).alias("fields"),
    )
    fields = flagged.select("*", F.posexplode_outer("fields").alias("index", "sent"))

    raw_field = F.col("sent")
    step = number_value(field(raw_field, "step"))
    lead_time = F.try_multiply(
        F.lit(HOUR), F.when((step >= 0) & (step % 1 == 0), step.try_cast("int"))
    )
    typed = fields.filter("is_broken or index is not null").withColumns(
        {
            "field_no": F.expr("coalesce(index + 1, 0)"),
            "weather_type": extract_string(field(raw_field, "type")),
            "hour_utc": F.try_add("run_at", lead_time),
            "entries": _parse_numeric_array(field(raw_field, "values")),
        }
    )
    problem = (
        F.when(F.col("is_broken"), "bad_file")
        .when(F.col("weather_type").isNull(), "bad_type")
        .when(F.expr("(year(hour_utc) <= 9999) is not true"), "bad_step")
        .when(
            F.expr(
                "array_size(entries) is distinct from bigint(size(lats)) * size(lons)"
            ),
            "bad_values",
        )
    )
    raw_text = F.when(
        F.col("problem").isNotNull(), F.coalesce("broken_text", F.to_json(raw_field))
    )
    columns = [
        *_SOURCE_COLUMNS,
        "field_no",
        "weather_type",
        "hour_utc",
        "lats",
        "lons",
        "entries",
        "problem",
    ]
    hour = F.when(F.col("problem").isNull(), floor_time(F.col("hour_utc"), HOUR))
    return (
        typed.withColumn("problem", problem)
        .withColumn("hour_utc", hour)
        .select(*columns, raw_text.alias("text"))
    )


def _parse_numeric_array(values: Column) -> Column:
    """Apply ``number_value`` to each element, or an equivalent single cast if the array has no strings or booleans."""
    has_strings_or_booleans = F.to_json(values).rlike('["tf]')
    parsed_elements = F.transform(values.try_cast("array<variant>"), number_value)
    return F.when(has_strings_or_booleans, parsed_elements).otherwise(
        values.try_cast("array<double>")
    )


def explode_weather_values(fields: DataFrame) -> DataFrame:
    """Explode valid ``parse_weather_fields`` rows into one row per non-null value, with its ``lat`` and ``lon``."""
    entries = fields.filter("problem is null").select(
        "*", F.posexplode("entries").alias("point", "value")
    )
    values = entries.select(
        "weather_type",
        F.expr("lats[int(point div size(lons))] as lat"),
        F.expr("lons[point % size(lons)] as lon"),
        "hour_utc",
        "value",
        *_SOURCE_COLUMNS,
        "field_no",
        "point",
    )
    return values.dropna(subset="value")
