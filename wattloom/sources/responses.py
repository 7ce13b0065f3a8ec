"""Parse metering service responses of the form ``{"d": {"results": [...]}}``.

Each source is queried several times for the same day as its values are revised. Responses are selected by ID, and only
those selected are parsed against the declared fields, in the task that reads them. Parsed results are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.json_values import allow_duplicate_json_keys, parse_object
from wattloom.functions.numbers import parse_number
from wattloom.functions.times import DOTTED_MINUTES, DOTTED_SECONDS, parse_time
from wattloom.operators.joins import join_skewed
from wattloom.operators.partitioning import spread
from wattloom.workspace import materialize

TIME_FIELD = "UTC_HOUR_TEXT_FULL"
SOURCE_DAY = ["source_id", "data_day"]

# Above this many responses, their IDs get no broadcast hint and Spark chooses the join strategy.
MAX_BROADCAST_IDS = 5_000_000


@dataclass(frozen=True)
class ServiceFeed:
    """The fields in a feed's results besides the timestamp: descriptive labels and a measured value."""

    name: str
    labels: Sequence[str]
    value: str = "READING_VALUE"
    time_format: str = DOTTED_SECONDS

    @property
    def fields(self) -> list[str]:
        """All declared fields. Others, such as ``__metadata``, are skipped while parsing."""
        return [TIME_FIELD, *self.labels, self.value]


FLOW_FEED = ServiceFeed(
    "flow",
    (
        "FOREIGN_CONNECTION",
        "FOREIGN_IMPORT_EKSPORT",
        "FOREIGN_PRICE_AREA",
        "FOREIGN_CONNECTED_AREA",
        "FOREIGN_PLACEMENT",
    ),
    value="NETTO_VALUE",
)
PLANT_FEED = ServiceFeed(
    "plant",
    (
        "TYPE_OF_MP",
        "CHILD_TYPE_OF_MP",
        "PROD_POWER_TYPE",
        "CURRENT_MERGE_MUNICIPALITY_CODE",
        "PRICE_AREA_CODE",
        "PROD_HOVED_ENERGI",
        "PROD_GSRN",
        "PROD_VRK_TYPE",
    ),
)
CONSUMPTION_FEED = ServiceFeed("consumption", ("PRICE_AREA_CODE",))
SOLAR_FEED = ServiceFeed(
    "solar",
    ("PROD_EFF_CAT_0_10_40", "CURRENT_MERGE_MUNICIPALITY_CODE"),
    time_format=DOTTED_MINUTES,
)
SERVICE_FEEDS = {
    feed.name: feed for feed in (FLOW_FEED, PLANT_FEED, CONSUMPTION_FEED, SOLAR_FEED)
}


def screen_responses(
    files: DataFrame, feed: ServiceFeed, newest: bool = True, audit: bool = False
) -> DataFrame:
    """Parse, validate and materialize the latest (or earliest) non-empty response per source and day.

    Each result has ``source_id``, ``data_day``, ``file_id``, ``arrived_at``, ``result_no``, its fields as strings with
    lowercase names, and ``timestamp_utc`` and ``value`` where parseable. ``problem`` is null for a valid result,
    otherwise 'bad_time' or 'bad_value'. A malformed response yields one 'broken_response' row with its ``file_text``.

    The preferred response for each day is parsed first. Only if it is malformed or empty are the day's other responses
    scanned for a fallback. With ``audit``, all responses are scanned up front so that every malformed one is reported.
    """
    allow_duplicate_json_keys(files.sparkSession)
    files = files.filter(F.col("feed") == feed.name).drop("feed", "file_bytes")
    agg_func = F.max if newest else F.min
    maybe_broadcast = (
        F.broadcast if files.count() <= MAX_BROADCAST_IDS else lambda df: df
    )
    responses = spread(files)

    def parse(selected: DataFrame) -> DataFrame:
        return materialize(
            parse_responses(
                responses.join(
                    maybe_broadcast(selected.select("file_id")), "file_id", "left_semi"
                ),
                feed,
            )
        )

    def select_file_ids(candidates: DataFrame) -> DataFrame:
        # Give each malformed response its own group, so one pass finds both the selected and the malformed responses.
        groups = add_result_count(candidates).groupBy(
            *SOURCE_DAY, F.expr("if(n_results is null, file_id, null)")
        )
        return groups.agg(
            agg_func(F.expr("if(n_results = 0, null, file_id)")).alias("file_id")
        )

    if audit:
        return parse(select_file_ids(responses))
    preferred_ids = (
        files.groupBy(*SOURCE_DAY)
        .agg(agg_func("file_id").alias("file_id"))
        .select("file_id")
    )
    first_pass = parse(preferred_ids)
    failed_days = maybe_broadcast(
        first_pass.filter("result_no is null").select(*SOURCE_DAY)
    )
    fallbacks = join_skewed(
        responses.join(maybe_broadcast(preferred_ids), "file_id", "left_anti"),
        failed_days,
        SOURCE_DAY,
        "semi",
        match_nulls=True,
    )
    return first_pass.filter("result_no is not null or problem is not null").union(
        parse(select_file_ids(fallbacks))
    )


def parse_responses(files: DataFrame, feed: ServiceFeed) -> DataFrame:
    """Parse all given responses into ``screen_responses`` rows. An empty response yields one row with no result."""
    parsed = files.withColumn(
        "results", _parse_results(F.col("file_text"), feed.fields)
    )
    is_malformed = F.col("results").isNull()
    flagged = parsed.withColumns(
        {
            "_is_broken": is_malformed,
            "file_text": F.when(is_malformed, F.col("file_text")),
        }
    )

    results = flagged.select(
        "*", F.posexplode_outer("results").alias("_index", "_result")
    )
    timestamp = parse_time(F.col("_result")[TIME_FIELD], feed.time_format)
    typed = results.withColumns(
        {
            "timestamp_utc": timestamp,
            "value": parse_number(F.col("_result")[feed.value]),
        }
    )
    error_code = (
        F.when(F.col("_index").isNull(), F.when(F.col("_is_broken"), "broken_response"))
        .when(F.col("timestamp_utc").isNull(), "bad_time")
        .when(
            F.col("value").isNull() & F.col("_result")[feed.value].isNotNull(),
            "bad_value",
        )
    )
    return typed.select(
        *(*SOURCE_DAY, "file_id", "arrived_at"),
        (F.col("_index") + 1).alias("result_no"),
        *(F.col("_result")[name].alias(name.lower()) for name in feed.fields),
        *("timestamp_utc", "value", "file_text"),
        error_code.alias("problem"),
    )


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Return the results that have a valid timestamp and a numeric or null value."""
    return results.filter(F.col("problem").isNull())


def drop_malformed_responses(results: DataFrame) -> DataFrame:
    """Drop the placeholder rows for malformed responses, keeping both valid and invalid results."""
    return results.filter(F.col("result_no").isNotNull())


def add_result_count(files: DataFrame) -> DataFrame:
    """Add ``n_results`` (null if malformed) to responses from any feed, without parsing the result fields."""
    allow_duplicate_json_keys(files.sparkSession)
    return files.withColumn(
        "n_results", F.array_size(_parse_results(F.col("file_text"), ["_none"]))
    )


def _parse_results(text: Column, fields: Sequence[str]) -> Column:
    """Parse a response's ``d.results`` array, returning null if it has none."""
    result_type = "struct<{}>".format(", ".join(f"{name}: string" for name in fields))

    def parse_as(element_type: str) -> Column:
        return parse_object(text, f"d: struct<results: array<{element_type}>>")["d"][
            "results"
        ]

    # A single non-object element fails the typed parse, so fall back to parsing as variants and casting each one.
    fallback = F.transform(
        parse_as("variant"), lambda result: result.try_cast(result_type)
    )
    return F.coalesce(parse_as(result_type), fallback)
