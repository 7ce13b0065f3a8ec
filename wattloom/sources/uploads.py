"""Parse and validate uploaded files, each containing a JSON array of flat records."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.json_values import (
    allow_duplicate_json_keys,
    field,
    number_value,
    parse_array,
    extract_string,
)
from wattloom.functions.times import (
    ISO_FRACTION,
    ISO_SECONDS,
    ISO_SECONDS_UTC,
    parse_time,
)
from wattloom.operators.partitioning import spread
from wattloom.operators.selection import last_per_key
from wattloom.sources.dataset import Resolution

_UPLOAD_ORDER = ["arrived_at", "file_id", "record_no"]


@dataclass(frozen=True)
class UploadFeed:
    """A feed's required record fields and its event-time partition granularity."""

    name: str
    time_key: str
    time_format: str
    resolution: Resolution
    name_key: str
    measure_key: str


SPOT_PRICES = UploadFeed(
    "spot_price", "_dp_datetime_utc", ISO_SECONDS_UTC, Resolution.MONTH, "area", "price"
)
SF6_DENSITIES = UploadFeed(
    "sf6", "datetime", ISO_FRACTION, Resolution.YEAR, "compartment", "density"
)
INVOICES = UploadFeed(
    "invoice", "GASMONTH", ISO_SECONDS, Resolution.MONTH, "PLAYER", "AMOUNT"
)
UPLOAD_FEEDS = (SPOT_PRICES, SF6_DENSITIES, INVOICES)


def parse_file_elements() -> Column:
    """Parse ``file_text`` as a JSON array and return its elements."""
    return parse_array(F.col("file_text"))


def parse_upload_records(
    files: DataFrame,
    source_columns: Sequence[str] = ("file_id", "feed", "arrived_at"),
    elements: Column | None = None,
) -> DataFrame:
    """Return one row per array element, with ``source_columns``, a 1-based ``record_no`` and a variant ``record``.

    A file that is not a valid JSON array produces one row with ``record_no`` 0 and its raw text in ``broken_text``.
    Callers processing many small batches can call ``parse_file_elements`` once and pass the result as ``elements``.
    """
    allow_duplicate_json_keys(files.sparkSession)
    parsed = files.withColumn(
        "_records", parse_file_elements() if elements is None else elements
    )
    is_malformed = F.col("_records").isNull()
    flagged = parsed.select(
        *source_columns,
        "_records",
        is_malformed.alias("_is_broken"),
        F.when(is_malformed, F.col("file_text")).alias("broken_text"),
    )
    records = flagged.select(
        "*", F.posexplode_outer("_records").alias("_index", "record")
    )
    return records.filter("_is_broken or _index is not null").selectExpr(
        *source_columns, "coalesce(_index + 1, 0) as record_no", "record", "broken_text"
    )


def case_by_feed(
    feeds: Sequence[UploadFeed], build_expr: Callable[[UploadFeed], Column]
) -> Column:
    """Select the ``build_expr`` result for each row's feed, so that multiple feeds are processed in one pass."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, build_expr(feed)) for feed in feeds)
    )


def event_time(feeds: Sequence[UploadFeed]) -> Column:
    """Return the event time of a ``parse_upload_records`` row, or null if missing or not in the feed's format."""
    record = F.col("record")
    return case_by_feed(
        feeds,
        lambda feed: parse_time(
            extract_string(field(record, feed.time_key)), feed.time_format
        ),
    )


def validate_records(files: DataFrame, feeds: Sequence[UploadFeed]) -> DataFrame:
    """Parse the records of ``feeds`` and add typed ``time``, ``name`` and ``measure`` columns and a ``verdict``.

    ``verdict`` is 'ok' or the first failed check: 'bad_file', 'bad_time', 'bad_name' or 'bad_measure'. The measure
    field is required, but may be an explicit null.
    """
    record = F.col("record")
    files = spread(files.filter(F.col("feed").isin(*(feed.name for feed in feeds))))
    parsed = parse_upload_records(files).withColumns(
        {
            "time": event_time(feeds),
            "name": case_by_feed(
                feeds, lambda feed: extract_string(field(record, feed.name_key))
            ),
            "_sent": case_by_feed(feeds, lambda feed: field(record, feed.measure_key)),
        }
    )
    verdict = (
        F.when(F.col("record_no") == 0, "bad_file")
        .when(F.col("time").isNull(), "bad_time")
        .when(F.col("name").isNull(), "bad_name")
        .when(F.col("measure").isNull() & ~F.is_variant_null("_sent"), "bad_measure")
        .otherwise("ok")
    )
    return (
        parsed.withColumn("measure", number_value(F.col("_sent")))
        .withColumn("verdict", verdict)
        .drop("_sent")
    )


def get_valid_measures(files: DataFrame, feed: UploadFeed) -> DataFrame:
    """Return the ``name``, ``time``, ``measure`` and lineage columns of a feed's valid records."""
    return (
        validate_records(files, [feed])
        .filter("verdict = 'ok'")
        .select("name", "time", "measure", *_UPLOAD_ORDER)
    )


def get_latest_measures(files: DataFrame, feed: UploadFeed) -> DataFrame:
    """Return the most recently uploaded valid measure for each name and time."""
    return last_per_key(
        get_valid_measures(files, feed), ["name", "time"], _UPLOAD_ORDER
    ).drop(*_UPLOAD_ORDER)
