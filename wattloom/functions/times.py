"""Time expressions for ``timestamp_ntz`` columns that hold UTC.

Spark's ``date_trunc``, ``date_format``, ``timestampdiff`` and ``try_to_timestamp`` convert such values through the
session time zone, which shifts times that fall in the DST gap. Nothing here depends on the session time zone.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import LOCAL_ZONE

# Timestamp formats used by the platform's feeds, as Spark datetime patterns.
DOTTED_SECONDS = "yyyy.MM.dd HH:mm:ss"
DOTTED_MINUTES = "yyyy.MM.dd HH:mm"
ISO_DATE = "yyyy-MM-dd"
ISO_MINUTES = "yyyy-MM-dd'T'HH:mm"
ISO_SECONDS = "yyyy-MM-dd'T'HH:mm:ss"
ISO_SECONDS_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_FRACTION = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_FRACTION_UTC = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
PLAIN_SECONDS = "yyyy-MM-dd HH:mm:ss"
_CASTABLE_FORMATS = {
    ISO_DATE,
    ISO_MINUTES,
    ISO_SECONDS,
    ISO_SECONDS_UTC,
    ISO_FRACTION,
    ISO_FRACTION_UTC,
    PLAIN_SECONDS,
}

_EPOCH = date(1970, 1, 1)

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_ntz_lit(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    if getattr(value, "tzinfo", None) is not None:
        raise ValueError(f"expected a time without a zone, got {value!r}")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column, pattern: str) -> Column:
    """Strictly parse text with a numeric datetime pattern. Return null for invalid input, such as 30 February."""
    # With the format validated by regex, a cast parses the common formats several times faster than the general parser.
    if pattern in _CASTABLE_FORMATS:
        parsed = text.try_cast("timestamp_ntz")
    elif pattern in (DOTTED_SECONDS, DOTTED_MINUTES):
        parsed = F.replace(text, F.lit("."), F.lit("-")).try_cast("timestamp_ntz")
    else:
        parsed = to_utc_ntz(
            F.try_to_timestamp(F.concat(text, F.lit("|Z")), F.lit(f"{pattern}|X"))
        )
    return F.when(text.rlike(_pattern_to_regex(pattern)), parsed)


def _pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a strict regex. Spark's own parser would also accept 't' for 'T'."""
    parts = []
    for token in re.finditer(
        r"'(?P<quoted>[^']*)'|(?P<field>[A-Za-z])(?P=field)*|.", pattern
    ):
        width = len(token[0])
        if token["field"] == "S":
            parts.append(rf"\d{{1,{width}}}")
        elif token["field"]:
            parts.append(rf"\d{{{width}}}" if width > 1 else r"\d+")
        else:
            parts.append(re.escape(token["quoted"] or token[0]))
    return rf"\A{''.join(parts)}\z"


def format_time(time: Column, pattern: str) -> Column:
    """Format a timestamp with a Spark datetime pattern."""
    return F.when(
        time.isNotNull(),
        F.to_csv(F.struct(time), {"timestampNTZFormat": pattern, "sep": "\t"}),
    )


def intervals_between(start: Column, end: Column, interval: timedelta) -> Column:
    """Return the number of whole intervals from ``start`` to ``end``, negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.lit(interval))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractional seconds."""
    return intervals_between(start, end, MICROSECOND) / 1e6


def time_bucket_index(time: Column, interval: timedelta) -> Column:
    """Return the index of the bucket of length ``interval`` that contains ``time``, counting from ``date.min``."""
    return intervals_between(timestamp_ntz_lit(date.min), time, interval)


def time_bucket_start(bucket_index: Column, interval: timedelta) -> Column:
    """Return the start time of a bucket, given its index from ``time_bucket_index``."""
    return timestamp_ntz_lit(date.min) + F.lit(interval) * bucket_index


def floor_time(time: Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval``."""
    return time_bucket_start(time_bucket_index(time, interval), interval)


def month_start(time: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(time.cast("date"), "month")


def utc_to_local(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    return to_utc_ntz(F.from_utc_timestamp(_utc_ntz_to_instant(time), zone))


def local_to_utc(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert wall-clock time in ``zone`` to UTC. Times in a DST overlap or gap are interpreted as standard time."""
    wall_time = _utc_ntz_to_instant(time)
    earliest_utc = F.to_utc_timestamp(wall_time, zone)
    one_hour_later = earliest_utc + F.lit(HOUR)
    return to_utc_ntz(
        F.when(
            F.from_utc_timestamp(one_hour_later, zone) == wall_time, one_hour_later
        ).otherwise(earliest_utc)
    )


def get_utc_bounds(
    spark: SparkSession, start: date | None, end: date | None, zone: str = LOCAL_ZONE
) -> tuple[datetime | None, datetime | None]:
    """Convert local bounds to UTC with ``local_to_utc``. Dates mean midnight, and an open bound stays None."""
    if start is None and end is None:
        return None, None
    bounds = (
        F.lit(None) if bound is None else local_to_utc(timestamp_ntz_lit(bound), zone)
        for bound in (start, end)
    )
    return tuple(spark.range(1, numPartitions=1).select(*bounds).first())


def wall_clock_kind(time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Classify a wall-clock time as 'normal', 'ambiguous' (in a DST overlap) or 'skipped' (in a DST gap)."""
    wall_time = _utc_ntz_to_instant(time)
    earliest_utc = F.to_utc_timestamp(wall_time, zone)
    return (
        F.when(F.from_utc_timestamp(earliest_utc, zone) != wall_time, "skipped")
        .when(
            F.from_utc_timestamp(earliest_utc + F.lit(HOUR), zone) == wall_time,
            "ambiguous",
        )
        .when(time.isNotNull(), "normal")
    )


def _utc_ntz_to_instant(time: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant. Time zone functions on instants resolve the zone only once."""
    return F.timestamp_micros(
        intervals_between(timestamp_ntz_lit(_EPOCH), time, MICROSECOND)
    )


def to_utc_ntz(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(_EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)


def list_month_starts(start: date, end: date) -> list[date]:
    """List the month start dates in the range ``start <= day < end``."""
    month_starts = (
        date(year, month, 1)
        for year in range(start.year, end.year + 1)
        for month in range(1, 13)
    )
    return [day for day in month_starts if start <= day < end]


def get_open_month(as_of: datetime) -> date:
    """Return the first day of the month that contains ``as_of``. All earlier months are closed."""
    return date(as_of.year, as_of.month, 1)


def list_closed_months(start: date, as_of: datetime) -> list[date]:
    """List the months that begin on or after ``start`` and have ended by ``as_of``."""
    return list_month_starts(start, get_open_month(as_of))


def date_array_lit(days: list[date]) -> Column:
    """Create an ``array<date>`` literal, which may be empty."""
    return F.expr(
        "array({})".format(", ".join(f"date'{day.isoformat()}'" for day in days))
    ).cast("array<date>")


def is_valid_at(time: Column, start: Column, end: Column) -> Column:
    """Return whether ``start <= time < end``, treating a null bound as unbounded."""
    return (start.isNull() | (start <= time)) & (end.isNull() | (time < end))


def intersect_validity(
    starts: list[Column], ends: list[Column]
) -> tuple[Column, Column]:
    """Return the latest start and earliest end of several ranges. A null bound makes that side of the result null."""

    def propagate_nulls(bounds: list[Column], result: Column) -> Column:
        for bound in bounds:
            result = F.when(bound.isNotNull(), result)
        return result

    return propagate_nulls(starts, F.greatest(*starts)), propagate_nulls(
        ends, F.least(*ends)
    )
