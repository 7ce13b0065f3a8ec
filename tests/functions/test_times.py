from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import at, apply_column_function, create_df, on, to_sorted_rows
from wattloom.functions import times

# This timestamp falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = at("2021-03-14 02:30")


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        (times.DOTTED_SECONDS, "2021.03.14 02:30:07", "2021-03-14 02:30:07"),
        (times.DOTTED_MINUTES, "2021.03.14 02:30", "2021-03-14 02:30"),
        (times.ISO_DATE, "2020-02-29", "2020-02-29"),
        (times.ISO_SECONDS, "2021-03-14T02:30:07", "2021-03-14 02:30:07"),
        (times.ISO_SECONDS_UTC, "2021-03-14T02:30:07Z", "2021-03-14 02:30:07"),
        (times.ISO_FRACTION, "2021-03-14T02:30:07.12", "2021-03-14 02:30:07.120"),
        (
            times.ISO_FRACTION_UTC,
            "2021-03-14T02:30:07.123456Z",
            "2021-03-14 02:30:07.123456",
        ),
        ("yyyy-MM-dd'T'HH", "2021-03-14T02", "2021-03-14 02:00"),
        ("d/M/yyyy HH.mm", "14/3/2021 02.30", "2021-03-14 02:30"),
    ],
)
def test_parse_time_requires_exact_format_match(spark, pattern, text, expected):
    texts = [text, f" {text}", f"{text} ", f"{text}\n", f"{text}x", "", None]
    assert (
        apply_column_function(
            spark, lambda value: times.parse_time(value, pattern), texts
        )
        == [at(expected)] + [None] * 6
    )


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        "2021-02-30T00:00:00",
        "2021-01-01T24:00:00",
        "2021-01-01T23:59:60",
        "2021-1-01T00:00:00",
        "2021-01-01",
    ]
    texts += [
        "2021-01-01t00:00:00",
        "2021-01-01 00:00:00",
        "2021-01-01T00:00:00Z",
        "2021-01-01T00:00:00.5",
    ]
    assert set(
        apply_column_function(
            spark, lambda value: times.parse_time(value, times.ISO_SECONDS), texts
        )
    ) == {None}
    fractions = [
        "2021-01-01T00:00:00",
        "2021-01-01T00:00:00.",
        "2021-01-01T00:00:00.1234567",
    ]
    assert set(
        apply_column_function(
            spark, lambda value: times.parse_time(value, times.ISO_FRACTION), fractions
        )
    ) == {None}


def test_format_time_ignores_session_time_zone(spark):
    texts = apply_column_function(
        spark,
        lambda time: times.format_time(time, times.ISO_MINUTES),
        [DST_GAP_TIMESTAMP, None],
        "timestamp_ntz",
    )
    assert texts == ["2021-03-14T02:30", None]


@given(
    values=st.lists(
        st.datetimes(datetime(1900, 1, 1), datetime(2200, 1, 1)),
        min_size=20,
        max_size=50,
    )
)
def test_floor_time_rounds_down(spark, values):
    values = [*values, DST_GAP_TIMESTAMP]
    floored = apply_column_function(
        spark,
        lambda time: times.floor_time(time, times.QUARTER_HOUR),
        values,
        "timestamp_ntz",
    )
    assert floored == [
        value.replace(minute=value.minute // 15 * 15, second=0, microsecond=0)
        for value in values
    ]


def test_dst_overlap_and_gap_resolve_to_standard_time(spark):
    cases = [
        ("2021-03-28 01:59:59", "2021-03-28 00:59:59", "normal"),
        ("2021-03-28 02:00", "2021-03-28 01:00", "skipped"),
        ("2021-03-28 02:30", "2021-03-28 01:30", "skipped"),
        ("2021-03-28 03:00", "2021-03-28 01:00", "normal"),
        ("2021-10-31 01:59:59", "2021-10-30 23:59:59", "normal"),
        ("2021-10-31 02:00", "2021-10-31 01:00", "ambiguous"),
        ("2021-10-31 02:30", "2021-10-31 01:30", "ambiguous"),
        ("2021-10-31 03:00", "2021-10-31 02:00", "normal"),
        ("2021-03-14 02:30", "2021-03-14 01:30", "normal"),
        ("2021-11-07 06:30", "2021-11-07 05:30", "normal"),
    ]
    local, utc, kinds = zip(*cases)
    assert apply_column_function(spark, times.local_to_utc, local, "timestamp_ntz") == [
        at(time) for time in utc
    ]
    assert apply_column_function(
        spark, times.wall_clock_kind, local, "timestamp_ntz"
    ) == list(kinds)


def test_utc_to_local_matches_zoneinfo_for_full_year(spark):
    hours = [
        datetime(2021, 1, 1) + timedelta(hours=offset) for offset in range(365 * 24)
    ]
    zone = ZoneInfo("Europe/Copenhagen")
    expected = [
        hour.replace(tzinfo=UTC).astimezone(zone).replace(tzinfo=None) for hour in hours
    ]
    assert (
        apply_column_function(spark, times.utc_to_local, hours, "timestamp_ntz")
        == expected
    )


def test_closed_months_exclude_partial_first_month_and_current_month():
    assert times.list_closed_months(on("2020-11-02"), at("2021-02-01 00:00")) == [
        on("2020-12-01"),
        on("2021-01-01"),
    ]
    assert times.list_closed_months(on("2021-02-01"), at("2021-02-28 23:59")) == []
    assert times.list_closed_months(on("2022-01-01"), at("2021-02-28 23:59")) == []


def test_timestamp_ntz_lit_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        times.timestamp_ntz_lit(datetime(2021, 1, 1, tzinfo=UTC))


def test_intersect_validity_propagates_null_bounds_per_side(spark):
    ranges = create_df(
        spark,
        "a int, b int, y int, z int",
        [(1, 2, 8, 9), (1, None, 8, 9), (7, 2, 3, None), (7, 2, 3, 9)],
    )
    bounds = times.intersect_validity(
        [F.col("a"), F.col("b")], [F.col("y"), F.col("z")]
    )
    assert to_sorted_rows(ranges.select(*bounds)) == to_sorted_rows(
        [(2, 8), (None, 8), (7, None), (7, 3)]
    )
