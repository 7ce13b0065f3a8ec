import random
from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    append_input_rows,
    read_json_records,
    on,
    to_sorted_rows,
    run_sql,
)
from wattloom import jobs
from wattloom.plans.telemetry import sql
from wattloom.plans.telemetry.series import read_samples

MIDNIGHT = at("2021-11-01")


def write_telemetry_series(
    data_dir: str, series: dict[str, list[tuple[float, float | None]]]
) -> None:
    """Write each tag's (minutes after midnight, reading) pairs to the telemetry table in arrival order."""
    samples = [
        (tag, minutes, reading)
        for tag, pairs in series.items()
        for minutes, reading in pairs
    ]
    rows = [
        {
            "id": sample_id,
            "tag": tag,
            "ts": MIDNIGHT + timedelta(minutes=minutes),
            "reading": reading,
        }
        for sample_id, (tag, minutes, reading) in enumerate(samples)
    ]
    append_input_rows(data_dir, "telemetry", rows, inserted_at="2021-11-20")


def test_samples_are_deduplicated_by_latest_insertion_then_highest_id(spark, data_dir):
    versions_by_tag = {
        "by time": [
            ("2021-11-02 00:00:00.000001", -(2**63), 1.0),
            ("2021-11-02", 2**63 - 1, 0.0),
        ],
        "by id": [("2021-11-02", 2**62 + 1, 1.0), ("2021-11-02", 2**62, 0.0)],
        "far apart": [("9999-12-31", 1, 1.0), ("1900-01-01", 2, 0.0)],
        "not by a null": [("2021-11-02", 3, 1.0), ("2021-11-03", 4, None)],
    }
    rows = [
        {"tag": tag, "inserted_at": inserted_at, "id": sample_id, "reading": reading}
        for tag, versions in versions_by_tag.items()
        for inserted_at, sample_id, reading in versions
    ]
    append_input_rows(data_dir, "telemetry", rows, ts=MIDNIGHT)
    assert_same_rows(
        read_samples(spark, data_dir), [(tag, MIDNIGHT, 1.0) for tag in versions_by_tag]
    )


def test_time_weighted_mean_forward_fills_across_hours_for_at_most_one_hour(
    spark, data_dir
):
    write_telemetry_series(
        data_dir,
        {"a": [(30, 10.0), (75, 20.0), (170, 40.0)], "on the hour": [(0, 5.0)]},
    )
    hourly_df = jobs.telemetry_time_weighted_hours(spark, data_dir)
    assert_same_rows(
        hourly_df.selectExpr(
            "tag", "hour(hour_utc)", "covered_seconds / 60", "weighted_mean"
        ),
        [
            ("a", 0, 30.0, 10.0),
            ("a", 1, 60.0, 17.5),
            ("a", 2, 25.0, 28.0),
            ("a", 3, 50.0, 40.0),
            ("on the hour", 0, 60.0, 5.0),
        ],
    )


def test_gaps_must_exceed_one_hour_and_ignore_null_readings(spark, data_dir):
    write_telemetry_series(
        data_dir,
        {
            "a": [
                (0, 1.0),
                (60, 1.0),
                (60, 2.0),
                (90, None),
                (120.01, 1.0),
                (100_000, 1.0),
            ]
        },
    )
    assert_same_rows(
        jobs.telemetry_gaps(spark, data_dir).select("gap_seconds"),
        [(3600.6,), (5_992_799.4,)],
    )


def test_flatline_spans_gaps_but_ends_on_any_value_change(spark, data_dir):
    flat_samples = [(minutes, 1.0) for minutes in (10, 20, 130, 140, 370)]
    write_telemetry_series(
        data_dir,
        {
            "stuck": [(5, 0.0), *flat_samples, (371, 0.0)],
            "spike": [*flat_samples, (135, 2.0)],
            "corrected spike": [*flat_samples, (135, 2.0), (135, 1.0)],
            "too short": [*flat_samples[:4], (369.9, 1.0)],
            "too few": [flat_samples[0], *flat_samples[2:]],
        },
    )
    time_range = MIDNIGHT + timedelta(minutes=10), MIDNIGHT + timedelta(minutes=370)
    assert_same_rows(
        jobs.telemetry_flatlines(spark, data_dir),
        [("stuck", *time_range, 5, 1.0), ("corrected spike", *time_range, 6, 1.0)],
    )


def test_detects_short_flatlines_within_an_hour(spark, data_dir):
    write_telemetry_series(
        data_dir, {"a": list(enumerate([1.0, 2.0, 2.0, 2.0, 3.0, 2.0, 2.0, 1.0]))}
    )
    flatlines_df = jobs.telemetry_flatlines(
        spark, data_dir, min_samples=2, min_duration=timedelta(minutes=1)
    )
    assert_same_rows(
        flatlines_df.selectExpr("minute(run_start)", "n_samples"), [(1, 3), (5, 2)]
    )


def test_duplicate_audit_for_one_day_is_written_sorted(spark, sample_dir, out_dir):
    audit_df = jobs.telemetry_duplicate_audit(
        spark, sample_dir, out_dir, day=on("2021-11-03")
    )
    row_count = assert_matches_sql(
        audit_df,
        sample_dir,
        f"FROM ({sql.TELEMETRY_DUPLICATE_AUDIT}) WHERE audit_day = '2021-11-03'",
    )
    sort_keys = [
        (record["tag"] or "", record["ts"], record["inserted_at"])
        for record in read_json_records(out_dir)
    ]
    assert len(sort_keys) == row_count > 0
    assert sort_keys == sorted(sort_keys)


@pytest.fixture(scope="module")
def restless_sensors(spark, tmp_path_factory) -> str:
    """Generate telemetry with flatlines, gaps, duplicates and corrections, often on hour boundaries."""
    data_dir = str(tmp_path_factory.mktemp("sensors"))
    rng = random.Random(8)
    rows = []
    for tag in ("a", "A", "", None):
        ts, level = at("2021-11-02"), 0.0
        for _ in range(700):
            ts += timedelta(seconds=rng.choice([0, 0, 600, 600, 1200, 3600, 7200]))
            level = (
                rng.choice([0.0, -0.0, 1.0, 2.0, 3.0, 50.0])
                if rng.random() < 0.15
                else level
            )
            row = {
                "id": len(rows),
                "tag": tag,
                "ts": ts,
                "reading": rng.choice([level] * 20 + [None, 99.0]),
            }
            rows += [
                {**row, "inserted_at": ts + timedelta(hours=rng.randrange(2))}
            ] * rng.choice([1, 1, 1, 3])
    append_input_rows(data_dir, "telemetry", rng.sample(rows, len(rows)))
    return data_dir


@pytest.mark.parametrize(
    "name",
    [
        "telemetry_time_weighted_hours",
        "telemetry_duplicate_audit",
        "telemetry_gaps",
        "telemetry_flatlines",
        "telemetry_anomaly_scores",
        "resample_quarter_hours",
    ],
)
def test_job_matches_reference_sql_on_irregular_telemetry(
    spark, restless_sensors, name
):
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, restless_sensors),
            restless_sensors,
            getattr(sql, name.upper()),
        )
        > 0
    )


@pytest.fixture(params=["sample_dir", "restless_sensors"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    values: list[float], estimates: dict[float, float], rank_error: float
) -> None:
    values = np.array(values)
    assert list(estimates.values()) == sorted(estimates.values())
    for probability, estimate in estimates.items():
        assert estimate in values
        assert np.mean(values <= estimate) >= probability - rank_error
        assert np.mean(values < estimate) <= probability + rank_error


def test_tag_quantiles_are_within_rank_error(spark, archive):
    query = "SELECT tag, list(reading) FROM telemetry WHERE tag IS NOT NULL AND reading IS NOT NULL GROUP BY 1"
    readings = dict(to_sorted_rows(run_sql(archive, query)))
    actual = to_sorted_rows(jobs.approx_tag_quantiles(spark, archive))
    assert {tag: count for tag, count, *_ in actual} == {
        tag: len(values) for tag, values in readings.items()
    }
    for tag, _, *estimates in actual:
        assert_quantiles(readings[tag], dict(zip((0.05, 0.5, 0.95), estimates)), 0.01)


def test_arrival_delay_quantiles_are_within_rank_error(spark, archive):
    delay_expr = "(epoch_us(inserted_at) - epoch_us(ts)) / 1e6"
    query = f"SELECT inserted_at::DATE, list({delay_expr}) FROM telemetry WHERE ts IS NOT NULL GROUP BY 1"
    delays = dict(to_sorted_rows(run_sql(archive, query)))
    actual = to_sorted_rows(jobs.approx_arrival_delays(spark, archive))
    assert {row[0]: (row[1], row[-1]) for row in actual} == {
        day: (len(values), max(values)) for day, values in delays.items()
    }
    for day, _, *estimates, _ in actual:
        assert_quantiles(delays[day], dict(zip((0.5, 0.95, 0.99), estimates)), 0.002)


def test_distinct_counts_are_within_five_percent(spark, archive):
    query = """
        SELECT grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT tag), count(DISTINCT (tag, ts))
        FROM (SELECT *, unnest(['day', 'month']) AS grain FROM telemetry WHERE tag IS NOT NULL AND ts IS NOT NULL)
        GROUP BY ALL"""
    approx_rows = to_sorted_rows(jobs.approx_distinct_samples(spark, archive))
    exact_rows = to_sorted_rows(run_sql(archive, query))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:3] == exact_row[:3]
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_finds_heavy_hitters_when_tag_cardinality_exceeds_sketch_capacity(
    spark, data_dir
):
    tags = (
        ["flood"] * 20_000
        + ["chatty"] * 1200
        + ["busy"] * 599
        + [f"quiet {i}" for i in range(38_201)]
    )
    random.Random(1).shuffle(tags)
    for batch in (tags[:30_000], tags[30_000:], [None] * 5000):
        append_input_rows(
            data_dir,
            "telemetry",
            [{"tag": tag} for tag in batch],
            id=1,
            inserted_at=MIDNIGHT,
        )
    actual = to_sorted_rows(jobs.approx_chatty_tags(spark, data_dir))
    assert {tag: count for tag, count, _ in actual} == pytest.approx(
        {"flood": 20_000, "chatty": 1200}, abs=300
    )
    assert {total for *_, total in actual} == {60_000}
