from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    append_input_rows,
    interrupted_after,
    to_sorted_rows,
    run_sql,
)
from wattloom import jobs
from wattloom.plans.telemetry import sql
from wattloom.sources.dataset import Dataset

START = at("2021-11-01")


def test_pressure_trends_match_numpy_least_squares(spark, sample_dir):
    expected = []
    for group_key, hourly_pdf in (
        run_sql(sample_dir, sql.COMPONENT_HOURS)
        .to_pandas()
        .groupby(["station", "component"])
    ):
        elapsed_days = (hourly_pdf["hour_utc"] - START) / timedelta(days=1)
        design_matrix = np.column_stack(
            [np.ones(len(hourly_pdf)), hourly_pdf["temperature"], elapsed_days]
        )
        (_, temp_coef, time_coef), _, rank, _ = np.linalg.lstsq(
            design_matrix, hourly_pdf["pressure"], rcond=1e-10
        )
        if len(hourly_pdf) >= 24:
            fit = (
                (temp_coef, time_coef, bool(time_coef < -0.02))
                if rank == 3
                else (None, None, None)
            )
            expected.append((*group_key, len(hourly_pdf), *fit))
    assert {row[-1] for row in expected} >= {True, False}
    assert_same_rows(
        jobs.pressure_leak_trend(spark, sample_dir), expected, tolerance=1e-7
    )


@pytest.fixture
def cables(spark, data_dir) -> str:
    """Write ten days of telemetry in which cooling lowers all pressures and one cable starts leaking on day five."""
    rng, tags, rows = np.random.default_rng(6), [], []
    components = {
        "leaking": "Kabel",
        "tight": "Kabel",
        "stuck": "Kabel",
        "compressor": "Kompressor",
    }
    for component, component_type in components.items():
        tags += [
            {
                "b4t": component,
                "b2t": component_type,
                "infopunkt": f"{component} {unit}",
                "twdimt": unit,
            }
            for unit in ("bar", "°C")
        ]
        for day in np.arange(240) / 24:
            temperature = 15 - day + 4 * np.sin(2 * np.pi * day)
            pressure_loss = 0.1 * max(day - 4, 0) * (component == "leaking")
            readings = {
                "bar": 30 + 0.1 * temperature - pressure_loss + rng.normal(0, 0.005),
                "°C": 7.3 if component == "stuck" else temperature,
            }
            ts = START + timedelta(hours=round(24 * day))
            for unit, reading in readings.items():
                rows.append(
                    {
                        "id": len(rows),
                        "tag": f"{component} {unit}",
                        "ts": ts,
                        "inserted_at": ts,
                        "reading": reading,
                    }
                )
    superseded_tag = {
        "b4t": "tight",
        "b2t": "Kabel",
        "infopunkt": "leaking bar",
        "twdimt": "bar",
        "delivered_at": "2021-10-01",
    }
    append_input_rows(
        data_dir,
        "telemetry_tags",
        [*tags, *tags[:2], superseded_tag],
        b1t="station",
        delivered_at="2021-10-02",
    )
    rows_with_nulls = [
        {**rows[0], "id": -n, column: None}
        for n, column in enumerate(("ts", "tag", "reading"), 1)
    ]
    append_input_rows(data_dir, "telemetry", [*rows, *rows[:9], *rows_with_nulls])
    return data_dir


def test_cooling_is_not_flagged_as_leak(spark, cables):
    leak_flags_df = jobs.pressure_leak_trend(spark, cables).select(
        "component", "n_hours", "is_leaking"
    )
    expected = {"leaking": True, "tight": False, "stuck": None, "compressor": False}
    assert_same_rows(
        leak_flags_df,
        [(component, 240, is_leaking) for component, is_leaking in expected.items()],
    )


def test_leak_probability_rises_after_leak_starts(spark, cables, out_dir):
    scores_df = jobs.cable_leak_detection(
        spark, cables, out_dir, as_of=at("2021-11-10 03:00")
    )
    probabilities = {
        (name, day): p
        for name, day, p in to_sorted_rows(
            scores_df.selectExpr("component", "day(score_day)", "leak_probability")
        )
    }
    assert set(probabilities) == {
        (name, day) for name in ("leaking", "tight", "stuck") for day in range(1, 10)
    }
    assert all(probabilities["tight", day] < 0.05 for day in range(1, 10))
    assert all(probabilities["leaking", day] < 0.05 for day in range(1, 5))
    assert all(probabilities["leaking", day] > 0.95 for day in range(7, 10))
    assert probabilities["stuck", 9] is None
    assert spark.read.parquet(f"{out_dir}/cable_leaks/minutes").count() == 3 * 10 * 24
    assert (
        to_sorted_rows(
            spark.read.parquet(f"{out_dir}/cable_leaks/days").select("n_minutes")
        )
        == [(24,)] * 27
    )


def test_daily_score_matches_regression_over_trailing_week(spark, cables):
    hourly_pdf = run_sql(cables, sql.COMPONENT_HOURS).to_pandas()
    week_pdf = hourly_pdf.query(
        "component == 'tight' and '2021-11-03' <= hour_utc < '2021-11-10'"
    )
    design_matrix = np.column_stack(
        [
            np.ones(168),
            week_pdf["temperature"],
            (week_pdf["hour_utc"] - START) / timedelta(days=1),
        ]
    )
    (_, temp_coef, time_coef), (residual_sum_squares,), *_ = np.linalg.lstsq(
        design_matrix, week_pdf["pressure"]
    )
    std_error = np.sqrt(residual_sum_squares / 165) * np.linalg.norm(
        np.linalg.pinv(design_matrix)[2]
    )

    scores_df = jobs.cable_leak_detection(spark, cables).where(
        "component = 'tight' and score_day = '2021-11-09'"
    )
    assert_same_rows(
        scores_df.drop("station", "component", "score_day"),
        [(168, temp_coef, time_coef, std_error, 0.0)],
    )


def test_incremental_runs_match_full_run_after_late_data_and_interruption(
    spark, cables, out_dir
):
    late_row = {
        "id": 10**6,
        "tag": "tight bar",
        "ts": "2021-11-04 12:00",
        "inserted_at": "2021-11-08",
        "reading": 20.0,
    }
    append_input_rows(cables, "telemetry", [late_row])
    jobs.cable_leak_detection(spark, cables, out_dir, as_of=at("2021-11-07 03:00"))
    unaffected_files = {
        path: mtime
        for path, mtime in list_data_files(out_dir).items()
        if "day=03" in path
    }

    as_of = at("2021-11-10 03:00")
    with interrupted_after(Dataset, "replace_partitions"):
        jobs.cable_leak_detection(spark, cables, out_dir, as_of=as_of)
    incremental_df = jobs.cable_leak_detection(spark, cables, out_dir, as_of=as_of)
    assert_same_rows(
        incremental_df,
        jobs.cable_leak_detection(spark, cables, as_of=as_of),
        tolerance=1e-6,
    )
    assert (
        unaffected_files
        and unaffected_files.items() <= list_data_files(out_dir).items()
    )


def test_resumed_run_matches_full_run_after_tag_master_changes_and_backdated_files(
    spark, cables, out_dir
):
    as_of = at("2021-11-10 03:00")
    jobs.cable_leak_detection(spark, cables, out_dir, as_of=as_of)

    units = {
        "compressor": ("bar", "°C"),
        "tight": ("bar", "°C"),
        "stuck": ("bar",),
        "young": ("bar", "°C"),
    }
    tags = [
        {"b4t": name, "infopunkt": f"{name} {unit}", "twdimt": unit}
        for name in units
        for unit in units[name]
    ]
    append_input_rows(
        cables,
        "telemetry_tags",
        tags,
        b1t="station",
        b2t="Kabel",
        delivered_at="2021-11-09",
    )
    rows = [
        {"id": 10**6 + i, "tag": tag}
        for i, tag in enumerate(["young bar", "young °C", "tight bar"])
    ]
    append_input_rows(
        cables,
        "telemetry",
        rows,
        ts="2021-11-04 12:00",
        inserted_at="2021-11-04 12:00",
        reading=20.0,
    )

    resumed_df = jobs.cable_leak_detection(spark, cables, out_dir, as_of=as_of)
    assert_same_rows(
        resumed_df,
        jobs.cable_leak_detection(spark, cables, as_of=as_of),
        tolerance=1e-6,
    )
    counts_df = resumed_df.groupBy("component").agg(
        F.count("*"), F.count("leak_probability")
    )
    assert_same_rows(
        counts_df,
        [("compressor", 9, 9), ("tight", 9, 9), ("stuck", 9, 0), ("young", 1, 0)],
    )
    assert_matches_sql(
        jobs.cable_minute_series(spark, cables, out_dir),
        cables,
        sql.CABLE_MINUTE_SERIES,
    )
