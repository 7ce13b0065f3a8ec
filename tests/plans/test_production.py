from datetime import timedelta

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    at,
    read_csv_records,
    append_input_rows,
    on,
    list_partition_folders,
    get_current_version_path,
    to_sorted_rows,
    run_sql,
)
from wattloom import jobs
from wattloom.plans.production import sql
from wattloom.sources.exports import read_export

READING_DEFAULTS = {
    "timestamp_utc": "2021-01-01 00:15",
    "price_area": "DK1",
    "municipality_code": "101",
}


def make_hourly_timestamps(start: str, count: int) -> list:
    return [at(start) + timedelta(hours=offset) for offset in range(count)]


def test_wind_not_labelled_onshore_is_classified_as_offshore(spark, data_dir):
    labels = [
        ("Onshore", "< 50 kW"),
        ("Onshore", None),
        ("Offshore < 100 MW", None),
        (None, "< 50 kW"),
        ("onshore", None),
    ]
    rows = [
        {"offshore_label": label, "production_category": size, "qnt": 2.0**n}
        for n, (label, size) in enumerate(labels)
    ]
    append_input_rows(
        data_dir, "meter_readings", rows, dataset="wind", **READING_DEFAULTS
    )
    assert_same_rows(
        jobs.wind_by_size(spark, data_dir).drop("timestamp_utc"),
        [("101", 24.0, 4.0, 2.0, 1.0)],
    )


def test_grid_loss_is_counted_once_under_highest_priority_flag(spark, data_dir):
    flag_columns = ["grid_area_interconnector", "grid_area_tso_net", "grid_area_market"]
    flags = [("X", "X", "X"), ("", "X", "X"), ("x", None, "X"), (None, " X", None)]
    rows = [
        {**dict(zip(flag_columns, values)), "qnt": 2.0**n}
        for n, values in enumerate(flags)
    ]
    append_input_rows(
        data_dir, "meter_readings", rows, dataset="loss", **READING_DEFAULTS
    )
    assert_same_rows(
        jobs.grid_loss_by_category(spark, data_dir).select(flag_columns),
        [(1.0, 2.0, 4.0)],
    )


def test_local_days_have_23_24_or_25_hours(spark, data_dir):
    timestamps = [
        *make_hourly_timestamps("2021-03-27 23:00", 24),
        *make_hourly_timestamps("2021-10-30 22:00", 25),
        at("2021-10-31 01:45"),
    ]
    append_input_rows(
        data_dir,
        "meter_readings",
        [{"timestamp_utc": ts} for ts in timestamps],
        dataset="wind",
        price_area="DK1",
        qnt=1.0,
    )
    assert_same_rows(
        jobs.production_by_local_day(spark, data_dir).drop("dataset", "price_area"),
        [
            (on("2021-03-28"), at("2021-03-27 23:00"), 23, 23, 23.0),
            (on("2021-03-29"), at("2021-03-28 22:00"), 24, 1, 1.0),
            (on("2021-10-31"), at("2021-10-30 22:00"), 25, 25, 26.0),
        ],
    )


def test_plant_readings_overwrite_only_month_partitions_present_in_input(
    spark, tmp_path, out_dir
):
    for run, months in enumerate([("01", "02"), ("02", "03")]):
        rows = [
            {"timestamp_utc": f"2021-{month}-01", "qnt": float(run)} for month in months
        ]
        append_input_rows(
            str(tmp_path / str(run)), "meter_readings", rows, dataset="plant", gsrn="1"
        )
        jobs.plant_readings(spark, str(tmp_path / str(run)), out_dir)
    stored_df = spark.read.parquet(f"{out_dir}/plant_readings")
    assert_same_rows(stored_df.select("month", "kwh"), [(1, 0.0), (2, 1.0), (3, 1.0)])


def test_settlement_report_for_25_hour_day_is_exported_in_order_with_totals(
    spark, data_dir, out_dir
):
    hours = make_hourly_timestamps("2021-10-30 20:00", 30)
    rows = [
        {"row_id": row_id, "hour_utc": hour}
        for row_id, hour in enumerate([None, *reversed(hours)])
    ]
    measures = {"onshore_lt50_mwh": 1.0, "onshore_ge50_mwh": 0.5, "solar_self_mwh": 1.0}
    append_input_rows(
        data_dir, "published_production", rows, report="settlement", **measures
    )
    jobs.settlement_day_report(spark, data_dir, out_dir, local_day=on("2021-10-31"))

    exported_records = read_csv_records(f"{out_dir}/settlement_day_report/csv")
    assert [at(record["hour_utc"]) for record in exported_records] == hours[2:27]
    assert {(record["onshore"], record["solar"]) for record in exported_records} == {
        ("1,5", "")
    }
    (totals,) = read_csv_records(f"{out_dir}/settlement_day_report/totals")
    assert (totals["local_day"], totals["n_rows"], totals["onshore"]) == (
        "2021-10-31",
        "25",
        "37,5",
    )


def test_municipality_reports_filter_by_local_time_bounds(spark, data_dir):
    hourly_rows = [
        {"report": "municipality_hour", "hour_utc": hour}
        for hour in make_hourly_timestamps("2020-12-31 22:00", 4)
    ]
    monthly_rows = [
        {"report": "municipality_month", "month_start": day}
        for day in ("2020-12-31", "2021-01-01", "2021-02-01", None)
    ]
    append_input_rows(
        data_dir,
        "published_production",
        [
            {"row_id": row_id, **row}
            for row_id, row in enumerate(hourly_rows + monthly_rows)
        ],
    )
    hourly_df = jobs.municipality_hour_report(
        spark, data_dir, start=at("2021-01-01 00:00"), end=at("2021-01-01 02:00")
    )
    assert to_sorted_rows(hourly_df.select("row_id")) == [(1,), (2,)]
    monthly_df = jobs.municipality_month_report(
        spark, data_dir, start=on("2021-01-01"), end=on("2021-02-01")
    )
    assert to_sorted_rows(monthly_df.select("row_id")) == [(5,)]


@pytest.mark.parametrize(
    ("name", "has_totals"),
    [
        ("wind_by_size", True),
        ("wind_by_shore", False),
        ("plant_by_category", True),
        ("grid_loss_by_category", True),
        ("hydro_by_area", False),
        ("solar_by_area", True),
        ("municipality_hour_report", True),
        ("municipality_month_report", False),
        ("clean_plant_declarations", False),
        ("grid_declaration", False),
        ("plant_emissions", False),
        ("emissions_by_fuel", False),
    ],
)
def test_csv_export_matches_returned_report(spark, tiny_dir, out_dir, name, has_totals):
    report_df = getattr(jobs, name)(spark, tiny_dir, out_dir)
    assert list(read_csv_records(f"{out_dir}/{name}/csv")[0]) == report_df.columns
    assert_same_rows(
        read_export(spark, f"{out_dir}/{name}/csv", report_df.schema), report_df
    )
    if has_totals:
        (totals,) = read_csv_records(f"{out_dir}/{name}/totals")
        expected = {
            "n_rows": report_df.count(),
            **report_df.toPandas().select_dtypes("float").sum(),
        }
        assert {
            column: float(text.replace(",", ".")) for column, text in totals.items()
        } == pytest.approx(expected)


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_wind_forecast_outperforms_mean_baseline_on_holdout_set(
    spark, request, tables, out_dir
):
    data_dir = request.getfixturevalue(tables)
    forecast = to_sorted_rows(jobs.wind_next_hour_forecast(spark, data_dir, out_dir))
    baseline = to_sorted_rows(run_sql(data_dir, sql.WIND_HELD_OUT_HOURS))
    assert_same_rows([row[:3] for row in forecast], [row[:3] for row in baseline])
    mae, baseline_mae = (
        np.mean([abs(actual - predicted) for *_, actual, predicted in rows])
        for rows in (forecast, baseline)
    )
    assert mae <= 0.7 * baseline_mae
    assert min(predicted for *_, predicted in forecast) >= 0
    assert list_partition_folders(out_dir) == ["wind_model/slot-0"]


def test_wind_model_records_least_squares_or_fallback_method_for_short_history(
    spark, data_dir, out_dir
):
    histories = {"varied": [1.0, 4.0, 2.0, 8.0, 5.0, 7.0], "constant": [3.0] * 6}
    rows = [
        {"timestamp_utc": hour, "price_area": area, "qnt": qnt}
        for area, history in histories.items()
        for hour, qnt in zip(make_hourly_timestamps("2021-10-28 00:00", 6), history)
    ]
    append_input_rows(data_dir, "meter_readings", rows, dataset="wind")
    jobs.wind_next_hour_forecast(spark, data_dir, out_dir)
    methods_df = spark.read.parquet(
        get_current_version_path(f"{out_dir}/wind_model")
    ).select("price_area", "method")
    assert_same_rows(
        methods_df, [("varied", "least_squares"), ("constant", "last_hour")]
    )


def test_wind_forecast_has_no_lookahead_and_requires_two_lagged_hours(spark, data_dir):
    hours = make_hourly_timestamps("2021-10-28 00:00", 104)
    rows = [
        {"timestamp_utc": hour, "price_area": "DK1", "qnt": 100 + 50 * np.sin(n / 5)}
        for n, hour in enumerate(hours)
    ]
    rows[99]["qnt"] = None
    rows += [
        {"timestamp_utc": hour, "price_area": "short", "qnt": float(n)}
        for n, hour in enumerate(hours[95:98])
    ]
    rows += [
        {"timestamp_utc": hour, "price_area": area, "qnt": 1.0}
        for hour in hours[96:]
        for area in ("untrained", None)
    ]
    append_input_rows(data_dir, "meter_readings", rows, dataset="wind")
    forecast = to_sorted_rows(jobs.wind_next_hour_forecast(spark, data_dir))
    expected = [
        ("DK1", hours[n], rows[n]["qnt"], rows[n]["qnt"])
        for n in (96, 97, 98, 102, 103)
    ]
    assert_same_rows(
        forecast, [*expected, ("short", hours[97], 2.0, 1.0)], tolerance=1e-6
    )

    append_input_rows(
        data_dir, "meter_readings", [{**rows[103], "qnt": 1e6}], dataset="wind"
    )
    assert [
        row[3] for row in to_sorted_rows(jobs.wind_next_hour_forecast(spark, data_dir))
    ] == [row[3] for row in forecast]


def test_cluster_centroids_equal_mean_of_member_profiles(spark, sample_dir):
    assignments = to_sorted_rows(jobs.plant_profile_clusters(spark, sample_dir))
    plants = to_sorted_rows(run_sql(sample_dir, sql.PLANT_PROFILES))
    assert [row[:2] for row in assignments] == [row[:2] for row in plants]

    profiles = np.array([row[2] for row in plants])
    clusters = np.array([row[2] for row in assignments])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[3] for row in assignments] == pytest.approx(
        distances[np.arange(len(assignments)), clusters], abs=1e-9
    )
    assert np.mean(distances.argmin(axis=1) == clusters) >= 0.99


def test_plant_profile_requires_all_24_hours_and_positive_output(spark, data_dir):
    hours = make_hourly_timestamps("2021-01-01", 24)
    outputs = {
        "small": [1.0] * 24,
        "large": [8.0] * 24,
        "null": [1.0] * 24,
        "gap": [1.0] * 23 + [None],
        "idle": [0.0] * 24,
    }
    rows = [
        {"gsrn": gsrn, "timestamp_utc": hour, "qnt": qnt}
        for gsrn, output in outputs.items()
        for hour, qnt in zip(hours, output)
    ]
    append_input_rows(data_dir, "meter_readings", rows, dataset="plant")
    assert_same_rows(
        jobs.plant_profile_clusters(spark, data_dir),
        [("small", 24, 0, 0.0), ("large", 24, 0, 0.0)],
    )


def test_republishing_local_day_overwrites_only_its_hours(spark, data_dir, out_dir):
    timestamps = [
        "2021-10-30 21:45",
        "2021-10-30 22:00",
        "2021-10-31 22:45",
        "2021-10-31 23:00",
        "2021-11-01 00:00",
    ]
    solar_defaults = {"dataset": "solar", "price_area": "DK1"}
    append_input_rows(
        data_dir,
        "meter_readings",
        [{"timestamp_utc": ts, "qnt": 1000.0} for ts in timestamps],
        **solar_defaults,
    )
    jobs.publish_settlement_table(spark, data_dir, out_dir)

    revised_rows = [
        {"timestamp_utc": ts, "qnt": 250.0}
        for ts in (timestamps[0], timestamps[2], timestamps[2], timestamps[3])
    ]
    append_input_rows(
        f"{data_dir}-later", "meter_readings", revised_rows, **solar_defaults
    )
    date_range = {"start": on("2021-10-31"), "end": on("2021-11-01")}
    settlement_df = jobs.publish_settlement_table(
        spark, f"{data_dir}-later", out_dir, **date_range
    )
    hourly_df = settlement_df.selectExpr(
        "day(hour_utc)", "hour(hour_utc)", "solar_lt10_mwh"
    )
    assert_same_rows(
        hourly_df, [(30, 21, 1.0), (31, 22, 0.5), (31, 23, 1.0), (1, 0, 1.0)]
    )
    (totals,) = read_csv_records(f"{out_dir}/settlement/totals")
    assert (totals["n_rows"], totals["solar_lt10_mwh"], totals["hydro_mwh"]) == (
        "1",
        "0,5",
        "0,0",
    )
