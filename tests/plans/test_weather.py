"""Tests for the weather jobs. The small and malformed input files defined here are synthetic."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    append_input_rows,
    list_partition_folders,
    to_sorted_rows,
    run_sql,
)
from wattloom import jobs
from wattloom.plans.weather import sql

FILE_DEFAULTS = {
    "model": "harmonie",
    "run_at": "2021-12-31 22:00",
    "arrived_at": "2022-01-01",
}


def make_model_json(*fields: tuple, lats=(55.0,), lons=(9.0,)) -> str:
    field_dicts = [
        dict(zip(("step", "values", "type"), (*field, "wind_speed")))
        for field in fields
    ]
    return json.dumps(
        {"fields": field_dicts, "lons": lons, "lats": lats, "note": "extra"}
    )


def test_grid_values_are_read_in_latitude_major_order(spark, data_dir):
    text = make_model_json(
        (0, [1, 2, "3", 4.5, None, 6]), lats=(55.1, 55), lons=(8.9, 9.1, 9.3)
    )
    append_input_rows(
        data_dir, "weather_files", [{"file_id": 1, "file_text": text}], **FILE_DEFAULTS
    )
    points_df = jobs.transform_weather_forecasts(spark, data_dir).select(
        "lat", "lon", "weather_value"
    )
    assert_same_rows(
        points_df,
        [(55.1, 8.9, 1.0), (55.1, 9.1, 2.0), (55.0, 8.9, 4.5), (55.0, 9.3, 6.0)],
    )


def test_filters_by_model_truncates_to_hour_and_keeps_last_duplicate_point(
    spark, data_dir, out_dir
):
    texts = {
        "harmonie": make_model_json((0, [7, 3, None]), lons=(9, 9.0, 9)),
        "global": make_model_json((0, [8])),
    }
    files = [
        {"model": model, "file_text": text}
        for model, text in {**texts, None: make_model_json((0, [9]))}.items()
    ]
    files += [
        {"file_text": make_model_json((0, [5, 6]), lons=axis)}
        for axis in ((9, None), (9, "9.5"))
    ]
    rows = [
        {"file_id": i, "run_at": "2021-12-31 22:30", **file}
        for i, file in enumerate(files)
    ]
    append_input_rows(data_dir, "weather_files", rows, **FILE_DEFAULTS)
    for file_id, (model, value) in enumerate({"harmonie": 3.0, "global": 8.0}.items()):
        expected = (
            "wind_speed",
            55.0,
            9.0,
            at("2021-12-31 22:00"),
            value,
            at("2021-12-31 22:30"),
            file_id,
        )
        assert_same_rows(
            jobs.transform_weather_forecasts(spark, data_dir, out_dir, model=model),
            [expected],
        )


def test_keeps_latest_run_regardless_of_arrival_order_and_catalog_counts_missing_hours(
    spark, data_dir, out_dir
):
    newer = {
        "run_at": "2021-12-31 23:00",
        "file_text": make_model_json((0, [20]), (1, [None]), (49, [21]), (49, [22])),
    }
    older = {
        "file_text": make_model_json(
            (0, [10]), (1, [11]), (2, [12]), (0, [5], "WIND_SPEED")
        )
    }
    resent = {"run_at": "2021-12-31 23:00", "file_text": make_model_json((0, [20.5]))}
    bad_fields = make_model_json(
        (-1, [1]),
        ("1", [1]),
        (0.5, [1]),
        (10**12, [1]),
        (3, [1, 2]),
        (3, "1"),
        (3, [1], 7),
    )
    bad_files = [
        {"file_text": text}
        for text in (None, older["file_text"] + ',"x":1', '{"lats": [1], "fields": []}')
    ]
    bad_files += [{**older, "run_at": None}]
    for file_id, file in enumerate(
        [newer, {"file_text": bad_fields}, *bad_files, older, resent]
    ):
        append_input_rows(
            data_dir, "weather_files", [{"file_id": file_id, **file}], **FILE_DEFAULTS
        )

    series_df = jobs.transform_weather_forecasts(
        spark, data_dir, out_dir, files_per_batch=6
    )
    wind_df = series_df.filter("weather_type = 'wind_speed'").selectExpr(
        "day(hour_utc)", "hour(hour_utc)", "weather_value"
    )
    assert_same_rows(
        wind_df, [(31, 22, 10.0), (31, 23, 20.5), (1, 0, 12.0), (3, 0, 22.0)]
    )
    assert list_partition_folders(f"{out_dir}/weather/harmonie/records") == [
        "year=2021/month=12",
        "year=2022/month=01",
    ]
    problem_counts_df = (
        spark.read.parquet(f"{out_dir}/weather/harmonie/quarantine")
        .groupBy("problem")
        .count()
    )
    assert_same_rows(
        problem_counts_df,
        [("bad_file", 4), ("bad_step", 4), ("bad_values", 2), ("bad_type", 1)],
    )

    catalog_df = jobs.weather_series_catalog(spark, data_dir).select(
        "weather_type", "data_year", "n_hours", "n_missing"
    )
    assert_same_rows(
        catalog_df,
        [
            ("wind_speed", 2021, 2, 0),
            ("wind_speed", 2022, 2, 47),
            ("WIND_SPEED", 2021, 1, 0),
        ],
    )


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_weather_model_outperforms_baseline_on_held_out_production(
    spark, request, tables, out_dir
):
    data_dir = request.getfixturevalue(tables)
    predicted = to_sorted_rows(jobs.renewables_from_weather(spark, data_dir, out_dir))
    baseline = to_sorted_rows(run_sql(data_dir, sql.USUAL_RENEWABLES))
    assert_same_rows([row[:4] for row in predicted], [row[:4] for row in baseline])
    assert min(row[4] for row in predicted) >= 0 and list_partition_folders(
        out_dir
    ) == ["renewables_model/slot-0"]
    for dataset in ("wind", "solar"):
        errors = [
            np.mean([abs(row[3] - row[4]) for row in rows if row[0] == dataset])
            for rows in (predicted, baseline)
        ]
        assert errors[0] <= 0.5 * errors[1]


def test_prediction_ignores_forecasts_arriving_on_target_day(spark, tiny_dir, data_dir):
    for table in ("weather_files", "meter_readings"):
        append_input_rows(data_dir, table, pq.read_table(f"{tiny_dir}/{table}.parquet"))
    storm_forecast = {
        "model": "harmonie",
        "run_at": "2021-11-01",
        "file_text": make_model_json((2, [40]), (4, [50])),
    }
    append_input_rows(
        data_dir,
        "weather_files",
        [{"file_id": 10**6, "arrived_at": "2021-11-01 00:00", **storm_forecast}],
    )
    original_rows = to_sorted_rows(jobs.renewables_from_weather(spark, tiny_dir))
    assert (
        to_sorted_rows(jobs.renewables_from_weather(spark, data_dir)) == original_rows
    )

    append_input_rows(
        data_dir,
        "weather_files",
        [{"file_id": 10**6 + 1, "arrived_at": "2021-10-31 23:59", **storm_forecast}],
    )
    changed_rows = set(
        to_sorted_rows(jobs.renewables_from_weather(spark, data_dir))
    ) - set(original_rows)
    assert {row[:3] for row in changed_rows} == {
        ("wind", "DK1", at(f"2021-11-01 0{hour}:00")) for hour in (2, 3, 4)
    }
