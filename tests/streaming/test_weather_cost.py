"""Query plan tests for the weather forecast job. The model files here are synthetic."""

from unittest import mock

from tests.plans.test_weather import FILE_DEFAULTS, make_model_json
from tests.support import assert_same_rows, append_input_rows, get_physical_plan
from wattloom import jobs
from wattloom.sources.dataset import Dataset


def test_conflicting_values_are_resolved_without_shuffle_after_explode(spark, data_dir):
    model_runs = [[1, 2, 3, 4], [1e-3, [7], {}, None], [None, True, "9", 10**20]]
    payloads = [
        make_model_json((0, values), lons=(1, 2, 3, 4)) for values in model_runs
    ]
    append_input_rows(
        data_dir,
        "weather_files",
        [{"file_id": n, "file_text": text} for n, text in enumerate(payloads)],
        **FILE_DEFAULTS
    )
    with mock.patch.object(
        Dataset, "append", autospec=True, side_effect=Dataset.append
    ) as append_spy:
        series_df = jobs.transform_weather_forecasts(spark, data_dir)
    assert_same_rows(
        series_df.select("lon", "weather_value"),
        [(1.0, 1e-3), (2.0, 2.0), (3.0, 3.0), (4.0, 1e20)],
    )
    plan_after_explode = get_physical_plan(
        append_spy.call_args_list[0].args[1]
    ).partition("Generate")[0]
    assert "Aggregate" in plan_after_explode and "Exchange" not in plan_after_explode
