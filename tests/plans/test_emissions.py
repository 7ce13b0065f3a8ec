import json
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    read_csv_records,
    append_input_rows,
    on,
    list_partition_folders,
    get_current_version_path,
    to_sorted_rows,
)
from wattloom import jobs
from wattloom.plans.emissions import sql

READING = {
    "dataset": "plant",
    "timestamp_utc": "2021-02-01 00:15",
    "price_area": "DK1",
    "gsrn": "1",
    "qnt": 2000.0,
}
DECLARATION = {
    "aar": "2021",
    "vrkgsrn": "GSRN1",
    "faktor125": "0.5",
    "faktor200": "0.75",
}
COAL_RECORD = {"rapgrp": "Kul", "andelelprod": "0.75", "co2kwh": "600", "so2kwh": "0.5"}
OIL_RECORD = {
    "rapgrp": "Olie",
    "andelelprod": "0.25",
    "co2kwh": " 1e2 ",
    "so2kwh": "0,25",
}


def make_non_plant_readings(timestamp: str, *datasets: str) -> list[dict]:
    return [
        {
            "dataset": name,
            "timestamp_utc": timestamp,
            "gsrn": None,
            "qnt": 5.0,
            "is_offshore": True,
        }
        for name in datasets
    ]


def test_reading_with_two_fuels_matches_hand_calculated_emissions(
    spark, data_dir, out_dir
):
    append_input_rows(data_dir, "meter_readings", [READING])
    append_input_rows(
        data_dir, "plant_declarations", [COAL_RECORD, OIL_RECORD], **DECLARATION
    )
    emissions_df = jobs.plant_emissions(spark, data_dir).select(
        "fuel", "ellev", "co2", "co2_125", "co2_200", "so2_125"
    )
    assert_same_rows(
        emissions_df,
        [
            ("Coal", 1.5, 1200.0, 600.0, 900.0, 0.5),
            ("Oil", 0.5, 200.0, 100.0, 150.0, None),
        ],
    )
    assert_same_rows(
        jobs.emissions_by_fuel(spark, data_dir).select("fuel", "so2_125"),
        [("Coal", 0.5), ("Oil", 0.0)],
    )
    jobs.emissions_by_area(spark, data_dir, out_dir)
    expected_record = {
        "price_area": "DK1",
        "hour_utc": "2021-02-01 00:15:00",
        "ellev": "2,0",
        "co2_125": "700,0",
    }
    assert read_csv_records(f"{out_dir}/emissions_by_area/csv") == [expected_record]


def test_edition_is_selected_table_wide_and_expires(spark, data_dir):
    editions = [
        {"aar": year, "co2kwh": year}
        for year in ("2019", "2021", "2023", "2022 ", "20222")
    ]
    append_input_rows(
        data_dir,
        "plant_declarations",
        [*editions, {"aar": "2021", "vrkgsrn": "GSRN2", "co2kwh": "7"}],
        **DECLARATION,
    )
    readings = [
        {"gsrn": gsrn, "timestamp_utc": f"{year}-06-01"}
        for gsrn in "12"
        for year in (2020, 2022, 2024)
    ]
    append_input_rows(data_dir, "meter_readings", readings, **READING)
    declared_df = jobs.grid_declaration(
        spark, data_dir, as_of=at("2024-07-01")
    ).selectExpr("gsrn", "year(hour_utc)", "co2")
    assert_same_rows(
        declared_df, [("1", 2022, 2021.0), ("1", 2024, 2023.0), ("2", 2022, 7.0)]
    )
    undeclared_df = jobs.undeclared_production(spark, data_dir, as_of=at("2024-07-01"))
    expected = [
        ("1", 2020, "no_edition"),
        ("2", 2020, "no_edition"),
        ("2", 2024, "not_declared"),
    ]
    assert_same_rows(
        undeclared_df.selectExpr("gsrn", "year(month_start)", "reason"), expected
    )


@pytest.fixture
def three_months(spark, data_dir) -> str:
    """Write input where February is complete, March has no hydro readings and November is still open."""
    timestamps = ["2021-02-01 00:15", "2021-02-01 00:30", "2021-03-01", "2021-11-01"]
    readings = [{"timestamp_utc": ts} for ts in timestamps] + make_non_plant_readings(
        timestamps[0], "solar", "solar", "hydro", "wind"
    )
    readings += make_non_plant_readings(
        timestamps[2], "solar", "wind"
    ) + make_non_plant_readings(timestamps[3], "solar", "hydro", "wind")
    append_input_rows(data_dir, "meter_readings", readings, **READING)
    append_input_rows(
        data_dir, "plant_declarations", [COAL_RECORD, OIL_RECORD], **DECLARATION
    )
    return data_dir


def test_only_complete_closed_months_are_declared(spark, three_months):
    declared_df = jobs.production_declaration(spark, three_months, include_wind=True)
    renewables_df = declared_df.selectExpr(
        "minute(hour_utc)", "solar", "hydro", "offshore", "onshore"
    )
    assert_same_rows(
        renewables_df, [(15, 10.0, None, 5.0, None), (30, None, None, None, None)] * 2
    )
    ready_df = jobs.declaration_month_readiness(spark, three_months).filter("ready")
    assert_same_rows(ready_df, [(on("2021-02-01"), 2021, 2, 1, 2, 1, True)])


def test_rerun_adds_newly_completed_month(spark, three_months, out_dir):
    jobs.production_declaration(spark, three_months, out_dir)
    append_input_rows(
        three_months,
        "meter_readings",
        make_non_plant_readings("2021-03-09", "hydro"),
        **READING,
    )
    for _ in range(2):
        jobs.production_declaration(
            spark, three_months, out_dir, start=on("2021-03-01")
        )
    assert list_partition_folders(f"{out_dir}/production_declaration") == [
        "year=2021/month=02",
        "year=2021/month=03",
    ]
    assert spark.read.parquet(f"{out_dir}/production_declaration").count() == 6


def test_declaration_fails_on_corrupt_input_file(spark, three_months):
    # The corrupt file is synthetic test data.
    Path(three_months, "meter_readings.parquet", "part-0009.parquet").write_bytes(
        b"no longer a Parquet file"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.production_declaration(spark, three_months)


@pytest.fixture(scope="module")
def odd_rows(spark, tmp_path_factory) -> str:
    input_dir = str(tmp_path_factory.mktemp("odd_rows"))
    declarations = [
        COAL_RECORD,
        COAL_RECORD,
        OIL_RECORD,
        {**OIL_RECORD, "aar": "2019"},
        {**COAL_RECORD, "aar": "n/a"},
        {**COAL_RECORD, "rapgrp": None},
    ]
    declarations += [
        {**COAL_RECORD, "vrkgsrn": gsrn}
        for gsrn in ("GSRNnull", "GSR", None, "????3", "GSRN4")
    ]
    declarations += [
        {"vrkgsrn": "GSRN2", "rapgrp": fuel}
        for fuel in ("Træ_mm", "Tr\N{REPLACEMENT CHARACTER}_mm", "Kul ")
    ]
    declarations += [
        {**COAL_RECORD, "gjialtpermwh": "8", "co2kwh": co2, "vrkgsrn": "GSRN5"}
        for co2 in ("570", "-")
    ]
    declarations += [
        {"rapgrp": "Halm", "andelelprod": "0", "gjialtpermwh": "9", "co2kwh": co2}
        for co2 in ("1", None)
    ]
    append_input_rows(input_dir, "plant_declarations", declarations, **DECLARATION)
    readings = [
        {},
        {},
        {"qnt": None},
        {"qnt": -3.0},
        {"price_area": None},
        {"price_area": "dk1", "qnt": None},
    ]
    readings += [{"gsrn": gsrn} for gsrn in ("null", None, "", "2", "3", "4", "9")]
    readings += [
        {"timestamp_utc": ts}
        for ts in ("2018-12-31 23:45", "2020-12-31 23:45", "2030-01-01")
    ]
    append_input_rows(
        input_dir,
        "meter_readings",
        readings
        + make_non_plant_readings("2021-02-01 00:15", "solar", "hydro", "wind"),
        **READING,
    )
    return input_dir


@pytest.mark.parametrize(
    "name", [name for name in jobs.__all__ if hasattr(sql, name.upper())]
)
def test_jobs_match_sql_for_edge_case_ids_fuels_and_numbers(spark, odd_rows, name):
    assert (
        assert_matches_sql(
            getattr(jobs, name)(spark, odd_rows), odd_rows, getattr(sql, name.upper())
        )
        > 0
    )


def test_cleaned_declarations_are_partitioned_by_edition(spark, odd_rows, out_dir):
    cleaned_df = jobs.clean_plant_declarations(spark, odd_rows, out_dir)
    table_path = get_current_version_path(f"{out_dir}/clean_plant_declarations/table")
    assert list_partition_folders(table_path) == [
        "edition=2019",
        "edition=2021",
        "edition=unknown",
    ]
    assert_same_rows(spark.read.parquet(table_path).drop("edition"), cleaned_df)
    assert to_sorted_rows(cleaned_df.filter("gsrn = '2'").select("fuel")) == [
        ("Kul ",),
        ("Wood",),
        ("Wood",),
    ]


def test_consumption_intensity_is_weighted_average_of_known_origins(spark, data_dir):
    wind_reading = {"dataset": "wind", "price_area": "DK2", "gsrn": None, "qnt": 1000.0}
    append_input_rows(
        data_dir,
        "meter_readings",
        [
            {},
            wind_reading,
            {**wind_reading, "qnt": None},
            {**wind_reading, "price_area": None},
        ],
        **READING,
    )
    append_input_rows(data_dir, "plant_declarations", [COAL_RECORD], **DECLARATION)
    inflow = {
        "UTC_HOUR_TEXT_FULL": "2021.02.01 00:00:00",
        "FOREIGN_IMPORT_EKSPORT": "Import",
        "FOREIGN_PRICE_AREA": "DK2",
        "FOREIGN_PLACEMENT": "DK",
    }
    kwh_by_area = {"DK1": "500", "SE": "-500", None: "9"}
    flows = [
        {**inflow, "FOREIGN_CONNECTED_AREA": area, "NETTO_VALUE": kwh}
        for area, kwh in kwh_by_area.items()
    ]
    response = {
        "file_id": 1,
        "source_id": 1,
        "feed": "flow",
        "file_text": json.dumps({"d": {"results": flows}}),
    }
    append_input_rows(data_dir, "source_files", [response], arrived_at="2021-02-02")
    append_input_rows(
        data_dir, "meter_readings", [{"timestamp_utc": "2021-02-09 12:00"}], **READING
    )
    intensity_df = jobs.consumption_co2_intensity(spark, data_dir).drop("hour_utc")
    row_without_flows = ("DK1", 1.0, 1.0, 300.0, False)
    assert_same_rows(
        intensity_df,
        [
            ("DK1", 1.0, 1.0, 300.0, True),
            ("DK2", 0.5, 0.75, 100.0, True),
            row_without_flows,
        ],
    )
