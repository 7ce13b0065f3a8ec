"""Small test cases with hand-computed results, covering ties, nulls and boundaries. All input is synthetic."""

import json
from datetime import timedelta

from tests.support import assert_same_rows, at, read_csv_records, append_input_rows, on
from wattloom import jobs

PLANT_READING = {
    "dataset": "plant",
    "timestamp_utc": "2021-06-01",
    "price_area": "DK1",
    "gsrn": "1",
    "qnt": 1000.0,
}
DECLARATION = {
    "aar": "2021",
    "vrkgsrn": "GSRN1",
    "co2kwh": "100",
    "faktor125": "0.5",
    "andelelprod": "0.25",
}
GAS_RECORD = {
    "dataset": "allocation",
    "gasday": "2021-10-30T06:00:00",
    "point_code": "hub",
    "player_code": "p",
}


def test_restatement_distinguishes_missing_from_unparseable_declarations(
    spark, data_dir
):
    readings = [{"gsrn": gsrn} for gsrn in ("1", "1", "2", "3", "null", None)] + [
        {"gsrn": "4", "qnt": None}
    ]
    readings += [{"timestamp_utc": ts} for ts in ("2020-12-31 23:45", "2022-01-01")]
    append_input_rows(data_dir, "meter_readings", readings, **PLANT_READING)
    prior_edition = [
        {"aar": "2019", "co2kwh": "300"},
        {"aar": "2019", "vrkgsrn": "GSRN3"},
    ]
    append_input_rows(
        data_dir,
        "plant_declarations",
        [*prior_edition, {}, {}, {"vrkgsrn": "GSRN2", "co2kwh": "1,5"}],
        **DECLARATION,
    )
    expected = [
        ("1", 2000.0, 300.0, 200.0, "both"),
        ("2", 1000.0, None, 0.0, "added"),
        ("3", 1000.0, 50.0, None, "dropped"),
        ("4", 0.0, None, None, "neither"),
    ]
    assert_same_rows(jobs.edition_restatement(spark, data_dir), expected)


def test_missing_factors_are_imputed_by_regression_through_origin(spark, data_dir):
    known = [
        ("Kul", "2", "10"),
        ("Kul", "4", "25"),
        ("Olie", "0", "5"),
        (None, "2", "10"),
    ]
    missing = [
        ("Kul", "6", None),
        ("Kul", "6", "1,5"),
        ("Kul", "-", None),
        ("kul", "2", None),
        ("Olie", "2", None),
    ]
    rows = [
        dict(zip(("rapgrp", "gjialtpermwh", "co2kwh"), row))
        for row in [*known, *missing, (None, "2", None)]
    ]
    append_input_rows(
        data_dir, "plant_declarations", rows, aar="2021", andelelprod="0.5"
    )
    # The least-squares slope for coal ("Kul") is (1 * 10 + 2 * 25) / (1 + 4) = 12.
    expected = [("Kul", 12.0, 36.0)] * 2 + [("Kul", 12.0, None)]
    expected += [(fuel, None, None) for fuel in ("kul", "Olie", None)]
    assert_same_rows(
        jobs.co2_factor_imputation(spark, data_dir).drop("aar", "vrkgsrn"), expected
    )


def test_top_emitters_break_ties_within_one_gram_by_id(spark, data_dir):
    production_by_gsrn = {
        "9": 1000.004,
        "10": 1000.0,
        "7": 2000.0,
        "8": 999.0,
        "undeclared": 9000.0,
    }
    readings = [{"gsrn": gsrn, "qnt": qnt} for gsrn, qnt in production_by_gsrn.items()]
    readings += [
        {"gsrn": "8", "price_area": area, "qnt": None} for area in ("DK2", None)
    ]
    append_input_rows(data_dir, "meter_readings", readings, **PLANT_READING)
    append_input_rows(
        data_dir,
        "plant_declarations",
        [{"vrkgsrn": f"GSRN{gsrn}"} for gsrn in (7, 8, 9, 10)],
        **DECLARATION,
    )
    expected = [
        ("DK1", 1, "7", 200.0),
        ("DK1", 2, "10", 100.0),
        ("DK1", 3, "9", 100.0004),
        ("DK2", 1, "8", 0.0),
    ]
    assert_same_rows(
        jobs.top_emitting_plants(spark, data_dir, n=3).drop("reading_year"), expected
    )


def test_energy_balance_has_one_row_per_area_and_hour_with_consumption(spark, data_dir):
    def make_response(feed: str, *results: dict) -> dict:
        timestamped_results = [
            {"UTC_HOUR_TEXT_FULL": "2021.06.01 00:45:00", **result}
            for result in results
        ]
        return {
            "file_id": len(feed),
            "feed": feed,
            "file_text": json.dumps({"d": {"results": timestamped_results}}),
        }

    def make_flow(direction: str, value: str, placement: str = "DK") -> dict:
        location = {"FOREIGN_PRICE_AREA": "DK1", "FOREIGN_PLACEMENT": placement}
        return {"FOREIGN_IMPORT_EKSPORT": direction, "NETTO_VALUE": value, **location}

    area_readings = [
        ("DK1", "40"),
        ("DK1", "40"),
        ("DK2", "7"),
        ("DK3", None),
        (None, "1"),
    ]
    consumption = make_response(
        "consumption",
        *(
            {"PRICE_AREA_CODE": area, "READING_VALUE": kwh}
            for area, kwh in area_readings
        ),
    )
    ignored_flows = make_flow("Export", "9"), make_flow("Import", "9", "DE")
    flows = make_response(
        "flow", make_flow("Import", "-20"), make_flow("Eksport", "5"), *ignored_flows
    )
    append_input_rows(data_dir, "source_files", [consumption, flows], source_id=1)
    metered = [("plant", 60.0), ("wind", 10.0), ("solar", None), ("loss", 3.0)]
    readings = [{"dataset": dataset, "qnt": qnt} for dataset, qnt in metered] + [
        {"timestamp_utc": "2021-06-01 01:00"}
    ]
    append_input_rows(data_dir, "meter_readings", readings, **PLANT_READING)
    expected = [
        ("DK1", 70.0, 20.0, 5.0, 3.0, 80.0, 2.0),
        ("DK2", 0.0, 0.0, 0.0, 0.0, 7.0, -7.0),
    ]
    assert_same_rows(
        jobs.area_energy_balance(spark, data_dir).drop("hour_utc"), expected
    )


def test_station_rollup_averages_over_samples_not_tags(spark, data_dir):
    tags = [("a", "north"), ("a", "north"), ("b", "north"), ("b", "south"), ("c", None)]
    rows = [{"infopunkt": tag, "b1t": station} for tag, station in tags]
    rows += [{"infopunkt": "c", "b1t": "north", "delivered_at": "2021-10-01"}]
    append_input_rows(
        data_dir, "telemetry_tags", rows, twdimt="bar", delivered_at="2021-10-02"
    )
    samples = [
        ("a", 0, 99.0),
        ("a", 0, 1.0),
        ("a", 0, None),
        ("a", 59, 2.0),
        ("b", 30, 9.0),
        ("c", 0, 50.0),
    ]
    rows = [
        {
            "id": sample_id,
            "tag": tag,
            "ts": f"2021-11-01 00:{minute:02}",
            "reading": reading,
        }
        for sample_id, (tag, minute, reading) in enumerate(samples)
    ]
    append_input_rows(data_dir, "telemetry", rows, inserted_at="2021-11-02")
    expected = [("north", 2, 3, 4.0, 1.0, 9.0), ("south", 1, 1, 9.0, 9.0, 9.0)]
    assert_same_rows(
        jobs.station_hourly_rollup(spark, data_dir).drop("unit", "hour_utc"), expected
    )


def test_installed_capacity_uses_inclusive_start_and_exclusive_end_dates(
    spark, data_dir
):
    versions = [
        {"stmp_id": 1, "pra_inst_el_kw": 10.0},
        {
            "stmp_id": 1,
            "pra_inst_el_kw": 20.0,
            "valid_fra": "2021-10-01",
            "valid_til": "2021-11-01",
        },
        {"stmp_id": 2, "pra_inst_el_kw": 1.0, "pra_afmeldt": "2021-10-01"},
        {"stmp_id": 3, "pra_idrift": "2021-10-02", "pra_bbr_kommune": "other"},
        {"stmp_id": 4, "pra_inst_el_kw": 500.0},
        {"stmp_id": 4, "pra_kategori": "K"},
        {"stmp_id": 5, "pra_idrift": None},
        {"stmp_id": 6, "pra_bbr_kommune": None},
    ]
    rows = [
        {"id": version_id, **version} for version_id, version in enumerate(versions)
    ]
    append_input_rows(
        data_dir,
        "assets",
        rows,
        pra_kategori="W",
        pra_idrift="2021-09-01",
        pra_bbr_kommune="101",
    )
    expected = [
        (9, "101", 2, 11.0),
        (10, "101", 1, 20.0),
        (11, "101", 1, 10.0),
        (11, "other", 1, 0.0),
    ]
    capacity_df = jobs.installed_capacity_by_month(spark, data_dir)
    assert_same_rows(
        capacity_df, [(on(f"2021-{month:02}-01"), *rest) for month, *rest in expected]
    )


def test_capacity_factor_counts_only_hours_with_readings(spark, data_dir):
    readings = [
        {"timestamp_utc": f"2021-06-09 {time}"} for time in ("00:00", "00:15", "01:00")
    ]
    readings += [
        {"timestamp_utc": "2021-06-09 02:00", "qnt": None},
        {"gsrn": "2"},
        {"gsrn": "3"},
        {"gsrn": "null"},
    ]
    append_input_rows(data_dir, "meter_readings", readings, **PLANT_READING)
    versions = [
        ("1", 9.0, None),
        ("1", 1000.0, "2021-06-01"),
        ("1", 5.0, "2021-06-01 00:01"),
        ("2", 0.0, None),
    ]
    rows = [
        dict(zip(("id", "pra_gsrn", "pra_inst_el_kw", "valid_fra"), (i, *row)))
        for i, row in enumerate(versions)
    ]
    append_input_rows(data_dir, "assets", rows, stmp_id=1)
    expected = [
        ("1", 2, 3000.0, 1000.0, 1.5),
        ("2", 1, 1000.0, 0.0, None),
        ("3", 1, 1000.0, None, None),
    ]
    assert_same_rows(
        jobs.plant_capacity_factor(spark, data_dir).drop("month_start"), expected
    )


def test_running_imbalance_uses_latest_revisions_and_resets_monthly(spark, data_dir):
    rows = [
        {"rev_date": rev_date, "quantity_kwh": kwh}
        for rev_date, kwh in (("2021-11-02", 6), ("2021-11-02", 7), (None, 99))
    ]
    rows += [
        {"point_code": "shore", "quantity_kwh": 3},
        {"point_code": None, "quantity_kwh": 99},
    ]
    rows += [
        {"dataset": "nomination", "quantity_kwh": 4},
        {"dataset": "balance", "quantity_kwh": 99},
    ]
    rows += [
        {"dataset": "nomination", "gasday": "2021-10-31T06:00:00", "quantity_kwh": 1}
    ]
    append_input_rows(
        data_dir,
        "gas_records",
        [*rows, {"gasday": "2021-11-01T06:00:00"}],
        **GAS_RECORD,
    )
    expected = [
        ("2021-10-30", 4, 10, 6, 6),
        ("2021-10-31", 1, 0, -1, 5),
        ("2021-11-01", 0, 0, 0, 0),
    ]
    assert_same_rows(
        jobs.gas_nomination_imbalance(spark, data_dir),
        [("p", on(day), *rest) for day, *rest in expected],
    )


def test_revisions_with_same_timestamp_are_ordered_by_quantity(spark, data_dir):
    versions = [
        ("2021-11-03", 4),
        ("2021-11-01", 10),
        ("2021-11-01", 10),
        ("2021-11-02", 7),
        ("2021-11-02", None),
    ]
    rows = [
        {"rev_date": rev_date, "quantity_kwh": kwh}
        for rev_date, kwh in [*versions, (None, 1)]
    ]
    append_input_rows(
        data_dir,
        "gas_records",
        [*rows, {"point_code": "once", "rev_date": "2021-11-01"}],
        **GAS_RECORD,
    )
    deltas_df = jobs.gas_revision_deltas(spark, data_dir).select(
        "revision_no", "quantity_kwh", "previous_kwh", "delta_kwh"
    )
    assert_same_rows(
        deltas_df, [(2, None, 10, None), (3, 7, None, None), (4, 4, 7, -3)]
    )


def test_anomaly_scores_use_lower_median(spark, data_dir):
    split_ts = at("2021-11-10")
    histories = {"ramp": range(1, 51), "too short": range(1, 50), "flat": [5] * 50}
    samples = [
        (tag, -1 - minute, reading)
        for tag, history in histories.items()
        for minute, reading in enumerate(history)
    ]
    samples += [
        ("ramp", 0, 97),
        ("ramp", 1, 96),
        ("ramp", 2, -50),
        ("too short", 0, 999),
        ("flat", 0, 999),
    ]
    rows = [
        {
            "id": sample_id,
            "tag": tag,
            "ts": split_ts + timedelta(minutes=minute),
            "reading": float(reading),
        }
        for sample_id, (tag, minute, reading) in enumerate(samples)
    ]
    append_input_rows(data_dir, "telemetry", rows, inserted_at="2021-11-11")
    # The lower median of 1 to 50 is 25. The median of the absolute deviations 0, 1, 1, ..., 24, 24, 25 (MAD) is 12.
    scaled_mad = 1.4826 * 12
    expected = [
        ("ramp", 97.0, 25.0, scaled_mad, 72 / scaled_mad),
        ("ramp", -50.0, 25.0, scaled_mad, 75 / scaled_mad),
    ]
    assert_same_rows(
        jobs.telemetry_anomaly_scores(spark, data_dir).drop("ts"), expected
    )


def test_streaming_emissions_include_duplicate_and_late_readings(
    spark, data_dir, out_dir
):
    append_input_rows(
        data_dir,
        "plant_declarations",
        [{}, {"co2kwh": "1,5", "andelelprod": "0.75"}],
        **DECLARATION,
    )
    first_batch = [
        {"timestamp_utc": "2021-06-01 23:45"},
        {"timestamp_utc": "2021-06-02", "qnt": None},
        {"price_area": None},
    ]
    append_input_rows(data_dir, "meter_readings", first_batch, **PLANT_READING)
    append_input_rows(
        data_dir,
        "meter_readings",
        [first_batch[0], {"gsrn": "2"}, {"timestamp_utc": "2020-06-01"}],
        **PLANT_READING,
    )
    expected = [
        ("DK1", on("2021-06-01"), 4, 2.0, 100.0),
        ("DK1", on("2021-06-02"), 2, 0.0, 0.0),
    ]
    assert_same_rows(
        jobs.stream_area_emissions(spark, data_dir, out_dir, files_per_batch=1),
        expected,
    )


def test_plant_category_total_is_zero_for_all_nulls_and_null_without_readings(
    spark, data_dir, out_dir
):
    included = [{"product_type": "CEN"}] * 2 + [{"product_type": "DEC", "qnt": None}]
    ignored = [{"product_type": category} for category in ("com", "COM ", None)] + [
        {"product_type": "COM", "gsrn": "null"}
    ]
    append_input_rows(
        data_dir,
        "meter_readings",
        [*included, *ignored, {"price_area": "DK2"}],
        **PLANT_READING,
    )
    assert_same_rows(
        jobs.plant_by_category(spark, data_dir, out_dir),
        [(at("2021-06-01"), "DK1", 2000.0, 0.0, None)],
    )
    assert (
        read_csv_records(f"{out_dir}/plant_by_category/totals")[0]["central_production"]
        == "2000,0"
    )


def test_pagination_sorts_null_hours_first_and_breaks_ties_by_id(spark, data_dir):
    hours = {
        4: "2021-08-02",
        3: "2021-08-02",
        9: None,
        1: "2021-08-01",
        2: "2021-08-02",
    }
    rows = [{"row_id": row_id, "hour_utc": hour} for row_id, hour in hours.items()]
    rows += [{"row_id": 0, "report": "settlement"}]
    append_input_rows(
        data_dir, "published_production", rows, report="municipality_hour"
    )
    pages = [
        jobs.published_newest_page(spark, data_dir, offset=offset, page_size=3)
        for offset in (0, 3, 6)
    ]
    for page_df, expected in zip(
        pages, [[(1, 9), (2, 2), (3, 3)], [(4, 4), (5, 1)], []]
    ):
        assert_same_rows(page_df.select("row_no", "row_id"), expected)
