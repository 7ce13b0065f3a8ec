"""Test ingestion of service responses. All malformed responses and invalid values here are synthetic."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    list_data_files,
    append_input_rows,
    read_json_records,
    on,
    list_partition_folders,
    get_physical_plan,
    to_sorted_rows,
)
from wattloom import jobs
from wattloom.errors import DataQualityError
from wattloom.plans.ingestion import sql
from wattloom.plans.ingestion.settling import get_settled_date_range
from wattloom.sources import responses
from wattloom.sources.tables import read_table


def result(value, day: int = 1, **fields) -> dict:
    timestamp = f"2021.11.{day:02} 00:15:00"
    return {
        "__metadata": {"type": "x"},
        "UTC_HOUR_TEXT_FULL": timestamp,
        "PROD_GSRN": "007",
        "READING_VALUE": value,
        **fields,
    }


def response(
    file_id: int,
    *results,
    source: int = 1,
    day: int | None = 1,
    feed: str = "plant",
    **overrides,
) -> dict:
    payload = json.dumps({"d": {"results": list(results)}})
    file_row = {
        "file_id": file_id,
        "feed": feed,
        "source_id": source,
        "arrived_at": "2021-11-19",
        "file_text": payload,
    }
    return {**file_row, "data_day": day and f"2021-11-{day:02}", **overrides}


def read_landed_records(out_dir: str) -> list[tuple]:
    records = read_json_records(f"{out_dir}/plant_feed/records")
    return sorted(
        (record["source_id"], record["data_day"], record["qnt"]) for record in records
    )


@contextmanager
def files_parsed() -> Iterator[list[int]]:
    """Yield a list that records the file IDs of responses fully parsed inside the context."""
    original_parse = responses.parse_responses
    file_ids = []

    def parse_spy(files, feed):
        file_ids.extend(sorted(row.file_id for row in files.collect()))
        parsed_df = original_parse(files, feed)
        assert (
            "from_json" in get_physical_plan(parsed_df).partition("Exchange")[0]
        ), "results must not pass through a shuffle"
        return parsed_df

    with mock.patch.object(responses, "parse_responses", parse_spy):
        yield file_ids


@pytest.mark.parametrize(("audit", "broken"), [(False, [6]), (True, [1, 6])])
def test_screening_skips_superseded_responses_and_falls_back_from_unusable_ones(
    spark, data_dir, audit, broken
):
    latest_valid_files = [
        response(1, file_text="{"),
        response(2, result("2")),
        response(3, result("3")),
    ]
    fallback_files = [
        response(4, result("4"), day=None),
        response(5, result("5"), day=None),
    ]
    fallback_files += [
        response(6, day=None, file_text=None),
        response(7, day=None),
        response(8, day=None),
    ]
    append_input_rows(data_dir, "source_files", latest_valid_files + fallback_files)
    with files_parsed() as parsed_ids:
        files_df = read_table(spark, data_dir, "source_files")
        screened_df = responses.screen_responses(
            files_df, responses.PLANT_FEED, audit=audit
        ).select("file_id", "value")
    assert_same_rows(
        screened_df, [(3, 3.0), (5, 5.0), *((file_id, None) for file_id in broken)]
    )
    assert parsed_ids == ([1, 3, 5, 6] if audit else [3, 8, 5, 6])


def test_ingests_responses_with_long_strings_long_numbers_and_deep_nesting(
    spark, data_dir
):
    extra_values = ['"' + "x" * 21_000_000 + '"', "9" * 1200, "[" * 1100 + "]" * 1100]
    payloads = (
        response(0, result("1", EXTRA="?"), 7)["file_text"].replace('"?"', extra)
        for extra in extra_values
    )
    append_input_rows(
        data_dir,
        "source_files",
        [
            response(n, source=n, file_text=payload)
            for n, payload in enumerate(payloads)
        ],
    )
    assert_same_rows(
        jobs.ingest_plant_feed(spark, data_dir).select("source_id", "qnt"),
        [(n, 1.0) for n in range(3)],
    )


def test_ingests_latest_usable_response_and_quarantines_invalid_input(
    spark, data_dir, out_dir
):
    valid_results = [
        result(" 1.5e1 "),
        result(" 1.5e1 "),
        result(None),
        result("3", PROD_GSRN="", UNKNOWN=[1]),
    ]
    invalid_results = [
        result("1,5"),
        result(""),
        result("1", UTC_HOUR_TEXT_FULL="2021-11-01 00:15:00"),
        {},
        None,
        7,
    ]
    valid_payload = response(0, result("9"))["file_text"]
    malformed_payloads = [
        None,
        valid_payload[:-1],
        valid_payload + " junk",
        '{"error": {"code": 503}}',
        '{"d": {"results": {}}}',
        f"[{valid_payload}]",
    ]
    malformed_payloads += [
        valid_payload + ',"error":"x"',
        f"{valid_payload},{valid_payload}",
    ]
    files = [
        response(1, result("8")),
        response(2, *valid_results, *invalid_results),
        response(3),
        response(4, result("4"), day=None),
    ]
    append_input_rows(
        data_dir,
        "source_files",
        files
        + [
            response(5 + n, file_text=payload)
            for n, payload in enumerate(malformed_payloads)
        ],
    )

    for _ in range(2):
        readings_df = jobs.ingest_plant_feed(spark, data_dir, out_dir)
    assert_same_rows(
        readings_df.select("prod_gsrn", "qnt"),
        [("007", 15.0), ("007", 15.0), ("007", None), ("", 3.0), ("007", 4.0)],
    )
    assert_matches_sql(readings_df, data_dir, sql.INGEST_PLANT_FEED)
    records = read_json_records(f"{out_dir}/plant_feed/records")
    assert [record["timestamp_utc"] for record in records] == [
        "2021-11-01T00:15:00.000000"
    ] * 5
    problem_counts_df = (
        spark.read.parquet(f"{out_dir}/plant_feed/quarantine")
        .groupBy("problem")
        .count()
    )
    assert_same_rows(
        problem_counts_df, [("bad_value", 2), ("bad_time", 4), ("broken_response", 8)]
    )


def test_refetched_day_replaces_only_records_from_same_source(spark, data_dir, out_dir):
    initial_files = [
        response(1, result("1")),
        response(2, result("2"), source=2),
        response(3, result("3", 2), day=2),
    ]
    append_input_rows(data_dir, "source_files", initial_files)
    jobs.ingest_plant_feed(spark, data_dir, out_dir)
    assert list_partition_folders(f"{out_dir}/plant_feed/records") == [
        "year=2021/month=11/day=01",
        "year=2021/month=11/day=02",
    ]

    append_input_rows(
        f"{data_dir}-later",
        "source_files",
        [response(4, result("10")), response(5, day=2)],
    )
    jobs.ingest_plant_feed(spark, f"{data_dir}-later", out_dir)
    assert read_landed_records(out_dir) == [
        (1, "2021-11-01", 10.0),
        (1, "2021-11-02", 3.0),
        (2, "2021-11-01", 2.0),
    ]

    append_input_rows(
        f"{data_dir}-last", "source_files", [response(6, result("n/a", 2), day=2)]
    )
    jobs.ingest_plant_feed(spark, f"{data_dir}-last", out_dir)
    assert read_landed_records(out_dir) == [
        (1, "2021-11-01", 10.0),
        (2, "2021-11-01", 2.0),
    ]


def test_rewrites_only_partitions_with_newer_response(spark, data_dir, out_dir):
    append_input_rows(
        data_dir,
        "source_files",
        [response(5, result("1")), response(6, result("2", 2), day=2)],
    )
    jobs.ingest_plant_feed(spark, data_dir, out_dir)
    records_dir = f"{out_dir}/plant_feed/records"
    files_before = list_data_files(records_dir)

    append_input_rows(
        data_dir,
        "source_files",
        [response(4, result("9")), response(7, result("3", 2), day=2)],
    )
    assert_same_rows(
        jobs.ingest_plant_feed(spark, data_dir, out_dir).select("qnt"), [(1.0,), (3.0,)]
    )
    assert [
        name[:25]
        for name, _ in list_data_files(records_dir).items() - files_before.items()
    ] == ["year=2021/month=11/day=02"]
    files_after = list_data_files(out_dir)
    assert (
        jobs.ingest_plant_feed(spark, data_dir, out_dir, start=on("2021-11-02")).count()
        == 1
    )
    assert list_data_files(out_dir) == files_after


@pytest.mark.parametrize(
    "flawed", [response(2, result("n/a", 2), day=2), response(2, day=2, file_text="{")]
)
def test_strict_mode_fails_before_writing_only_for_bad_input_in_date_range(
    spark, data_dir, out_dir, flawed
):
    append_input_rows(
        data_dir, "source_files", [response(1, result("1")), flawed, response(3)]
    )
    with pytest.raises(DataQualityError, match="plant feed has bad input"):
        jobs.ingest_plant_feed(spark, data_dir, out_dir, strict=True)
    assert list_data_files(out_dir) == {}
    jobs.ingest_plant_feed(
        spark,
        data_dir,
        out_dir,
        start=on("2021-11-01"),
        end=on("2021-11-02"),
        strict=True,
    )
    assert read_landed_records(out_dir) == [(1, "2021-11-01", 1.0)]


def test_flows_are_normalized_to_direction_and_absolute_quantity(spark, data_dir):
    def make_flow_result(direction, placement="DK") -> dict:
        areas = {"FOREIGN_PRICE_AREA": "DK1", "FOREIGN_CONNECTED_AREA": "DE"}
        return result(
            None,
            NETTO_VALUE="-5",
            FOREIGN_IMPORT_EKSPORT=direction,
            FOREIGN_PLACEMENT=placement,
            **areas,
        )

    flows = [
        make_flow_result("Import"),
        make_flow_result("Eksport"),
        make_flow_result("Export"),
        make_flow_result(None),
        make_flow_result("Import", "UDL"),
    ]
    append_input_rows(data_dir, "source_files", [response(1, *flows, feed="flow")])
    flows_df = jobs.ingest_cross_border_flows(spark, data_dir).select(
        "in_area", "out_area", "qnt"
    )
    assert_same_rows(
        flows_df,
        [("DK1", "DE", 5.0), ("DE", "DK1", 5.0), ("DE", "DE", 5.0), ("DE", "DE", 5.0)],
    )


def test_solar_readings_are_averaged_per_size_category_across_sources(
    spark, data_dir, out_dir
):
    def make_solar_result(value, size_category, municipality="101") -> dict:
        fields = {
            "PROD_EFF_CAT_0_10_40": size_category,
            "CURRENT_MERGE_MUNICIPALITY_CODE": municipality,
        }
        return result(value, UTC_HOUR_TEXT_FULL="2021.11.01 12:00", **fields)

    first_response = response(
        1,
        make_solar_result("2", "> 40 kW"),
        make_solar_result("1", None),
        make_solar_result("9", "10-40 kW", None),
        feed="solar",
    )
    second_response = response(
        2,
        make_solar_result("4", "> 40 kW"),
        make_solar_result("2", "> 40 KW"),
        make_solar_result(None, None, "102"),
        feed="solar",
        source=2,
    )
    append_input_rows(data_dir, "source_files", [first_response, second_response])
    for _ in range(2):
        solar_df = jobs.ingest_solar_by_municipality(spark, data_dir, out_dir)
    assert_same_rows(solar_df, [(at("2021-11-01 12:00"), "101", 3.0, None, 1.5)])
    assert len(read_json_records(f"{out_dir}/solar_by_municipality/records")) == 1


def test_date_bounded_solar_run_preserves_readings_from_other_responses(
    spark, data_dir, out_dir
):
    def make_local_day_response(
        file_id: int, day: int, value: str, *timestamps: str
    ) -> dict:
        municipality_fields = {"CURRENT_MERGE_MUNICIPALITY_CODE": "101"}
        results = (
            result(value, UTC_HOUR_TEXT_FULL=f"2021.11.{ts}", **municipality_fields)
            for ts in timestamps
        )
        return response(file_id, *results, feed="solar", day=day)

    def read_lt10_by_hour() -> dict[str, float]:
        records = read_json_records(f"{out_dir}/solar_by_municipality/records")
        return {record["timestamp_utc"][8:13]: record["lt10"] for record in records}

    initial_files = [
        make_local_day_response(1, 2, "1", "01 23:00", "02 12:00"),
        make_local_day_response(2, 3, "2", "02 23:00", "03 12:00"),
    ]
    append_input_rows(data_dir, "source_files", initial_files)
    jobs.ingest_solar_by_municipality(spark, data_dir, out_dir)
    append_input_rows(
        data_dir,
        "source_files",
        [make_local_day_response(3, 2, "6", "02 12:00", "02 23:00")],
    )
    jobs.ingest_solar_by_municipality(
        spark, data_dir, out_dir, start=on("2021-11-02"), end=on("2021-11-03")
    )
    assert read_lt10_by_hour() == {"02T12": 6.0, "02T23": 4.0, "03T12": 2.0}

    # Corrupt the stored readings for days unaffected by the next response, so any attempt to read them fails.
    for name in list_data_files(f"{out_dir}/solar_by_municipality/readings"):
        Path(out_dir, "solar_by_municipality/readings", name).write_bytes(
            b"no longer a Parquet file"
        )
    append_input_rows(
        data_dir, "source_files", [make_local_day_response(4, 5, "7", "05 12:00")]
    )
    with files_parsed() as parsed_ids:
        assert jobs.ingest_solar_by_municipality(spark, data_dir, out_dir).count() == 4
    assert parsed_ids == [4]


@pytest.mark.parametrize("feed", ["flow", "consumption"])
def test_backfill_and_reload_support_any_feed(spark, data_dir, out_dir, feed):
    def make_feed_response(file_id: int, day: int, *values: str) -> dict:
        results = (
            result(value, day, NETTO_VALUE=value, FOREIGN_PLACEMENT="DK")
            for value in values
        )
        return response(file_id, *results, day=day, feed=feed)

    files = [make_feed_response(day, day, "1") for day in range(9, 14)] + [
        make_feed_response(20 + day, day, "2", "2") for day in (9, 12, 13)
    ]
    append_input_rows(
        data_dir,
        "source_files",
        [*files, make_feed_response(40, 10, "n/a"), make_feed_response(41, 11)],
    )

    def run_backfill():
        summary_df = jobs.backfill_settled_feeds(
            spark, data_dir, out_dir, feeds=[feed], start=on("2021-11-10")
        )
        return to_sorted_rows(
            summary_df.select(
                "file_id", "n_before", "n_after", "kwh_before", "kwh_after"
            )
        )

    unchanged_rows = [(file_id, 1, 1, 1.0, 1.0) for file_id in (9, 11, 13)]
    assert_same_rows(
        run_backfill(), [*unchanged_rows, (40, 1, 0, 1.0, 0.0), (32, 1, 2, 1.0, 4.0)]
    )
    assert_same_rows(
        run_backfill(), [*unchanged_rows, (40, 0, 0, 0.0, 0.0), (32, 2, 2, 4.0, 4.0)]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{out_dir}/settled_feeds/{feed}/quarantine").select(
            "file_id"
        )
    ) == [(40,)]
    reloaded_rows = jobs.reload_settled_days(spark, data_dir, feed=feed).collect()
    assert {row.file_id for row in reloaded_rows} == {29, 40, 11, 12, 13}


def test_settled_date_range_excludes_days_starting_less_than_eight_days_ago():
    as_of = at("2021-11-20 10:00")
    assert get_settled_date_range(as_of) == (on("2021-11-09"), on("2021-11-12"))
    assert get_settled_date_range(as_of, on("2021-11-01"), on("2021-11-30")) == (
        on("2021-11-01"),
        on("2021-11-13"),
    )
    assert get_settled_date_range(at("2021-11-20 00:00"), on("2021-11-01")) == (
        on("2021-11-01"),
        on("2021-11-12"),
    )
    assert get_settled_date_range(as_of, on("2021-11-01"), on("2021-11-03")) == (
        on("2021-11-01"),
        on("2021-11-03"),
    )


def test_daily_reloads_replace_settled_days_and_keep_earlier_reloads(
    spark, data_dir, out_dir
):
    files = [
        response(100 * fetch_no + day, result(str(fetch_no), day), day=day)
        for fetch_no in (1, 2, 3)
        for day in range(8, 14)
    ]
    append_input_rows(data_dir, "source_files", files)

    def reload_daily_totals(**options) -> list[float]:
        return [
            row[-1]
            for row in sorted(
                to_sorted_rows(
                    jobs.reload_settled_days(spark, data_dir, out_dir, **options)
                )
            )
        ]

    assert reload_daily_totals() == reload_daily_totals() == [1, 3, 3, 3, 1, 1]
    assert reload_daily_totals(as_of=at("2021-11-21 10:00")) == [1, 3, 3, 3, 3, 1]


def test_reload_keeps_settled_day_when_only_new_response_from_source_is_malformed(
    spark, data_dir, out_dir
):
    append_input_rows(
        data_dir,
        "source_files",
        [response(n, result(str(n), 10), day=10, source=n) for n in (1, 2)],
    )
    jobs.reload_settled_days(spark, data_dir, out_dir)
    new_files = [
        response(3, result("3", 10), day=10),
        response(4, day=10, source=2, file_text="{"),
    ]
    append_input_rows(f"{data_dir}-later", "source_files", new_files)
    reloaded_df = jobs.reload_settled_days(spark, f"{data_dir}-later", out_dir)
    assert_same_rows(reloaded_df.select("source_id", "total_qnt"), [(1, 3.0), (2, 2.0)])


def test_reconciliation_counts_each_timestamp_once_for_days_in_feed(spark, data_dir):
    feed_values_by_minute = {"00": ["1", "2.0004"], "15": ["5"], "30": ["1"]}
    results = [
        result(v, UTC_HOUR_TEXT_FULL=f"2021.11.01 00:{minute}:00")
        for minute, values in feed_values_by_minute.items()
        for v in values
    ]
    append_input_rows(data_dir, "source_files", [response(1, *results)])
    stored_quantities = {
        "01 00:00": 3.0,
        "01 00:15": 5.001,
        "01 00:30": None,
        "01 00:45": 1.0,
        "02 00:00": 1.0,
    }
    readings = [
        {"timestamp_utc": f"2021-11-{ts}", "qnt": qnt}
        for ts, qnt in stored_quantities.items()
    ]
    append_input_rows(
        data_dir,
        "meter_readings",
        [*readings, {**readings[0], "gsrn": "008"}],
        dataset="plant",
        gsrn="007",
    )
    assert_same_rows(
        jobs.plant_feed_reconciliation(spark, data_dir),
        [("007", on("2021-11-01"), 1, 1, 1, 1)],
    )


def test_audit_distinguishes_missing_from_stale_days(spark, data_dir):
    fresh_files = [response(1, file_text="{"), response(2, result("1"), result("n/a"))]
    stale_files = [response(3, result("1"), day=2), response(4, day=2)]
    append_input_rows(
        data_dir,
        "source_files",
        [
            *fresh_files,
            *stale_files,
            response(5, day=3, file_text=None),
            response(6, feed="sf6"),
        ],
    )
    audit_df = jobs.feed_delivery_audit(spark, data_dir, as_of=at("2021-11-04")).drop(
        "feed", "source_id", "data_day"
    )
    assert_same_rows(
        audit_df,
        [
            (2, 1, 0, 2, 2, "ok"),
            (2, 0, 1, 3, 1, "stale"),
            (1, 1, 0, None, None, "missing"),
        ],
    )


def test_audit_reports_unfetched_days_as_missing(spark, data_dir):
    append_input_rows(
        data_dir,
        "source_files",
        [response(1, result("1")), response(2, result("1"), day=3)],
    )
    audit_df = jobs.feed_delivery_audit(spark, data_dir, as_of=at("2021-11-05 10:00"))
    expected = [(1, 1, "ok"), (2, 0, "missing"), (3, 1, "ok"), (4, 0, "missing")]
    assert_same_rows(
        audit_df.selectExpr("day(data_day)", "n_fetches", "status"), expected
    )
