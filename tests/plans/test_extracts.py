from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    interrupted_after,
    to_sorted_rows,
)
from wattloom.plans.ingestion import sql
from wattloom.sources.cursors import (
    IdExtract,
    Months,
    TimeExtract,
    extract_by_id,
    extract_by_time,
)
from wattloom.sources.dataset import Dataset
from wattloom.sources.filesystem import StateFile

START, SPAN = 3_089_000_000, 1_000_000


def test_id_extract_picks_up_new_rows_in_partially_filled_range(spark, out_dir):
    extract = IdExtract("id", 0, 10)
    extract_by_id(spark.range(1, 14), extract, out_dir)
    assert to_sorted_rows(
        extract_by_id(spark.range(1, 25), extract, out_dir).read(spark).select("id")
    ) == to_sorted_rows(spark.range(1, 25))


def test_id_extract_is_incremental_and_retries_interrupted_run_with_original_bounds(
    spark, out_dir
):
    extract = IdExtract("id", 0, 10)
    dataset = extract_by_id(spark.range(1, 14), extract, out_dir)
    files_before = list_data_files(dataset.path)
    for target_class, method_name in (
        (StateFile, "save"),
        (Dataset, "replace_partitions"),
    ):
        with interrupted_after(target_class, method_name):
            extract_by_id(spark.range(1, 36), extract, out_dir)
    for last_id in (40, 44):
        extract_by_id(spark.range(1, 45), extract, out_dir, max_ranges=1)
        assert_same_rows(dataset.read(spark).select("id"), spark.range(1, last_id + 1))
    assert files_before.items() <= list_data_files(dataset.path).items()
    assert to_sorted_rows(dataset.read(spark).groupBy("landed_after").min("id")) == [
        (0, 1),
        (13, 14),
        (35, 36),
        (40, 41),
    ]


def test_id_extract_respects_records_per_file_limit(spark, out_dir):
    dataset = extract_by_id(
        spark.range(1, 201), IdExtract("id", 0, 1000, records_per_file=7), out_dir
    )
    record_counts = [
        len(Path(dataset.path, name).read_text().splitlines())
        for name in list_data_files(dataset.path)
    ]
    assert (max(record_counts), sum(record_counts)) == (7, 200)


def test_time_extract_applies_delay_and_resumes_from_cursor(spark, out_dir):
    timestamps = [
        None,
        "2020-12-31 23:59",
        "2021-01-01",
        "2021-01-03",
        "2021-01-04 09:44:59.5",
        "2021-01-04 09:45",
    ]
    source_df = create_df(spark, "ts timestamp_ntz", [(ts,) for ts in timestamps])
    extract = TimeExtract(
        "ts", at("2021-01-01"), timedelta(days=2), delay=timedelta(minutes=15)
    )
    initial_rows = [
        ("2021-01-01", "2021-01-01", "2021-01-03"),
        *((ts, "2021-01-03", timestamps[5]) for ts in timestamps[3:5]),
    ]
    final_rows = [*initial_rows, (timestamps[5], timestamps[5], "2021-01-04 10:45")]
    for as_of, expected in (
        ("2021-01-04 10:00", initial_rows),
        ("2021-01-02", initial_rows),
        ("2021-01-04 11:00", final_rows),
    ):
        dataset = extract_by_time(source_df, extract, out_dir, at(as_of))
        assert_same_rows(dataset.read(spark), [tuple(map(at, row)) for row in expected])


def test_adding_months_keeps_clamped_day_of_month():
    assert datetime(2014, 12, 30) + Months(1) == datetime(2015, 1, 30)
    assert datetime(2015, 1, 30) + Months(1) + Months(1) == datetime(2015, 3, 28)


def test_time_extract_supports_multi_month_ranges(spark, out_dir):
    timestamps = [
        "2020-12-31 06:00",
        "2021-02-28 05:59",
        "2021-02-28 06:00",
        "2021-03-31",
        "2021-04-28 06:00",
    ]
    extract = TimeExtract("ts", at(timestamps[0]), Months(2))
    dataset = extract_by_time(
        create_df(spark, "ts timestamp_ntz", [(ts,) for ts in timestamps]),
        extract,
        out_dir,
        at("2021-05-01"),
    )
    range_starts = [
        timestamps[0],
        timestamps[0],
        timestamps[2],
        timestamps[2],
        timestamps[4],
    ]
    assert_same_rows(
        dataset.read(spark).select("ts", "range_start"),
        zip(map(at, timestamps), map(at, range_starts)),
    )
