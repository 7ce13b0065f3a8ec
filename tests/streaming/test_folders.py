"""Tests for listing, batching and replaying files in a landing directory. All corrupt files here are synthetic."""

import os
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest

from tests.support import (
    SimulatedInterrupt,
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    interrupted_after,
    to_sorted_rows,
)
from wattloom import jobs
from wattloom.sources import listing
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.landing import read_landed_records
from wattloom.sources.listing import list_files
from wattloom.streaming import refile
from wattloom.streaming.folders import process_new_files, assign_batch_numbers

PARTITION_OPTIONS = {
    "time_key": "at",
    "time_format": "yyyy-MM-dd",
    "resolution": Resolution.YEAR,
}


def write_landing_file(
    root: str, name: str, text: str, mtime: int = 1_615_689_000
) -> None:
    path = Path(root, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, "utf-8")
    os.utime(path, (mtime, mtime))


def test_list_files_covers_directory_tree_with_each_listing_strategy(spark, data_dir):
    names = [
        "top.json",
        "a/empty.json",
        *(f"a/b={i}/c d/{j}/æ.json" for i in range(4) for j in range(3)),
    ]
    for name in [
        *names,
        "_SUCCESS",
        ".draft/x.json",
        "a/_temporary/x.json",
        "a/x.json._COPYING_",
    ]:
        write_landing_file(data_dir, name, "" if "empty" in name else "[]")
    expected = [
        (f"file:{data_dir}/{name}", 0 if "empty" in name else 2, at("2021-03-14 02:30"))
        for name in names
    ]
    assert_same_rows(list_files(spark, data_dir, folders_per_step=3), expected)

    with mock.patch.object(listing, "fs") as mock_fs:
        mock_fs.FileSystem.from_uri.side_effect = pa.ArrowInvalid("unknown file system")
        assert_same_rows(
            list_files(spark, data_dir), [row for row in expected if row[1]]
        )
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{data_dir}-missing")


def test_batches_respect_file_and_byte_limits_and_end_at_oversized_file(spark):
    files_df = create_df(
        spark, "id int, n_bytes long", enumerate([1, 1, 1, 1, 500, 60, 60, 0, 1])
    )
    batched_df = assign_batch_numbers(
        files_df, ["id"], files_per_batch=3, bytes_per_batch=100
    )
    batches = (
        batched_df.groupBy("batch_no")
        .agg({"id": "collect_list"})
        .orderBy("batch_no")
        .collect()
    )
    assert [sorted(ids) for _, ids in batches] == [[0, 1, 2], [3, 4], [5], [6], [7, 8]]


def test_process_new_files_resumes_after_interruption_and_queues_only_new_files(
    spark, data_dir, out_dir
):
    batches = []

    def process_batch(files_df) -> None:
        batches.append(
            [Path(path).name for (path,) in to_sorted_rows(files_df.select("path"))]
        )
        if len(batches) == 2:
            raise SimulatedInterrupt("the job was interrupted")

    for index, name in enumerate("abcde"):
        write_landing_file(data_dir, f"hour=07/{name}", "[]", 1_600_000_000 + index)
    with pytest.raises(Exception, match="the job was interrupted"):
        process_new_files(spark, data_dir, out_dir, process_batch, files_per_batch=2)
    write_landing_file(data_dir, "hour=01/late", "", 1_000_000_000)
    for _ in range(2):
        process_new_files(spark, data_dir, out_dir, process_batch, files_per_batch=2)
    assert batches == [["a", "b"], ["c", "d"], ["c", "d"], ["e"], ["late"]]
    # The stream only has to track the last run's queue, not the full file history.
    assert (
        len(list_data_files(f"{out_dir}/queue")) == 1
        and spark.read.parquet(f"{out_dir}/seen_files").count() == 6
    )


def test_replay_ingests_resent_files_for_its_hour_without_affecting_scheduled_runs(
    spark, data_dir, out_dir
):
    hour_6_dir, hour_7_dir = (
        f"year=2021/month=11/day=01/hour={hour:02}" for hour in (6, 7)
    )
    original, resent, other_hour, unseen = (
        f'{{"at":"{year}-01-01"}}' for year in range(2018, 2022)
    )
    for name, text in {
        f"{hour_6_dir}/a": f"[{original}]",
        f"{hour_6_dir}/b": "[]",
        f"{hour_7_dir}/c": "",
        f"{hour_7_dir}/d": "[]",
    }.items():
        write_landing_file(data_dir, name, text)
    jobs.refile_json_folder(spark, data_dir, out_dir, **PARTITION_OPTIONS)
    records_path = f"{out_dir}/landed_events/records"
    initial_files = list_data_files(records_path)

    resent_files = {
        f"{hour_6_dir}/a": f"[{resent},{resent}]",
        f"{hour_6_dir}/b": "[",
        f"{hour_6_dir}/e": f"[{unseen}]",
        f"{hour_7_dir}/d": f"[{other_hour}]",
    }
    for name, text in resent_files.items():
        write_landing_file(data_dir, name, text)

    def replay(hour: str):
        return jobs.replay_json_hour(
            spark, data_dir, out_dir, **PARTITION_OPTIONS, hour=hour
        ).drop("event_time")

    assert_same_rows(replay("2021-11-01T05"), [(original, False)])
    assert_same_rows(
        replay("2021-11-01T06"), [(original, False), (resent, True), (unseen, True)]
    )
    files_after_replay = list_data_files(records_path)
    assert_same_rows(
        replay("2021-11-01T06"), [(original, False), (resent, False), (unseen, False)]
    )
    assert (
        jobs.refile_json_folder(spark, data_dir, out_dir, **PARTITION_OPTIONS).count()
        == 3
    )
    assert (
        initial_files.items()
        <= files_after_replay.items()
        == list_data_files(records_path).items()
    )
    quarantine_df = spark.read.parquet(f"{out_dir}/landed_events/quarantine")
    assert_same_rows(
        quarantine_df.selectExpr("right(path, 1)", "broken_text"),
        [("b", "["), ("c", "")],
    )


def test_backlog_is_read_in_batches_and_merged_once_despite_interruption(
    spark, data_dir, out_dir
):
    records = [f'{{"at":"2021-01-01","n":{index}}}' for index in range(3)]
    for index, record in enumerate(records):
        write_landing_file(data_dir, str(index), f"[{records[0]},{record}]")
    with mock.patch.object(
        refile, "merge_unique", wraps=refile.merge_unique
    ) as merge_spy:
        with interrupted_after(Dataset, "append", calls=2):
            jobs.refile_json_folder(
                spark, data_dir, out_dir, **PARTITION_OPTIONS, files_per_batch=1
            )
        # The first batch is already committed, so its file is not read again.
        write_landing_file(data_dir, "0", '[{"at":"2020-01-01"}]')
        stored_df = jobs.refile_json_folder(
            spark, data_dir, out_dir, **PARTITION_OPTIONS, files_per_batch=1
        )
    assert_same_rows(stored_df.select("record"), zip(records))
    assert merge_spy.call_count == 1


def test_skips_file_deleted_after_listing(spark, data_dir):
    write_landing_file(data_dir, "kept", "[1]")
    listing_rows = [
        (f"file:{data_dir}/{name}", 3, "2021-01-01") for name in ("kept", "gone")
    ]
    records_df = read_landed_records(
        create_df(spark, listing.LISTING_SCHEMA, listing_rows)
    )
    assert_same_rows(
        records_df.select("path", "record_no"), [(f"file:{data_dir}/kept", 1)]
    )
