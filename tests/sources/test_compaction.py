from collections import Counter
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    append_input_rows,
    create_df,
    interrupted_after,
    on,
)
from wattloom import jobs
from wattloom.sources.compaction import append_to_log, compact
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import StateFile
from wattloom.sources.quarantine import write_quarantine

SCHEMA = "since date, id int"
JULY, AUGUST = on("2021-07-01"), on("2021-08-01")


def count_files_per_partition(path: str) -> list[int]:
    return [
        count
        for _, count in sorted(
            Counter(str(Path(name).parent) for name in list_data_files(path)).items()
        )
    ]


@pytest.fixture
def table(spark, out_dir) -> Dataset:
    df = create_df(spark, SCHEMA, [(JULY, 1)] * 50 + [(AUGUST, 2)])
    table = Dataset(out_dir, df.schema, "since", Resolution.MONTH)
    for _ in range(3):
        table.append(df)
    return table


def test_range_compaction_respects_rows_per_file_and_skips_compacted_partitions(
    spark, table
):
    report_df = jobs.compact_store(
        spark, table.path, end=at("2021-08-01"), rows_per_file=100
    )
    assert_same_rows(report_df, [(["2021", "07"], at("2021-07-01"), 150, 3, 2)])
    assert_same_rows(table.read(spark), [(JULY, 1)] * 150 + [(AUGUST, 2)] * 3)
    assert count_files_per_partition(table.path) == [2, 3]

    july_files = {
        name: mtime
        for name, mtime in list_data_files(table.path).items()
        if "month=07" in name
    }
    compact(spark, table, rows_per_file=100)
    assert (
        count_files_per_partition(table.path) == [2, 1]
        and july_files.items() <= list_data_files(table.path).items()
    )
    assert table.draft(spark)[0].read(spark).count() == 0


@pytest.mark.parametrize("id_type", ["int", "bigint"])
def test_interrupted_compaction_with_stale_schema_preserves_all_rows_and_columns(
    spark, table, id_type
):
    evolved_df = create_df(
        spark, f"since date, id {id_type}, note string", [(JULY, 3, "added")]
    )
    Dataset(table.path, evolved_df.schema, "since", Resolution.MONTH).append(evolved_df)
    expected = [(JULY, 1, None)] * 150 + [(AUGUST, 2, None)] * 3 + [(JULY, 3, "added")]
    with interrupted_after(StateFile, "save"):
        compact(spark, table)
    # Simulate an interruption after some of the old files were already deleted.
    Path(table.path, min(list_data_files(table.path))).unlink()
    assert_same_rows(Dataset.open(spark, table.path).read(spark), expected)

    jobs.compact_store(spark, table.path)
    assert_same_rows(Dataset.open(spark, table.path).read(spark), expected)
    assert count_files_per_partition(table.path) == [1, 1]


@pytest.mark.parametrize("folders", [[], ["since"]])
def test_compacting_external_dataset_preserves_all_columns(spark, out_dir, folders):
    create_df(spark, SCHEMA, [(JULY, 1), (None, 2)]).write.parquet(
        out_dir, "append", folders
    )
    create_df(
        spark, "since date, note string", [(JULY, "a"), (None, "b")]
    ).write.parquet(out_dir, "append", folders)
    expected = (
        spark.read.parquet(out_dir, mergeSchema=True)
        .select("since", "id", "note")
        .toArrow()
    )
    assert {
        row.files_after for row in jobs.compact_store(spark, out_dir).collect()
    } == {1}
    assert_same_rows(
        spark.read.parquet(out_dir).select("since", "id", "note"), expected
    )
    assert Dataset.open(spark, out_dir) is None


def test_refile_job_compacts_incrementally_and_still_deduplicates(
    spark, data_dir, out_dir
):
    for ids in ([1], [2], [3], [1, 4]):
        append_input_rows(
            data_dir,
            "telemetry",
            [{"id": row_id} for row_id in ids],
            ts="2021-11-01",
            inserted_at="2021-11-02",
        )
    stored_df = jobs.refile_telemetry_by_event_time(
        spark, data_dir, out_dir, bytes_per_batch=1, spare_files=1
    )
    assert_same_rows(stored_df.select("id"), [(1,), (2,), (3,), (4,)])
    assert count_files_per_partition(f"{out_dir}/telemetry_by_day/records") == [2]


@pytest.mark.parametrize("resolution", [Resolution.NONE, Resolution.MONTH])
def test_append_to_log_recovers_from_interrupted_compaction(spark, out_dir, resolution):
    df = create_df(spark, SCHEMA, [(JULY, 1)])
    log = Dataset(f"{out_dir}/log", df.schema, "since", resolution)
    append_to_log(log, df)
    with interrupted_after(StateFile, "save"):
        append_to_log(log, df, spare_files=0)
    append_to_log(log, df, spare_files=0)
    assert_same_rows(log.read(spark), [(JULY, 1)] * 3)
    assert count_files_per_partition(log.path) == [1]


def test_hourly_statistics_apply_corrections_from_compacted_log(
    spark, data_dir, out_dir
):
    for sample_id, (minute, reading) in enumerate([(1, 1.0), (2, 5.0), (1, 3.0)]):
        sample = {"id": sample_id, "ts": f"2021-11-01T06:0{minute}", "reading": reading}
        append_input_rows(
            data_dir, "telemetry", [sample], tag="a", inserted_at="2021-11-02"
        )
    hourly_df = jobs.stream_telemetry_hours(
        spark, data_dir, out_dir, files_per_batch=1, spare_files=0
    )
    assert_same_rows(hourly_df, [("a", at("2021-11-01T06:00"), 2, 4.0, 3.0, 5.0)])
    assert count_files_per_partition(f"{out_dir}/telemetry_hours/samples") == [1]


def test_quarantine_is_deduplicated_and_compacted_across_batches(spark, out_dir):
    for ids in ([1], [2], [1, 3]):
        write_quarantine(
            out_dir,
            create_df(spark, SCHEMA, [(JULY, row_id) for row_id in ids]),
            "since",
            spare_files=1,
        )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/quarantine").select("id"), [(1,), (2,), (3,)]
    )
    assert count_files_per_partition(f"{out_dir}/quarantine") == [1]


def test_nominations_are_matched_from_compacted_versions(spark, data_dir, out_dir):
    defaults = {
        "gasday": "2021-11-01T00:00:00",
        "point_code": "hub",
        "player_code": "a",
        "arrived_at": "2021-11-02",
    }
    for i, dataset in enumerate(["nomination", "allocation", "allocation"]):
        record = {
            "file_id": i,
            "dataset": dataset,
            "quantity_kwh": i,
            "rev_date": f"2021-11-01T0{i}:00",
        }
        append_input_rows(data_dir, "gas_records", [record], **defaults)
    matches_df = jobs.stream_nomination_matches(
        spark, data_dir, out_dir, files_per_batch=1, spare_files=0
    )
    assert_same_rows(matches_df.select("deviation_kwh"), [(1,), (2,)])
    assert [
        count_files_per_partition(f"{out_dir}/nomination_matches/{name}")
        for name in ("versions", "records")
    ] == [[1], [1]]


def test_unpacked_files_stay_compacted_across_runs(spark, data_dir, out_dir):
    defaults = {"feed": "scada_csv", "source_id": 1, "arrived_at": "2021-11-01"}
    for file_id in range(2):
        append_input_rows(
            data_dir,
            "source_files",
            [{"file_id": file_id, "file_bytes": b"a;b\nc;d"}],
            **defaults,
        )
        processed_df = jobs.transform_landed_binary_files(
            spark, data_dir, out_dir, spare_files=0
        )
    assert_same_rows(processed_df.select("file_id", "n_lines"), [(0, 2), (1, 2)])
    assert spark.read.parquet(f"{out_dir}/unpacked_files/records").count() == 4
    assert [
        count_files_per_partition(f"{out_dir}/unpacked_files/{name}")
        for name in ("files", "records")
    ] == [[1], [1]]
