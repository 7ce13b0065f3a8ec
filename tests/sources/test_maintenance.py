from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    interrupted_after,
    on,
    to_sorted_rows,
    rows_written,
)
from wattloom.session import temporary_settings
from wattloom.sources import maintenance
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import StateFile

SCHEMA = "since date, id int, note string"
JULY = on("2021-07-01")
AUGUST = on("2021-08-01")
SEPTEMBER = on("2021-09-01")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(rows, out_dir) -> Dataset:
    return Dataset(out_dir, rows().schema, "since", Resolution.MONTH)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_merge_unique_appends_each_new_record_once(spark, table, rows, broadcast_limit):
    a = (JULY, 1, "a")
    b = (JULY, None, None)
    c = (JULY, 1, "A")
    late_row = (on("2009-01-01"), 1, "a")
    null_date_row = (None, 2, "x")
    table.append(rows(a, a, b, null_date_row))
    initial_files = list_data_files(table.path)

    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        maintenance.merge_unique(table, rows(b, c, c, late_row, null_date_row))
    assert_same_rows(table.read(spark), [a, a, b, c, late_row, null_date_row])
    files_after_merge = list_data_files(table.path)
    assert initial_files.items() <= files_after_merge.items()

    maintenance.merge_unique(table, rows(b, c, c, late_row))
    maintenance.merge_unique(table, rows())
    assert list_data_files(table.path) == files_after_merge


def test_merge_unique_does_not_commit_stale_task_output(spark, table, rows):
    record = (JULY, 1, "a")
    replace(
        table, path=f"{table.path}/_temporary/0/task_202111201000_0001_m_000000"
    ).append(rows(record))
    maintenance.merge_unique(table, rows(record))
    assert_same_rows(table.read(spark), [record])


def test_merge_unique_supports_snapshots(spark, rows, out_dir):
    snapshot = Dataset(out_dir, rows().schema)
    for note in "aba":
        maintenance.merge_unique(snapshot, rows((JULY, 1, note)))
    assert_same_rows(snapshot.read(spark), [(JULY, 1, "a"), (JULY, 1, "b")])


def test_append_new_skips_existing_keys(spark, table, rows):
    maintenance.append_new(table, rows((JULY, 1, "first")), ["id"])
    maintenance.append_new(table, rows((JULY, 1, "again"), (JULY, 2, "first")), ["id"])
    assert_same_rows(table.read(spark), [(JULY, 1, "first"), (JULY, 2, "first")])


def test_interrupted_partition_rewrite_stays_readable_and_is_completed_by_next_write(
    spark, table, rows
):
    table.append(rows((JULY, 1, "kept"), (JULY, 2, "a")))
    replacement_df = rows((JULY, 2, "b"))
    with interrupted_after(StateFile, "save"):
        maintenance.overwrite_groups(table, replacement_df, replacement_df.drop("note"))
    # Simulate the worst-case failure: the old files are deleted but the new ones are not yet in place.
    for name in list_data_files(table.path):
        Path(table.path, name).unlink()
    assert_same_rows(table.read(spark), [(JULY, 1, "kept"), (JULY, 2, "b")])

    maintenance.merge_unique(table, rows((AUGUST, 3, "c")))
    stored_df = spark.read.parquet(table.path).drop("year", "month")
    assert_same_rows(stored_df, [(JULY, 1, "kept"), (JULY, 2, "b"), (AUGUST, 3, "c")])


def test_overwrite_groups_deletes_groups_without_replacement_rows(spark, table, rows):
    table.append(
        rows((JULY, 1, "old"), (JULY, 2, "other"), (AUGUST, 1, "old"), (None, 1, "old"))
    )
    groups_df = create_df(
        spark, "since date, id int", [(JULY, 1), (AUGUST, 1), (SEPTEMBER, 1), (None, 1)]
    )
    maintenance.overwrite_groups(table, rows((JULY, 1, "new")), groups_df)
    assert_same_rows(table.read(spark), [(JULY, 1, "new"), (JULY, 2, "other")])


def test_overwrite_of_new_group_or_range_writes_only_new_rows(spark, table, rows):
    existing_rows = [(JULY, row_id, "other") for row_id in range(2, 500)]
    table.append(rows(*existing_rows))
    initial_files = list_data_files(table.path)
    new_rows = [(JULY, 1, "a"), (AUGUST, None, "a")]
    next_day = on("2021-07-02")
    with rows_written(table.path) as written_counts:
        maintenance.overwrite_groups(
            table, rows(*new_rows), rows(*new_rows).drop("note")
        )
        maintenance.overwrite_range(table, rows((next_day, 1, "b")), next_day, AUGUST)
    assert (
        sum(written_counts) == 3
        and initial_files.items() <= list_data_files(table.path).items()
    )
    assert_same_rows(table.read(spark), [*existing_rows, *new_rows, (next_day, 1, "b")])


@pytest.mark.parametrize(
    ("owner", "step"),
    [(StateFile, "save"), (Dataset, "replace_partitions"), (Dataset, "append")],
)
def test_overwrite_groups_recovers_from_interrupted_rewrite_and_append(
    spark, table, rows, owner, step
):
    unchanged_rows = [(JULY, 2, "kept"), (AUGUST, 2, "kept")]
    new_rows = [(month, 1, "new") for month in (JULY, AUGUST, None)]
    table.append(rows(*unchanged_rows, (JULY, 1, "old")))
    with interrupted_after(owner, step):
        maintenance.overwrite_groups(
            table, rows(*new_rows), rows(*new_rows).drop("note")
        )
    assert set(unchanged_rows) <= set(to_sorted_rows(table.read(spark)))
    maintenance.overwrite_groups(table, rows(*new_rows), rows(*new_rows).drop("note"))
    assert_same_rows(
        spark.read.parquet(table.path).drop("year", "month"), unchanged_rows + new_rows
    )


def test_overwrite_groups_limits_file_count_across_incremental_writes(
    spark, table, rows
):
    groups = [(JULY, row_id, "a") for row_id in range(4)]
    for group in groups:
        maintenance.overwrite_groups(
            table, rows(group), rows(group).drop("note"), spare_files=1
        )
        assert len(list_data_files(table.path)) <= 2
    assert_same_rows(table.read(spark), groups)


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_delete_range_reports_deleted_ids_and_removes_empty_partitions(
    spark, table, rows, session_mode
):
    retained_rows = [(JULY, 1, "a"), (SEPTEMBER, 5, "a"), (None, 6, "a")]
    table.append(
        rows(
            *retained_rows,
            (on("2021-07-31"), 2, "a"),
            (AUGUST, 3, "a"),
            (AUGUST, 4, None),
        )
    )
    september_files = {
        name: mtime
        for name, mtime in list_data_files(table.path).items()
        if "month=09" in name
    }

    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": session_mode}
    ):
        deletion = maintenance.delete_range(
            spark, table, on("2021-07-31"), SEPTEMBER, "id"
        )
    assert (deletion.count, to_sorted_rows(deletion.ids)) == (3, [(2,), (3,), (4,)])
    assert_same_rows(table.read(spark), retained_rows)
    assert not Path(table.path, "year=2021/month=08").exists()
    assert september_files.items() <= list_data_files(table.path).items()
    assert (
        maintenance.delete_range(spark, table, on("2021-07-31"), SEPTEMBER, "id").count
        == 0
    )


def test_load_once_reloads_only_after_interruption(spark, table, rows):
    with interrupted_after(Dataset, "replace_partitions"):
        maintenance.load_once(table, rows((JULY, 1, "a")))
    maintenance.load_once(table, rows((JULY, 1, "a"), (AUGUST, 2, "a")))
    maintenance.load_once(table, rows((JULY, 9, "too late")))
    assert_same_rows(table.read(spark), [(JULY, 1, "a"), (AUGUST, 2, "a")])
