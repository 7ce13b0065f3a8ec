import random
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.types import StructType

from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    create_df,
    interrupted_after,
    on,
    get_physical_plan,
    rows_written,
)
from wattloom import jobs
from wattloom.sources import upserts
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import StateFile
from wattloom.sources.upserts import CompactionPolicy, UpsertTable

SCHEMA = "since date, id int, version int, note string"
JULY = on("2021-07-01")
AUGUST = on("2021-08-01")
SEPTEMBER = on("2021-09-01")


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def table(out_dir) -> UpsertTable:
    monthly_dataset = Dataset(
        f"{out_dir}/table", StructType.fromDDL(SCHEMA), "since", Resolution.MONTH
    )
    return UpsertTable(monthly_dataset, ["since", "id"], ["version"])


def test_upsert_keeps_highest_version_and_writes_only_batch_rows(
    spark, table, rows, out_dir
):
    table.upsert(
        rows(
            (JULY, 1, 2, "b"),
            (JULY, 2, 2, "b"),
            (JULY, 2, None, "x"),
            (AUGUST, 3, 2, "b"),
        )
    )
    initial_files = list_data_files(out_dir)
    with rows_written(out_dir) as written_counts:
        table.upsert(
            rows((JULY, 1, 1, "late"), (JULY, 2, 3, "c"), (SEPTEMBER, 4, 1, "a"))
        )
    assert (
        sum(written_counts) == 3
        and initial_files.items() <= list_data_files(out_dir).items()
    )

    expected = [
        (JULY, 1, 2, "b"),
        (JULY, 2, 3, "c"),
        (AUGUST, 3, 2, "b"),
        (SEPTEMBER, 4, 1, "a"),
    ]
    assert_same_rows(table.read(spark), expected)
    with mock.patch.object(upserts, "MAX_BROADCAST_KEYS", 1):
        assert "Broadcast" not in get_physical_plan(table.read(spark))
        assert_same_rows(table.read(spark), expected)
    assert "Exchange" not in get_physical_plan(table.read(spark, start=AUGUST))

    table.fold(spark)
    assert_same_rows(
        spark.read.parquet(table.base.path).drop("year", "month"), expected
    )
    assert (
        "Exchange" not in get_physical_plan(table.read(spark))
        and list_data_files(table.changes.path) == {}
    )
    assert {
        name: mtime for name, mtime in initial_files.items() if "month=08" in name
    }.items() <= list_data_files(out_dir).items()


@pytest.mark.parametrize("resolution", [Resolution.NONE, Resolution.MONTH])
def test_random_upserts_with_compaction_match_reference_dict(
    spark, table, rows, resolution
):
    table = replace(
        table,
        base=replace(table.base, resolution=resolution),
        schedule=CompactionPolicy(max_files=1),
    )
    rng, expected_by_key = random.Random(3), {}
    for _ in range(4):
        keys = [
            (rng.choice([JULY, AUGUST, None]), rng.choice([1, 2, 3, None]))
            for _ in range(12)
        ]
        batch = [(*key, rng.randrange(9), rng.choice("ab")) for key in keys]
        for row in batch:
            expected_by_key[row[:2]] = max(
                expected_by_key.get(row[:2], row),
                row,
                key=lambda candidate: candidate[2:],
            )
        table.upsert(rows(*batch))
        assert_same_rows(table.read(spark), expected_by_key.values())
    assert table.changes.read(spark).count() <= 12


def test_small_changes_are_compacted_without_rewriting_large_base(spark, table, rows):
    table = replace(table, schedule=CompactionPolicy(max_files=2))
    table.upsert(
        rows(*((JULY, row_id, 0, str(hash((row_id,)))) for row_id in range(20_000)))
    )
    base_files = list_data_files(table.base.path)
    for version in (1, 3, 2):
        table.upsert(rows((JULY, 7, version, "changed")))
    assert (
        list_data_files(table.base.path) == base_files
        and len(list_data_files(table.changes.path)) == 1
    )
    assert_same_rows(table.read(spark).filter("version > 0"), [(JULY, 7, 3, "changed")])
    assert table.read(spark).count() == 20_000


def test_compaction_recovers_from_interruption_at_any_step(spark, table, rows):
    expected = [(JULY, 1, 1, "kept"), (JULY, 2, 2, "new")]
    table.upsert(rows(expected[0], (JULY, 2, 1, "old")))
    table.upsert(rows(expected[1]))
    for owner, step in (
        (Dataset, "overwrite"),
        (StateFile, "save"),
        (upserts, "rewrite_partitions"),
    ):
        with interrupted_after(owner, step):
            table.fold(spark)
        if owner is StateFile:
            # Simulate the worst-case failure: the old files are deleted but the new ones are not yet in place.
            for name in list_data_files(table.base.path):
                Path(table.base.path, name).unlink()
        assert_same_rows(table.read(spark), expected)
    table.fold(spark)
    assert_same_rows(table.base.read(spark), expected)


def test_keys_must_include_partition_column(table):
    with pytest.raises(ValueError, match="could move between folders"):
        replace(table, keys=["id"])


def test_compaction_rewrites_only_partitions_with_updated_rows(
    spark, table, rows, out_dir
):
    table.upsert(rows((JULY, 1, 1, "a"), (JULY, 2, 1, "a"), (AUGUST, 1, 1, "a")))
    table.upsert(rows((JULY, 3, 1, "new"), (AUGUST, 1, 2, "revised")))
    table.upsert(rows((JULY, 3, 2, "newer")))
    july_files = {
        name: mtime
        for name, mtime in list_data_files(table.base.path).items()
        if "month=07" in name
    }
    with rows_written(out_dir) as written_counts:
        table.fold(spark)
    # July's new key is written once. August's row is written twice: to staging and then to its partition.
    assert (
        sum(written_counts) == 3
        and july_files.items() <= list_data_files(table.base.path).items()
    )
    expected = [
        (JULY, 1, 1, "a"),
        (JULY, 2, 1, "a"),
        (JULY, 3, 2, "newer"),
        (AUGUST, 1, 2, "revised"),
    ]
    assert_same_rows(table.base.read(spark), expected)


@pytest.mark.parametrize("resolution", [Resolution.NONE, Resolution.MONTH])
def test_compaction_interrupted_after_appending_new_keys_creates_no_duplicates(
    spark, table, rows, resolution
):
    table = replace(table, base=replace(table.base, resolution=resolution))
    expected = [(JULY, 1, 1, "a")]
    table.upsert(rows(*expected))
    table.upsert(rows((JULY, 2, 1, "b")))
    with interrupted_after(Dataset, "append"):
        table.fold(spark)
    assert_same_rows(table.read(spark), [*expected, (JULY, 2, 1, "b")])
    table.upsert(rows((JULY, 2, 2, "c")))
    table.fold(spark)
    assert_same_rows(table.base.read(spark), [*expected, (JULY, 2, 2, "c")])


def test_delivery_and_compaction_by_path_include_pending_rows_and_new_columns(
    spark, table, rows
):
    table.upsert(
        rows((JULY, 1, 1, "old"), (JULY, 2, 1, "kept"), (SEPTEMBER, 1, 1, "old"))
    )
    evolved_df = create_df(
        spark,
        f"{SCHEMA}, quality string",
        [(JULY, 1, 2, "new", "good"), (SEPTEMBER, 1, 2, "new", None)],
    )
    replace(table, base=replace(table.base, schema=evolved_df.schema)).upsert(
        evolved_df
    )
    july_rows = [(JULY, 1, 2, "new", "good"), (JULY, 2, 1, "kept", None)]
    september_row = (SEPTEMBER, 1, 2, "new", None)
    path = table.base.path
    assert_same_rows(jobs.deliver_records(spark, path, end=at("2021-08-01")), july_rows)

    report_df = jobs.compact_store(spark, path, end=at("2021-08-01"))
    assert_same_rows(
        report_df.select("n_rows", "files_before", "files_after"), [(2, 2, 1)]
    )
    assert_same_rows(
        Dataset.open(spark, path).read(spark),
        [*july_rows, (SEPTEMBER, 1, 1, "old", None)],
    )
    assert_same_rows(
        jobs.deliver_records(spark, f"{path}/"), [*july_rows, september_row]
    )


def test_filter_on_non_key_time_column_excludes_superseded_rows(spark, table, rows):
    table = UpsertTable(Dataset(table.base.path, table.base.schema), ["id"], ["since"])
    table.upsert(rows((JULY, 1, 1, "outdated"), (JULY, 2, 1, "current")))
    table.upsert(rows((SEPTEMBER, 1, 1, "current")))
    delivered_df = jobs.deliver_records(
        spark, table.base.path, end=at("2021-08-01"), time_column="since"
    )
    assert_same_rows(delivered_df, [(JULY, 2, 1, "current")])
    jobs.compact_store(spark, table.base.path)
    assert_same_rows(
        UpsertTable.open(spark, table.base.path).base.read(spark).select("note"),
        [("current",)] * 2,
    )


def test_upsert_rejects_mismatched_ordering_or_column_type_before_writing(
    spark, table, rows, out_dir
):
    table.upsert(rows((JULY, 1, 1, "a")))
    initial_files = list_data_files(out_dir)
    with pytest.raises(ValueError, match="highest in"):
        replace(table, order=["note"]).upsert(rows((JULY, 1, 0, "z")))
    int_note_df = create_df(
        spark, "since date, id int, version int, note int", [(JULY, 1, 2, 7)]
    )
    with pytest.raises(TypeError, match="cannot take int"):
        replace(table, base=replace(table.base, schema=int_note_df.schema)).upsert(
            int_note_df
        )
    assert (
        list_data_files(out_dir) == initial_files
        and UpsertTable.open(spark, f"{out_dir}/other") is None
    )
