"""Tests for transforming landed binary files. The corrupt workbook here is synthetic."""

import pytest

from tests.support import assert_same_rows, append_input_rows, plans_run
from wattloom import jobs


@pytest.mark.parametrize("n_bytes", [10, 2 << 20])
def test_only_large_batches_are_shuffled_before_writing(
    spark, data_dir, out_dir, n_bytes
):
    files = [
        {"file_id": 1, "file_bytes": b"a;b"},
        {"file_id": 2, "file_bytes": b"PK\x03\x04" + bytes(n_bytes)},
    ]
    append_input_rows(
        data_dir,
        "source_files",
        files,
        feed="outside",
        source_id=1,
        arrived_at="2021-11-01",
    )
    with plans_run(spark) as plans:
        status_df = jobs.transform_landed_binary_files(spark, data_dir, out_dir)
    assert ["Exchange" in plan for plan in plans if "MapInArrow" in plan] == [
        n_bytes > 10
    ] * 2
    assert_same_rows(
        status_df.select("file_id", "status"), [(1, "ok"), (2, "unreadable")]
    )
    assert_same_rows(
        spark.read.parquet(f"{out_dir}/unpacked_files/records").select("cells"),
        [(["a", "b"],)],
    )
