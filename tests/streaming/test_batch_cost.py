"""The cost of an incremental run must scale with its new input, not with the data already stored."""

from unittest import mock

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    append_input_rows,
    rows_scanned,
    rows_written,
    run_sql,
)
from tests.test_jobs import get_job_sql
from wattloom import jobs
from wattloom.sources.dataset import Dataset, Resolution

STORED_ROWS = 600_000


@pytest.mark.parametrize(
    ("name", "options", "n_files_written"),
    [
        ("refile_telemetry_by_event_time", {"resolution": Resolution.MONTH}, 1),
        ("stream_telemetry_hours", {}, 3),
    ],
)
def test_small_batch_reads_and_writes_only_affected_hours(
    spark, data_dir, out_dir, name, options, n_files_written
):
    history_df = spark.range(STORED_ROWS).selectExpr(
        "id",
        "timestamp_ntz'2021-11-01' + make_dt_interval(0, 0, 0, pmod(hash(id), 172800)) as ts",
        "string(id % 10) as tag",
        "1D as reading",
        "timestamp_ntz'2021-11-03' as inserted_at",
    )
    append_input_rows(data_dir, "telemetry", history_df.toArrow())
    job = getattr(jobs, name)
    job(spark, data_dir, out_dir, **options)
    initial_files = list_data_files(out_dir)

    late_rows = [
        {"id": -1, "ts": "2021-11-01 02:30"},
        {"id": -2, "ts": "2021-11-01 22:30"},
    ]
    append_input_rows(
        data_dir,
        "telemetry",
        late_rows,
        tag="new",
        reading=2.0,
        inserted_at="2021-11-04",
    )
    with rows_scanned() as scanned_counts:
        result_df = job(spark, data_dir, out_dir, **options)
    assert 0 < sum(scanned_counts) < STORED_ROWS / 5
    assert (
        sum(
            path.endswith(".parquet")
            for path, _ in list_data_files(out_dir).items() - initial_files.items()
        )
        == n_files_written
    )
    assert result_df.filter("tag = 'new'").count() == 2


@pytest.mark.parametrize(
    "name",
    [
        "validate_uploads",
        "land_binary_files",
        "transform_landed_binary_files",
        "upsert_latest_gas_revision",
        "cable_minute_series",
    ],
)
def test_rerun_without_new_files_skips_processed_files_and_writes_nothing(
    spark, tiny_dir, data_dir, out_dir, name
):
    streamed_tables = ("source_files", "gas_records", "telemetry")
    for table in (*streamed_tables, "telemetry_tags"):
        append_input_rows(data_dir, table, pq.read_table(f"{tiny_dir}/{table}.parquet"))
    first_result = getattr(jobs, name)(spark, data_dir, out_dir).toArrow()

    # Corrupt the processed files so that any attempt to reread them fails.
    for table in streamed_tables:
        with open(
            f"{data_dir}/{table}.parquet/part-0000.parquet", "wb"
        ) as processed_file:
            processed_file.write(b"no longer a Parquet file")
    with mock.patch.object(
        Dataset, "_write", side_effect=AssertionError("nothing should be written")
    ):
        assert_same_rows(getattr(jobs, name)(spark, data_dir, out_dir), first_result)
    assert first_result.num_rows > 0


@pytest.mark.parametrize(
    ("name", "table", "n_resent"),
    [
        ("transform_weather_forecasts", "weather_files", 1),
        ("stream_latest_tag_values", "telemetry", 20),
        ("upsert_latest_gas_revision", "gas_records", 20),
    ],
)
def test_upsert_writes_scale_with_batch_size_and_compaction_preserves_result(
    spark, tiny_dir, data_dir, out_dir, name, table, n_resent
):
    job = getattr(jobs, name)
    rows = pq.read_table(f"{tiny_dir}/{table}.parquet")
    rows = (
        rows.filter(pc.field("model") == "harmonie")
        if table == "weather_files"
        else rows
    )
    append_input_rows(data_dir, table, rows[n_resent:])
    job(spark, data_dir, out_dir)

    for input_dir in (data_dir, f"{data_dir}-batch"):
        append_input_rows(input_dir, table, rows[:n_resent])
    n_batch_rows = run_sql(f"{data_dir}-batch", get_job_sql(name)).num_rows
    with rows_written(out_dir) as written_counts:
        assert_matches_sql(job(spark, data_dir, out_dir), data_dir, get_job_sql(name))
    assert 0 < n_batch_rows <= sum(written_counts) <= n_batch_rows + n_resent
    assert_matches_sql(
        job(spark, data_dir, out_dir, fold=True), data_dir, get_job_sql(name)
    )
