"""Streaming jobs must produce the same result regardless of input order, batch size and interruptions."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    list_data_files,
    append_input_rows,
    interrupted_after,
)
from wattloom import jobs
from wattloom.sources.dataset import Dataset
from wattloom.streaming import sql

STREAMED_TABLES = {
    "refile_gas_by_event_time": "gas_records",
    "refile_telemetry_by_event_time": "telemetry",
    "refile_uploads_by_event_time": "source_files",
    "stream_telemetry_hours": "telemetry",
    "stream_latest_tag_values": "telemetry",
    "stream_area_emissions": "meter_readings",
    "stream_nomination_matches": "gas_records",
    "tag_master_snapshot": "telemetry_tags",
    "transform_weather_forecasts": "weather_files",
}


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_result_is_independent_of_input_order_batching_and_interruptions(
    spark, tiny_dir, data_dir, out_dir, name
):
    job = getattr(jobs, name)
    table = STREAMED_TABLES[name]
    rows = pq.read_table(f"{tiny_dir}/{table}.parquet")
    chunks = [
        rows.take(indices)
        for indices in np.array_split(
            np.random.default_rng(7).permutation(rows.num_rows), 4
        )
    ]
    append_input_rows(
        data_dir,
        "plant_declarations",
        pq.read_table(f"{tiny_dir}/plant_declarations.parquet"),
    )

    for chunk in chunks[:3]:
        append_input_rows(data_dir, table, chunk)
    for writes_before_interrupt in (1, 3):
        with interrupted_after(Dataset, "_write", writes_before_interrupt):
            job(spark, data_dir, out_dir, files_per_batch=1)
    append_input_rows(data_dir, table, chunks[3])
    assert (
        assert_matches_sql(
            job(spark, data_dir, out_dir, files_per_batch=2),
            tiny_dir,
            getattr(sql, name.upper()),
        )
        > 0
    )

    files_before_rerun = list_data_files(out_dir)
    job(spark, data_dir, out_dir)
    assert list_data_files(out_dir) == files_before_rerun
