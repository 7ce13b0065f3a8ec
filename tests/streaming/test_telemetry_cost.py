from tests.support import assert_matches_sql, append_input_rows, plans_run, rows_written
from wattloom import jobs
from wattloom.operators import partitioning
from wattloom.streaming import sql, telemetry


def test_skewed_batch_is_written_and_aggregated_in_bounded_partitions(
    spark, data_dir, out_dir, monkeypatch
):
    for module in (partitioning, telemetry):
        monkeypatch.setattr(module, "ROWS_PER_TASK", 100)
    timestamps = [f"2021-11-01 {index % 3:02}:{index % 59:02}" for index in range(1200)]
    rows = [
        {"id": index, "ts": ts, "reading": float(index)}
        for index, ts in enumerate(timestamps)
    ]
    append_input_rows(data_dir, "telemetry", rows, tag="a", inserted_at="2021-11-02")
    with rows_written(
        f"{out_dir}/telemetry_hours/samples"
    ) as written_counts, plans_run(spark) as plans:
        hourly_df = jobs.stream_telemetry_hours(spark, data_dir, out_dir)
    assert assert_matches_sql(hourly_df, data_dir, sql.STREAM_TELEMETRY_HOURS) == 3
    assert sum(written_counts) == 1200 and max(written_counts) < 200
    (aggregation_plan,) = (plan for plan in plans if "max_by" in plan)
    assert "ENSURE_REQUIREMENTS" not in aggregation_plan
