from tests.support import assert_same_rows, get_physical_plan
from wattloom.operators import partitioning
from wattloom.plans.storage.compaction import compact_telemetry_store
from wattloom.sources.dataset import Dataset, Resolution


def test_distinct_id_count_scales_partitions_with_store_size(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    timestamp_exprs = [
        "timestamp_ntz'2021-11-01' as ts",
        "timestamp_ntz'2021-11-01' + make_dt_interval(id % 3) as inserted_at",
    ]
    samples_df = spark.range(1700, numPartitions=2).selectExpr(
        "nullif(id % 1000, 0) as id", *timestamp_exprs, "1D as reading"
    )
    Dataset(out_dir, samples_df.schema, "ts", Resolution.DAY).append(
        samples_df, clustered=True
    )
    daily_stats_df = compact_telemetry_store(spark, out_dir).select(
        "n_rows", "n_ids", "n_loads", "reading_sum", "files_after"
    )
    assert_same_rows(daily_stats_df.collect(), [(1700, 999, 3, 1700.0, 1)])
    assert "Expand" not in get_physical_plan(daily_stats_df)
    assert (
        f"{partitioning.estimate_num_partitions(spark, 1700)}), REPARTITION_BY_NUM"
        in get_physical_plan(daily_stats_df)
    )
