"""Partitioned writes must not require a task to buffer all of its rows."""

import pytest

from tests.support import assert_same_rows, list_data_files, plans_run
from wattloom.operators.partitioning import ROWS_PER_TASK
from wattloom.sources.dataset import Dataset, Resolution


@pytest.mark.parametrize("n_days", [3, 60])
def test_task_writes_one_file_per_day_partition_without_sorting(spark, out_dir, n_days):
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", f"date'2021-01-01' + int(id % {n_days}) as sent"
    )
    dataset = Dataset(out_dir, df.schema, "sent", Resolution.DAY)
    with plans_run(spark) as plans:
        dataset.replace_partitions(df, clustered=True)
    assert plans and not any("Sort" in plan for plan in plans)
    assert len(list_data_files(out_dir)) == n_days
    assert_same_rows(dataset.read(spark), df)


@pytest.mark.parametrize(
    ("n_days", "n_rows", "expected"),
    [
        (47, ROWS_PER_TASK + 1, True),
        (48, ROWS_PER_TASK + 1, False),
        (48, ROWS_PER_TASK, True),
        (48, 0, True),
    ],
)
def test_is_clustered_unless_task_exceeds_both_partition_and_row_limits(
    spark, out_dir, n_days, n_rows, expected
):
    day_expr = (
        f"date'2021-01-01' + int(id % {n_days}) + {n_days} * spark_partition_id()"
    )
    df = spark.range(2 * n_rows, numPartitions=2).selectExpr(f"{day_expr} as sent")
    assert (
        Dataset(out_dir, df.schema, "sent", Resolution.DAY).is_clustered(df) is expected
    )
