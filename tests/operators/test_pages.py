from unittest import mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows
from wattloom.operators import pages
from wattloom.operators.pages import SortKey, paginate


def paginate_with_window(df, order: list[SortKey], page_size: int, offset: int):
    row_number = F.row_number().over(
        Window.orderBy(*(key.sort_order() for key in order))
    )
    return df.select(row_number.alias("row_no"), "*").filter(
        F.col("row_no").between(offset + 1, offset + page_size)
    )


def test_pages_have_no_overlaps_or_gaps(spark):
    page_dfs = [
        paginate(spark.range(25), [SortKey("id", descending=True)], 10, offset)
        for offset in (0, 10, 20, 30)
    ]
    assert "TakeOrderedAndProject" in get_physical_plan(page_dfs[1])
    assert sorted(row for page_df in page_dfs for row in to_sorted_rows(page_df)) == [
        (row_no, 25 - row_no) for row_no in range(1, 26)
    ]


def test_large_offset_uses_bounded_limit_without_shuffle(spark):
    num_rows = 5_000_011
    page_df = paginate(
        spark.range(num_rows).selectExpr(f"id * 7919 % {num_rows} as key"),
        [SortKey("key")],
        100,
        2_500_000,
    )
    assert_same_rows(page_df, [(key + 1, key) for key in range(2_500_000, 2_500_100)])
    plan = get_physical_plan(page_df)
    assert (
        int(plan.partition("TakeOrderedAndProject(limit=")[2].partition(",")[0])
        <= 10_100
        and "Exchange" not in plan
    )


@pytest.mark.parametrize(
    "order",
    [
        [SortKey("ts", descending=True), SortKey("id")],
        [
            SortKey("level", nulls_first=False),
            SortKey("name", True, False),
            SortKey("id", descending=True),
        ],
    ],
)
def test_deep_pagination_matches_full_sort_with_nulls_ties_and_special_values(
    spark, order
):
    df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, null, timestamp_ntz'2021-03-14 01:00' + make_dt_interval(0, 0, int(id % 200))) as ts",
        "array(float('nan'), float('-inf'), -0F, 0F, 0.1F, null)[int(id % 6)] as level",
        "array('', 'é', '😀', 'Z', null)[int(id % 5)] as name",
    )
    with mock.patch.object(pages, "_SAMPLE_ROWS", 100):
        for offset in (995, 2490, 2995, 3000):
            page_df, expected_df = paginate(
                df, order, 20, offset, rows_per_task=30
            ), paginate_with_window(df, order, 20, offset)
            assert_same_rows(
                page_df.select("row_no", "id"), expected_df.select("row_no", "id")
            )


@pytest.mark.parametrize("offset", [500, 995, 1000])
def test_page_can_start_among_many_duplicate_sort_keys(spark, offset):
    df = spark.range(3000).selectExpr("id % 3 as key")
    order = [SortKey("key")]
    assert_same_rows(
        paginate(df, order, 10, offset, rows_per_task=10),
        paginate_with_window(df, order, 10, offset),
    )
