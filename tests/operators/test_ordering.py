"""Test order-dependent operators against plain Python reference implementations."""

from datetime import timedelta
from itertools import groupby

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, create_df, on, get_physical_plan
from wattloom.operators import joins, selection
from wattloom.operators.partitioning import repeat_rows, spread
from wattloom.operators.sequences import add_position_and_prior_max

small = st.integers(0, 3)
triples = st.lists(
    st.tuples(small | st.none(), small | st.none(), small | st.none()),
    min_size=15,
    max_size=60,
)


def group_and_sort_rows(rows: list[tuple]) -> list[list[tuple]]:
    """Group rows by their first column and sort each group with nulls first."""
    sorted_rows = sorted(
        rows, key=lambda row: [-1 if value is None else value for value in row]
    )
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[0])]


@given(rows=triples)
def test_selects_first_last_and_duplicate_rows_per_key(spark, rows):
    df = create_df(spark, "key int, rank int, other int", rows)
    assert_same_rows(
        selection.first_per_key(df, ["key"], ["rank"]),
        [group[0] for group in group_and_sort_rows(rows)],
    )
    assert_same_rows(
        selection.last_per_key(df, ["key"], ["rank"]),
        [group[-1] for group in group_and_sort_rows(rows)],
    )
    duplicates = [row for group in group_and_sort_rows(rows) for row in group[1:]]
    assert_same_rows(
        selection.find_duplicates(df, ["key"], ["rank"]).drop("copy_no"), duplicates
    )


@given(
    rows=st.lists(
        st.tuples(small, st.integers(0, 40), small | st.none()),
        min_size=15,
        unique_by=lambda row: row[:2],
    )
)
def test_position_and_prior_max_carry_across_chunks(spark, rows):
    df = create_df(spark, "key int, time int, value int", rows)
    expected = [
        (
            *row,
            index + 1,
            max(
                (value for _, _, value in group[:index] if value is not None),
                default=None,
            ),
        )
        for group in group_and_sort_rows(rows)
        for index, row in enumerate(group)
    ]
    assert_same_rows(
        add_position_and_prior_max(
            df, ["key"], ["time"], F.expr("time div 7"), F.col("value")
        ),
        expected,
    )


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = selection.top_n_per_group(
        spark.range(100).withColumn("g", F.col("id") % 2),
        ["g"],
        [F.desc("id")],
        2,
        "rank",
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(99, 1, 1), (97, 1, 2), (98, 0, 1), (96, 0, 2)])


def test_repeat_rows_returns_exact_counts_across_chunks(spark):
    counts_df = create_df(spark, "n long", [(0,), (1,), (4,), (5,), (13,)])
    expected = [(n, copy_no + 1) for n in (1, 4, 5, 13) for copy_no in range(n)]
    assert_same_rows(repeat_rows(counts_df, F.col("n"), piece=4), expected)


def test_spread_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(1000, numPartitions=parallelism)
    assert spread(partitioned_df) is partitioned_df
    assert (
        spread(spark.range(1000, numPartitions=1)).rdd.getNumPartitions() == parallelism
    )


@given(
    first=st.lists(st.tuples(small, st.integers(0, 20)), min_size=10),
    then=st.lists(st.tuples(small, st.integers(0, 20)), min_size=10),
)
def test_join_within_interval_returns_each_matching_pair_once(spark, first, then):
    first, then = (
        [(key, at("2021-01-01") + timedelta(hours=hour)) for key, hour in side]
        for side in (first, then)
    )
    interval = timedelta(hours=5)
    joined_df = joins.join_within_interval(
        create_df(spark, "key int, a timestamp_ntz", first),
        create_df(spark, "key int, b timestamp_ntz", then),
        ["key"],
        "a",
        "b",
        interval,
    )
    assert_same_rows(
        joined_df,
        [
            (key, a, b)
            for key, a in first
            for right_key, b in then
            if key == right_key and a <= b <= a + interval
        ],
    )


def test_month_is_complete_when_every_source_has_a_row(spark):
    rows = [
        ("a", "2021-01-01"),
        ("b", "2021-01-31 23:00"),
        ("a", "2021-02-01"),
        ("a", "2021-02-02"),
        ("c", "2021-02-03"),
    ]
    months_df = joins.find_complete_months(
        create_df(spark, "source string, t timestamp_ntz", rows),
        "t",
        "source",
        ["a", "b"],
    )
    assert_same_rows(months_df, [(on("2021-01-01"),)])
