"""Tests for the query plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, get_physical_plan
from wattloom import jobs
from wattloom.defaults import AS_OF
from wattloom.operators.joins import join_skewed
from wattloom.plans.emissions.amounts import aggregate_emissions
from wattloom.session import temporary_settings

# Simulate large tables: disable broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def output(spark):
    """Return skewed readings in which one plant accounts for a third of the rows."""
    return spark.range(120_000, numPartitions=8).selectExpr(
        "string(if(id % 3 = 0, 0, id % 2000)) as gsrn",
        "timestamp_ntz'2021-01-01' as hour_utc",
        "'DK1' as price_area",
        "double(hash(id)) as kwh",
    )


def test_emissions_use_skew_join_when_declarations_are_too_large_to_broadcast(
    spark, output
):
    declarations_df = spark.range(2000).selectExpr(
        "'2021' as aar", "string(id) as gsrn", "1000D as andel_el"
    )
    with temporary_settings(spark, LARGE_SCALE_CONF):
        totals_df = aggregate_emissions(
            output, declarations_df, AS_OF, ["price_area"], ["ellev"]
        )
        assert_same_rows(totals_df.collect(), output.groupBy("price_area").sum("kwh"))
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_applies_between_two_aggregations_on_the_join_key(spark, output, how):
    with temporary_settings(spark, LARGE_SCALE_CONF):
        sums_df = (
            join_skewed(output, output.groupBy("gsrn").count(), ["gsrn"], how)
            .groupBy("gsrn")
            .sum()
        )
        assert len(sums_df.collect()) == 2000
        assert "skew=true" in get_physical_plan(sums_df)


def test_null_safe_join_is_opt_in_and_key_types_must_match(spark):
    left = create_df(spark, "key int", [(1,), (None,)])
    right = create_df(spark, "key int, n int", [(1, 1), (None, 2)])
    assert_same_rows(join_skewed(left, right, ["key"]), [(1, 1)])
    assert_same_rows(
        join_skewed(left, right, ["key"], match_nulls=True), [(1, 1), (None, 2)]
    )
    with pytest.raises(TypeError, match="same types"):
        join_skewed(left, right.withColumn("key", F.col("key").cast("long")), ["key"])


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("resample_quarter_hours", 1),
        ("approx_tag_quantiles", 1),
        ("maintenance_rent_loss", 1),
        ("telemetry_gaps", 2),
        ("telemetry_flatlines", 3),
        ("telemetry_time_weighted_hours", 3),
        ("gas_nomination_imbalance", 3),
    ],
)
def test_input_is_scanned_once_and_partially_aggregated_before_first_shuffle(
    spark, tiny_dir, name, shuffles
):
    plan = get_physical_plan(getattr(jobs, name)(spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert "partial_" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    ("name", "pushed", "columns"),
    [
        ("telemetry_gaps", "IsNotNull(reading)", {"tag", "ts", "reading"}),
        (
            "top_emitting_plants",
            "EqualTo(dataset,plant)",
            {"dataset", "timestamp_utc", "price_area", "gsrn", "qnt"},
        ),
        (
            "edition_restatement",
            "LessThan(timestamp_utc,2022-01-01",
            {"dataset", "timestamp_utc", "gsrn", "qnt"},
        ),
    ],
)
def test_filters_are_pushed_down_and_columns_are_pruned(
    spark, tiny_dir, name, pushed, columns
):
    scan = next(
        line
        for line in get_physical_plan(getattr(jobs, name)(spark, tiny_dir)).splitlines()
        if "FileScan" in line
    )
    assert pushed in scan
    assert set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2])) == columns


def test_local_time_bounds_are_pushed_down_as_utc(spark, tiny_dir):
    assert "GreaterThanOrEqual(hour_utc,2021-07-31T22:00)" in get_physical_plan(
        jobs.municipality_hour_report(spark, tiny_dir)
    )
