"""Capacity auctions: poll selection, coverage gaps, maintenance losses and archiving."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.functions.codes import border_of, reverse_corridor
from wattloom.functions.times import (
    HOUR,
    ISO_SECONDS_UTC,
    list_closed_months,
    date_array_lit,
    floor_time,
    parse_time,
    intervals_between,
)
from wattloom.operators.selection import first_per_key
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder

FIRST_DELIVERY_DATE = date(2020, 1, 1)

# Partition granularity for each auction horizon. Delivery is in the period after the auction's partition period.
RESOLUTION_BY_HORIZON = {"monthly": Resolution.MONTH, "yearly": Resolution.YEAR}

PERIOD_KEYS = ["horizon", "corridor", "delivery_start"]


def months_in_period() -> Column:
    """Return the length in months of the delivery period for a row's ``horizon``."""
    return F.when(F.col("horizon") == "monthly", 1).otherwise(12)


def _delivery_period_start() -> Column:
    return F.when(
        F.col("horizon") == "monthly", F.trunc("from_date", "month")
    ).otherwise(F.trunc("from_date", "year"))


def flatten_auctions(auctions: DataFrame) -> DataFrame:
    """Flatten each poll to its delivery period and the first result and maintenance window of its first response.

    A poll is ``usable`` if that response has results. The maintenance bounds are left as unparsed strings.
    """
    response = F.get("response", 0)
    result = F.get(response["results"], 0)
    maintenance = F.get(response["maintenances"], 0)
    return auctions.filter(
        F.col("horizon").isin(*RESOLUTION_BY_HORIZON) & F.col("corridor").isNotNull()
    ).select(
        "horizon",
        "corridor",
        F.add_months(_delivery_period_start(), months_in_period()).alias(
            "delivery_start"
        ),
        "seq",
        F.coalesce(F.size(response["results"]) > 0, F.lit(False)).alias("usable"),
        result["offered_capacity"].alias("capacity"),
        result["auction_price"].alias("price"),
        maintenance["reduced_offered_cap"].alias("reduced_capacity"),
        maintenance["period_start"].alias("reduced_from"),
        maintenance["period_stop"].alias("reduced_through"),
    )


def select_first_usable_polls(auctions: DataFrame) -> DataFrame:
    """Return the first usable poll per corridor and period, with its maintenance bounds truncated to the hour."""
    first_polls = first_per_key(
        flatten_auctions(auctions).filter("usable").drop("usable"), PERIOD_KEYS, ["seq"]
    )
    bound_cols = ("reduced_from", "reduced_through")
    return first_polls.withColumns(
        {
            name: floor_time(parse_time(F.col(name), ISO_SECONDS_UTC), HOUR)
            for name in bound_cols
        }
    )


def get_distinct_borders(auctions: DataFrame) -> DataFrame:
    """Return the distinct ``border`` values of all well-formed corridors in the polls."""
    corridors = auctions.select("corridor").distinct()
    return (
        corridors.select(border_of(F.col("corridor")).alias("border"))
        .distinct()
        .filter("border is not null")
    )


def compute_maintenance_losses(auctions: DataFrame) -> DataFrame:
    """Compute the hours, capacity and income each selected auction loses to maintenance within its delivery period."""
    period_start = F.col("delivery_start").cast("timestamp_ntz")
    period_end = F.add_months("delivery_start", months_in_period()).cast(
        "timestamp_ntz"
    )
    maintenance_end = F.col("reduced_through") + F.lit(HOUR)
    n_hours = intervals_between(
        F.greatest("reduced_from", period_start),
        F.least(maintenance_end, period_end),
        HOUR,
    )
    lost_mwh = (F.col("capacity") - F.col("reduced_capacity")) * F.col("n_hours")
    return (
        select_first_usable_polls(auctions)
        .withColumn("n_hours", F.when(F.col("reduced_from") < maintenance_end, n_hours))
        .filter("n_hours > 0")
        .select(
            *PERIOD_KEYS,
            "n_hours",
            lost_mwh.alias("lost_mwh"),
            (lost_mwh * F.col("price")).alias("lost_eur"),
        )
    )


def find_coverage_gaps(auctions: DataFrame, months: list[date]) -> DataFrame:
    """Find the delivery periods covering ``months`` that have no usable poll, in both directions of every border."""
    years = sorted({month.replace(month=1) for month in months})
    periods = F.when(F.col("horizon") == "monthly", date_array_lit(months)).otherwise(
        date_array_lit(years)
    )
    expected = (
        get_distinct_borders(auctions)
        .select(
            F.explode(F.array("border", reverse_corridor(F.col("border")))).alias(
                "corridor"
            )
        )
        .withColumn("horizon", F.explode(F.lit(list(RESOLUTION_BY_HORIZON))))
        .withColumn("delivery_start", F.explode(periods))
    )
    coverage = flatten_auctions(auctions).groupBy(*PERIOD_KEYS)
    coverage = coverage.agg(
        F.bool_or("usable").alias("covered"), F.count("*").alias("n_filed")
    )
    return (
        expected.join(coverage, PERIOD_KEYS, "left")
        .filter("covered is not true")
        .selectExpr(
            "corridor", "horizon", "delivery_start", "coalesce(n_filed, 0) as n_filed"
        )
    )


def maintenance_rent_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the auction income each corridor loses to maintenance."""
    return compute_maintenance_losses(read_table(spark, data_dir, "auctions"))


def auction_coverage_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_DELIVERY_DATE,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """List the corridors and delivery periods that are missing an auction required to compute congestion rent."""
    return find_coverage_gaps(
        read_table(spark, data_dir, "auctions"), list_closed_months(start, as_of)
    )


def refile_auctions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate auction polls, keeping the earliest ``seq``, and archive them partitioned by month or year.

    The service is polled far more often than its responses change. Keeping the earliest ``seq`` preserves the file
    order, which determines the auction selected for each period.
    """
    folder = resolve_job_folder(spark, out_dir, "auctions")
    polls = (
        read_table(spark, data_dir, "auctions")
        .groupBy("horizon", "from_date", "corridor", "response")
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n_polls"))
    )
    archived_dfs = []
    for horizon, resolution in RESOLUTION_BY_HORIZON.items():
        archive = Dataset(f"{folder}/{horizon}", polls.schema, "from_date", resolution)
        archive.replace_partitions(polls.filter(F.col("horizon") == horizon))
        archived_dfs.append(archive.read(spark))
    monthly, yearly = archived_dfs
    return monthly.unionByName(yearly).select(
        "seq",
        "horizon",
        _delivery_period_start().alias("filed_under"),
        "from_date",
        "corridor",
        "n_polls",
    )
