"""Audits of the emission declaration: monthly readiness, unmatched production and restatements between editions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.functions.numbers import total
from wattloom.functions.times import (
    list_closed_months,
    date_array_lit,
    month_start,
    get_open_month,
)
from wattloom.operators.aggregates import pivot_sum, sum_by
from wattloom.operators.cleaning import filter_period
from wattloom.plans.emissions.amounts import (
    PLANT_EDITION_KEYS,
    compute_plant_emission_rates,
)
from wattloom.plans.emissions.declarations import (
    build_edition_calendar,
    read_declarations,
    with_edition,
)
from wattloom.plans.production.series import select_plant_output
from wattloom.sources.tables import PRODUCTION_DATASETS, read_table


def check_month_readiness(
    readings_df: DataFrame, declarations_df: DataFrame, start: date, as_of: datetime
) -> DataFrame:
    """Return the edition, row count per dataset and ``ready`` flag for every closed month, including empty months."""
    count_exprs = {
        f"n_{name}": F.count_if(F.col("dataset") == name)
        for name in PRODUCTION_DATASETS
    }
    counts_df = (
        filter_period(readings_df, "timestamp_utc", start, get_open_month(as_of))
        .groupBy(month_start(F.col("timestamp_utc")).alias("month_start"))
        .agg(*(count_expr.alias(name) for name, count_expr in count_exprs.items()))
    )
    months_df = readings_df.sparkSession.tvf.explode(
        date_array_lit(list_closed_months(start, as_of))
    ).toDF("month_start")
    return (
        with_edition(
            months_df, "month_start", build_edition_calendar(declarations_df, as_of)
        )
        .join(counts_df, "month_start", "left")
        .fillna(0, list(count_exprs))
        .withColumn("ready", F.col("edition").isNotNull() & (F.least(*count_exprs) > 0))
    )


def find_unmatched_production(
    plant_output_df: DataFrame, declarations_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the monthly output of plants with no matching declaration: no edition applies, or it omits the plant."""
    monthly_df = plant_output_df.groupBy(
        month_start(F.col("hour_utc")).alias("month_start"), "gsrn"
    ).agg(F.count("*").alias("n_readings"), total("kwh").alias("kwh"))
    return (
        with_edition(
            monthly_df, "month_start", build_edition_calendar(declarations_df, as_of)
        )
        .join(
            compute_plant_emission_rates(declarations_df, []),
            PLANT_EDITION_KEYS,
            "left_anti",
        )
        .selectExpr(
            "month_start",
            "gsrn",
            "if(edition is null, 'no_edition', 'not_declared') as reason",
            "n_readings",
            "kwh",
        )
    )


def compare_editions(
    plant_output_df: DataFrame, declarations_df: DataFrame, before: int, after: int
) -> DataFrame:
    """Compare each plant's allocated CO2 under two editions.

    CO2 is null for an edition that omits the plant, and ``coverage`` indicates which editions include it.
    """
    rates_df = compute_plant_emission_rates(declarations_df, ["co2_125"])
    edition_map = F.create_map(
        F.lit("before"), F.lit(before), F.lit("after"), F.lit(after)
    )
    labeled_rates_df = rates_df.select(
        "*", F.explode(edition_map).alias("side", "year")
    ).filter("year = edition")
    pivoted_rates_df = pivot_sum(
        labeled_rates_df, ["gsrn"], F.col("side"), ["before", "after"], "co2_125"
    )

    in_before = F.col("before").isNotNull()
    in_after = F.col("after").isNotNull()
    coverage = (
        F.when(in_before & in_after, "both")
        .when(in_after, "added")
        .when(in_before, "dropped")
        .otherwise("neither")
    )
    # Adding zero normalizes the -0.0 that results from negative output multiplied by a zero rate.
    return (
        sum_by(plant_output_df, ["gsrn"], ["kwh"])
        .join(pivoted_rates_df, "gsrn", "left")
        .withColumn("coverage", coverage)
        .selectExpr(
            "gsrn",
            "kwh",
            "kwh * before + 0 as co2_before",
            "kwh * after + 0 as co2_after",
            "coverage",
        )
    )


def declaration_month_readiness(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2018, 1, 1),
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Report the applicable edition for each closed month and whether all declaration inputs are available."""
    readings_df = read_table(spark, data_dir, "meter_readings")
    return check_month_readiness(
        readings_df, read_declarations(spark, data_dir), start, as_of
    )


def undeclared_production(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the plant production that is silently excluded from the declaration, with the reason."""
    plant_output_df = select_plant_output(read_table(spark, data_dir, "meter_readings"))
    return find_unmatched_production(
        plant_output_df, read_declarations(spark, data_dir), as_of
    )


def edition_restatement(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2021,
    before: int = 2019,
    after: int = 2021,
) -> DataFrame:
    """Report how switching editions restates each plant's CO2 for one year of production."""
    plant_output_df = select_plant_output(read_table(spark, data_dir, "meter_readings"))
    year_output_df = filter_period(
        plant_output_df, "hour_utc", date(year, 1, 1), date(year + 1, 1, 1)
    )
    return compare_editions(
        year_output_df, read_declarations(spark, data_dir), before, after
    )
