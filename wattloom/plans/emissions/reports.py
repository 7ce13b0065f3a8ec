"""Jobs that publish the emission declaration, from individual readings to price area aggregates."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.functions.numbers import total
from wattloom.functions.times import HOUR, floor_time, month_start, get_open_month
from wattloom.operators.aggregates import resample
from wattloom.operators.cleaning import filter_period
from wattloom.operators.joins import left_join_series, find_complete_months
from wattloom.operators.partitioning import spread
from wattloom.operators.selection import top_n_per_group
from wattloom.plans.emissions.amounts import (
    EMISSION_FORMULAS,
    split_production_by_fuel,
    compute_emissions_per_reading,
    aggregate_emissions,
)
from wattloom.plans.emissions.declarations import read_declarations
from wattloom.plans.market.flows import flow_origin_tracing
from wattloom.plans.production import series
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.exports import (
    ROWS_PER_FILE,
    format_csv_columns,
    publish_report,
    publish_summary,
)
from wattloom.sources.tables import PRODUCTION_DATASETS, read_table
from wattloom.workspace import checkpoint, resolve_job_folder, materialize

AREA_KEYS = ["price_area", "hour_utc"]
FUEL_KEYS = [*AREA_KEYS, "fuel"]


def build_emissions_report(
    readings_df: DataFrame,
    declarations_df: DataFrame,
    start: date | None,
    as_of: datetime,
    include_wind: bool = False,
) -> DataFrame:
    """Aggregate emissions by area, time and fuel for closed months from ``start`` with all four production series.

    The renewable series are repeated on each fuel's row, so they must not be summed across fuels.
    """
    closed_readings_df = filter_period(
        readings_df, "timestamp_utc", start, get_open_month(as_of)
    )
    complete_months_df = find_complete_months(
        closed_readings_df, "timestamp_utc", "dataset", PRODUCTION_DATASETS
    )
    ready_months_df = filter_period(complete_months_df, "month_start", start)
    by_fuel_df = aggregate_emissions(
        series.select_plant_output(closed_readings_df),
        declarations_df,
        as_of,
        FUEL_KEYS,
        list(EMISSION_FORMULAS),
    )
    # Safe to broadcast: there is only one row per calendar month.
    emissions_df = by_fuel_df.join(
        F.broadcast(ready_months_df),
        month_start(F.col("hour_utc")) == F.col("month_start"),
        "left_semi",
    )

    renewable_dfs = [
        series.aggregate_solar_output(closed_readings_df),
        series.aggregate_hydro_output(closed_readings_df),
    ]
    if include_wind:
        renewable_dfs.append(series.aggregate_wind_output(closed_readings_df))
    return left_join_series(emissions_df, renewable_dfs, AREA_KEYS)


def compute_co2_intensity(
    readings_df: DataFrame, declarations_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Divide the allocated CO2 of declared plants by total production, declared or not, per price area and hour."""
    is_power = (F.col("dataset") != "hydro") | (
        F.col("main_energy") == series.HYDRO_LABEL
    )
    power_readings_df = readings_df.filter(
        F.col("dataset").isin(*PRODUCTION_DATASETS) & is_power
    )
    power_readings_df = power_readings_df.withColumnRenamed("timestamp_utc", "hour_utc")
    production_df = resample(
        power_readings_df,
        ["price_area"],
        "hour_utc",
        HOUR,
        total("qnt").alias("production_kwh"),
    )

    hourly_output_df = series.select_plant_output(readings_df).withColumn(
        "hour_utc", floor_time(F.col("hour_utc"), HOUR)
    )
    emissions_df = aggregate_emissions(
        hourly_output_df, declarations_df, as_of, AREA_KEYS, ["co2_125"]
    )
    return (
        left_join_series(production_df, [emissions_df], AREA_KEYS)
        .selectExpr(*AREA_KEYS, "production_kwh", "coalesce(co2_125, 0) as co2_kg")
        .withColumn(
            "g_per_kwh",
            F.expr("if(production_kwh > 0, 1000 * co2_kg / production_kwh, null)"),
        )
    )


def compute_consumption_intensity(
    origins_df: DataFrame, intensities_df: DataFrame
) -> DataFrame:
    """Compute each area's consumption-based CO2 intensity as a weighted average over its origin areas.

    Intensities come from ``compute_co2_intensity`` and weights from ``trace_origins``. Imports from abroad have no
    declared emissions, so ``traced_share`` is the share with a known intensity and ``g_per_kwh`` covers only that
    share. Where no flows were traced, ``has_flows`` is false and the area is assumed to consume its own production.
    """
    origin_intensities_df = intensities_df.selectExpr(
        "price_area as origin_area", "hour_utc", "g_per_kwh"
    )
    untraced_df = intensities_df.join(origins_df, AREA_KEYS, "left_anti").selectExpr(
        *AREA_KEYS,
        "price_area as origin_area",
        "1D as origin_share",
        "false as has_flows",
    )
    shares_df = origins_df.withColumn("has_flows", F.lit(True)).unionByName(untraced_df)
    traced_share = F.when(F.col("g_per_kwh").isNotNull(), F.col("origin_share"))
    return (
        left_join_series(
            shares_df, [origin_intensities_df], ["origin_area", "hour_utc"]
        )
        .groupBy(*AREA_KEYS)
        .agg(
            total(F.expr("if(origin_area = price_area, origin_share, null)")).alias(
                "own_share"
            ),
            total(traced_share).alias("traced_share"),
            F.try_divide(
                F.sum(traced_share * F.col("g_per_kwh")), F.sum(traced_share)
            ).alias("g_per_kwh"),
            F.bool_or("has_flows").alias("has_flows"),
        )
    )


def rank_emitters(
    plant_output_df: DataFrame, declarations_df: DataFrame, as_of: datetime, n: int
) -> DataFrame:
    """Return the top ``n`` plants by CO2 per price area and year. Ties to the nearest gram are broken by plant ID."""
    group_keys = ["price_area", "reading_year"]
    with_year_df = plant_output_df.withColumn("reading_year", F.year("hour_utc"))
    plant_totals_df = aggregate_emissions(
        with_year_df, declarations_df, as_of, [*group_keys, "gsrn"], ["co2"]
    )
    ranked_df = top_n_per_group(
        plant_totals_df,
        group_keys,
        [F.round("co2", 3).desc(), F.asc("gsrn")],
        n,
        "plant_rank",
    )
    return ranked_df.selectExpr(*group_keys, "plant_rank", "gsrn", "co2 as co2_kg")


def _read_plant_output(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_plant_output(read_table(spark, data_dir, "meter_readings"))


def grid_declaration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export every plant reading split by fuel, with the fuel's declared emission factors."""
    plant_output_df = spread(_read_plant_output(spark, data_dir))
    declarations_df = read_declarations(spark, data_dir)
    # Number formatting dominates the export cost, so format each factor once before the join instead of per reading.
    export_df = split_production_by_fuel(
        plant_output_df,
        materialize(format_csv_columns(declarations_df, keep=["andel_el"])),
        as_of,
    )
    publish_report(export_df, resolve_job_folder(spark, out_dir, "grid_declaration"))
    return split_production_by_fuel(plant_output_df, declarations_df, as_of)


def plant_emissions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
    gzip_above: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export the emissions of twelve substances for every plant reading and fuel.

    The CSV output is about 30 times the size of the readings, so the files are written as ``.csv.gz`` when there are
    more than ``gzip_above`` readings. The default threshold is the number of rows that fit in a spreadsheet.
    """
    plant_output_df = _read_plant_output(spark, data_dir)
    report_df = compute_emissions_per_reading(
        spread(plant_output_df), read_declarations(spark, data_dir), as_of
    )
    publish_report(
        report_df,
        resolve_job_folder(spark, out_dir, "plant_emissions"),
        gzip=plant_output_df.count() > gzip_above,
    )
    return report_df


def emissions_by_fuel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export delivered power and all emissions by price area, time and fuel."""
    plant_output_df = _read_plant_output(spark, data_dir)
    declarations_df = read_declarations(spark, data_dir)
    report_df = aggregate_emissions(
        plant_output_df, declarations_df, as_of, FUEL_KEYS, list(EMISSION_FORMULAS)
    )
    return publish_summary(
        report_df, resolve_job_folder(spark, out_dir, "emissions_by_fuel")
    )


def emissions_by_area(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export delivered power and allocated CO2 by price area and time, including rows with a null fuel."""
    plant_output_df = _read_plant_output(spark, data_dir)
    declarations_df = read_declarations(spark, data_dir)
    report_df = aggregate_emissions(
        plant_output_df, declarations_df, as_of, AREA_KEYS, ["ellev", "co2_125"]
    )
    return publish_summary(
        report_df, resolve_job_folder(spark, out_dir, "emissions_by_area")
    )


def production_declaration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    as_of: datetime = AS_OF,
    include_wind: bool = False,
) -> DataFrame:
    """Write emissions by area, time and fuel for complete closed months, joined with solar and hydro production.

    Months with no edition or a missing series are skipped; see ``declaration_month_readiness`` to identify them. A
    rerun overwrites the monthly partitions it writes.
    """
    readings_df = read_table(spark, data_dir, "meter_readings")
    declarations_df = read_declarations(spark, data_dir)
    report_df = checkpoint(
        build_emissions_report(readings_df, declarations_df, start, as_of, include_wind)
    )
    table = Dataset(
        resolve_job_folder(spark, out_dir, "production_declaration"),
        report_df.schema,
        "hour_utc",
        Resolution.MONTH,
    )
    table.replace_partitions(report_df)
    return report_df


def co2_intensity_by_area(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the hourly CO2 intensity, in grams per kWh, of all power produced in each price area."""
    return compute_co2_intensity(
        read_table(spark, data_dir, "meter_readings"),
        read_declarations(spark, data_dir),
        as_of,
    )


def consumption_co2_intensity(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the CO2 intensity of power consumed per price area, including imports, for each hour with production."""
    intensities_df = checkpoint(co2_intensity_by_area(spark, data_dir, as_of=as_of))
    return compute_consumption_intensity(
        checkpoint(flow_origin_tracing(spark, data_dir)), intensities_df
    )


def top_emitting_plants(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, n: int = 10
) -> DataFrame:
    """Rank the top ``n`` plants by CO2 emissions in each price area and year."""
    return rank_emitters(
        _read_plant_output(spark, data_dir),
        read_declarations(spark, data_dir),
        as_of,
        n,
    )
