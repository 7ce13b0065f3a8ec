"""Emission amounts: plant output multiplied by the emission factors declared for each of the plant's fuels.

The transforms take the results of ``series.select_plant_output`` and ``clean_declarations``. Energy is in MWh and
substances are in kg. The suffixes 125 and 200 identify the two methods of allocating a combined heat and power plant's
emissions between heat and power.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.aggregates import drop_null_keys
from wattloom.operators.cleaning import conform_columns
from wattloom.operators.joins import join_skewed
from wattloom.plans.emissions.declarations import (
    SUBSTANCES,
    build_edition_calendar,
    parse_edition_year,
    with_edition,
)

# SQL expression per measure, given ``kwh`` and one declaration row. Only delivered power is scaled by the fuel share.
EMISSION_FORMULAS = {
    "ellev": "kwh * andel_el / 1000",
    "co2": "kwh * co2 / 1000",
    "co2_200": "kwh * co2 / 1000 * faktor200",
    **{
        f"{substance}_125": f"kwh * {substance} / 1000 * faktor125"
        for substance in SUBSTANCES.values()
    },
}

# Constant label columns of the grid declaration.
GRID_LABELS = {
    "version": "",
    "heat_power_allocation": "Grid",
    "fuel_allocation_method": "Total",
}

PLANT_EDITION_KEYS = ["edition", "gsrn"]


def join_declarations(
    plant_output_df: DataFrame, declarations_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Join readings to their plant's declarations in the applicable edition, giving one row per reading and fuel."""
    with_edition_df = with_edition(
        plant_output_df, "hour_utc", build_edition_calendar(declarations_df, as_of)
    )
    return join_skewed(
        with_edition_df,
        declarations_df.withColumn("edition", parse_edition_year(F.col("aar"))),
        PLANT_EDITION_KEYS,
    )


def split_production_by_fuel(
    plant_output_df: DataFrame, declarations_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Split each reading's production by fuel and include the fuel's declared emission factors."""
    joined_df = join_declarations(plant_output_df, declarations_df, as_of).withColumn(
        "production_mwh", F.expr(EMISSION_FORMULAS["ellev"])
    )
    dimension_cols = [
        "price_area",
        "hour_utc",
        "version",
        "gsrn",
        "heat_power_allocation",
        "fuel",
        "fuel_allocation_method",
    ]
    measure_cols = [
        "production_mwh",
        "fuel_consumption_gj",
        "andel_el",
        *SUBSTANCES.values(),
    ]
    return conform_columns(
        joined_df, constants=GRID_LABELS, keep=[*dimension_cols, *measure_cols]
    )


def compute_emissions_per_reading(
    plant_output_df: DataFrame, declarations_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute all emission measures for each reading and fuel."""
    measure_exprs = (
        f"{formula} as {name}" for name, formula in EMISSION_FORMULAS.items()
    )
    joined_df = join_declarations(plant_output_df, declarations_df, as_of)
    return joined_df.selectExpr(
        "price_area", "hour_utc", "gsrn", "fuel", "andel_el", *measure_exprs
    )


def compute_plant_emission_rates(
    declarations_df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute per-kWh emission rates for each plant and edition, summed over its ``n_rows`` declaration rows.

    All measures are proportional to output. Aggregations over readings can therefore join to these rates, one row per
    plant, edition and ``by``, and avoid the fan-out of joining every reading to every declaration row.
    """
    unit_output_df = declarations_df.withColumns(
        {"edition": parse_edition_year(F.col("aar")), "kwh": F.lit(1.0)}
    )
    rate_exprs = (
        F.expr(f"sum({EMISSION_FORMULAS[name]}) as {name}") for name in measures
    )
    return unit_output_df.groupBy(*PLANT_EDITION_KEYS, *by).agg(
        F.count("*").alias("n_rows"), *rate_exprs
    )


def aggregate_emissions(
    plant_output_df: DataFrame,
    declarations_df: DataFrame,
    as_of: datetime,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` by ``keys``, which are columns of ``plant_output_df`` and optionally 'fuel'.

    Rows with a null key are dropped. The 'n_pairs' measure counts the matching (reading, declaration row) pairs.
    """
    emission_measures = [name for name in measures if name in EMISSION_FORMULAS]
    rates_df = compute_plant_emission_rates(
        declarations_df,
        emission_measures,
        by=[key for key in keys if key not in plant_output_df.columns],
    )
    with_edition_df = with_edition(
        plant_output_df, "hour_utc", build_edition_calendar(declarations_df, as_of)
    )
    agg_exprs = {
        "n_pairs": "sum(n_rows)",
        **{name: f"coalesce(sum(kwh * {name}), 0)" for name in emission_measures},
    }
    joined_df = drop_null_keys(
        join_skewed(with_edition_df, rates_df, PLANT_EDITION_KEYS), keys
    )
    return joined_df.groupBy(*keys).agg(
        *(F.expr(f"{agg_exprs[name]} as {name}") for name in measures)
    )
