"""Plant declarations: cleaning, edition lookup and imputation of missing emission factors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.codes import strip_id_prefix
from wattloom.operators.cleaning import cast_columns, conform_columns, recode
from wattloom.operators.joins import join_skewed
from wattloom.sources.exports import publish_report
from wattloom.sources.snapshots import publish_snapshot
from wattloom.sources.tables import DECLARATION_NUMERIC_COLUMNS, read_table
from wattloom.workspace import resolve_job_folder

# Maps Danish fuel names to English. Some source files have a Unicode replacement character instead of 'æ'.
FUELS = {
    "Træ_mm": "Wood",
    "Tr\N{REPLACEMENT CHARACTER}_mm": "Wood",
    "Affald": "Waste",
    "Halm": "Straw",
    "Olie": "Oil",
    "Naturgas": "NaturalGas",
    "Biogas": "BioGas",
    "Kul": "Coal",
}

# Maps each source emission factor column, in grams per kWh, to its substance name.
SUBSTANCES = {
    "co2kwh": "co2",
    "so2kwh": "so2",
    "noxkwh": "nox",
    "nmvockwh": "nmvoc",
    "ch4kwh": "ch4",
    "cokwh": "co",
    "n2okwh": "n2o",
    "partiklerkwh": "particles",
    "flyveaskekwh": "flyash",
    "slaggekwh": "slag",
    "afsvovlkwh": "desulp",
    "affaldkwh": "waste",
}

# An edition is valid in its own year and the following four. Expiry is evaluated against ``as_of``.
EDITION_LIFETIME_YEARS = 5


def clean_declarations(raw_df: DataFrame) -> DataFrame:
    """Cast the factors to double, rename them to English and strip the plant ID prefix.

    No rows are dropped; unparseable numbers become null.
    """
    column_mapping = {
        "andelelprod": "andel_el",
        "gjialtpermwh": "fuel_consumption_gj",
        **SUBSTANCES,
    }
    passthrough_cols = ["elbrmwhlev", "elbrmwh", "faktor200", "faktor125", "co2oprkwh"]
    typed_df = cast_columns(
        raw_df, dict.fromkeys(DECLARATION_NUMERIC_COLUMNS, "double")
    )
    normalized_df = typed_df.withColumns(
        {
            "gsrn": strip_id_prefix(F.col("vrkgsrn")),
            "fuel": recode(F.col("rapgrp"), FUELS),
        }
    )
    output_cols = [
        "aar",
        "gsrn",
        "prisomraade",
        "fuel",
        "scada",
        *column_mapping.values(),
        *passthrough_cols,
    ]
    return conform_columns(normalized_df, rename=column_mapping, keep=output_cols)


def parse_edition_year(raw_year: Column) -> Column:
    """Parse an ``aar`` value as a year, returning null unless it is exactly four digits."""
    return F.when(raw_year.rlike(r"\A\d{4}\z"), raw_year.cast("int"))


def edition_partition_value(raw_year: Column) -> Column:
    """Return a declaration's partition value: its edition year, or 'unknown'."""
    return F.coalesce(parse_edition_year(raw_year).cast("string"), F.lit("unknown"))


def build_edition_calendar(declarations_df: DataFrame, as_of: datetime) -> DataFrame:
    """Map each calendar ``year`` up to 9999 to the latest unexpired ``edition`` from that year or earlier, if any.

    The edition is selected for the whole table: a plant missing from it does not fall back to an older edition.
    """
    valid_df = declarations_df.select(parse_edition_year(F.col("aar")).alias("edition"))
    valid_df = valid_df.filter(F.col("edition") > as_of.year - EDITION_LIFETIME_YEARS)
    editions_df = valid_df.agg(F.sort_array(F.collect_set("edition")).alias("editions"))
    indexed_df = editions_df.select(
        "editions", F.posexplode("editions").alias("index", "edition")
    )
    end_year = F.coalesce(F.get("editions", F.col("index") + 1) - 1, F.lit(9999))
    return indexed_df.select(
        F.explode(F.sequence("edition", end_year)).alias("year"), "edition"
    )


def with_edition(df: DataFrame, time_col: str, calendar_df: DataFrame) -> DataFrame:
    """Add the ``edition`` that applies at ``time_col``, or null if there is none."""
    # The calendar has at most one row per four-digit year, so it is always small enough to broadcast.
    lookup_df = F.broadcast(calendar_df.withColumnRenamed("year", "_year"))
    return df.join(lookup_df, F.year(time_col) == F.col("_year"), "left").drop("_year")


def estimate_co2_factors(raw_df: DataFrame) -> DataFrame:
    """Impute missing CO2 factors from fuel use with a per-fuel linear regression through the origin."""
    typed_df = cast_columns(
        raw_df, dict.fromkeys(["andelelprod", "gjialtpermwh", "co2kwh"], "double")
    )
    typed_df = typed_df.withColumn(
        "fuel_use", F.col("andelelprod") * F.col("gjialtpermwh")
    )
    slope = F.expr("try_divide(sum(fuel_use * co2kwh), sum(fuel_use * fuel_use))")
    coefficients_df = (
        typed_df.filter("co2kwh is not null")
        .groupBy("rapgrp")
        .agg(slope.alias("coefficient"))
    )
    missing_df = join_skewed(
        typed_df.filter("co2kwh is null"), coefficients_df, ["rapgrp"], "left"
    )
    return missing_df.selectExpr(
        "aar",
        "vrkgsrn",
        "rapgrp",
        "coefficient",
        "coefficient * fuel_use as estimated_co2kwh",
    )


def read_declarations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean all editions of the plant declarations."""
    return clean_declarations(read_table(spark, data_dir, "plant_declarations"))


def clean_plant_declarations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean all editions of the plant declarations, write them partitioned by edition year and export them."""
    job_dir = resolve_job_folder(spark, out_dir, "clean_plant_declarations")
    with_edition_df = read_declarations(spark, data_dir).withColumn(
        "edition", edition_partition_value(F.col("aar"))
    )
    cleaned_df = publish_snapshot(
        with_edition_df, f"{job_dir}/table", keys=["edition"]
    ).drop("edition")
    publish_report(cleaned_df, job_dir)
    return cleaned_df


def co2_factor_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing CO2 factors from fuel use, with one coefficient per fuel fitted on complete declarations."""
    return estimate_co2_factors(read_table(spark, data_dir, "plant_declarations"))
