"""Cross-border power flows, energy balance per price area and flow tracing."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.functions.times import HOUR, time_bucket_index, time_bucket_start
from wattloom.operators.aggregates import resample, sum_by
from wattloom.operators.partitioning import repartition_across_tasks
from wattloom.sources.exports import publish_report
from wattloom.sources.responses import (
    CONSUMPTION_FEED,
    FLOW_FEED,
    drop_malformed_responses,
    filter_valid_results,
    screen_responses,
)
from wattloom.sources.tables import PRODUCTION_DATASETS, read_table
from wattloom.workspace import resolve_job_folder, materialize

# The flow feed's values for the two directions and for meters placed on the domestic side of a border.
IMPORT = "Import"
EXPORT = "Eksport"
HOME_PLACEMENT = "DK"


def orient_flows(results: DataFrame) -> DataFrame:
    """Keep flows metered on the domestic side and add their destination (``in_area``) and source (``out_area``)."""
    direction = F.col("foreign_import_eksport")
    price_area = F.col("foreign_price_area")
    connected_area = F.col("foreign_connected_area")
    return results.where(F.col("foreign_placement") == HOME_PLACEMENT).withColumns(
        {
            "connection_name": F.col("foreign_connection"),
            "direction": direction,
            "in_area": F.when(direction == IMPORT, price_area).otherwise(
                connected_area
            ),
            "out_area": F.when(direction == EXPORT, price_area).otherwise(
                connected_area
            ),
        }
    )


def to_directed_flows(results: DataFrame) -> DataFrame:
    """Return oriented flows with an absolute ``qnt``, since ``in_area`` and ``out_area`` encode the direction."""
    return orient_flows(results).withColumn("qnt", F.abs("value"))


def compute_energy_balance(
    consumption: DataFrame, flows: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute the energy balance terms and their residual for each price area and hour with consumption data.

    The three inputs are unioned and aggregated once, which avoids three separate aggregations and their joins.
    """
    combined = (
        consumption.where("value is not null")
        .selectExpr(
            "price_area_code as price_area",
            "timestamp_utc as hour_utc",
            "'consumption' as term",
            "value",
        )
        .union(
            flows.where(F.col("direction").isin(IMPORT, EXPORT)).select(
                "foreign_price_area",
                "timestamp_utc",
                F.when(F.col("direction") == IMPORT, "imports").otherwise("exports"),
                "qnt",
            )
        )
        .union(
            readings.where(
                F.col("dataset").isin(*PRODUCTION_DATASETS, "loss")
            ).selectExpr(
                "price_area",
                "timestamp_utc",
                "if(dataset = 'loss', 'losses', 'production')",
                "qnt",
            )
        )
    )
    terms = ["production", "imports", "exports", "losses", "consumption"]
    sums = [
        total(F.when(F.col("term") == term, F.col("value"))).alias(term)
        for term in terms
    ]
    has_consumption = F.bool_or(F.col("term") == "consumption").alias("has_consumption")
    return (
        resample(combined, ["price_area"], "hour_utc", HOUR, *sums, has_consumption)
        .where("has_consumption")
        .drop("has_consumption")
        .withColumn(
            "residual", F.expr("production + imports - exports - losses - consumption")
        )
    )


def trace_origins(flows: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each producing area's share of power by origin area, for every hour with a cross-border flow.

    Assumes proportional sharing: an area's outflows have the same mix as its production and inflows combined. Flows
    can form cycles, so each hour is solved as a linear system. Spark first aggregates the inputs to one row per hour
    and area pair, so the size of each system depends on the number of bidding zones rather than on data volume.
    """
    border_flows = flows.where("in_area != out_area and qnt > 0").select(
        "timestamp_utc", "in_area", "out_area", "qnt"
    )
    # Model production as a flow from an area to itself.
    production = readings.where(
        F.col("dataset").isin(*PRODUCTION_DATASETS) & (F.col("qnt") > 0)
    )
    supplies = border_flows.union(
        production.select("timestamp_utc", "price_area", "price_area", "qnt")
    )
    # Pass hours as integer indices, since pandas supports a narrower timestamp range than Spark.
    indexed = supplies.withColumn(
        "hour", time_bucket_index(F.col("timestamp_utc"), HOUR)
    )
    hourly = repartition_across_tasks(
        sum_by(indexed, ["hour", "in_area", "out_area"], ["qnt"]), ["hour"]
    )
    has_flows = F.bool_or(F.col("in_area") != F.col("out_area")).over(
        Window.partitionBy("hour")
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def solve_hour(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        area_codes, areas = pd.factorize(
            np.concatenate([pdf["in_area"], pdf["out_area"]])
        )
        supply = np.zeros((len(areas), len(areas)))
        supply[area_codes[: len(pdf)], area_codes[len(pdf) :]] = pdf["qnt"]
        has_production = supply.diagonal() > 0

        # An area with no production is treated as its own origin, regardless of its inflows.
        mix = np.eye(len(areas))
        mix[has_production] = supply[has_production] / supply[has_production].sum(
            axis=1, keepdims=True
        )
        local_shares = np.diag(mix.diagonal())
        shares = np.linalg.solve(
            np.eye(len(areas)) - (mix - local_shares), local_shares
        )

        # Use graph reachability to find the positive shares, since the solution may contain floating-point noise.
        reachable = mix > 0
        for _ in range(len(areas).bit_length()):
            reachable = reachable @ reachable
        area_idx, origin_idx = np.nonzero(reachable & has_production[:, None])
        columns = {
            "price_area": areas[area_idx],
            "origin_area": areas[origin_idx],
            "origin_share": shares[area_idx, origin_idx],
        }
        return pd.DataFrame({"hour": key[0], **columns})

    hours_with_flows = hourly.withColumn("has_flows", has_flows).where("has_flows")
    schema = "hour bigint, price_area string, origin_area string, origin_share double"
    origin_shares = hours_with_flows.groupBy("hour").applyInPandas(solve_hour, schema)
    return origin_shares.select(
        time_bucket_start(F.col("hour"), HOUR).alias("hour_utc"),
        *origin_shares.columns[1:]
    )


def _read_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_directed_flows(
        filter_valid_results(
            screen_responses(read_table(spark, data_dir, "source_files"), FLOW_FEED)
        )
    )


def signed_border_flows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export cross-border flows as reported by the service, with signed quantities, raw timestamps and a total."""
    results = drop_malformed_responses(
        screen_responses(read_table(spark, data_dir, "source_files"), FLOW_FEED)
    )
    flows = orient_flows(results).where("value is not null or netto_value is null")
    report = materialize(
        flows.selectExpr(
            "utc_hour_text_full as time_text",
            "connection_name",
            "direction",
            "in_area",
            "out_area",
            "value as qnt",
        )
    )
    publish_report(
        report,
        resolve_job_folder(spark, out_dir, "signed_border_flows"),
        totals=["qnt"],
    )
    return report


def area_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance production, cross-border flows, losses and regulated consumption for each price area and hour."""
    consumption = filter_valid_results(
        screen_responses(read_table(spark, data_dir, "source_files"), CONSUMPTION_FEED)
    )
    return compute_energy_balance(
        consumption,
        _read_flows(spark, data_dir),
        read_table(spark, data_dir, "meter_readings"),
    )


def flow_origin_tracing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each price area's hourly power supply through neighbouring areas to where it was produced."""
    return trace_origins(
        _read_flows(spark, data_dir), read_table(spark, data_dir, "meter_readings")
    )
