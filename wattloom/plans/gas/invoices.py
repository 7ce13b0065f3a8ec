"""Reconciliation of gas invoices against allocated quantities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.numbers import total
from wattloom.functions.times import month_start
from wattloom.operators.cleaning import filter_values
from wattloom.operators.selection import last_per_key
from wattloom.plans.gas.records import REVISION_ORDER, SERIES_KEYS, to_keyed_records
from wattloom.sources.tables import read_table
from wattloom.sources.uploads import INVOICES, get_valid_measures


def reconcile_invoices(invoices: DataFrame, keyed_records: DataFrame) -> DataFrame:
    """Aggregate distinct invoice lines and latest allocations per player and gas month, with a match status."""
    invoice_lines = (
        invoices.filter("measure is not null")
        .select("name", "time", "measure")
        .distinct()
    )
    invoiced = invoice_lines.select(
        F.col("name").alias("player_code"),
        month_start(F.col("time")).alias("gas_month"),
        "measure",
    )
    latest = last_per_key(
        filter_values(keyed_records, {"dataset": "allocation"}),
        SERIES_KEYS,
        REVISION_ORDER,
    )
    allocated = latest.select(
        "player_code", month_start(F.col("gas_day")).alias("gas_month"), "quantity_kwh"
    )
    monthly_totals = (
        invoiced.unionByName(
            allocated.filter("quantity_kwh is not null"), allowMissingColumns=True
        )
        .groupBy("player_code", "gas_month")
        .agg(
            F.count("measure").alias("n_lines"),
            total("measure").alias("invoiced_amount"),
            F.count("quantity_kwh").alias("n_allocations"),
            total("quantity_kwh").alias("allocated_kwh"),
        )
    )
    status = F.when(F.col("n_lines") == 0, "not_invoiced").when(
        F.col("n_allocations") == 0, "not_allocated"
    )
    return monthly_totals.withColumn("status", status.otherwise("matched"))


def gas_invoice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each gas player's monthly invoices with their allocations to find months where either is missing."""
    invoices = get_valid_measures(read_table(spark, data_dir, "source_files"), INVOICES)
    return reconcile_invoices(
        invoices, to_keyed_records(read_table(spark, data_dir, "gas_records"))
    )
