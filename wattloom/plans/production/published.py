"""Reports on the published settlement and municipality tables, with periods specified in local time."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import LOCAL_ZONE
from wattloom.functions.times import local_to_utc, timestamp_ntz_lit, utc_to_local
from wattloom.operators.cleaning import add_row_totals, filter_period, filter_values
from wattloom.operators.pages import SortKey, paginate
from wattloom.sources.exports import publish_report
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder

ONSHORE_MEASURES = ["onshore_lt50_mwh", "onshore_ge50_mwh"]
OFFSHORE_MEASURES = ["offshore_lt100_mwh", "offshore_ge100_mwh"]
SOLAR_MEASURES = [
    "solar_lt10_mwh",
    "solar_10_40_mwh",
    "solar_ge40_mwh",
    "solar_self_mwh",
]
PLANT_MEASURES = ["central_mwh", "decentral_mwh", "commercial_mwh"]

SETTLEMENT_MEASURES = [
    *PLANT_MEASURES,
    *ONSHORE_MEASURES,
    *OFFSHORE_MEASURES,
    *SOLAR_MEASURES,
    "hydro_mwh",
]
HOUR_MEASURES = ["solar_mwh", *OFFSHORE_MEASURES, "onshore_mwh", "thermal_mwh"]
MONTH_MEASURES = [
    "onshore_mwh",
    "offshore_mwh",
    "solar_mwh",
    "central_mwh",
    "decentral_mwh",
]

_COLUMNS_BY_REPORT = {
    "settlement": ["row_id", "hour_utc", *SETTLEMENT_MEASURES],
    "municipality_hour": ["row_id", "hour_utc", "municipality_no", *HOUR_MEASURES],
    "municipality_month": ["row_id", "month_start", "municipality_no", *MONTH_MEASURES],
}


def read_published(spark: SparkSession, data_dir: str, report_name: str) -> DataFrame:
    """Read the rows and columns that belong to one of the three published reports."""
    published = read_table(spark, data_dir, "published_production")
    return filter_values(published, {"report": report_name}).select(
        _COLUMNS_BY_REPORT[report_name]
    )


def filter_local_period(
    df: DataFrame, start: datetime, end: datetime, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Filter ``hour_utc`` to a local time range. The bounds are converted to UTC to allow predicate pushdown."""
    hour = F.col("hour_utc")
    return df.filter(
        (hour >= local_to_utc(timestamp_ntz_lit(start), zone))
        & (hour < local_to_utc(timestamp_ntz_lit(end), zone))
    )


def settlement_day_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    local_day: date | None = None,
) -> DataFrame:
    """Export settled hourly production with solar and onshore totals, optionally for a single local day.

    The export is ordered by hour and includes each measure's total per local day.
    """
    settlement = read_published(spark, data_dir, "settlement").filter(
        "hour_utc is not null"
    )
    if local_day is not None:
        midnight = datetime.combine(local_day, time.min)
        settlement = filter_local_period(
            settlement, midnight, midnight + timedelta(days=1)
        )
    local_day_col = utc_to_local(F.col("hour_utc")).cast("date").alias("local_day")
    measure_groups = {"solar": SOLAR_MEASURES, "onshore": ONSHORE_MEASURES}
    report = add_row_totals(
        settlement.select("row_id", local_day_col, "hour_utc", *SETTLEMENT_MEASURES),
        measure_groups,
    )

    folder = resolve_job_folder(spark, out_dir, "settlement_day_report")
    publish_report(
        report.orderBy("hour_utc", "row_id"),
        folder,
        [*SETTLEMENT_MEASURES, *measure_groups],
        ["local_day"],
    )
    return report


def municipality_hour_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: datetime = datetime(2021, 8, 1),
    end: datetime = datetime(2021, 8, 2),
) -> DataFrame:
    """Export the hourly production of all municipalities for the local time range ``[start, end)``, with totals."""
    report = filter_local_period(
        read_published(spark, data_dir, "municipality_hour"), start, end
    )
    publish_report(
        report,
        resolve_job_folder(spark, out_dir, "municipality_hour_report"),
        HOUR_MEASURES,
    )
    return report


def municipality_month_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date = date(2021, 8, 1),
    end: date = date(2021, 9, 1),
) -> DataFrame:
    """Export the monthly production of all municipalities for the date range ``[start, end)``.

    The table stores local months, so the bounds are not converted to UTC.
    """
    report = filter_period(
        read_published(spark, data_dir, "municipality_month"), "month_start", start, end
    )
    publish_report(
        report, resolve_job_folder(spark, out_dir, "municipality_month_report")
    )
    return report


def published_newest_page(
    spark: SparkSession, data_dir: str, *, offset: int = 100, page_size: int = 100
) -> DataFrame:
    """Return a page of hourly municipality production, newest first. ``row_id`` breaks ties, so pages never overlap."""
    hourly = read_published(spark, data_dir, "municipality_hour").drop(
        *OFFSHORE_MEASURES
    )
    return paginate(
        hourly,
        [SortKey("hour_utc", descending=True), SortKey("row_id")],
        page_size,
        offset,
    )
