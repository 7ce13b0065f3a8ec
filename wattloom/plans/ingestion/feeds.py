"""Jobs that parse metering service responses into typed records and land them in daily partitions.

The jobs share these options: ``start`` and ``end`` limit the run to the requested days, ``start <= data_day < end``.
``strict`` fails on a malformed response or invalid result before anything is written, instead of quarantining it.
"""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.errors import require_no_violations
from wattloom.functions.times import DAY
from wattloom.operators.aggregates import pivot_mean
from wattloom.operators.cleaning import filter_period, recode
from wattloom.operators.joins import join_skewed
from wattloom.operators.partitioning import spread
from wattloom.plans.market.flows import to_directed_flows
from wattloom.sources.compaction import append_to_log
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import overwrite_groups, rewrite
from wattloom.sources.quarantine import write_quarantine
from wattloom.sources.responses import (
    CONSUMPTION_FEED,
    FLOW_FEED,
    PLANT_FEED,
    SERVICE_FEEDS,
    SOLAR_FEED,
    SOURCE_DAY,
    ServiceFeed,
    drop_malformed_responses,
    add_result_count,
    filter_valid_results,
    screen_responses,
)
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder, materialize

# Maps the solar feed's size categories to output columns. Any other category defaults to the smallest size.
SOLAR_SIZES = {"> 40 kW": "ge40", "10-40 kW": "ge10lt40"}
SMALLEST_SOLAR_SIZE = "lt10"

# Half a unit in the last decimal place that the service reports.
READING_TOLERANCE_KWH = 0.0005


def flow_records(results: DataFrame) -> DataFrame:
    """Convert valid flow feed results to directed flows."""
    columns = ["timestamp_utc", "connection_name", "in_area", "out_area", "qnt"]
    return to_directed_flows(results).select("source_id", "data_day", *columns)


def plant_records(results: DataFrame) -> DataFrame:
    """Convert valid plant feed results to plant readings."""
    label_columns = [name.lower() for name in PLANT_FEED.labels]
    return results.selectExpr(
        "source_id", "data_day", "timestamp_utc", *label_columns, "value as qnt"
    )


def consumption_records(results: DataFrame) -> DataFrame:
    """Convert valid consumption feed results to readings per price area."""
    columns = [
        "utc_hour_text_full",
        "price_area_code",
        "value as reading_value",
        "timestamp_utc",
    ]
    return results.selectExpr("source_id", "data_day", *columns)


def to_solar_records(results: DataFrame) -> DataFrame:
    """Pivot valid solar feed results to one row per timestamp and municipality, with the mean of each size class."""
    size_class = recode(F.col("prod_eff_cat_0_10_40"), SOLAR_SIZES, SMALLEST_SOLAR_SIZE)
    renamed = results.withColumnRenamed(
        "current_merge_municipality_code", "municipality_no"
    )
    size_classes = [*SOLAR_SIZES.values(), SMALLEST_SOLAR_SIZE]
    return pivot_mean(
        renamed, ["timestamp_utc", "municipality_no"], size_class, size_classes, "value"
    )


def validate_responses(
    files: DataFrame,
    feed: ServiceFeed,
    folder: str,
    strict: bool = False,
    newest: bool = True,
) -> DataFrame:
    """Validate a feed's responses once and quarantine the invalid rows, or fail on them if ``strict`` is set."""
    validated = screen_responses(files, feed, newest, audit=True)
    rejected = validated.filter("problem is not null").drop("timestamp_utc", "value")
    if strict:
        require_no_violations(
            rejected.select("file_id", "result_no", "problem"),
            f"the {feed.name} feed has bad input",
        )
    write_quarantine(folder, rejected)
    return validated


def find_newer_responses(
    files: DataFrame, folder: str, start: date | None, end: date | None
) -> tuple[DataFrame, Dataset]:
    """Return the responses in the date range that are newer than the landed ones, and the ledger of landed responses.

    The caller must append to the ledger after all other writes.
    """
    ledger = Dataset(
        f"{folder}/landed_responses",
        files.select(*SOURCE_DAY, "file_id").schema,
        "data_day",
    )
    landed = ledger.read_range(files.sparkSession, start, end).withColumnRenamed(
        "file_id", "landed_id"
    )
    files_in_range = filter_period(files, "data_day", start, end)
    is_outdated = F.col("file_id") <= F.col("landed_id")
    return (
        join_skewed(
            files_in_range,
            landed,
            SOURCE_DAY,
            "left_anti",
            is_outdated,
            match_nulls=True,
        ),
        ledger,
    )


def ingest_feed(
    files: DataFrame,
    feed: ServiceFeed,
    to_records: Callable[[DataFrame], DataFrame],
    folder: str,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Land a feed's records as JSON partitioned by ``data_day``, and return all landed records in the date range.

    A response overwrites only the existing records for its source and day. All sources share each day's files, so the
    file count does not grow with the number of sources. Only responses from ``find_newer_responses`` are parsed.
    """
    new_files, ledger = find_newer_responses(files, folder, start, end)
    validated = validate_responses(new_files, feed, folder, strict)
    records = to_records(filter_valid_results(validated))
    responses = (
        drop_malformed_responses(validated).select(ledger.schema.names).distinct()
    )
    target = Dataset(
        f"{folder}/records",
        records.schema,
        "data_day",
        Resolution.DAY,
        file_format="json",
    )
    if not drop_malformed_responses(validated).isEmpty():
        overwrite_groups(target, records, responses.select(SOURCE_DAY))
        append_to_log(ledger, responses)
    return target.read_range(files.sparkSession, start, end).drop("data_day")


def reconcile_plants(results: DataFrame, readings: DataFrame) -> DataFrame:
    """Count matching, differing and missing readings against the store, per plant and day in valid feed results."""
    incoming = results.filter("prod_gsrn is not null and value is not null")
    incoming = materialize(
        incoming.selectExpr("prod_gsrn as gsrn", "timestamp_utc", "value as fed")
    )
    day = F.col("timestamp_utc").cast("date")
    # Small enough to broadcast at one row per day. The semi join drops stored history of other days before the shuffle.
    feed_days = F.broadcast(incoming.select(day.alias("fed_day")).distinct())
    stored = readings.filter(
        "dataset = 'plant' and gsrn is not null and qnt is not null"
    )
    stored = stored.selectExpr("gsrn", "timestamp_utc", "qnt as kept").join(
        feed_days, day == F.col("fed_day"), "semi"
    )

    by_timestamp = incoming.unionByName(stored, allowMissingColumns=True).groupBy(
        "gsrn", "timestamp_utc"
    )
    by_timestamp = by_timestamp.agg(
        F.sum("fed").alias("fed"), F.sum("kept").alias("kept")
    )
    is_match = F.abs(F.col("fed") - F.col("kept")) < READING_TOLERANCE_KWH
    daily_counts = by_timestamp.groupBy("gsrn", day.alias("reading_day")).agg(
        F.count_if(is_match).alias("n_equal"),
        F.count_if(~is_match).alias("n_different"),
        F.count_if(F.col("kept").isNull()).alias("n_feed_only"),
        F.count_if(F.col("fed").isNull()).alias("n_stored_only"),
    )
    return daily_counts.filter("n_equal + n_different + n_feed_only > 0")


def summarize_delivery_status(files: DataFrame, as_of: datetime) -> DataFrame:
    """Summarize fetch outcomes per feed, source and day, and identify the latest usable response.

    The ``status`` is 'ok' if the latest response has results, 'stale' if only an older one does, else 'missing'. Every
    day from a source's first day through the day before ``as_of`` has a row, even if it was never fetched.
    """
    n_results = F.col("n_results")
    usable_id = F.when(n_results > 0, F.col("file_id"))
    status = F.when(F.max(usable_id).isNull(), "missing").when(
        F.max(usable_id) < F.max("file_id"), "stale"
    )
    keys = ["feed", "source_id", "data_day"]
    fetch_stats = materialize(
        add_result_count(spread(files.filter(F.col("feed").isin(*SERVICE_FEEDS))))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_fetches"),
            F.count_if(n_results.isNull()).alias("n_broken"),
            F.count_if(n_results == 0).alias("n_empty"),
            F.max(usable_id).alias("file_id"),
            F.max_by(n_results, usable_id).alias("n_results"),
            status.otherwise("ok").alias("status"),
        )
    )
    by_source = filter_period(fetch_stats, "data_day", end=as_of.date()).groupBy(
        "feed", "source_id"
    )
    date_spine = by_source.agg(
        F.explode(F.sequence(F.min("data_day"), F.lit(as_of.date() - DAY))).alias(
            "data_day"
        )
    )
    unfetched_days = join_skewed(
        date_spine, fetch_stats, keys, "left_anti", match_nulls=True
    ).selectExpr(
        *keys,
        "0L as n_fetches",
        "0L as n_broken",
        "0L as n_empty",
        "'missing' as status",
    )
    return fetch_stats.unionByName(unfetched_days, allowMissingColumns=True)


def ingest_cross_border_flows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the latest cross-border flow responses into typed, directed power flows and land them by day."""
    folder = resolve_job_folder(spark, out_dir, "cross_border_flows")
    files = read_table(spark, data_dir, "source_files")
    return ingest_feed(files, FLOW_FEED, flow_records, folder, start, end, strict)


def ingest_plant_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the latest plant metering responses into typed readings and land them by day."""
    folder = resolve_job_folder(spark, out_dir, "plant_feed")
    files = read_table(spark, data_dir, "source_files")
    return ingest_feed(files, PLANT_FEED, plant_records, folder, start, end, strict)


def ingest_regulated_consumption(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the latest regulated-consumption responses into typed readings per price area and land them by day."""
    folder = resolve_job_folder(spark, out_dir, "regulated_consumption")
    files = read_table(spark, data_dir, "source_files")
    return ingest_feed(
        files, CONSUMPTION_FEED, consumption_records, folder, start, end, strict
    )


def ingest_solar_by_municipality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    start: date | None = None,
    end: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Pivot the latest solar responses by plant size into one record per timestamp and municipality, and land them.

    A record aggregates all sources, and a response can span UTC days other than the requested one. The readings are
    therefore also stored, partitioned by reading day, with an index of the days each source's responses have covered.
    A run parses only newer responses and rebuilds only the affected partitions. It returns the records of every
    reading day covered by the responses for the requested days.
    """
    folder = resolve_job_folder(spark, out_dir, "solar_by_municipality")
    new_files, ledger = find_newer_responses(
        read_table(spark, data_dir, "source_files"), folder, start, end
    )
    validated = validate_responses(new_files, SOLAR_FEED, folder, strict)
    responses = (
        drop_malformed_responses(validated).select(ledger.schema.names).distinct()
    )
    labels = [name.lower() for name in SOLAR_FEED.labels]
    day_expr = "cast(timestamp_utc as date) as reading_day"
    new_readings = filter_valid_results(validated).selectExpr(
        *SOURCE_DAY, day_expr, *labels, "timestamp_utc", "value"
    )

    day_index = Dataset(
        f"{folder}/reached_days",
        new_readings.select(*SOURCE_DAY, "reading_day").schema,
        "data_day",
    )
    reading_store = Dataset(
        f"{folder}/readings", new_readings.schema, "reading_day", Resolution.DAY
    )
    schema = to_solar_records(new_readings).schema
    target = Dataset(
        f"{folder}/records", schema, "timestamp_utc", Resolution.DAY, file_format="json"
    )
    partition_time = F.col("reading_day").alias("timestamp_utc")
    if not drop_malformed_responses(validated).isEmpty():
        # Update the index first, so that a later response also overwrites partial output from an interrupted run.
        append_to_log(day_index, new_readings.select(day_index.schema.names).distinct())
        affected_days = join_skewed(
            day_index.read_range(spark, start, end),
            responses,
            SOURCE_DAY,
            "semi",
            match_nulls=True,
        )
        affected_days = materialize(affected_days)
        overwrite_groups(reading_store, new_readings, affected_days)
        records = to_solar_records(reading_store.read_around(affected_days))
        rewrite(
            target,
            affected_days.select(partition_time),
            lambda _: records,
            may_empty=True,
        )
        append_to_log(ledger, responses)
    return target.read_around(
        day_index.read_range(spark, start, end).select(partition_time)
    )


def plant_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest plant responses with stored readings to find the plants and days that need a reload."""
    results = filter_valid_results(
        screen_responses(read_table(spark, data_dir, "source_files"), PLANT_FEED)
    )
    return reconcile_plants(results, read_table(spark, data_dir, "meter_readings"))


def feed_delivery_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which days of the service feeds have a missing or stale response and need to be fetched again."""
    return summarize_delivery_status(read_table(spark, data_dir, "source_files"), as_of)
