"""Jobs that replace the metering service's initial responses with the latest ones once a day's values have settled."""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import AS_OF
from wattloom.functions.numbers import total
from wattloom.functions.times import DAY, MICROSECOND
from wattloom.operators.cleaning import filter_period
from wattloom.operators.joins import left_join_series
from wattloom.plans.ingestion.feeds import (
    validate_responses,
    consumption_records,
    flow_records,
    plant_records,
)
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import (
    commit_staged_rewrite,
    is_loaded,
    load_once,
    overwrite_groups,
)
from wattloom.sources.responses import (
    SERVICE_FEEDS,
    SOURCE_DAY,
    drop_malformed_responses,
    filter_valid_results,
    screen_responses,
)
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder, materialize

# Metered values are final after eight days. A routine reload covers the three full days before that cutoff.
SETTLING_TIME = timedelta(days=8)
RELOAD_WINDOW = timedelta(days=3)

# Maps each feed to the function that builds its typed records and the name of its kWh column.
TYPED_FEEDS = {
    "flow": (flow_records, "qnt"),
    "consumption": (consumption_records, "reading_value"),
    "plant": (plant_records, "qnt"),
}


def get_settled_date_range(
    as_of: datetime, start: date | None = None, end: date | None = None
) -> tuple[date, date]:
    """Return the ``[start, end)`` range to reload, limited to days starting before ``as_of - SETTLING_TIME``."""
    settlement_cutoff = as_of - SETTLING_TIME
    if start is None and end is None:
        end = settlement_cutoff.date()
    max_end = (settlement_cutoff - MICROSECOND).date() + DAY
    return start or settlement_cutoff.date() - RELOAD_WINDOW, min(
        end or max_end, max_end
    )


def backfill_feed(
    files_df: DataFrame,
    feed: str,
    feed_dir: str,
    as_of: datetime,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Overwrite a feed's typed records for the settled date range and return before/after totals per source and day.

    The initial load uses the first usable response for each source and day. A response may yield no valid records,
    so a second table tracks which response was loaded. Malformed responses and invalid results are quarantined.
    """
    spark, (to_records, kwh_col) = files_df.sparkSession, TYPED_FEEDS[feed]
    files_df = files_df.filter("data_day is not null")

    def parse(batch_df: DataFrame, newest: bool) -> tuple[DataFrame, DataFrame]:
        validated_df = validate_responses(
            batch_df, SERVICE_FEEDS[feed], feed_dir, newest=newest
        )
        return (
            to_records(filter_valid_results(validated_df)),
            drop_malformed_responses(validated_df)
            .select(*SOURCE_DAY, "file_id")
            .distinct(),
        )

    new_records_df, new_responses_df = parse(
        filter_period(files_df, "data_day", *get_settled_date_range(as_of, start, end)),
        newest=True,
    )
    records_dataset = Dataset(
        f"{feed_dir}/records", new_records_df.schema, "data_day", Resolution.DAY
    )
    responses_dataset = Dataset(
        f"{feed_dir}/responses", new_responses_df.schema, "data_day", Resolution.YEAR
    )
    if not is_loaded(spark, responses_dataset):
        for dataset, df in zip(
            (records_dataset, responses_dataset), parse(files_df, newest=False)
        ):
            load_once(dataset, df)

    def aggregate_stored_records(suffix: str) -> DataFrame:
        by_source_day = records_dataset.read(spark).groupBy(*SOURCE_DAY)
        return by_source_day.agg(
            F.count("*").alias(f"n_{suffix}"), total(kwh_col).alias(f"kwh_{suffix}")
        )

    commit_staged_rewrite(spark, records_dataset)
    totals_before_df = materialize(aggregate_stored_records("before"))
    for dataset, df in (
        (records_dataset, new_records_df),
        (responses_dataset, new_responses_df),
    ):
        overwrite_groups(dataset, df, new_responses_df.select(*SOURCE_DAY))
    comparison_df = left_join_series(
        responses_dataset.read(spark),
        [totals_before_df, aggregate_stored_records("after")],
        SOURCE_DAY,
    )
    metric_cols = ["n_before", "n_after", "kwh_before", "kwh_after"]
    return comparison_df.select(
        F.lit(feed).alias("feed"), *SOURCE_DAY, "file_id", *metric_cols
    ).fillna(0, metric_cols)


def backfill_settled_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feeds: list[str] | None = None,
    start: date | None = date(2021, 10, 31),
    end: date | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill settled days for each feed (flow and consumption by default) and return daily before/after totals."""
    files_df = read_table(spark, data_dir, "source_files")
    job_dir = resolve_job_folder(spark, out_dir, "settled_feeds")
    feeds = feeds or ["flow", "consumption"]
    comparison_dfs = (
        backfill_feed(files_df, feed, f"{job_dir}/{feed}", as_of, start, end)
        for feed in feeds
    )
    return reduce(DataFrame.union, comparison_dfs)


def reload_settled_days(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    feed: str = "plant",
    start: date | None = None,
    end: date | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite a service feed's initial responses with the latest ones for days whose values have settled.

    The dataset stores all results as received, and its initial load uses the first usable response for each source
    and day. After that, only the settled date range is reparsed. If a source has no usable response for a day, its
    existing rows are preserved. Returns the result count and total quantity per source and day.
    """
    files_df = read_table(spark, data_dir, "source_files").filter(
        "data_day is not null"
    )

    def extract_raw_results(batch_df: DataFrame, newest: bool) -> DataFrame:
        return drop_malformed_responses(
            screen_responses(batch_df, SERVICE_FEEDS[feed], newest)
        ).drop("file_text")

    settled_df = extract_raw_results(
        filter_period(files_df, "data_day", *get_settled_date_range(as_of, start, end)),
        newest=True,
    )
    dataset = Dataset(
        resolve_job_folder(spark, out_dir, f"settled_{feed}_feed"),
        settled_df.schema,
        "data_day",
        Resolution.DAY,
    )
    if not is_loaded(spark, dataset):
        load_once(dataset, extract_raw_results(files_df, newest=False))
    overwrite_groups(dataset, settled_df, settled_df.select(*SOURCE_DAY).distinct())

    by_response = dataset.read(spark).groupBy(*SOURCE_DAY, "file_id")
    return by_response.agg(
        F.count("*").alias("n_results"), total("value").alias("total_qnt")
    )
