"""Key columns of gas records, and the event store of distinct records partitioned by gas day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.functions.times import HOUR, ISO_SECONDS, parse_time
from wattloom.operators.cleaning import add_non_null_column, filter_period
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import load_once, merge_unique
from wattloom.sources.tables import read_table
from wattloom.workspace import resolve_job_folder

# Payload columns of a record, excluding delivery metadata.
RECORD_FIELDS = [
    "dataset",
    "gasday",
    "point_code",
    "player_code",
    "quantity_kwh",
    "rev_date",
    "remark",
]

# Key columns that identify a quantity, and the sort order of its revisions.
POSITION_KEYS = ["gas_day", "point_code", "player_code"]
SERIES_KEYS = ["dataset", *POSITION_KEYS]
REVISION_ORDER = ["rev_date", "quantity_kwh"]


def gas_day() -> Column:
    """Parse the ``gasday`` column as a date, returning null if it is invalid."""
    return parse_time(F.col("gasday"), ISO_SECONDS).cast("date")


def has_position_keys() -> Column:
    """Return a condition that is true when all position keys are non-null. Requires a ``gas_day`` column."""
    return F.expr(" and ".join(f"{key} is not null" for key in POSITION_KEYS))


def to_keyed_records(records: DataFrame) -> DataFrame:
    """Select the series keys and revision columns of records whose position keys are all non-null."""
    return (
        add_non_null_column(records, "gas_day", gas_day())
        .filter(has_position_keys())
        .select(*SERIES_KEYS, "quantity_kwh", "rev_date")
    )


def to_event_records(records: DataFrame) -> DataFrame:
    """Keep records with a valid gas day, add it as ``event_day`` and drop the delivery metadata."""
    return add_non_null_column(records, "event_day", gas_day()).select(
        "event_day", *RECORD_FIELDS
    )


def get_event_store(folder: str, records: DataFrame) -> Dataset:
    """Return the store for the output of ``to_event_records``, partitioned by dataset and day."""
    schema = to_event_records(records).schema
    return Dataset(
        f"{folder}/records",
        schema,
        "event_day",
        Resolution.DAY,
        keys=["dataset"],
        indexed_by="rev_date",
    )


def replay_arrival_hour(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    hour: str = "2021-11-01T06",
) -> DataFrame:
    """Merge the gas records of one arrival hour, given as yyyy-MM-ddTHH, into the event store and return the store.

    This repairs the store written by ``refile_gas_by_event_time`` after files were resent, inserting only new records.
    If the store does not exist yet, it is initialized with all records that arrived before that hour.
    """
    start = datetime.strptime(hour, "%Y-%m-%dT%H")
    records = read_table(spark, data_dir, "gas_records")
    store = get_event_store(resolve_job_folder(spark, out_dir, "gas_events"), records)
    load_once(store, to_event_records(filter_period(records, "arrived_at", end=start)))
    merge_unique(
        store,
        to_event_records(filter_period(records, "arrived_at", start, start + HOUR)),
    )
    return store.read(spark)
