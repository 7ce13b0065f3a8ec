"""Quarantine storage for rejected input, so it can be inspected and resubmitted."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.defaults import SPARE_FILES
from wattloom.sources.compaction import staying_compact
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.maintenance import merge_unique


def write_quarantine(
    folder: str,
    rejected: DataFrame,
    arrival_column: str = "arrived_at",
    spare_files: int = SPARE_FILES,
) -> None:
    """Write rejected rows to ``<folder>/quarantine``, deduplicated and partitioned by arrival month.

    A source may send bad rows in every batch, so partitions are compacted at ``spare_files`` excess small files.
    """
    dataset = quarantine_dataset(folder, rejected.schema, arrival_column)
    with staying_compact(dataset, rejected, spare_files):
        merge_unique(dataset, rejected)


def quarantine_dataset(
    folder: str, schema: StructType, arrival_column: str = "arrived_at"
) -> Dataset:
    """Return the dataset that ``write_quarantine`` writes to for a job's folder."""
    return Dataset(f"{folder}/quarantine", schema, arrival_column, Resolution.MONTH)
