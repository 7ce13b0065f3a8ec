"""Stream a landing directory in bounded batches, with memory usage independent of the number of processed files.

Spark's file source lists a directory on the driver and tracks every processed file name in memory. Here, executors
list the directory and an anti join against a table of processed files identifies the new ones. These are split into
batches and queued as one small file per batch, and the stream reads from that queue.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from wattloom.defaults import BYTES_PER_BATCH, FILES_PER_BATCH
from wattloom.sources.compaction import compact_if_needed
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.filesystem import StateFile
from wattloom.sources.landing import new_files_reader
from wattloom.sources.listing import LISTING_SCHEMA, list_files
from wattloom.sources.maintenance import commit_staged_rewrite
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import materialize

# Larger backlogs are split into hash buckets, each sorted by a single task.
_FILES_PER_BUCKET = 1_000_000


def assign_batch_numbers(
    files: DataFrame, order: Sequence[str], files_per_batch: int, bytes_per_batch: int
) -> DataFrame:
    """Add ``batch_no`` to narrow file metadata rows with ``n_bytes``. It increases with ``order`` but may have gaps.

    A batch has at most ``files_per_batch`` files and ends no later than the file that reaches ``bytes_per_batch``.
    """
    if min(files_per_batch, bytes_per_batch) < 1:
        raise ValueError("a batch needs room for a file and a byte")
    n_buckets = files.count() // _FILES_PER_BUCKET + 1
    bucket = F.pmod(F.xxhash64(*order), F.lit(n_buckets))
    preceding = (
        Window.partitionBy(bucket)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    by_files = F.call_function(
        "div", F.count("*").over(preceding), F.lit(files_per_batch)
    )
    by_bytes = F.call_function(
        "div",
        F.coalesce(F.sum("n_bytes").over(preceding), F.lit(0)),
        F.lit(bytes_per_batch),
    )
    return files.withColumn("batch_no", (by_files + by_bytes) * n_buckets + bucket)


def staging_dataset(job_dir: str, schema: StructType) -> Dataset:
    """Return the dataset where ``process_new_files`` batches can stage rows for ``finish``. A new queue clears it."""
    return Dataset(f"{job_dir}/queue/_inbox/rows", schema, described=False)


def process_new_files(
    spark: SparkSession,
    landing_dir: str,
    job_dir: str,
    handle_files: Callable[[DataFrame], None],
    files_per_batch: int = FILES_PER_BATCH,
    bytes_per_batch: int = BYTES_PER_BATCH,
    finish: Callable[[], None] | None = None,
) -> None:
    """Pass the ``list_files`` rows of all unprocessed files under ``landing_dir`` to ``handle_files`` in batches.

    Files are identified by path, with no maximum age. They must appear atomically, for example by being written under
    a hidden name and then renamed. Progress is checkpointed under ``job_dir`` after each batch. An interrupted batch
    is retried with the same files, so ``handle_files`` must be idempotent.

    ``finish`` runs after the last batch of a queue. If interrupted, it is retried before any new files are processed.
    """
    listing_schema = StructType.fromDDL(LISTING_SCHEMA)
    seen_files = Dataset(
        f"{job_dir}/seen_files", listing_schema, "arrived_at", Resolution.MONTH
    )
    queue_schema = StructType().add("files", ArrayType(listing_schema))
    queue = Dataset(
        f"{job_dir}/queue", queue_schema, max_records_per_file=1, described=False
    )
    queued_flag = StateFile(spark, f"{job_dir}/queued.json")

    def process_batch(batch: DataFrame, _: int) -> None:
        if not batch.isEmpty():
            handle_files(batch.select(F.inline("files")))

    def drain_queue() -> None:
        # Keep the checkpoint inside the queue directory so that each new queue starts without one.
        process_available_batches(
            new_files_reader(spark, 1).schema(queue_schema).parquet(queue.path),
            f"{queue.path}/_progress",
            process_batch,
        )
        if finish:
            finish()
        processed_files = queue.read(spark).select(F.inline("files"))
        is_first_run = not seen_files.has_data(spark)
        seen_files.append(processed_files)
        queued_flag.save(False)
        if not is_first_run:
            compact_if_needed(seen_files, processed_files)

    commit_staged_rewrite(spark, seen_files)
    if queued_flag.load():
        drain_queue()
    new_files = list_files(spark, landing_dir)
    if seen_files.has_data(spark):
        new_files = materialize(
            new_files.join(seen_files.read(spark), "path", "left_anti")
        )
    if not new_files.isEmpty():
        batched_files = assign_batch_numbers(
            new_files, ["arrived_at", "path"], files_per_batch, bytes_per_batch
        )
        files = F.sort_array(F.collect_list(F.struct(*listing_schema.names))).alias(
            "files"
        )
        queue.overwrite(
            batched_files.groupBy("batch_no")
            .agg(files)
            .sortWithinPartitions("batch_no")
        )
        queued_flag.save(True)
        drain_queue()
