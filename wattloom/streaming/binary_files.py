"""Parse landed non-JSON files into queryable tables."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.defaults import BYTES_PER_BATCH, SPARE_FILES
from wattloom.sources.compaction import staying_compact
from wattloom.sources.dataset import Dataset, Resolution
from wattloom.sources.delimited import LATIN_1, csv_cells, split_csv_lines
from wattloom.sources.tables import stream_table
from wattloom.sources.workbooks import read_sheet_rows
from wattloom.streaming.folders import assign_batch_numbers
from wattloom.streaming.runner import process_available_batches
from wattloom.workspace import (
    cached,
    resolve_job_folder,
    materialize,
    new_scratch_folder,
)

# Magic bytes of a ZIP archive, the container format of a workbook.
_ZIP_SIGNATURE = b"PK\x03\x04"

_SOURCE_COLUMNS = ["file_id", "feed", "source_id", "arrived_at"]
_FILE_COLUMNS = [*_SOURCE_COLUMNS, "content_kind", "n_bytes"]
_LINE_KEYS = ["file_id", "line_no"]

# Up to this size, parsing and writing a batch in a single task is faster than planning and launching its shuffles.
_SINGLE_TASK_MAX_BYTES = 1 << 20


def parse_files(files: DataFrame) -> DataFrame:
    """Detect each file's format from its content and return one row per line, with ``cells`` and a 0-based ``line_no``.

    ``content_kind`` is 'workbook', 'delimited' or, for non-workbooks containing a null byte, 'unknown'. Text is decoded
    as UTF-8 if valid, falling back to Latin-1. Every file has a row with a non-null ``is_readable``, which may be a
    status row rather than a line.
    """
    content = F.col("file_bytes")
    content_kind = (
        F.when(
            F.substring(content, 1, len(_ZIP_SIGNATURE)) == F.lit(_ZIP_SIGNATURE),
            "workbook",
        )
        .when(F.contains(content, F.lit(b"\0")), "unknown")
        .otherwise("delimited")
    )
    classified = files.withColumns(
        {"content_kind": content_kind, "n_bytes": F.octet_length(content).cast("long")}
    )

    is_text = F.col("content_kind") == "delimited"
    text = F.when(is_text, content)
    lines = F.when(
        F.is_valid_utf8(text.cast("string")), split_csv_lines(text, "UTF-8")
    ).otherwise(split_csv_lines(text, LATIN_1))
    is_workbook = F.col("content_kind") == "workbook"
    exploded = classified.filter(~is_workbook).select(
        *_FILE_COLUMNS, F.posexplode_outer(lines).alias("line_no", "line")
    )
    non_workbook_rows = exploded.select(
        *_FILE_COLUMNS, "line_no", csv_cells(F.col("line")), is_text
    )
    return (
        read_sheet_rows(classified.filter(is_workbook), _FILE_COLUMNS)
        .drop("stored")
        .union(non_workbook_rows)
    )


def extract_file_lines(parsed: DataFrame, broadcast: bool = True) -> DataFrame:
    """Return the lines of readable files from ``parse_files``. Single-partition input does not need ``broadcast``."""
    unreadable = parsed.filter("not is_readable").select("file_id")
    readable = parsed.join(
        unreadable if broadcast else unreadable.hint("shuffle_hash"),
        "file_id",
        "left_anti",
    )
    return readable.filter("line_no is not null").select(
        *_SOURCE_COLUMNS, "line_no", "cells"
    )


def summarize_files(parsed: DataFrame) -> DataFrame:
    """Return each file's ``status`` ('ok', 'empty' or 'unreadable') and its byte, line and column counts."""
    is_readable = F.bool_and("is_readable")
    file_stats = parsed.groupBy(*_FILE_COLUMNS).agg(
        F.when(is_readable, F.count("line_no").cast("int")).alias("n_lines"),
        F.when(is_readable, F.max(F.array_size("cells"))).alias("n_columns"),
    )
    status = "case when n_lines is null then 'unreadable' when n_lines = 0 then 'empty' else 'ok' end as status"
    return file_stats.selectExpr(
        *_SOURCE_COLUMNS, "content_kind", status, "n_bytes", "n_lines", "n_columns"
    )


def _iter_file_batches(
    files: DataFrame, files_per_batch: int, bytes_per_batch: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield ``(batch, n_bytes)`` in file ID order. Files are partitioned by batch once, so each scans only its own."""
    spark = files.sparkSession
    sizes = files.select("file_id", F.octet_length("file_bytes").alias("n_bytes"))
    assignments = materialize(
        assign_batch_numbers(sizes, ["file_id"], files_per_batch, bytes_per_batch)
    )
    batched_files = files.join(assignments.drop("n_bytes"), "file_id")
    staging = Dataset(
        new_scratch_folder(spark),
        batched_files.schema,
        keys=["batch_no"],
        described=False,
    )
    staging.overwrite(batched_files)
    # Collects only one row per batch.
    for batch_no, n_bytes in sorted(
        assignments.groupBy("batch_no").sum("n_bytes").collect()
    ):
        yield spark.read.schema(files.schema).parquet(
            f"{staging.path}/{staging.folder_of((str(batch_no),))}"
        ), n_bytes


def transform_landed_binary_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int = 100,
    bytes_per_batch: int = BYTES_PER_BATCH,
    spare_files: int = SPARE_FILES,
) -> DataFrame:
    """Parse new non-JSON files into a lines table partitioned by feed and month, and return the full file manifest.

    All landed files are processed in batches bounded by file count and size. A file is added to the manifest only
    after its lines are written, and is then never reprocessed. Unreadable files do not block the others.
    A monthly partition of either table is compacted once it has ``spare_files`` excess small files.
    """
    job_dir = resolve_job_folder(spark, out_dir, "unpacked_files")
    files = (
        stream_table(spark, data_dir, "source_files")
        .filter("file_bytes is not null")
        .select(*_SOURCE_COLUMNS, "file_bytes")
    )

    def define_table(name: str, df: DataFrame) -> Dataset:
        return Dataset(
            f"{job_dir}/{name}",
            df.schema,
            "arrived_at",
            Resolution.MONTH,
            keys=["feed"],
        )

    empty = parse_files(spark.createDataFrame([], files.schema))
    lines = define_table("records", extract_file_lines(empty))
    manifest = define_table("files", summarize_files(empty))

    def process_batch(landed: DataFrame, _: int) -> None:
        pending = materialize(
            landed.select(*_SOURCE_COLUMNS).join(
                manifest.read_around(landed), "file_id", "left_anti"
            )
        )
        # Files missing from the manifest only have lines already written if an earlier batch was interrupted.
        written = materialize(
            lines.read_around(pending)
            .join(pending, "file_id", "left_semi")
            .select(*_LINE_KEYS)
        )
        is_retry = not written.isEmpty()
        unprocessed = landed.join(pending, "file_id", "left_semi")
        with staying_compact(lines, pending, spare_files), staying_compact(
            manifest, pending, spare_files
        ):
            lines_sink, manifest_sink = lines, manifest
            for batch, n_bytes in _iter_file_batches(
                unprocessed, files_per_batch, bytes_per_batch
            ):
                parsed, is_small = parse_files(batch), n_bytes <= _SINGLE_TASK_MAX_BYTES
                with cached(parsed.coalesce(1) if is_small else parsed) as parsed:
                    records = extract_file_lines(parsed, broadcast=not is_small)
                    lines_sink.append(
                        (
                            records.join(written, _LINE_KEYS, "left_anti")
                            if is_retry
                            else records
                        ),
                        is_small,
                    )
                    manifest_sink.append(summarize_files(parsed), clustered=is_small)
                # The first batch has already written the metadata of both tables.
                lines_sink, manifest_sink = replace(lines, described=False), replace(
                    manifest, described=False
                )

    process_available_batches(files, job_dir, process_batch)
    return manifest.read(spark)
