"""Read files directly from a landing folder."""

import logging
import math
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wattloom.errors import require_no_violations
from wattloom.functions.json_values import PARSER_LIMITS
from wattloom.functions.times import to_utc_ntz
from wattloom.session import temporary_settings
from wattloom.sources.filesystem import filter_existing_paths
from wattloom.sources.json_arrays import read_json_array_records
from wattloom.sources.listing import literal_path
from wattloom.sources.uploads import parse_upload_records

logger = logging.getLogger(__name__)

# Larger files are split across tasks, which takes more stages but produces the same rows.
WHOLE_FILE_BYTES = 16 << 20

# Per-task targets for files that are read whole.
_FILES_PER_TASK, _BYTES_PER_TASK = 128, 1 << 20

_FILE_PATH = r"/([^/]+)/(\d+)/(?:(\d{4}-\d\d-\d\d)/)?(\d+)\.(\w+)\z"


def new_files_reader(
    spark: SparkSession, files_per_batch: int, bytes_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, oldest first.

    Spark accepts only one rate limit, so ``bytes_per_batch`` takes precedence when set.
    """
    limit = (
        {"maxBytesPerTrigger": bytes_per_batch}
        if bytes_per_batch
        else {"maxFilesPerTrigger": files_per_batch}
    )
    # By default Spark ignores files over a week older than the latest one, but late files must always be ingested.
    return spark.readStream.options(**limit, maxFileAge="36500d")


def read_landed_records(
    files: DataFrame,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    elements: Column | None = None,
) -> DataFrame:
    """Read a ``list_files`` batch into ``parse_upload_records`` rows with ``path`` and ``arrived_at``.

    Files can be any size. Empty files count as malformed. The content of a large malformed file is not copied, so its
    ``broken_text`` is null. Files deleted since the listing are logged and skipped.
    """
    sizes = dict(files.selectExpr("path", "n_bytes").collect())
    try:
        return _read_file_records(files, sizes, whole_file_bytes, elements)
    except AnalysisException:
        existing_paths = filter_existing_paths(files.sparkSession, list(sizes))
        if not (missing_paths := sizes.keys() - existing_paths):
            raise
    logger.warning(
        "%d listed files are gone, such as %s", len(missing_paths), min(missing_paths)
    )
    remaining_sizes = {
        path: size
        for path, size in sizes.items()
        if size == 0 or path not in missing_paths
    }
    return _read_file_records(files, remaining_sizes, whole_file_bytes, elements)


def _read_file_records(
    files: DataFrame,
    sizes: Mapping[str, int],
    whole_file_bytes: int,
    elements: Column | None,
) -> DataFrame:
    spark = files.sparkSession
    empty_files = files.filter("n_bytes = 0") if 0 in sizes.values() else files.limit(0)
    texts = empty_files.selectExpr("path", "'' as file_text")
    if small_files := {
        path: size for path, size in sizes.items() if 0 < size <= whole_file_bytes
    }:
        texts = texts.union(_read_whole_files(spark, small_files))
    records = parse_upload_records(texts, ["path"], elements).withColumn(
        "record_no", F.expr("bigint(record_no)")
    )
    if large_files := [
        literal_path(path) for path, size in sizes.items() if size > whole_file_bytes
    ]:
        records = records.unionByName(
            read_json_array_records(spark, large_files), allowMissingColumns=True
        )
    return records.join(F.broadcast(files.select("path", "arrived_at")), "path", "left")


def _read_whole_files(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Read each file into a single row, batching the file listing.

    By default Spark launches one listing task per file, and the task result can be larger than the file itself.
    """
    n_tasks = math.ceil(len(sizes) / _FILES_PER_TASK)
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(_FILES_PER_TASK),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_tasks),
    }
    with temporary_settings(spark, listing_conf):
        files = spark.read.load(
            list(map(literal_path, sizes)), "binaryFile", recursiveFileLookup=True
        )
    return files.selectExpr("path", "string(content)").coalesce(
        max(n_tasks, sum(sizes.values()) // _BYTES_PER_TASK)
    )


def read_landing_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the files under ``data_dir`` into a DataFrame with the ``source_files`` table schema.

    Paths must match ``<feed>/<source_id>/<file_id>.<extension>``. Service responses have an extra folder for the
    requested day before the file name. The modification time is used as the arrival time. Other paths fail the read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(data_dir)
    )
    invalid_path_error = F.raise_error(F.concat(F.lit("not a landing path: "), "path"))
    path = F.when(F.col("path").rlike(_FILE_PATH), F.col("path")).otherwise(
        invalid_path_error
    )
    feed, source_id, day, file_id, extension = (
        F.regexp_extract(path, _FILE_PATH, group) for group in range(1, 6)
    )
    return files.select(
        file_id.cast("long").alias("file_id"),
        feed.alias("feed"),
        source_id.cast("long").alias("source_id"),
        F.nullif(day, F.lit("")).cast("date").alias("data_day"),
        to_utc_ntz(F.col("modificationTime")).alias("arrived_at"),
        F.when(extension == "json", F.col("content").cast("string")).alias("file_text"),
        F.when(extension != "json", F.col("content")).alias("file_bytes"),
    )


def read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    lines: bool = False,
    origin: str | None = None,
) -> DataFrame:
    """Read records from a file or folder of JSON arrays, or of JSON Lines if ``lines`` is set.

    Files of any size are split across tasks. A malformed file or a value that does not match ``schema`` fails the read.
    For arrays, ``origin`` names an optional extra column holding each record's ``path`` and ``record_no``.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if lines:
        return spark.read.options(**PARSER_LIMITS).json(path, schema, mode="FAILFAST")
    records = read_json_array_records(spark, [path])
    require_no_violations(
        records.filter("record_no = 0").select("path"),
        "a file is not one valid JSON array",
    )
    typed = records.withColumn("record", F.col("record").cast(schema.toNullable()))
    return typed.select(
        "record.*", *([F.struct("path", "record_no").alias(origin)] if origin else [])
    )
