"""Scratch space that every executor can reach: the folder that the cluster names in ``spark.checkpoint.dir``.

Intermediate results are written there instead of being held by executors, so losing an executor loses no work.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wattloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch folder path. An application's folders share a parent so they can expire together."""
    return f"{get_scratch_root(spark)}/wattloom-{spark.sparkContext.applicationId}/{uuid4().hex}"


def resolve_job_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return the folder for a job's tables and state. Without ``out_dir``, use a new scratch folder with no state."""
    return f"{str(out_dir).rstrip('/') if out_dir else new_scratch_folder(spark)}/{job_name}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates lineage and gives later steps column pruning, filter pushdown and accurate sizes for join planning.
    """
    spark = rows.sparkSession
    path = new_scratch_folder(spark)
    # Skip the _SUCCESS marker, since the folder has no other readers.
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint. Cheaper than ``materialize`` for aggregates that are read in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse and unpersist it on exit. Lineage is kept, so lost blocks can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
