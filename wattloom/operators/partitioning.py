"""Partitioning helpers that balance work across tasks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# This many narrow rows take about 100 MB in a task's sort buffer or hash table.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive row-wise work such as parsing or formatting.

    An input that already has enough partitions, as any large table does, is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 <= num_cores else df
    )


def repartition_across_tasks(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a few expensive rows across all tasks. Spark would size partitions by bytes and use only one."""
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return rows.repartition(num_partitions, *keys)


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that uses all cores and keeps each task's sort buffer or hash table small.

    The estimate is based on row count, whereas Spark sizes partitions by compressed bytes.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a hash to prepend to ``keys`` to speed up sort-based grouping. It does not change the groups.

    Spark's sort compares an eight-byte prefix of the first key and compares full rows only on a tie. IDs and codes
    often share a prefix, whereas their hashes rarely collide.
    """
    return F.xxhash64(*keys)


def repeat_rows(rows: DataFrame, times: Column, piece: int = 100_000) -> DataFrame:
    """Emit each row ``times`` times, numbered in ``copy_no``. Large counts expand in parallel chunks of ``piece``."""
    counted_df = rows.withColumn("_times", times.cast("long")).filter("_times > 0")
    chunks_df = counted_df.withColumn(
        "_first", F.explode(F.expr(f"sequence(1L, _times, {piece}L)"))
    )
    copy_numbers = F.sequence("_first", F.least("_times", F.col("_first") + piece - 1))
    return repartition_across_tasks(chunks_df, chunks_df.columns).select(
        *rows.columns, F.explode(copy_numbers).alias("copy_no")
    )
