"""Running aggregates for skewed keys that are too large for one task.

A window partitioned by key alone sends all rows of a hot key to one task. Here the rows are split into chunks, usually
by time. One window runs within each chunk, and a second runs over a single summary row per chunk.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.partitioning import key_hash


def add_position_and_prior_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunk: Column,
    value: Column,
) -> DataFrame:
    """Add ``position``, the 1-based row number per key, and ``highest_before``, the maximum preceding ``value``.

    ``chunk`` must be non-decreasing in ``order_by`` order, and neither it nor the keys may be null. Passing the sort
    columns as ``value`` makes ``highest_before`` the previous row, like ``lag``.
    """
    chunked_df = df.withColumns(
        {
            "_hash": key_hash(keys),
            "_chunk": chunk,
            "_value": value,
            "_size": F.lit(1),
            "_is_header": F.lit(False),
        }
    )
    chunk_keys = ["_hash", *keys, "_chunk"]

    prior_chunks_window = (
        Window.partitionBy("_hash", *keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries_df = chunked_df.groupBy(*chunk_keys).agg(
        F.count("*").alias("_size"), F.max("_value").alias("_value")
    )
    # Prepend a header row to each chunk that carries the row count and maximum of all preceding chunks.
    headers_df = summaries_df.select(
        *chunk_keys,
        F.sum("_size").over(prior_chunks_window).alias("_size"),
        F.max("_value").over(prior_chunks_window).alias("_value"),
        F.lit(True).alias("_is_header"),
    ).filter("_size is not null")

    chunk_window = Window.partitionBy(*chunk_keys).orderBy(
        F.desc("_is_header"), *order_by
    )
    prior_rows_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
    running_cols = {
        "position": F.coalesce(F.sum("_size").over(prior_rows_window), F.lit(0)) + 1,
        "highest_before": F.max("_value").over(prior_rows_window),
    }
    with_headers_df = chunked_df.unionByName(
        headers_df, allowMissingColumns=True
    ).withColumns(running_cols)
    return with_headers_df.filter("not _is_header").select(*df.columns, *running_cols)
