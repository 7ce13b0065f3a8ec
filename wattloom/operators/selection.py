"""Order-based row selection: deduplication, duplicate detection and top N per group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.operators.partitioning import key_hash, repeat_rows
from wattloom.workspace import materialize


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in ascending ``order_by`` order, with nulls sorting first.

    This uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the last row per key in ascending ``order_by`` order, with nulls sorting first."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: Callable
) -> DataFrame:
    deduplicated_df = df.groupBy(key_hash(keys), *keys).agg(
        agg_func(_build_sort_key(df, keys, order_by)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Build a struct of the sort columns followed by all other non-key columns, to break ties deterministically."""
    return F.struct(
        *order_by, *(name for name in df.columns if name not in {*keys, *order_by})
    )


def find_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return all but the first row per key. Null keys compare equal, and ``copy_no`` distinguishes exact duplicates."""
    # Most keys are unique. Counting hashes filters them out while shuffling only eight bytes per key.
    hashed_df = df.withColumn("_hash", key_hash(keys))
    duplicate_hashes_df = materialize(
        hashed_df.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    candidates_df = join_skewed(hashed_df, duplicate_hashes_df, ["_hash"], "left_semi")
    row_counts_df = materialize(
        candidates_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )

    sort_key = _build_sort_key(df, keys, order_by)
    first_rows_df = row_counts_df.groupBy(*keys).agg(
        F.min(sort_key).alias("_first_row")
    )
    joined_df = join_skewed(row_counts_df, first_rows_df, keys, match_nulls=True)
    duplicate_count = F.col("_copies") - sort_key.eqNullSafe(F.col("_first_row")).cast(
        "long"
    )
    return repeat_rows(
        joined_df.select(*df.columns, duplicate_count.alias("_repeats")),
        F.col("_repeats"),
    ).drop("_repeats")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered in ``rank_col``. Each task shuffles only its local top rows."""
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
