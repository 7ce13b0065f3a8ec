"""Common joins for time-series data.

All are equi-joins. None forces a broadcast of unbounded data: Spark broadcasts a side only when its size is within
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import month_start, time_bucket_index
from wattloom.operators.partitioning import key_hash


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on ``keys`` and an optional extra ``condition``, where ``left`` may be heavily skewed.

    Adaptive query execution splits a hot key across tasks, unless an input is already partitioned by the join keys (as
    an aggregate is) or a later step could reuse the join's partitioning. Also joining on the hash of the keys rules out
    both cases and speeds up the sort. The result keeps the key columns of ``left``.
    """
    if any(left.schema[key].dataType != right.schema[key].dataType for key in keys):
        raise TypeError(f"the keys {list(keys)} must have the same types on both sides")
    prefix = "_other_"
    while any(
        name.lower().startswith(prefix) for name in (*left.columns, *right.columns)
    ):
        prefix += "_"
    aliases = {key: prefix + key for key in keys}
    join_conditions = [key_hash(keys) == key_hash(list(aliases.values()))]
    for key, alias in aliases.items():
        join_conditions.append(
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def left_join_series(
    base: DataFrame, others: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join each series in ``others`` onto ``base``. Each must have one row per key; unmatched keys get nulls."""
    for other in others:
        base = base.join(other, list(keys), "left")
    return base


def find_complete_months(
    df: DataFrame, time_col: str, source_col: str, required: Sequence[str]
) -> DataFrame:
    """Return the months (``month_start``) that have at least one row for every ``required`` value of ``source_col``."""
    presence_flags = [F.bool_or(F.col(source_col) == name) for name in required]
    by_month = df.filter(F.col(source_col).isin(*required)).groupBy(
        month_start(F.col(time_col)).alias("month_start")
    )
    return (
        by_month.agg(F.array_min(F.array(*presence_flags)).alias("_complete"))
        .filter("_complete")
        .select("month_start")
    )


def join_within_interval(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    within: timedelta,
) -> DataFrame:
    """Join rows on ``keys`` where ``right_time_col`` is between zero and ``within`` after ``left_time_col``, inclusive.

    Timestamps are assigned to buckets of length ``within``, and the bucket is added to the join key. Each row is
    therefore compared only with the rows in two buckets rather than the full history of its key.
    """
    bucket = time_bucket_index(F.col(left_time_col), within)
    left_bucketed = left.withColumn("_slot", F.explode(F.array(bucket, bucket + 1)))
    right_bucketed = right.withColumn(
        "_slot", time_bucket_index(F.col(right_time_col), within)
    )
    in_range = F.col(right_time_col).between(
        F.col(left_time_col), F.col(left_time_col) + F.lit(within)
    )
    return join_skewed(
        left_bucketed, right_bucketed, [*keys, "_slot"], condition=in_range
    ).drop("_slot")
