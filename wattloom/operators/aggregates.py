"""Sums, pivots and period statistics.

Each is a single grouped aggregation with partial aggregation before the shuffle, so hot keys do not cause skew.
Rows with a null key are excluded, and the sum of an all-null group is 0.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.numbers import deterministic_sum, round_half_even, total
from wattloom.functions.times import month_start, time_bucket_index, time_bucket_start


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Sum each measure per key."""
    return (
        drop_null_keys(df, keys)
        .groupBy(*keys)
        .agg(*(total(name).alias(name) for name in measures))
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``keys`` is null. Unlike ``dropna``, this filter is pushed down to the Parquet scan."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    classes: Sequence[str],
    measure: str,
) -> DataFrame:
    """Sum ``measure`` into one column per class: null where a class has no rows, 0 where it has only nulls."""
    return _conditional_pivot(
        df, keys, label, classes, F.coalesce(F.col(measure), F.lit(0.0)), F.sum
    )


def pivot_mean(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    classes: Sequence[str],
    measure: str,
) -> DataFrame:
    """Average the non-null values of ``measure`` into one column per class. Keys with no values are omitted."""
    return _conditional_pivot(
        drop_null_keys(df, [measure]), keys, label, classes, F.col(measure), F.avg
    )


def _conditional_pivot(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    classes: Sequence[str],
    value: Column,
    agg_func: Callable,
) -> DataFrame:
    """Pivot using conditional aggregation, which needs one shuffle where ``GroupedData.pivot`` needs two."""
    labelled_df = drop_null_keys(df, keys).select(
        *keys, label.alias("_class"), value.alias("_value")
    )
    pivot_cols = (
        agg_func(F.when(F.col("_class") == name, F.col("_value"))).alias(name)
        for name in classes
    )
    return (
        labelled_df.filter(F.col("_class").isin(*classes))
        .groupBy(*keys)
        .agg(*pivot_cols)
    )


def compute_control_totals(
    df: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row count and each measure's total, overall or grouped by ``by``, for reconciling a report."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"), *(total(name).alias(name) for name in measures)
    )


def monthly_mean(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Return the mean of ``value_col`` for each ``month_start``, rounded to two decimal places.

    Values are summed as decimals so that the rounding does not depend on row order.
    """
    mean = deterministic_sum(value_col) / F.count(value_col)
    by_month = drop_null_keys(df, [time_col, value_col]).groupBy(
        month_start(F.col(time_col)).alias("month_start")
    )
    return by_month.agg(round_half_even(mean).alias(value_col))


def year_end_value(df: DataFrame, time_col: str, value_col: str) -> DataFrame:
    """Return the latest non-null ``value_col`` for each ``year``."""
    return (
        drop_null_keys(df, [time_col, value_col])
        .groupBy(F.year(time_col).alias("year"))
        .agg(F.max_by(value_col, time_col).alias(value_col))
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    step: timedelta,
    *aggregates: Column
) -> DataFrame:
    """Aggregate a time series into buckets of length ``step``. In the result, ``time_col`` is the bucket start."""
    by_bucket = drop_null_keys(df, [*keys, time_col]).groupBy(
        *keys, time_bucket_index(F.col(time_col), step).alias(time_col)
    )
    return by_bucket.agg(*aggregates).withColumn(
        time_col, time_bucket_start(F.col(time_col), step)
    )
