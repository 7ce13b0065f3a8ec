"""DataFrame helpers shared by several operators."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

_HASH_RANGE = 1 << 62


def sanitize_text(col_name: str) -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def select_id_and_text(documents: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """Select only ``key_col`` as ``doc_id`` and the sanitized ``text_col`` as ``text``, avoiding name collisions."""
    return documents.select(
        F.col(key_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def long_array_lit(values: Iterable[int]) -> Column:
    """Build a constant ``array<long>`` from a single string literal, since thousands of literals are slow to plan."""
    csv_values = ",".join(map(str, values))
    return (F.split(F.lit(csv_values), ",") if csv_values else F.array()).cast(
        "array<long>"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sample_by_hash(df: DataFrame, key_col: str, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``key_col`` hashes, deterministically across runs and partitionings.

    Rows are prefiltered by hash, so only slightly more than ``size`` rows in total reach the sort.
    """
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key_col), F.lit(_HASH_RANGE))
    fraction = min(1.0, (1.2 * size + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash <= int(fraction * _HASH_RANGE)).orderBy(key_hash).limit(size)
    )


def add_preceding_count(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    condition: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the number of preceding rows in the same group that satisfy ``condition``.

    Rows are ordered by ``bucket_col``, then ``order_cols``. Groups may be arbitrarily large: each bucket is counted in
    its own window partition, and only the bucket totals are combined.
    """
    indicator = condition.cast("long")
    totals = df.groupBy(group_col, bucket_col).agg(F.sum(indicator).alias(output_col))
    offsets = totals.withColumn(
        output_col,
        F.sum(output_col).over(Window.partitionBy(group_col).orderBy(bucket_col))
        - F.col(output_col),
    )
    running_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(offsets, [group_col, bucket_col]).withColumn(
        output_col,
        F.col(output_col) + F.sum(indicator).over(running_window) - indicator,
    )


def add_running_totals(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    exprs: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column] = F.sum,
    merge_func: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add a per-group running total column for each entry of ``exprs``, ordered by ``bucket_col``, then ``order_cols``.

    ``agg_func`` aggregates each bucket in its own window partition, and ``merge_func`` combines the result with the
    offset from preceding buckets. Only groups with multiple buckets have offsets, so the rows are usually shuffled
    just once. ``df`` is scanned twice.
    """
    bucket_totals = df.groupBy(group_col, bucket_col).agg(
        *(agg_func(expr).alias(name) for name, expr in exprs.items())
    )
    preceding_window = (
        Window.partitionBy(group_col)
        .orderBy(bucket_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = bucket_totals.withColumns(
        {name: agg_func(name).over(preceding_window) for name in exprs}
    ).dropna(subset=list(exprs))
    joined = join_skewed(
        df, materialize(offsets), [group_col, bucket_col], "left", match_nulls=True
    )
    running_window = (
        Window.partitionBy(group_col, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: merge_func(
            F.coalesce(name, F.lit(0)), agg_func(expr).over(running_window)
        )
        for name, expr in exprs.items()
    }
    return joined.withColumns(totals)
