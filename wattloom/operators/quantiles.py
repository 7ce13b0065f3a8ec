"""Exact medians for groups of any size. Even-sized groups use the lower of the two middle values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize


def median_and_deviation(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the count ``n``, the ``median`` and the median absolute ``deviation`` per key.

    Keys and values must not be null.
    """
    values_df = materialize(df.select(*keys, value_col))
    medians_df = materialize(exact_median(values_df, keys, value_col))
    deviations_df = join_skewed(values_df, medians_df, keys).select(
        *keys, F.abs(F.col(value_col) - F.col("median")).alias(value_col)
    )
    return medians_df.join(
        exact_median(deviations_df, keys, value_col).selectExpr(
            *keys, "median as deviation"
        ),
        list(keys),
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, accuracy: int = 10_000
) -> DataFrame:
    """Compute the count ``n`` and the exact ``median`` per key without collecting a whole group in one task.

    Spark's ``median`` buffers all values of a group in one task's memory. Here a mergeable sketch first finds lower
    and upper bounds on the median. A second pass counts the values outside the bounds and sorts only the
    ``8 / accuracy`` fraction of the group that lies between them.
    """
    margin = 4 / accuracy
    bounds = F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = df.groupBy(*keys).agg(
        F.count("*").alias("n"), bounds[0].alias("_low"), bounds[1].alias("_high")
    )

    infinity = float("inf")
    clipped = F.when(F.col(value_col) < F.col("_low"), -infinity).when(
        F.col(value_col) > F.col("_high"), infinity
    )
    joined_df = join_skewed(df, materialize(bounds_df), keys)
    counts_df = joined_df.groupBy(
        *keys, "n", clipped.otherwise(F.col(value_col)).alias("_value")
    ).count()

    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    upper_half_df = counts_df.withColumn("_rank", cumulative_count).filter(
        "2 * _rank >= n"
    )
    median = F.min("_value")
    validated_median = F.when(F.abs(median) < infinity, median).otherwise(
        F.raise_error(F.lit("the median left its bracket"))
    )
    return upper_half_df.groupBy(*keys, "n").agg(validated_median.alias("median"))
