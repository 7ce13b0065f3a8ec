"""Grouped least-squares regression, solved from mergeable moments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative variation below this threshold is treated as floating-point error.
_NUMERICAL_TOLERANCE = 1e-12


def fit_two_predictor_ols(
    df: DataFrame, keys: Sequence[str], target_col: str, first_col: str, second_col: str
) -> DataFrame:
    """Fit ``target_col = intercept + first_slope * first_col + second_slope * second_col`` per key by OLS.

    The result also includes the row count ``n`` and ``second_error``, the standard error of the second slope. The
    coefficients are null when there is no unique solution: a predictor is constant, or the two are collinear. The
    three input columns must not contain nulls.
    """
    moments_df = df.select(
        *keys,
        F.col(target_col).alias("y"),
        F.col(first_col).alias("a"),
        F.col(second_col).alias("b"),
    )
    moments_df = moments_df.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *(F.avg(name).alias(name) for name in "yab"),
        *(
            F.covar_pop(left, right).alias(left + right)
            for left, right in ("aa", "bb", "ab", "ay", "by", "yy")
        ),
    )
    n, mean_y, mean_a, mean_b, var_a, var_b, cov_ab, cov_ay, cov_by, var_y = map(
        F.col, ("n", "y", "a", "b", "aa", "bb", "ab", "ay", "by", "yy")
    )

    determinant = var_a * var_b - cov_ab * cov_ab
    is_full_rank = (
        (var_a > (_NUMERICAL_TOLERANCE * mean_a) ** 2)
        & (var_b > (_NUMERICAL_TOLERANCE * mean_b) ** 2)
        & (determinant > _NUMERICAL_TOLERANCE * var_a * var_b)
    )
    slopes_df = moments_df.withColumns(
        {
            "first_slope": F.when(
                is_full_rank,
                F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant),
            ),
            "second_slope": F.when(
                is_full_rank,
                F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant),
            ),
        }
    )
    first_slope = F.col("first_slope")
    second_slope = F.col("second_slope")
    residual_variance = F.abs(var_y - first_slope * cov_ay - second_slope * cov_by)
    return slopes_df.select(
        *keys,
        n,
        (mean_y - first_slope * mean_a - second_slope * mean_b).alias("intercept"),
        first_slope,
        second_slope,
        F.sqrt(F.try_divide(residual_variance * var_a, (n - 3) * determinant)).alias(
            "second_error"
        ),
    )
