"""Validation, deduplication and normalization of embeddings."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize


def prepare_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Return a materialized table of ``id`` (a long) and ``vector``, with one row per id.

    Rows with a null key are dropped, as are vectors that are null, empty, all zeros or have a null or non-finite
    component. For duplicate keys, the lexicographically smallest vector is kept. Duplicates are detected from the keys
    alone, so only their vectors need to be aggregated.
    """
    is_finite = F.forall(
        vector_col, lambda component: F.abs(component.cast("double")) < float("inf")
    )
    valid_df = df.filter(
        F.col(key_col).isNotNull()
        & is_finite
        & F.exists(vector_col, lambda component: component != 0)
    )
    row_id = F.col(key_col).cast("long").alias("id")
    valid_df = valid_df.select(row_id, F.col(vector_col).alias("vector"))
    duplicate_ids = materialize(
        df.groupBy(row_id).count().filter("count > 1").select("id")
    )
    deduplicated = (
        join_skewed(valid_df, duplicate_ids, ["id"], "left_semi")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    return materialize(
        join_skewed(valid_df, duplicate_ids, ["id"], "left_anti").union(deduplicated)
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow for very large components and underflow for very small ones."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
