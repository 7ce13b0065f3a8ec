"""Partition the pairwise comparisons within hash buckets into cells of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed

CELL_KEYS = ("bucket", "low_tile", "high_tile")
NO_CLIQUE = -1


def build_comparison_cells(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Assign ``bucket``, ``clique``, ``id`` rows to comparison cells, returning ``CELL_KEYS``, ``is_low`` and ``id``.

    Each bucket is split into tiles of about ``tile_rows`` ids. A cell pairs a tile with itself or with another tile in
    the same bucket, and ``is_low`` indicates which of the two contains the id. Each pair of ids in a bucket is compared
    in exactly one cell, so a hot bucket is spread across tasks without being capped. Ids in the same clique are known
    matches and are not paired, and ids with nothing to compare against are dropped. Extra columns are passed through.
    """
    bucket_window = Window.partitionBy("bucket")
    sizes = (
        entries.groupBy("bucket", "clique")
        .count()
        .withColumn("tiles", F.ceil(F.col("count") / tile_rows))
    )
    layout = sizes.withColumns(
        {
            "first_tile": F.sum("tiles").over(bucket_window.orderBy("clique"))
            - F.col("tiles"),
            "all_tiles": F.sum("tiles").over(bucket_window),
        }
    )
    has_no_clique = F.col("clique") == NO_CLIQUE
    layout = layout.filter(
        (F.col("all_tiles") > F.col("tiles")) | (has_no_clique & (F.col("count") > 1))
    )

    tile = F.col("first_tile") + F.pmod(F.xxhash64("id"), F.col("tiles"))
    skipped_tiles = F.when(has_no_clique, 0).otherwise(F.col("tiles"))
    paired_tile = F.col("turn") + F.when(
        F.col("turn") >= F.col("first_tile"), skipped_tiles
    ).otherwise(0)
    # Force a sort-merge join: Spark estimates the size of the entries from their source rows and would broadcast them.
    replicated = join_skewed(
        entries, layout.hint("merge"), ["bucket", "clique"]
    ).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), F.col("all_tiles") - skipped_tiles - 1))
    )
    return replicated.select(
        "bucket",
        F.least(tile, paired_tile).alias("low_tile"),
        F.greatest(tile, paired_tile).alias("high_tile"),
        (tile <= paired_tile).alias("is_low"),
        *entries.drop("bucket", "clique").columns,
    )
