"""K-means whose result depends on the data alone.

MLlib seeds its clusters from the partitioning of the input, so the same table can give other groups on another
cluster. Here every random draw is a hash of the row's key. Only the ``k`` centres are ever collected.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.workspace import materialize

Centroids = list[list[float]]

# Sums of doubles vary in their last digits with the order of the rows. Centres are cut off before those digits.
_CENTROID_DIGITS = 12


def k_means(
    rows: DataFrame,
    key: str,
    vector: str,
    k: int,
    tolerance: float = 0.005,
    max_passes: int = 1000,
) -> DataFrame:
    """Add ``cluster_id`` from 0 and ``distance``, the Euclidean distance to the mean of the row's cluster.

    ``key`` is unique and ``vector`` is an array of doubles of one length. No cluster is empty, so there are fewer
    than ``k`` only if there are fewer distinct vectors. Passes stop when at most the share ``tolerance`` of the rows
    is nearer to another cluster's mean. If ``max_passes`` do not get there, that is a ``RuntimeError``.
    """
    points = materialize(rows)
    centres = _init_centroids(points, key, vector, [], k)
    if not centres:
        return points.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    means, _ = _update_centroids(points, vector, centres, centres)
    for _ in range(max_passes):
        next_means, moved = _update_centroids(points, vector, means, centres)
        if moved <= tolerance:
            break
        while len(next_means) < len(means):
            means = _init_centroids(points, key, vector, next_means, k)
            next_means, _ = _update_centroids(points, vector, means, means)
        centres, means = means, next_means
    else:
        raise RuntimeError(f"the clusters have not settled after {max_passes} passes")

    grouped = points.withColumn("cluster_id", _nearest_centroid(vector, centres))
    return grouped.withColumn(
        "distance", F.sqrt(_squared_distances(vector, means)[F.col("cluster_id")])
    )


def _init_centroids(
    points: DataFrame, key: str, vector: str, centres: Centroids, k: int
) -> Centroids:
    """Fill ``centres`` up to ``k`` as k-means++ does: draw rows with odds of their squared distance to the nearest."""
    centres = list(centres)
    while len(centres) < k:
        weight = (
            F.array_min(_squared_distances(vector, centres)) if centres else F.lit(1.0)
        )
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, F.lit(len(centres))), 12) + 0.5
        ) / 2.0**52
        waiting_time = F.try_divide(-F.log(uniform), weight)
        drawn = points.agg(F.min_by(vector, waiting_time)).first()[0]
        if drawn is None:
            break
        centres.append(drawn)
    return centres


def _update_centroids(
    points: DataFrame, vector: str, centres: Centroids, earlier: Centroids
) -> tuple[Centroids, float]:
    """The means of the non-empty groups around ``centres``, and the share of rows that moved since ``earlier``."""
    grouped = points.select(
        vector,
        _nearest_centroid(vector, centres).alias("now"),
        _nearest_centroid(vector, earlier).alias("before"),
    )
    mean = F.expr(
        "array({})".format(
            ", ".join(f"avg(`{vector}`[{place}])" for place in range(len(centres[0])))
        )
    )
    groups = grouped.groupBy("now").agg(
        mean.alias("mean"),
        F.count("*").alias("size"),
        F.expr("count_if(now != before) as moved"),
    )
    summary = sorted(groups.collect())
    means = [
        [float(f"{value:.{_CENTROID_DIGITS}g}") for value in group.mean]
        for group in summary
    ]
    return means, sum(group.moved for group in summary) / sum(
        group.size for group in summary
    )


def _squared_distances(vector: str, centres: Centroids) -> Column:
    def to(centre: Column) -> Column:
        gaps = F.zip_with(vector, centre, lambda own, other: own - other)
        return F.aggregate(gaps, F.lit(0.0), lambda so_far, gap: so_far + gap * gap)

    return F.transform(
        F.from_json(F.lit(json.dumps(centres)), "array<array<double>>"), to
    )


def _nearest_centroid(vector: str, centres: Centroids) -> Column:
    distances = _squared_distances(vector, centres)
    return F.array_min(
        F.transform(
            distances, lambda distance, index: F.struct(distance, index.alias("id"))
        )
    )["id"]
