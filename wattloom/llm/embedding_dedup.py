"""Near-duplicate detection for embeddings, using multiprobe cross-polytope LSH to generate candidates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import lists_to_matrix, matrix_to_lists, slice_vector_batches
from wattloom.llm.buckets import CELL_KEYS, NO_CLIQUE, build_comparison_cells
from wattloom.llm.components import connected_components, find_local_roots
from wattloom.llm.cross_polytope import CrossPolytopeHash
from wattloom.llm.frames import sample_by_hash
from wattloom.llm.sign_sketch import SignSketch
from wattloom.llm.vectors import l2_normalize_rows, prepare_vectors
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

_MIN_SAMPLED_CLIQUE = 4

# Fraction of the false-negative budget allocated to the sketch prefilter. The LSH tables get the rest.
_SKETCH_SHARE = 0.01


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.999,
    probes: int = 4,
    tile_rows: int = 2048,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per integer key: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and
    ``kept``.

    Two vectors are linked if they share a bucket and their double-precision cosine similarity is at least
    ``threshold``. A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. Buckets are prefiltered with 32-byte sketches, so a full vector is shuffled only to buckets
    where it may have a match.

    Identical vectors are deduplicated before the search. Centroids of dense clusters are estimated from a sample of
    ``sample_size`` vectors. Vectors within half the threshold angle of a centroid are guaranteed to form a clique, so
    their links are counted without comparing them. Exact link counts require comparing the remaining cluster members,
    which is quadratic in their number. Pairs within a cluster would collide in dozens of LSH buckets, so they are
    excluded from those and compared once, in tiles. The sample affects only the cost and the probability of missing a
    link.

    Null, empty and zero vectors, and those with a null or non-finite element, get no links. Shorter vectors are
    zero-padded. Rows with duplicate keys are counted once, and rows with a null key are dropped. Other columns are
    ignored, and an empty input returns an empty DataFrame.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    # Two independent 64-bit hashes form a 128-bit digest that identifies a vector without shuffling it again.
    digest = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(salt), "vector")), 16, "0")
                for salt in (1, 2)
            )
        )
    )
    vectors = prepare_vectors(embeddings, key, vector).withColumn("digest", digest)
    deduped = materialize(_deduplicate_vectors(vectors))
    n_vectors, width = deduped.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sketch_miss_rate = _SKETCH_SHARE * (1 - recall)
    sketch = SignSketch.tuned(width, threshold, sketch_miss_rate, seed)
    lsh = CrossPolytopeHash.tuned(
        width,
        2 * n_vectors * probes / tile_rows,
        threshold,
        recall + sketch_miss_rate,
        probes,
        seed,
    )
    sample = sample_by_hash(deduped, "id", sample_size).toArrow()["vector"]
    clique_threshold = math.cos(math.acos(threshold) / 2) + 1e-9
    centroids = _find_cluster_centroids(
        l2_normalize_rows(lists_to_matrix(sample, width)), clique_threshold, threshold
    )

    hashed = materialize(
        _hash_vectors(
            deduped.drop("digest"), lsh, sketch, centroids, clique_threshold, threshold
        )
    )
    lsh_entries = hashed.selectExpr(
        "explode(buckets) as bucket", "crowd as clique", "id", "sketch"
    )
    cluster_entries = hashed.filter(F.col("crowd") != NO_CLIQUE).selectExpr(
        "~crowd as bucket", "clique", "id", "sketch"
    )
    members = build_comparison_cells(lsh_entries.union(cluster_entries), tile_rows)
    candidates = members.groupBy(*CELL_KEYS).applyInArrow(
        lambda cell: _prefilter_by_sketch(cell, sketch), members.drop("sketch").schema
    )
    cells = join_skewed(materialize(candidates), deduped.drop("digest"), ["id"])
    verified = cells.groupBy(*CELL_KEYS).applyInArrow(
        lambda cell: _verify_candidate_pairs(cell, width, lsh, threshold),
        "id long, root long, n_links long",
    )
    links = materialize(verified).unionByName(materialize(_build_clique_edges(hashed)))

    degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(links, "id", "root").withColumnRenamed(
        "node", "id"
    )
    results = deduped.join(degrees, "id", "left").join(components, "id", "left")
    results = results.select(
        "digest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    all_ids = embeddings.select(F.col(key).cast("long").alias("id")).dropna().distinct()
    component = F.coalesce("component_id", "id")
    return all_ids.join(
        join_skewed(vectors.drop("vector"), results, ["digest"]), "id", "left"
    ).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def _deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per ``digest`` and count its ``copies``. The aggregation omits the vectors."""
    groups = vectors.groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    with_counts = join_skewed(
        vectors, materialize(groups.filter("copies > 1")), ["digest"], "left"
    )
    return (
        with_counts.filter("first_id is null or id = first_id")
        .drop("first_id")
        .fillna({"copies": 1})
    )


def _find_cluster_centroids(
    sample: np.ndarray, clique_threshold: float, threshold: float
) -> np.ndarray:
    """Greedily cluster a sample and return unit centroids: tight clusters first, then looser ones among the rest."""
    cosines = sample @ sample.T
    unassigned = np.ones(len(sample), bool)
    centroids = []
    for min_similarity in (clique_threshold, threshold):
        is_similar = cosines >= min_similarity
        for centroid in centroids:
            unassigned &= sample @ centroid < min_similarity
        for leader in np.argsort(-is_similar.sum(axis=1), kind="stable"):
            in_cluster = is_similar[leader] & unassigned
            if in_cluster.sum() >= _MIN_SAMPLED_CLIQUE:
                centroids.append(
                    l2_normalize_rows(sample[in_cluster].mean(axis=0, keepdims=True))[0]
                )
                unassigned &= ~in_cluster & (sample @ centroids[-1] < min_similarity)
    return np.array(centroids).reshape(-1, sample.shape[1])


def _hash_vectors(
    vectors: DataFrame,
    lsh: CrossPolytopeHash,
    sketch: SignSketch,
    centroids: np.ndarray,
    clique_threshold: float,
    threshold: float,
) -> DataFrame:
    """Replace each vector with its LSH ``buckets``, its ``sketch`` and its cluster assignment.

    The index of the nearest centroid is stored in ``crowd`` if the cosine similarity is at least ``threshold``, and
    also in ``clique`` if it is at least ``clique_threshold``.
    """
    width = centroids.shape[1]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_vector_batches(batches, width):
            unit_vectors = l2_normalize_rows(lists_to_matrix(batch["vector"], width))
            cosines = np.column_stack(
                [unit_vectors @ centroids.T, np.zeros(len(batch))]
            )
            nearest = cosines.argmax(axis=1)
            similarity = cosines.max(axis=1)
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "copies": batch["copies"],
                    "buckets": matrix_to_lists(lsh.buckets(unit_vectors)),
                    "sketch": sketch.of(unit_vectors),
                    "crowd": np.where(similarity >= threshold, nearest, NO_CLIQUE),
                    "clique": np.where(
                        similarity >= clique_threshold, nearest, NO_CLIQUE
                    ),
                }
            )

    schema = "id long, copies long, buckets array<long>, sketch binary, crowd long, clique long"
    return vectors.mapInArrow(hash_batches, schema)


def _build_clique_edges(hashed: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest id and count its links to the other members."""
    members = hashed.filter(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    # Safe to broadcast: there are fewer cliques than sampled vectors.
    joined = members.join(F.broadcast(cliques), "clique")
    return joined.select(
        "id", "root", (F.col("size") - F.col("copies")).alias("n_links")
    )


def _prefilter_by_sketch(cell: pa.Table, sketch: SignSketch) -> pa.Table:
    """Keep the rows of a cell whose sketch may match at least one other row in the paired tile."""
    low, high = _get_tile_indices(cell)
    sketches = cell["sketch"].combine_chunks()
    is_candidate = sketch.may_match(sketches.take(low), sketches.take(high)) & (
        low[:, None] != high
    )
    return cell.drop_columns("sketch").take(
        np.union1d(low[is_candidate.any(axis=1)], high[is_candidate.any(axis=0)])
    )


def _get_tile_indices(cell: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a cell's low and high tiles, which may be the same tile."""
    is_low = cell["is_low"].to_numpy()
    return np.flatnonzero(is_low), np.flatnonzero(
        is_low if cell["low_tile"][0] == cell["high_tile"][0] else ~is_low
    )


def _verify_candidate_pairs(
    cell: pa.Table, width: int, lsh: CrossPolytopeHash, threshold: float
) -> pa.Table:
    """Compare a cell's pairs exactly and return each linked id with its link count and smallest reachable id.

    A pair may collide in several LSH buckets and is counted only in the lowest one. Cluster buckets have negative ids.
    """
    bucket, low_tile, high_tile = (cell[name][0].as_py() for name in CELL_KEYS)
    cell = cell.sort_by("id")
    unit_vectors, (low, high) = l2_normalize_rows(
        lists_to_matrix(cell["vector"], width)
    ), _get_tile_indices(cell)
    is_similar = unit_vectors[low] @ unit_vectors[high].T >= threshold
    left, right = np.nonzero(
        np.triu(is_similar, 1) if low_tile == high_tile else is_similar
    )
    left, right = low[left], high[right]
    if bucket >= 0 and len(left):
        left, right = _filter_first_collisions(left, right, bucket, unit_vectors, lsh)

    ids = cell["id"].to_numpy()
    copies = cell["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(cell)) + np.bincount(
        right, copies[left], len(cell)
    )
    nodes, roots = find_local_roots(left, right)
    return pa.table(
        {
            "id": ids[nodes],
            "root": ids[roots],
            "n_links": n_links[nodes].astype(np.int64),
        }
    )


def _filter_first_collisions(
    left: np.ndarray,
    right: np.ndarray,
    bucket: int,
    unit_vectors: np.ndarray,
    lsh: CrossPolytopeHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the pairs that do not also collide in a lower-numbered bucket."""
    linked = np.union1d(left, right)
    buckets = np.zeros((len(unit_vectors), lsh.tables * lsh.probes), np.int64)
    buckets[linked] = lsh.buckets(unit_vectors[linked])
    for table in np.split(buckets, lsh.tables, axis=1):
        for probe in table.T:
            collided_earlier = (probe[left] < bucket) & (
                probe[left, None] == table[right]
            ).any(axis=1)
            left = left[~collided_earlier]
            right = right[~collided_earlier]
    return left, right
