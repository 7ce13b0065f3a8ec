"""Approximate nearest neighbour search by inner product, using windows on shifted Hilbert curves.

Vectors and queries are range-partitioned along each curve. A query's candidates are the vectors within a window around
it on any curve, and they are ranked by exact score. The window is calibrated to the smallest size that reaches the
target recall on a sample of queries, whose ground truth is computed by brute force. It is small for clustered
embeddings, but can cover a large part of the table for unstructured vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.batches import (
    to_list_array,
    lists_to_matrix,
    lengths_to_offsets,
    slice_vector_batches,
)
from wattloom.llm.frames import (
    sample_by_hash,
    add_preceding_count,
    get_shuffle_partitions,
)
from wattloom.llm.hilbert import ShiftedCurves
from wattloom.llm.vectors import prepare_vectors
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

logger = logging.getLogger(__name__)

_CELL = ("curve", "block", "lane")
_QUERIES_PER_CELL = 8192
_QUERIES_PER_STEP = 256
_LISTS_PER_MERGE = 256
_LISTS = "query_id long, ids array<long>, scores array<double>"


@dataclass(frozen=True)
class SearchSettings:
    """Search parameters. The sample sizes only limit what is collected to the driver; all vectors are indexed."""

    recall: float = 0.95
    n_curves: int = 4
    curve_dimensions: int = 16
    block_rows: int = 2048
    sampled_vectors: int = 4096
    sampled_queries: int = 256
    seed: int = 0


@dataclass(frozen=True)
class SearchResult:
    """The ``neighbours`` found, the ``window`` searched on each side of a query, and the recall on sampled queries."""

    neighbours: DataFrame
    window: int
    sampled_recall: float


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    settings: SearchSettings = SearchSettings(),
) -> SearchResult:
    """Find the top ``k`` embeddings by inner product for each query, excluding the one with the query's own key.

    Both inputs need an integer ``key`` column and a ``vector`` column. The neighbours have columns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the double-precision inner product. Ties are broken by the smaller id.
    Each query returns ``k`` rows, or all other vectors if there are fewer.

    Rows are dropped if the key is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated by key, and shorter vectors are zero-padded. Other columns are ignored. The result
    is empty if either input is empty.
    """
    index_df = prepare_vectors(embeddings, key, vector)
    query_df = prepare_vectors(queries, key, vector)
    norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
    count, max_norm, width = index_df.agg(
        F.count("*"), F.max(norm), F.max(F.size("vector"))
    ).first()
    width = max(width or 1, query_df.agg(F.max(F.size("vector"))).first()[0] or 1)

    sample = lists_to_matrix(
        sample_by_hash(index_df, "id", settings.sampled_vectors).toArrow()["vector"],
        width,
    )
    curves = ShiftedCurves.fit(
        sample,
        max_norm or 1.0,
        settings.n_curves,
        settings.curve_dimensions,
        settings.seed,
    )
    positions = _compute_curve_positions(
        _compute_curve_keys(index_df, curves, width, False).unionByName(
            _compute_curve_keys(query_df, curves, width, True)
        )
    )

    ground_truth = find_exact_neighbours(
        index_df,
        sample_by_hash(query_df, "id", settings.sampled_queries).toArrow(),
        width,
        k,
    )
    distances = _compute_rank_distances(ground_truth, positions)
    window = max(
        k + 1,
        distances[math.ceil(settings.recall * len(distances)) - 1] if distances else 0,
    )
    recall = (
        sum(distance <= window for distance in distances) / len(distances)
        if distances
        else 1.0
    )
    logger.info(
        "a window of %d among %d vectors has a recall of %.3f on the sampled queries",
        window,
        count,
        recall,
    )

    vector_cells, query_cells = _assign_cells(
        positions, count, window, settings.block_rows
    )

    def search_cell(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        top_k = _select_top_k(cell_queries, cell_vectors, width, k, window)
        part_id = (
            cell_vectors["block"][0].as_py() // _LISTS_PER_MERGE * settings.n_curves
            + cell_vectors["curve"][0].as_py()
        )
        return top_k.append_column("part", pa.repeat(part_id, len(top_k)))

    candidate_lists = (
        join_skewed(vector_cells, index_df, ["id"])
        .groupBy(*_CELL)
        .cogroup(join_skewed(query_cells, query_df, ["id"]).groupBy(*_CELL))
        .applyInArrow(search_cell, f"{_LISTS}, part long")
    )
    return SearchResult(_merge(candidate_lists, k), window, recall)


def find_exact_neighbours(
    index_df: DataFrame, queries: pa.Table, width: int, k: int
) -> DataFrame:
    """Find the exact neighbours of a small set of queries with a single brute-force scan.

    Both inputs need ``id`` and ``vector`` columns.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _select_top_k(queries, pa.table(batch), width, k).to_batches()

    return _merge(
        index_df.mapInArrow(search_partition, _LISTS).withColumn(
            "part", F.spark_partition_id()
        ),
        k,
    )


def _compute_curve_keys(
    vectors: DataFrame, curves: ShiftedCurves, width: int, is_query: bool
) -> DataFrame:
    n_curves = len(curves.shifts)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_vector_batches(batches, width):
            keys = pa.array(
                curves.keys(lists_to_matrix(batch["vector"], width), is_query),
                pa.binary(),
            )
            curve_ids = np.repeat(np.arange(n_curves), len(batch))
            yield pa.record_batch(
                {
                    "curve": curve_ids,
                    "key": keys,
                    "id": np.tile(batch["id"].to_numpy(), n_curves),
                }
            )

    keys_df = vectors.mapInArrow(encode_batches, "curve long, key binary, id long")
    return keys_df.withColumn("is_indexed", F.lit(not is_query))


def _compute_curve_positions(keys: DataFrame) -> DataFrame:
    """Compute each vector's and query's position (``place``) per curve: the number of indexed vectors before it."""
    sort_cols = ["key", "is_indexed", "id"]
    partitioned = materialize(keys).repartitionByRange(
        get_shuffle_partitions(keys), "curve", *sort_cols
    )
    partitioned = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    return materialize(
        add_preceding_count(
            partitioned, "curve", "range", sort_cols, F.col("is_indexed"), "place"
        ).drop("key", "range")
    )


def _compute_rank_distances(ground_truth: DataFrame, positions: DataFrame) -> list[int]:
    """Return each true neighbour's minimum rank distance from its query across all curves, sorted ascending."""
    queries = positions.filter("not is_indexed").select(
        "curve", F.col("id").alias("query_id"), F.col("place").alias("own")
    )
    vectors = positions.filter("is_indexed").select(
        "curve", F.col("id").alias("vec_id"), "place"
    )
    # Small enough to broadcast: k rows per sampled query and curve.
    pairs = vectors.join(
        F.broadcast(queries.join(F.broadcast(materialize(ground_truth)), "query_id")),
        ["curve", "vec_id"],
    )
    distances = pairs.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(F.col("place") - F.col("own"))).alias("gap")
    )
    return sorted(row.gap for row in distances.select("gap").collect())


def _assign_cells(
    positions: DataFrame, count: int, window: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign vectors and queries to cells. A query is assigned to every block of a curve that its window overlaps.

    Hot blocks are salted to reduce skew: their vectors are replicated for every salt value (``lane``), and their
    queries are hash-distributed across those values.
    """

    def get_block_id(position: Column) -> Column:
        return F.floor(
            F.greatest(F.least(position, F.lit(count - 1)), F.lit(0)) / block_rows
        )

    position = F.col("place")
    overlapping_blocks = F.explode(
        F.sequence(get_block_id(position - window), get_block_id(position + window))
    )
    query_blocks = positions.filter(~F.col("is_indexed") & F.lit(count > 0)).withColumn(
        "block", overlapping_blocks
    )
    salt_counts = query_blocks.groupBy("curve", "block").agg(
        F.ceil(F.count("*") / _QUERIES_PER_CELL).alias("lanes")
    )
    salt_counts = materialize(salt_counts)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        cells = join_skewed(df, salt_counts, ["curve", "block"]).select(
            "curve", "block", salt.alias("lane"), "id", "place"
        )
        # Both sides of the cogroup derive from the same DataFrame, so re-alias the columns to avoid ambiguity.
        return cells.toDF(*cells.columns)

    vector_blocks = positions.filter("is_indexed").withColumn(
        "block", get_block_id(position)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    hashed_salt = F.pmod(F.xxhash64("id"), F.col("lanes"))
    return add_salt(vector_blocks, all_salts), add_salt(query_blocks, hashed_salt)


def _select_top_k(
    queries: pa.Table,
    candidates: pa.Table,
    width: int,
    k: int,
    window: int | None = None,
) -> pa.Table:
    """Return the top ``k`` candidates for each query as ``ids`` and ``scores`` lists.

    If ``window`` is set, only candidates whose ``place`` is within that distance of the query's are scored.
    """
    bounds = np.tile([0, len(candidates)], (len(queries), 1))
    if window is not None:
        queries = queries.sort_by("place")
        candidates = candidates.sort_by("place")
        position_ranges = queries["place"].to_numpy()[:, None] + [-window, window + 1]
        bounds = np.searchsorted(candidates["place"].to_numpy(), position_ranges)
    ids = candidates["id"].to_numpy()
    matrix = lists_to_matrix(candidates["vector"], width)
    vector_codes = (
        pa.array([row.tobytes() for row in matrix])
        .dictionary_encode()
        .indices.to_numpy()
    )

    tables = []
    for start in range(0, max(len(queries), 1), _QUERIES_PER_STEP):
        batch = queries.slice(start, _QUERIES_PER_STEP)
        query_ids = batch["id"].to_numpy()
        query_matrix = lists_to_matrix(batch["vector"], width)
        pairs = _get_shortlist_pairs(
            query_matrix,
            bounds[start : start + _QUERIES_PER_STEP],
            matrix,
            vector_codes,
            ids,
            k + 1,
        )
        query_idx, candidate_idx = pairs[:, query_ids[pairs[0]] != ids[pairs[1]]]
        # Sum in a fixed order so that a pair scores the same in every block and identical vectors get identical scores.
        scores = np.zeros(len(query_idx))
        for query_components, candidate_components in zip(query_matrix.T, matrix.T):
            scores += query_components[query_idx] * candidate_components[candidate_idx]
        top_idx = _top_n_per_group(query_idx, k, -scores, ids[candidate_idx])
        counts = np.bincount(query_idx[top_idx], minlength=len(query_matrix))
        list_arrays = [
            to_list_array(values[top_idx], counts)
            for values in (ids[candidate_idx], scores)
        ]
        tables.append(
            pa.table([query_ids, *list_arrays], ["query_id", "ids", "scores"])
        )
    return pa.concat_tables(tables)


def _get_shortlist_pairs(
    asked: np.ndarray,
    bounds: np.ndarray,
    matrix: np.ndarray,
    vector_codes: np.ndarray,
    ids: np.ndarray,
    size: int,
) -> np.ndarray:
    """Return the (query, candidate) pairs selected by ``_shortlist``, as row indices into ``asked`` and ``matrix``.

    Queries with the same bounds share one matrix multiplication.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    largest_component = np.abs(matrix).max()
    has_many_duplicates = np.bincount(vector_codes).max() > size
    windows, query_window_ids = np.unique(bounds, axis=0, return_inverse=True)
    for window_id, (low, high) in enumerate(windows):
        query_idx = np.flatnonzero(query_window_ids == window_id)
        candidate_idx = slice(low, high)
        if has_many_duplicates:
            # Among duplicate vectors, only those with the smallest ids can be in any query's top k.
            candidate_idx = low + _top_n_per_group(
                vector_codes[candidate_idx], size, ids[candidate_idx]
            )
        rows, columns = np.nonzero(
            _shortlist(asked[query_idx], matrix[candidate_idx], size, largest_component)
        )
        pairs.append(
            np.stack([query_idx[rows], np.arange(len(matrix))[candidate_idx][columns]])
        )
    return np.hstack(pairs)


def _top_n_per_group(group_ids: np.ndarray, n: int, *order: np.ndarray) -> np.ndarray:
    """Return the indices of the first ``n`` rows per group, sorted by group id and then by the ``order`` keys."""
    sorted_idx = np.lexsort((*reversed(order), group_ids))
    return sorted_idx[
        np.arange(len(group_ids))
        - lengths_to_offsets(np.bincount(group_ids))[group_ids[sorted_idx]]
        < n
    ]


def _shortlist(
    asked: np.ndarray, matrix: np.ndarray, size: int, largest_component: float
) -> np.ndarray:
    """Return a mask of each query's ``size`` largest inner products, plus any within rounding error of them."""
    if len(matrix) <= size:
        return np.ones((len(asked), len(matrix)), bool)
    scores = asked @ matrix.T
    tolerance = (
        4
        * matrix.shape[1]
        * np.finfo(float).eps
        * np.abs(asked).sum(axis=1)
        * largest_component
    )
    return (
        scores >= (np.partition(scores, -size, axis=1)[:, -size] - tolerance)[:, None]
    )


def _merge(candidate_lists: DataFrame, k: int) -> DataFrame:
    """Merge partial candidate lists into a ranked top ``k`` per query.

    Lists with the same ``part`` are pre-aggregated first and must be disjoint.
    """
    hits = F.zip_with(
        "scores",
        "ids",
        lambda score, vec_id: F.struct((-score).alias("cost"), vec_id.alias("vec_id")),
    )
    top_k = F.slice(F.sort_array(F.flatten(F.collect_list(hits))), 1, k)
    merged = (
        candidate_lists.groupBy("query_id", "part")
        .agg(top_k.alias("hits"))
        .select("query_id", F.inline("hits"))
    )
    ranked = merged.withColumn(
        "rank",
        F.dense_rank().over(Window.partitionBy("query_id").orderBy("cost", "vec_id")),
    )
    score = (0.0 - F.col("cost")).alias("score")
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", score)
        .distinct()
    )
