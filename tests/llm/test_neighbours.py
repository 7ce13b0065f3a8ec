import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import embeddings, add_conflicting_columns
from tests.support import assert_same_rows, create_df
from wattloom.llm import neighbours
from wattloom.llm.hilbert import compute_hilbert_keys
from wattloom.llm.neighbours import SearchSettings, find_nearest_neighbours
from wattloom.llm.queries import embedding_neighbours
from wattloom.llm.tables import read_corpus_table
from wattloom.llm.vectors import prepare_vectors


def validate_and_compute_recall(
    neighbours_df, vectors: np.ndarray, query_stride: int, k: int
) -> float:
    """Validate ranks, ordering and scores, then return recall@k against an exact search."""
    results_by_query = {}
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        results_by_query.setdefault(query_id, []).append((-score, vec_id))
        assert rank == len(results_by_query[query_id]) and math.isclose(
            score, vectors[query_id] @ vectors[vec_id], abs_tol=1e-12
        )
    assert list(results_by_query) == list(range(0, len(vectors), query_stride))
    hits = 0
    for query_id, ranked in results_by_query.items():
        assert ranked == sorted(set(ranked)) and len(ranked) == k
        exact_order = np.argsort(
            -(vectors * vectors[query_id]).sum(axis=1), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in ranked}
            & set(exact_order[exact_order != query_id][:k])
        )
    return hits / (k * len(results_by_query))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_reach_high_recall_with_small_window(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((200, 32))[rng.integers(0, 200, 10_000)]
    vectors += 0.1 * rng.standard_normal((10_000, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings_df = embeddings(spark, vectors)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 10 = 0"),
        10,
        settings=SearchSettings(block_rows=64),
    )
    assert result.window < 100 and result.sampled_recall >= 0.95
    assert validate_and_compute_recall(result.neighbours, vectors, 10, 10) >= 0.93


def test_recall_on_unclustered_vectors_with_mixed_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_CELL", 100)
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.uniform(0.5, 2, (3000, 1))
    vectors[::3] = vectors[0]
    embeddings_df = embeddings(spark, vectors)
    result = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 5 = 0"),
        10,
        settings=SearchSettings(block_rows=100),
    )
    assert validate_and_compute_recall(result.neighbours, vectors, 5, 10) >= 0.93


def test_select_top_k_scores_only_candidates_in_query_window(monkeypatch):
    rng = np.random.default_rng(2)
    pair_counts = []
    original_shortlist = neighbours._shortlist
    vectors = rng.standard_normal((400, 8))
    positions = rng.permutation(400)
    cell = pa.table({"id": range(400), "place": positions, "vector": vectors.tolist()})

    def shortlist_spy(query_vectors, candidate_vectors, *args):
        pair_counts.append(len(query_vectors) * len(candidate_vectors))
        return original_shortlist(query_vectors, candidate_vectors, *args)

    monkeypatch.setattr(neighbours, "_shortlist", shortlist_spy)
    in_window = np.abs(positions[:50, None] - positions) <= 30
    for row in neighbours._select_top_k(cell[:50], cell, 8, 5, window=30).to_pylist():
        query_id = row["query_id"]
        candidate_ids = set(np.flatnonzero(in_window[query_id])) - {query_id}
        assert (
            row["ids"]
            == sorted(
                candidate_ids, key=lambda vec_id: -vectors[query_id] @ vectors[vec_id]
            )[:5]
        )
    assert sum(pair_counts) == in_window.sum()


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (13, [2.0, 5.0]),
        (12, [2.0]),
        (12, [2.0]),
    ]
    rows += [(11, [-1.0, 1.0]), (None, [9.0])]
    embeddings_df = add_conflicting_columns(
        create_df(spark, "vec_id long, embedding array<double>", rows),
        "id vector score rank query_id",
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id <= 10"), 20
    ).neighbours
    assert_same_rows(
        neighbours_df, [(10, 1, 12, 2.0), (10, 2, 13, 2.0), (10, 3, 11, -1.0)]
    )


def test_prepare_vectors_keeps_smallest_valid_vector_per_key(spark):
    rows = [
        (1, [3.0]),
        (1, [2.0]),
        (1, [0.0]),
        (2, None),
        (2, [5.0]),
        (3, [4.0]),
        (None, [1.0]),
        (None, [1.0]),
    ]
    valid_df = prepare_vectors(
        create_df(spark, "count int, id array<double>", rows), "count", "id"
    )
    assert_same_rows(
        valid_df.selectExpr("id", "vector[0]"), [(1, 2.0), (2, 5.0), (3, 4.0)]
    )


@pytest.mark.parametrize(("n_vectors", "n_queries"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_neighbours_without_queries_or_candidates(
    spark, n_vectors, n_queries
):
    result = find_nearest_neighbours(
        embeddings(spark, [[1.0]] * n_vectors),
        embeddings(spark, [[1.0]] * n_queries),
        3,
    )
    assert result.neighbours.collect() == []


def test_embedding_neighbours_recall_on_sample_data(spark, sample_dir):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(
                read_corpus_table(spark, sample_dir, "embeddings").collect()
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, sample_dir), vectors, 20, 20
        )
        >= 0.9
    )
