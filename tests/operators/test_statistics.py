"""Test median, regression and clustering operators against NumPy and the standard library."""

from statistics import median_low

import numpy as np
import pytest

from tests.support import assert_same_rows, create_df, to_sorted_rows
from wattloom.operators.clustering import k_means
from wattloom.operators.quantiles import exact_median, median_and_deviation
from wattloom.operators.regression import fit_two_predictor_ols


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = np.random.default_rng(5)
    return {
        **{
            f"size {size}": rng.normal(size=size).tolist()
            for size in (1, 2, 3, 4, 49, 50, 101, 20_000)
        },
        "constant": [3.0] * 500,
        "two values": [0.0, 1.0] * 400,
        "mostly zero": [0.0] * 300 + rng.exponential(size=301).tolist(),
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [(key, value) for key, group in groups.items() for value in group]
    return create_df(spark, "key string, value double", rows).repartition(7)


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_median_is_exact_regardless_of_sketch_accuracy(values, groups, accuracy):
    expected = [(key, len(group), median_low(group)) for key, group in groups.items()]
    assert_same_rows(
        exact_median(values, ["key"], "value", accuracy), expected, tolerance=0
    )


def test_median_and_deviation_are_exact_for_small_and_large_groups(values, groups):
    medians = {key: median_low(group) for key, group in groups.items()}
    expected = [
        (
            key,
            len(group),
            medians[key],
            median_low(abs(value - medians[key]) for value in group),
        )
        for key, group in groups.items()
    ]
    assert_same_rows(
        median_and_deviation(values, ["key"], "value"), expected, tolerance=0
    )


def test_ols_matches_numpy_with_large_predictor_offset(spark):
    rng = np.random.default_rng(1)
    x1 = rng.normal(10, 3, 200)
    x2 = 19_000 + np.arange(200) / 24
    target = 40 + 0.3 * x1 - 0.05 * x2 + rng.normal(0, 0.1, 200)
    design_matrix = np.column_stack([np.ones(200), x1, x2])
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(design_matrix, target)
    std_error = np.sqrt(residual_sum_squares / 197) * np.linalg.norm(
        np.linalg.pinv(design_matrix)[2]
    )

    df = create_df(
        spark,
        "key int, y double, a double, b double",
        [(1, *row) for row in zip(target, x1, x2)],
    )
    assert_same_rows(
        fit_two_predictor_ols(df, ["key"], "y", "a", "b"),
        [(1, 200, *coefficients, std_error)],
        tolerance=1e-7,
    )


def test_rank_deficient_ols_returns_null_coefficients(spark):
    rows = [("constant", float(n), 0.1, float(n)) for n in range(30)]
    rows += [
        ("rounding noise", float(n), 0.3 if n % 2 else 0.1 + 0.2, float(n))
        for n in range(30)
    ]
    rows += [("lockstep", float(n % 3), 0.1 * n + 7, n / 24) for n in range(30)]
    rows += [
        ("one row", 1.0, 2.0, 3.0),
        ("zeros", 1.0, 0.0, 1.0),
        ("zeros", 2.0, 0.0, 2.0),
    ]
    fits = to_sorted_rows(
        fit_two_predictor_ols(
            create_df(spark, "key string, y double, a double, b double", rows),
            ["key"],
            "y",
            "a",
            "b",
        )
    )
    assert [fit[2:] for fit in fits] == [(None,) * 4] * 5


def create_vectors_df(spark, vectors):
    return create_df(
        spark,
        "key int, vector array<double>",
        [(key, list(vector)) for key, vector in enumerate(vectors)],
    )


def test_k_means_recovers_well_separated_clusters(spark):
    rng = np.random.default_rng(2)
    vectors = np.concatenate(
        [10 * np.eye(4)[label] + rng.normal(0, 0.1, (25, 4)) for label in range(4)]
    )
    assignments = sorted(
        to_sorted_rows(k_means(create_vectors_df(spark, vectors), "key", "vector", 4))
    )
    assert len({(key // 25, cluster) for key, _, cluster, _ in assignments}) == 4
    assert {cluster for _, _, cluster, _ in assignments} == {0, 1, 2, 3}
    centroids = vectors.reshape(4, 25, 4).mean(axis=1).repeat(25, axis=0)
    assert [distance for *_, distance in assignments] == pytest.approx(
        np.linalg.norm(vectors - centroids, axis=1)
    )


def test_k_means_is_independent_of_partitioning(spark):
    df = create_vectors_df(spark, np.random.default_rng(3).uniform(size=(60, 3)))
    assert_same_rows(
        k_means(df.repartition(1), "key", "vector", 4),
        k_means(df.repartition(5), "key", "vector", 4),
    )


def test_k_means_raises_when_not_converged(spark):
    df = create_vectors_df(spark, np.random.default_rng(3).uniform(size=(600, 3)))
    with pytest.raises(RuntimeError, match="not settled after 1 passes"):
        k_means(df, "key", "vector", 4, max_passes=1)


def test_cluster_count_does_not_exceed_distinct_vector_count(spark):
    assignments = to_sorted_rows(
        k_means(
            create_vectors_df(spark, [[0.1, 0.9], [0.7, 0.3]] * 5), "key", "vector", 4
        )
    )
    assert sorted(cluster for _, _, cluster, _ in assignments) == [0] * 5 + [1] * 5
    assert [distance for *_, distance in assignments] == pytest.approx(
        [0] * 10, abs=1e-9
    )
