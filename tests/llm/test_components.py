from collections import Counter
from itertools import combinations, product

import numpy as np

from tests.llm.support import brute_force_components
from tests.support import assert_same_rows, create_df
from wattloom.llm.buckets import NO_CLIQUE, build_comparison_cells
from wattloom.llm.components import connected_components, find_local_roots
from wattloom.llm.frames import sample_by_hash


def test_components_are_labeled_by_smallest_node_for_chain_star_and_random_graphs(
    spark,
):
    rng = np.random.default_rng(0)
    chain = rng.permutation(150)
    star_edges = [(299, leaf) for leaf in range(150, 300)]
    edges = np.vstack(
        [np.c_[chain[1:], chain[:-1]], star_edges, rng.integers(300, 500, (150, 2))]
    )
    adjacency = np.zeros((500, 500), bool)
    adjacency[edges[:, 0], edges[:, 1]] = True
    expected = brute_force_components(adjacency | adjacency.T)

    nodes, roots = find_local_roots(*edges.T)
    assert roots.tolist() == [expected[node] for node in nodes]
    result = connected_components(
        create_df(spark, "a long, b long", [*edges.tolist(), (None, 1), (7, 7)]),
        "a",
        "b",
    )
    assert_same_rows(
        result, [(node, root) for node, root in enumerate(expected) if node != root]
    )


def test_each_pair_in_bucket_is_compared_once_unless_in_same_clique(spark):
    cliques = {
        **dict.fromkeys(range(60), NO_CLIQUE),
        **dict.fromkeys(range(60, 100), 0),
        100: 1,
    }
    entries = [(1, clique, member) for member, clique in cliques.items()] + [
        (2, NO_CLIQUE, 5),
        (3, 0, 60),
        (3, 0, 61),
    ]
    members = build_comparison_cells(
        create_df(spark, "bucket long, clique long, id long", entries), 10
    )
    cells = {}
    for *cell, is_low, member in members.collect():
        cells.setdefault(tuple(cell), ([], []))[is_low].append(member)

    pair_counts = Counter()
    for (bucket, low_tile, high_tile), (high, low) in cells.items():
        assert bucket == 1 and len(high) + len(low) < 40
        pair_counts.update(
            map(
                frozenset,
                combinations(low, 2) if low_tile == high_tile else product(low, high),
            )
        )
    assert pair_counts == Counter(
        frozenset(pair)
        for pair in combinations(cliques, 2)
        if {*map(cliques.get, pair)} != {0}
    )


def test_sample_by_hash_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5000)
    assert sample_by_hash(df, "id", 50).count() == 50
    assert_same_rows(
        sample_by_hash(df, "id", 50), sample_by_hash(df.repartition(3), "id", 50)
    )
    assert sample_by_hash(df, "id", 9000).count() == 5000
