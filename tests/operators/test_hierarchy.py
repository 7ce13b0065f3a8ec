"""Test hierarchy traversals against a reference implementation that follows parent links sequentially."""

import random

import pytest

from tests.support import assert_same_rows, create_df
from wattloom.operators.hierarchy import resolve_roots, sum_descendants


def generate_parent_map(seed: int) -> dict[int, int | None]:
    rng = random.Random(seed)
    return {node: rng.choice([None, 999, *range(60)]) for node in range(60)}


GRAPHS = {
    "long chain": {node: node - 1 if node else None for node in range(300)},
    "chain of a power of two that dangles": {node: node - 1 for node in range(17)},
    "star": {0: None, **dict.fromkeys(range(1, 50), 0)},
    "only roots": {1: None, 2: 77},
    "self-reference": {1: 1, 2: 1, 3: 2, 4: None},
    "loops of a power of two": {
        0: 1,
        1: 0,
        **{10 + node: 10 + (node + 1) % 8 for node in range(8)},
    },
    "long loop with a long tail": {
        **{node: (node + 1) % 37 for node in range(37)},
        **{n: n - 1 for n in range(37, 90)},
    },
    "random one": generate_parent_map(1),
    "random two": generate_parent_map(2),
}


def get_ancestor_path(parents: dict, node: int) -> list[int]:
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_resolve_roots_matches_reference(spark, parents):
    def build_expected_row(node: int) -> tuple:
        *steps, last_node = get_ancestor_path(parents, node)
        if parents[last_node] in parents:
            return node, None, None, "loop"
        return (
            node,
            last_node,
            len(steps),
            "ok" if parents[last_node] is None else "dangling",
        )

    assert_same_rows(
        resolve_roots(create_df(spark, "id long, parent long", parents.items())),
        map(build_expected_row, parents),
    )


@pytest.mark.parametrize("parents", GRAPHS.values(), ids=GRAPHS)
def test_sum_descendants_matches_reference(spark, parents):
    descendant_weights = {node: [] for node in parents}
    for node in parents:
        for ancestor in get_ancestor_path(parents, node)[1:]:
            descendant_weights[ancestor].append(node / 4)
    rows = [(node, parent, 1, node / 4) for node, parent in parents.items()]
    sums_df = sum_descendants(
        create_df(spark, "id long, parent long, n long, weight double", rows),
        ["n", "weight"],
    )
    assert_same_rows(
        sums_df,
        [
            (node, len(weights), float(sum(weights)))
            for node, weights in descendant_weights.items()
        ],
    )
