"""Tests for the conversation prefix trie. All chat turns defined here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import add_conflicting_columns
from tests.support import assert_same_rows, create_df
from wattloom.llm import queries
from wattloom.llm.euler_tour import compute_subtree_sums
from wattloom.llm.list_ranking import rank_list
from wattloom.llm.prefix_trie import build_trie, compute_terminal_digests
from wattloom.llm.tables import SCHEMAS


def hash_ids(ids) -> str:
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force_trie(turns: list[tuple], turnless=()) -> list[tuple]:
    paths = {conv_id: () for conv_id in turnless}
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is not None, row[1])
    ):
        paths[conv_id] = (*paths.get(conv_id, ()), (role or "", text or ""))
    conv_ids_by_node = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            conv_ids_by_node[path[:depth]].append(conv_id)
    children = {
        node: [other for other in conv_ids_by_node if other and other[:-1] == node]
        for node in conv_ids_by_node
    }

    def build_node_row(node: tuple) -> tuple:
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        return (
            min(conv_ids_by_node[node]),
            len(node),
            min(conv_ids_by_node[node[:-1]]) if node else None,
            len(conv_ids_by_node[node]),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(conv_ids_by_node[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hash_ids(
                conv_id for conv_id in conv_ids_by_node[node] if paths[conv_id] == node
            ),
        )

    return list(map(build_node_row, conv_ids_by_node))


def test_ranks_linked_list_across_partitions(spark):
    ids = random.Random(0).sample(range(10**12), 3000)
    linked_list_df = create_df(
        spark, "id long, next long", zip(ids, [*ids[1:], None])
    ).repartition(7, "id")
    assert_same_rows(rank_list(linked_list_df).select("position", "id"), enumerate(ids))


@pytest.mark.parametrize("links", [[(0, None), (1, None)], [(0, None), (1, 2), (2, 1)]])
def test_rank_list_rejects_multiple_lists_and_cycles(spark, links):
    with pytest.raises(ValueError, match="exactly one list"):
        rank_list(create_df(spark, "id long, next long", links))


def test_euler_tour_of_deep_and_wide_tree_matches_dfs(spark):
    rng = random.Random(1)
    parents = [
        None,
        *(rng.choice([0, node - 1, rng.randrange(node)]) for node in range(1, 400)),
        *range(399, 700),
    ]
    rows = [
        (node, parent, rng.randrange(5), -node, rng.randint(-9, 9))
        for node, parent in enumerate(parents)
    ]
    children = defaultdict(list)
    for node, parent, *_ in sorted(rows, key=lambda row: row[2:4]):
        children[parent].append(node)
    expected = []

    def dfs(node: int, entry_position: int) -> tuple[int, int, int]:
        position = entry_position + 1
        leaf_count = int(not children[node])
        weight = rows[node][-1]
        for child in children[node]:
            position, child_leaf_count, child_weight = dfs(child, position)
            leaf_count = leaf_count + child_leaf_count
            weight = weight + child_weight
        expected.append(
            (node, len(children[node]), entry_position, position, leaf_count, weight)
        )
        return position + 1, leaf_count, weight

    dfs(0, 0)
    tree_df = create_df(
        spark, "node long, parent long, lane int, rank long, weight long", rows
    )
    assert_same_rows(compute_subtree_sums(tree_df, "rank", ["weight"]), expected)


def test_edge_case_conversations_match_brute_force(spark):
    rng = random.Random(2)
    messages = [
        ("user", "hi"),
        ("user", "hé 😀"),
        ("assistant", "hi"),
        (None, None),
        ("", ""),
        ("use", "rhi"),
    ]
    turns = [
        (conv_id, turn, *rng.choice(messages))
        for conv_id in range(-20, 130)
        for turn in range(rng.randint(1, 4))
    ]
    turns += [
        (conv_id, i * 1000, "user", "again")
        for conv_id in (200, 2**62)
        for i in range(300)
    ]
    turns += [
        (conv_id, turn, "user", "long " * 200_000)
        for conv_id, turn in ((201, None), (202, 7), (202, 7))
    ]
    turns += [(203, None, "user", "hi"), (203, -5, "assistant", "hi")]
    turns_df = create_df(
        spark, SCHEMAS["conversations"], [*turns, (None, 0, "user", "nobody's")]
    )
    conv_ids_df = create_df(spark, "conv_id int", [(300,), (300,), (9,), (None,)])
    nodes_df = queries.compute_trie_digests(
        add_conflicting_columns(turns_df, "lane node depth length serial digest"),
        conv_ids_df,
    )
    assert_same_rows(nodes_df, brute_force_trie(turns, turnless=[300]))


def test_sample_conversations_match_brute_force(spark, sample_dir):
    turns = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/conversations.parquet").to_pylist()
    ]
    assert_same_rows(
        queries.conversation_trie(spark, sample_dir), brute_force_trie(turns)
    )


def test_duplicate_turn_numbers_are_ordered_deterministically(spark):
    turns = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cba", "bca"])
        for text in texts
    ]
    trie = build_trie(create_df(spark, SCHEMAS["conversations"], turns))
    terminals_df = trie.endings.join(trie.nodes.drop("conv_id"), "node")
    assert_same_rows(
        terminals_df.select("conv_id", "n_convs", "enter", "exit"),
        [(conv_id, 3, 3, 4) for conv_id in range(3)],
    )


def test_terminal_digest_of_skewed_node_is_hashed_in_chunks(spark):
    terminals_df = spark.range(-150_000, 150_000).select(
        F.col("id").alias("conv_id"), F.signum("id").alias("node")
    )
    digests_df = compute_terminal_digests(
        terminals_df.withColumn("node", F.abs("node").cast("long"))
    )
    assert_same_rows(
        digests_df,
        [(0, hash_ids([0])), (1, hash_ids(filter(None, range(-150_000, 150_000))))],
    )


def test_empty_input_returns_no_nodes(spark):
    assert (
        queries.compute_trie_digests(
            create_df(spark, SCHEMAS["conversations"], [])
        ).collect()
        == []
    )
