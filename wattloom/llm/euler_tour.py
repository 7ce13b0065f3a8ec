"""Subtree sums for a tree of any depth and fan-out, using the Euler tour technique (Tarjan and Vishkin, 1985).

The tour enters and exits every node once. Each arc's successor depends only on its node's first child, next sibling
and parent, and list ranking then gives each arc its position. A subtree spans the positions between its root's entry
and exit arcs, so its sum is the difference of two prefix sums.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.frames import add_running_totals, get_shuffle_partitions
from wattloom.llm.list_ranking import rank_list
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize


def compute_subtree_sums(
    tree: DataFrame, order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Return ``n_children``, tour positions ``enter`` and ``exit``, ``n_leaves`` and subtree weight sums per ``node``.

    ``tree`` must be materialized and contain ``node`` (0 to 2^62), ``parent`` (null for the root), ``lane``,
    ``order_col`` and the integer ``weight_cols``. Siblings are visited in order of ``lane``, then ``order_col``.
    ``lane`` is the partition key that splits the tree across tasks, so a node may have any number of children.
    Raises ``ValueError`` if the parent links do not form a single tree.
    """
    arcs = (
        build_tour_arcs(tree, order_col, weight_cols)
        .repartition("lane")
        .sortWithinPartitions("lane", order_col)
    )
    sum_cols = ["n_leaves", *weight_cols]
    ranked = rank_list(arcs.select("id", "next", "n_children", *sum_cols))

    bucket = F.call_function(
        "div", "position", F.lit(2 * tree.count() // get_shuffle_partitions(tree) + 1)
    )
    tour = materialize(
        ranked.drop("next").withColumns({"tour": F.lit(0), "stretch": bucket})
    )
    prefix_sums = add_running_totals(
        tour,
        "tour",
        "stretch",
        ["position"],
        {f"{name}_so_far": F.col(name) for name in sum_cols},
    )

    # The subtree sum is the exclusive prefix sum at the exit arc minus the one at the entry arc.
    sign = F.when(F.col("id") % 2 == 1, 1).otherwise(-1)
    return prefix_sums.groupBy(F.shiftright("id", 1).alias("node")).agg(
        F.max("n_children").alias("n_children"),
        F.min("position").alias("enter"),
        F.max("position").alias("exit"),
        *(
            F.sum(sign * (F.col(f"{name}_so_far") - F.col(name))).alias(name)
            for name in sum_cols
        ),
    )


def build_tour_arcs(
    tree: DataFrame, order_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Return two ``id`` and ``next`` rows per node: the entry arc ``2 * node`` and the exit arc ``2 * node + 1``.

    The entry arc carries the node's ``weight_cols`` and has ``n_leaves`` set to 1 if the node is a leaf.
    """
    sibling_groups = tree.dropna(subset="parent").groupBy("parent", "lane")
    sibling_groups = materialize(
        sibling_groups.agg(
            F.min_by("node", order_col).alias("eldest"), F.count("*").alias("size")
        )
    )
    child_stats = sibling_groups.groupBy(F.col("parent").alias("node")).agg(
        F.min_by("eldest", "lane").alias("first_child"),
        F.sum("size").alias("n_children"),
    )
    next_lane_sibling = (
        F.lead("eldest")
        .over(Window.partitionBy("parent").orderBy("lane"))
        .alias("in_later_lane")
    )
    cross_lane_links = materialize(
        sibling_groups.select("parent", "lane", next_lane_sibling).dropna()
    )
    same_lane_sibling = F.lead("node").over(
        Window.partitionBy("lane", "parent").orderBy(order_col)
    )

    linked = join_skewed(
        tree.join(child_stats, "node", "left"),
        cross_lane_links,
        ["parent", "lane"],
        "left",
    )
    linked = linked.fillna({"n_children": 0}).withColumn(
        "sibling", F.coalesce(same_lane_sibling, "in_later_lane")
    )
    return linked.withColumn("is_exit", F.explode(F.lit([False, True]))).selectExpr(
        "2 * node + int(is_exit) as id",
        "if(is_exit, coalesce(2 * sibling, 2 * parent + 1), coalesce(2 * first_child, 2 * node + 1)) as next",
        "bigint(not is_exit and n_children = 0) as n_leaves",
        *(f"if(is_exit, 0, {name}) as {name}" for name in weight_cols),
        *("n_children", "lane", order_col),
    )
