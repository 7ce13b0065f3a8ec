"""Traversals of parent-child hierarchies of any depth, including those with dangling references or cycles.

Both traversals use pointer jumping, which doubles the stride in each iteration. A chain of a million edges therefore
takes twenty iterations, and the transitive closure is never built. Each iteration is materialized to shared storage,
and only unfinished nodes are carried into the next. The input must have a unique ``id`` and a nullable ``parent``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root``, its ``depth`` below that root and a ``status``.

    The status is 'ok' if the root has no parent, 'dangling' if the root's parent does not exist, and 'loop', with null
    root and depth, if the node is on a cycle or leads into one.
    """
    known_ids = nodes.select(F.col("id").alias("_known"))
    children = nodes.filter("parent is not null").join(
        known_ids, F.col("parent") == F.col("_known"), "left"
    )
    initial_state = nodes.filter("parent is null").selectExpr(
        "id", "id as root", "0L as depth", "'ok' as status"
    )
    initial_state = initial_state.unionByName(
        children.selectExpr(
            "id",
            "coalesce(_known, id) as root",
            "if(_known is null, 0L, 1L) as depth",
            "if(_known is null, 'dangling', null) as status",
        )
    )

    is_unresolved = F.col("status").isNull()
    state, (n_unresolved,) = _materialize_and_count(initial_state, is_unresolved)
    resolved: list[DataFrame] = []
    prev_n_unresolved = None
    # Each iteration resolves the unresolved node closest to a root. If there is no progress, only cycles remain.
    while n_unresolved not in (0, prev_n_unresolved):
        ancestors = _union_all([*resolved, state]).toDF(
            "root", "_root", "_depth", "_status"
        )
        advanced = state.filter(is_unresolved).join(ancestors, "root")
        resolved.append(state.filter(~is_unresolved))
        prev_n_unresolved = n_unresolved
        state, (n_unresolved,) = _materialize_and_count(
            advanced.selectExpr(
                "id", "_root as root", "depth + _depth as depth", "_status as status"
            ),
            is_unresolved,
        )

    final_state = state.selectExpr(
        "id",
        "if(status is null, null, root) as root",
        "if(status is null, null, depth) as depth",
        "coalesce(status, 'loop') as status",
    )
    return _union_all([*resolved, final_state])


def sum_descendants(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """For each node, sum the non-null ``measures`` over all of its descendants, excluding the node itself.

    At stride ``s``, a node holds the sums over its descendants fewer than ``s`` edges away. Propagating these sums and
    its own values to its ``s``-th ancestor extends the range to ``2s`` edges.
    """
    own_values = [F.col(name).alias(f"_own_{name}") for name in measures]
    initial_sums = [
        F.lit(0).cast(nodes.schema[name].dataType).alias(name) for name in measures
    ]
    state = nodes.select(
        "id",
        F.col("parent").alias("_ancestor"),
        F.col("id").alias("_lowest"),
        *own_values,
        *initial_sums,
    )

    is_active = F.col("_ancestor").isNotNull()
    is_reached = F.col("_reached")
    finished: list[DataFrame] = []
    stride, prev_n_reached = 1, None
    while True:
        state, (n_active, n_reached) = _materialize_and_count(
            _pointer_jump(state, measures), is_active, is_reached
        )
        stride *= 2
        # The reached set shrinks until only nodes on cycles remain. The stride must also cover the longest cycle.
        if n_active == 0 or (n_reached == prev_n_reached and stride >= n_reached):
            break
        finished.append(state.filter(~is_active & ~is_reached))
        state = state.filter(is_active | is_reached)
        prev_n_reached = n_reached

    finished.append(state.filter(~(is_active & is_reached)))
    if n_active:
        finished.append(_sum_over_cycles(state.filter(is_active), measures))
    return _union_all([df.select("id", *measures) for df in finished])


def _pointer_jump(state: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Run one iteration: propagate sums to each node's current ancestor, then advance to that ancestor's ancestor."""
    active_nodes = state.filter("_ancestor is not null")
    propagated_sums = active_nodes.groupBy(F.col("_ancestor").alias("id")).agg(
        F.count("*").alias("_senders"),
        *(
            F.sum(F.col(name) + F.col(f"_own_{name}")).alias(f"_handed_{name}")
            for name in measures
        ),
    )
    next_hops = state.selectExpr(
        "id as _via", "_ancestor as _next", "_lowest as _next_lowest"
    )
    # A node with no ancestor joins to itself, which is a no-op and avoids null join keys.
    advanced = state.withColumn("_via", F.coalesce("_ancestor", "id")).join(
        next_hops, "_via", "left"
    )
    return advanced.join(propagated_sums, "id", "left").select(
        "id",
        F.col("_next").alias("_ancestor"),
        F.least("_lowest", "_next_lowest").alias("_lowest"),
        *(f"_own_{name}" for name in measures),
        *(
            (F.col(name) + F.coalesce(f"_handed_{name}", F.lit(0))).alias(name)
            for name in measures
        ),
        F.col("_senders").isNotNull().alias("_reached"),
    )


def _sum_over_cycles(active_nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the descendant sums of nodes on cycles, identifying each cycle by its minimum id.

    Every node that leads into a cycle is a descendant of each node on that cycle.
    """
    cycle_nodes = active_nodes.filter("_reached").withColumnRenamed("_lowest", "_loop")
    members = active_nodes.join(
        cycle_nodes.selectExpr("id as _ancestor", "_loop"), "_ancestor"
    )
    totals = members.groupBy("_loop").agg(
        *(F.sum(f"_own_{name}").alias(f"_all_{name}") for name in measures)
    )
    descendant_sums = (
        (F.col(f"_all_{name}") - F.col(f"_own_{name}")).alias(name) for name in measures
    )
    return join_skewed(cycle_nodes, totals, ["_loop"]).select("id", *descendant_sums)


def _materialize_and_count(
    df: DataFrame, *conditions: Column
) -> tuple[DataFrame, list[int]]:
    """Materialize ``df`` and count the rows matching each condition during the same write."""
    observation = Observation()
    counters = {
        f"n{index}": F.count_if(condition) for index, condition in enumerate(conditions)
    }
    materialized = materialize(
        df.observe(
            observation, *(counter.alias(name) for name, counter in counters.items())
        )
    )
    return materialized, [observation.get[name] for name in counters]


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
