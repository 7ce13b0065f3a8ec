"""Build a prefix trie of conversation turns and measure the savings from encoding each shared prefix only once.

Text is never shuffled. Each prefix is identified by a 128-bit hash: the XOR of the (depth, content) hashes of its
turns. This is a cumulative aggregate, so all depths are computed at once, regardless of conversation length.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.batches import map_text_batches
from wattloom.llm.euler_tour import compute_subtree_sums
from wattloom.llm.frames import (
    add_running_totals,
    get_shuffle_partitions,
    sanitize_text,
)
from wattloom.operators.joins import join_skewed
from wattloom.workspace import materialize

# Each 128-bit hash is stored as two long columns.
_CONTENT, _PREFIX, _PARENT = (
    [f"{name}_high", f"{name}_low"] for name in ("content", "prefix", "parent")
)

_IDS_PER_PIECE = 1 << 16
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``.

    ``node`` and ``parent`` are surrogate IDs, valid only within one trie. ``conv_id`` (the smallest ID among the
    conversations sharing the prefix) and ``depth`` form a key that is stable across runs. Each node also has
    ``parent_conv_id``, ``n_convs`` (conversations sharing the prefix), ``n_children`` and ``length`` (code points in
    its last turn). ``n_leaves`` counts the leaves in its subtree, and ``saved_tokens`` sums ``(n_convs - 1) * length``
    over that subtree. A node is a descendant of another if its ``enter`` is between the other's ``enter`` and ``exit``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id`` (an integer), ``turn``, ``role`` and ``text``. The root has no text.

    ``conversations`` may supply additional ``conv_id`` values that have no turns and end at the root. Turns are ordered
    by ``turn``, nulls first. Rows with the same turn number, including duplicates, are all kept and ordered by hash.
    A null role or text is treated as empty, and texts are compared without truncation. Rows with a null ``conv_id``
    are dropped and extra columns are ignored. If there are no conversations, the trie is empty and has no root.
    """
    prefixes = materialize(_compute_prefix_hashes(_build_steps(turns, conversations)))
    distinct_prefixes = prefixes.groupBy(*_PREFIX, "depth").agg(
        F.count("*").alias("n_convs"),
        *(F.min(name).alias(name) for name in ("conv_id", "lane", "length", *_PARENT)),
    )
    indexed_nodes = materialize(
        distinct_prefixes.withColumn("node", F.monotonically_increasing_id())
    )

    parents = indexed_nodes.select(*_PREFIX, F.col("depth") + 1, "node", "conv_id")
    parents = parents.toDF(*_PARENT, "depth", "parent", "parent_conv_id")
    tree = join_skewed(
        indexed_nodes.drop(*_PREFIX), parents, [*_PARENT, "depth"], "left"
    ).drop(*_PARENT)
    tree = materialize(
        tree.withColumn("saved_tokens", F.expr("(n_convs - 1) * length"))
    )
    nodes = tree.drop("lane", "saved_tokens").join(
        compute_subtree_sums(tree, "conv_id", ["saved_tokens"]), "node"
    )

    join_keys = [*_PREFIX, "depth"]
    last_steps = prefixes.groupBy("conv_id").agg(
        *(F.max_by(name, "depth").alias(name) for name in join_keys)
    )
    endings = join_skewed(
        last_steps, indexed_nodes.select(*join_keys, "node"), join_keys
    ).select("conv_id", "node")
    return PrefixTrie(nodes, endings)


def _build_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Materialize one row per turn and per conversation start, in evenly sized range partitions (``lane``)."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = F.sha2(
        F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256
    )
    hashed = turns.select(
        conv_id,
        "turn",
        F.length(text).cast("long").alias("length"),
        digest.alias("digest"),
    )
    hash_halves = (
        F.conv(F.substring("digest", start, 16), 16, -10).cast("long")
        for start in (1, 17)
    )
    hashed = hashed.withColumns(
        {**dict(zip(_CONTENT, hash_halves)), "serial": F.monotonically_increasing_id()}
    )
    hashed = materialize(hashed.drop("digest").withColumn("is_turn", F.lit(True)))

    conv_ids = hashed.select("conv_id")
    start_rows = (
        conv_ids
        if conversations is None
        else conv_ids.union(conversations.select(conv_id))
    )
    start_rows = start_rows.distinct().selectExpr(
        "conv_id", "false as is_turn", "0L as length"
    )
    steps = hashed.unionByName(start_rows, allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    partitioned = steps.repartitionByRange(
        get_shuffle_partitions(turns), "conv_id", "is_turn", "turn", *_CONTENT, "serial"
    )
    return materialize(partitioned.withColumn("lane", F.spark_partition_id()))


def _compute_prefix_hashes(steps: DataFrame) -> DataFrame:
    """Compute each step's ``depth``, its prefix hash and the hash of its parent prefix."""
    order_cols = ["is_turn", "turn", *_CONTENT, "serial"]
    with_depth = add_running_totals(
        steps, "conv_id", "lane", order_cols, {"depth": F.col("is_turn").cast("long")}
    )
    turn_hashes = [
        F.when(F.col("is_turn"), F.xxhash64("depth", half)).otherwise(0)
        for half in _CONTENT
    ]
    hashed = add_running_totals(
        with_depth,
        "conv_id",
        "lane",
        order_cols,
        dict(zip(_PREFIX, turn_hashes)),
        F.bit_xor,
        Column.bitwiseXOR,
    )
    parent_hashes = (
        F.col(prefix).bitwiseXOR(turn_hash).alias(name)
        for prefix, turn_hash, name in zip(_PREFIX, turn_hashes, _PARENT)
    )
    return hashed.select("conv_id", "lane", "depth", "length", *_PREFIX, *parent_hashes)


def compute_terminal_digests(endings: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` for each ``node`` in ``endings``: the SHA-256 of its sorted, comma-separated ``conv_id``s.

    The number of conversations ending at a node is unbounded, so their IDs are concatenated in chunks across tasks,
    and the chunks are then streamed through the hash in order.
    """
    joined_ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    )
    chunk_id = F.call_function("div", "conv_id", F.lit(_IDS_PER_PIECE)).alias("piece")
    chunks = endings.groupBy("node", chunk_id).agg(joined_ids.alias("text"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
    return map_text_batches(
        sorted_chunks, _digest_id_chunks, "node long, ends_sha256 string"
    )


def _digest_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[dict]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["node"].to_pylist(), batch["text"].to_pylist())
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256()
            for i, (_, ids) in enumerate(node_chunks):
                digest.update((f",{ids}" if i else ids).encode())
            yield {"node": node, "ends_sha256": digest.hexdigest()}

    return map(
        pa.RecordBatch.from_pylist,
        map(list, batched(iter_digests(), _DIGESTS_PER_BATCH)),
    )
