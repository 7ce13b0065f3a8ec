"""Apply byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` represents the pair starting at position ``i`` and stores its rank in the high bits and its position in the
low bits, so the minimum at the root is the leftmost lowest-ranked pair. Each merge updates three leaves and propagates
each update to the root.
"""

from collections.abc import Sequence

import numpy as np

from wattloom.llm.batches import lengths_to_offsets, concat_ranges

# Marks a position whose symbol was merged into its left neighbour, or that is past the end of its word.
TOMBSTONE = -1

# Minimum batch size for vectorized merging. With fewer words, NumPy's per-call overhead outweighs the speedup.
_LOCKSTEP_WORDS = 24


class MergeRules:
    """Ranked ``(left, right, merged)`` rules, stored in a linear-probing hash table for vectorized NumPy lookups."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self.no_rank = len(merges)
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.products = np.array([merged_id for _, _, merged_id in merges], np.int64)
        self._bits = (4 * len(merges) + 1).bit_length()
        self._pairs = np.zeros(1 << self._bits, np.int64)
        self._pair_ranks = np.full(1 << self._bits, self.no_rank, np.int32)
        pair_keys = _encode_pairs(
            *np.array(list(self.ranks), np.int64).reshape(-1, 2).T
        )
        for slot, pair_key, rank in zip(
            self._slots(pair_keys).tolist(), pair_keys.tolist(), self.ranks.values()
        ):
            while self._pairs[slot]:
                slot -= 1
            self._pairs[slot], self._pair_ranks[slot] = pair_key, rank

    def _slots(self, pair_keys: np.ndarray) -> np.ndarray:
        return (
            pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``no_rank`` if it has no merge rule."""
        pair_keys = _encode_pairs(left, right).ravel()
        slots = self._slots(pair_keys)
        pending = np.arange(len(pair_keys))
        while len(pending):
            stored_keys = self._pairs[slots[pending]]
            pending = pending[(stored_keys != pair_keys[pending]) & (stored_keys != 0)]
            slots[pending] -= 1
        return self._pair_ranks[slots].astype(np.int64).reshape(left.shape)


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each pair as a positive integer key, reserving zero for empty hash table slots."""
    return (left - TOMBSTONE + 1) << 32 | right - TOMBSTONE


def merge_words(
    symbols: np.ndarray, lengths: np.ndarray, rules: MergeRules
) -> np.ndarray:
    """Apply merges within each of the concatenated words until no rule matches.

    A merged symbol is stored at the position of its left symbol.
    """
    merged = symbols.astype(np.int64)
    starts = lengths_to_offsets(lengths)[:-1]
    depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    for depth in np.unique(depths[depths > 0]).tolist():
        word_indices = np.flatnonzero(depths == depth)
        # Keep batches small so that their segment trees fit in the CPU cache.
        batch_size = max(1 << 17 >> depth, 4 * _LOCKSTEP_WORDS)
        for batch in np.array_split(word_indices, -(-len(word_indices) // batch_size)):
            if len(batch) >= _LOCKSTEP_WORDS:
                positions = concat_ranges(starts[batch], lengths[batch])
                merged[positions] = merge_words_vectorized(
                    merged[positions], lengths[batch], depth, rules
                )
                continue
            for start, end in zip(starts[batch], starts[batch] + lengths[batch]):
                merged[start:end] = merge_word(merged[start:end].tolist(), rules)
    return merged


def merge_word(word: Sequence[int], rules: MergeRules) -> list[int]:
    """Apply merges to a single word of any length in O(n log n)."""
    depth = len(word).bit_length()
    n_leaves = 1 << depth
    sentinel = rules.no_rank << depth
    symbols = [*word, TOMBSTONE]
    prev_pos = list(range(-1, len(word)))
    next_pos = list(range(1, len(word) + 2))
    tree = [sentinel] * (2 * n_leaves)

    def update_leaf(position: int) -> None:
        rank = rules.ranks.get((symbols[position], symbols[next_pos[position]]))
        node = n_leaves + position
        value = sentinel if rank is None else rank << depth | position
        while node and tree[node] != value:
            tree[node] = value
            node, value = node >> 1, min(value, tree[node ^ 1])

    for position in range(len(word)):
        update_leaf(position)
    while tree[1] < sentinel:
        rank, left = divmod(tree[1], n_leaves)
        right = next_pos[left]
        symbols[left], symbols[right] = int(rules.products[rank]), TOMBSTONE
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, left, max(prev_pos[left], 0)):
            update_leaf(position)
    return symbols[:-1]


def merge_words_vectorized(
    word_symbols: np.ndarray, lengths: np.ndarray, depth: int, rules: MergeRules
) -> np.ndarray:
    """Vectorized ``merge_word`` for words of at most ``2 ** depth`` symbols, applying one merge per word per step."""
    n_leaves = 1 << depth
    sentinel = rules.no_rank << depth
    # All arrays have one row per word and the same row width, so one offset indexes a word's symbols, links and tree.
    positions = np.arange(2 * n_leaves)
    valid_mask = positions < lengths[:, None]
    padded = np.full(valid_mask.shape, TOMBSTONE)
    padded[valid_mask] = word_symbols
    trees = np.full(valid_mask.shape, sentinel)
    trees[:, n_leaves:] = (
        rules.ranks_of(padded[:, :n_leaves], padded[:, 1 : n_leaves + 1]) << depth
        | positions[:n_leaves]
    )
    for width in (n_leaves >> level for level in range(1, depth + 1)):
        children = trees[:, 2 * width : 4 * width]
        trees[:, width : 2 * width] = np.minimum(children[:, ::2], children[:, 1::2])
    symbols, tree = padded.ravel(), trees.ravel()
    prev_pos = np.tile(np.maximum(positions - 1, 0), len(lengths))
    next_pos = np.tile(positions + 1, len(lengths))

    def update_leaves(
        base: np.ndarray, position: np.ndarray, rank: np.ndarray | int
    ) -> None:
        node = n_leaves + position
        value = rank << depth | position
        for _ in range(depth):
            tree[base + node] = value
            node, value = node >> 1, np.minimum(value, tree[base + (node ^ 1)])
        tree[base + 1] = value

    base = np.arange(len(lengths)) * 2 * n_leaves
    while len(base := base[tree[base + 1] < sentinel]):
        rank, left = tree[base + 1] >> depth, tree[base + 1] & n_leaves - 1
        right = next_pos[base + left]
        symbols[base + left], symbols[base + right] = rules.products[rank], TOMBSTONE
        next_pos[base + left] = next_pos[base + right]
        prev_pos[base + next_pos[base + left]] = left
        update_leaves(base, right, rules.no_rank)
        for position in (left, prev_pos[base + left]):
            update_leaves(
                base,
                position,
                rules.ranks_of(
                    symbols[base + position], symbols[base + next_pos[base + position]]
                ),
            )
    return padded[valid_mask]
