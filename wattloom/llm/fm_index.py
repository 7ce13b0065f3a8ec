"""A bidirectional FM-index (Lam et al., 2009) for enumerating and counting the word n-grams of one shard.

Each n-gram maps to two equal-sized intervals: one in the sorted rotations of the text and one in those of the reversed
text. The forward Burrows-Wheeler transform (BWT) gives the preceding words and the backward BWT gives the following
words. Extending an n-gram updates one interval by last-to-first (LF) mapping and narrows the other, keeping the two in
sync. Extension is vectorized over all n-grams of the same length.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wattloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

# Reserved word id that never appears in an n-gram.
SEPARATOR = 0

# Three values of this width are packed into one int64 sort key.
_WORD_ID_BITS = 21
MAX_WORDS = (1 << _WORD_ID_BITS) - 1


class NgramBatch(NamedTuple):
    """N-grams of equal length, each with a row of ``words``, a count, and its forward and backward interval starts."""

    words: np.ndarray
    counts: np.ndarray
    forward: np.ndarray
    backward: np.ndarray


class _Transform(NamedTuple):
    """A Burrows-Wheeler transform (the word preceding each sorted rotation) and its LF mapping."""

    last: np.ndarray
    last_to_first: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, depth: int) -> "_Transform":
        """Build the BWT by LSD radix sort, two words per pass, stopping at the maximum search length ``depth``."""
        rotations = np.arange(len(ids))
        for start in reversed(range(0, depth, 2)):
            bigram_keys = np.roll(ids, -start) << _WORD_ID_BITS | np.roll(
                ids, -start - 1
            )
            rotations = rotations[stable_argsort(bigram_keys[rotations])]
        last = ids[rotations - 1]
        last_to_first = np.empty(len(ids), np.int64)
        last_to_first[stable_argsort(last)] = np.arange(len(ids))
        return cls(last, last_to_first)

    def extend(
        self, starts: np.ndarray, reverse_starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the interval index, word id, count and both new starts for each distinct word in each interval."""
        rows = concat_ranges(starts, sizes)
        packed = np.sort(
            (lengths_to_parent_indices(sizes) << _WORD_ID_BITS | self.last[rows])
            << _WORD_ID_BITS
            | rows
        )
        run_starts = np.flatnonzero(np.diff(packed >> _WORD_ID_BITS, prepend=-1))
        counts, words = (
            np.diff(run_starts, append=len(packed)),
            packed[run_starts] >> _WORD_ID_BITS & MAX_WORDS,
        )
        run_starts, counts, words = (
            values[words != SEPARATOR] for values in (run_starts, counts, words)
        )
        parents = packed[run_starts] >> 2 * _WORD_ID_BITS
        first_rows = packed[run_starts] & MAX_WORDS
        n_smaller = run_starts - lengths_to_offsets(sizes)[parents]
        return (
            parents,
            words,
            counts,
            self.last_to_first[first_rows],
            reverse_starts[parents] + n_smaller,
        )


class FmIndex:
    """An index of n-grams of up to ``depth`` words. The text length and every word id must be below ``MAX_WORDS``."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        if max(len(ids), ids.max(initial=0)) >= MAX_WORDS:
            raise ValueError(f"a shard holds fewer than {MAX_WORDS} words")
        text = np.append(ids.astype(np.int64), SEPARATOR)
        self._depth = depth
        self._forward = _Transform.of(text, depth)
        self._backward = _Transform.of(text[::-1], depth)

    def empty_gram(self) -> NgramBatch:
        """Return the empty n-gram, whose intervals span the whole index."""
        start = np.zeros(1, np.int64)
        return NgramBatch(
            np.zeros((1, 0), np.int32), start + len(self._forward.last), start, start
        )

    def extend_left(self, ngrams: NgramBatch) -> NgramBatch:
        """Return all indexed n-grams formed by prepending a word to one of ``ngrams``."""
        parents, words, counts, forward, backward = self._forward.extend(
            ngrams.forward, ngrams.backward, ngrams.counts
        )
        return NgramBatch(
            np.column_stack([words.astype(np.int32), ngrams.words[parents]]),
            counts,
            forward,
            backward,
        )

    def extend_right(self, ngrams: NgramBatch) -> NgramBatch:
        """Return all indexed n-grams formed by appending a word to one of ``ngrams``."""
        parents, words, counts, backward, forward = self._backward.extend(
            ngrams.backward, ngrams.forward, ngrams.counts
        )
        return NgramBatch(
            np.column_stack([ngrams.words[parents], words.astype(np.int32)]),
            counts,
            forward,
            backward,
        )

    def all_grams(self) -> Iterator[NgramBatch]:
        """Yield the distinct n-grams of each length from 1 to ``depth``, alternating left and right extension."""
        ngrams = self.empty_gram()
        for length in range(self._depth):
            ngrams = (
                self.extend_right(ngrams) if length % 2 else self.extend_left(ngrams)
            )
            yield ngrams


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` at the cost of a plain sort by packing each key with its index.

    Keys must be non-negative and small enough to share an int64 with the index.
    """
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
