"""Blended-spectrum presence kernel: counts the character n-grams, up to a maximum length, that two texts share.

Each distinct n-gram counts once, and the kernel is normalised so that identical texts score 1.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from wattloom.llm.batches import lengths_to_parent_indices

_HASH_SEED = np.uint32(0x811C9DC5)
_HASH_FACTOR = np.uint32(0x9E3779B1)

# These chunk sizes bound memory use per step and do not affect results.
_CHARS_PER_STEP = 1 << 20
_TEXTS_PER_PRODUCT = 512
_GRAMS_PER_PRODUCT = 8192


def compute_ngram_hashes(text: str, max_order: int) -> np.ndarray:
    """Return the sorted, distinct 32-bit n-gram hashes of the full text, lowercased and space-padded at both ends."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    distinct_hashes = code_points[:0]
    for start in range(0, len(code_points), _CHARS_PER_STEP):
        chunk = code_points[start : start + _CHARS_PER_STEP + max_order - 1]
        hash_arrays = [distinct_hashes]
        hashes = np.full(len(chunk) + 1, _HASH_SEED)
        for offset in range(max_order):
            hashes = (hashes[:-1] ^ chunk[offset:]) * _HASH_FACTOR
            hashes ^= hashes >> 15
            hash_arrays.append(hashes)
        sorted_hashes = np.sort(np.concatenate(hash_arrays))
        distinct_hashes = sorted_hashes[
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        ]
    return distinct_hashes


@dataclass(frozen=True)
class LandmarkKernel:
    """String kernel between arbitrary texts and a small set of landmark texts.

    ``grams`` holds the sorted n-gram hashes of all landmarks. ``presence`` is a bit-packed matrix with one row per
    n-gram and one bit per landmark. ``sizes`` holds each landmark's distinct n-gram count.
    """

    max_order: int
    grams: np.ndarray
    presence: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, landmarks: Sequence[str], max_order: int) -> "LandmarkKernel":
        """Build the kernel from a non-empty sequence of landmarks."""
        landmark_hashes = [compute_ngram_hashes(text, max_order) for text in landmarks]
        sizes = np.array(list(map(len, landmark_hashes)))
        grams, rows = np.unique(np.concatenate(landmark_hashes), return_inverse=True)
        presence = np.zeros((len(grams), -(-len(sizes) // 8)), np.uint8)
        columns = lengths_to_parent_indices(sizes)
        np.bitwise_or.at(
            presence, (rows, columns // 8), (0x80 >> columns % 8).astype(np.uint8)
        )
        return cls(max_order, grams, presence, sizes)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        starts = range(0, len(texts), _TEXTS_PER_PRODUCT)
        blocks = (
            self._block(texts[start : start + _TEXTS_PER_PRODUCT]) for start in starts
        )
        return np.vstack([np.zeros((0, len(self.sizes))), *blocks])

    def _block(self, texts: Sequence[str]) -> np.ndarray:
        """Compute a block of kernel rows by multiplying presence matrices in n-gram chunks. Counts are exact."""
        sizes, matched_indices = np.zeros(len(texts)), []
        for i, text in enumerate(texts):
            grams = compute_ngram_hashes(text, self.max_order)
            indices = np.searchsorted(self.grams[:-1], grams)
            sizes[i] = len(grams)
            matched_indices.append(indices[self.grams[indices] == grams])

        shared_counts = np.zeros((len(texts), len(self.sizes)))
        for start in range(0, len(self.grams), _GRAMS_PER_PRODUCT):
            landmark_presence = np.unpackbits(
                self.presence[start : start + _GRAMS_PER_PRODUCT], 1, len(self.sizes)
            )
            text_presence = np.zeros((len(texts), len(landmark_presence)), np.float32)
            for row, indices in zip(text_presence, matched_indices):
                row[
                    indices[slice(*indices.searchsorted([start, start + len(row)]))]
                    - start
                ] = 1
            shared_counts += text_presence @ landmark_presence.astype(np.float32)
        return shared_counts / np.sqrt(np.outer(sizes, self.sizes))
