"""Cross-polytope locality-sensitive hashing (LSH) for unit vectors (Andoni et al., 2015).

Each vector is rotated and then hashed to the nearest signed axis. Three rounds of random sign flips and a fast
Hadamard transform approximate a random rotation in O(d log d) instead of O(d^2).
"""

import math
from dataclasses import dataclass

import numpy as np

from wattloom.llm.vectors import l2_normalize_rows

# With fewer dimensions, there are too few distinct sign flips to approximate a random rotation.
_MIN_DIMENSIONS = 32
_TRIAL_PAIRS = 4096


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    n_dims, n_vectors = columns.shape
    for level in range(n_dims.bit_length() - 1):
        halves = columns.reshape(n_dims >> level + 1, 2, n_vectors << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(n_dims, n_vectors) / math.sqrt(n_dims)


def _top_k_per_row(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the ``k`` largest entries in each row, in descending order."""
    matrix, row_indices = np.array(matrix, order="C"), np.arange(len(matrix))
    indices, values = [], []
    for _ in range(min(k, matrix.shape[1])):
        indices.append(matrix.argmax(axis=1))
        values.append(matrix[row_indices, indices[-1]])
        matrix[row_indices, indices[-1]] = -np.inf
    return np.column_stack(indices), np.column_stack(values)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe cross-polytope LSH tables.

    A bucket id combines one hash per entry in ``axes``, where each entry is the number of axes that hash chooses from.
    In each table, a vector is assigned to its ``probes`` most likely buckets: its own and those of the next-closest
    axes.
    """

    dimensions: int
    axes: tuple[int, ...]
    probes: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        width: int,
        n_buckets: float,
        cosine: float,
        recall: float,
        probes: int,
        seed: int,
    ) -> "CrossPolytopeHash":
        """Build enough tables that a pair with similarity ``cosine`` collides with probability ``recall``.

        Each table has at least ``n_buckets`` buckets. The per-table collision probability is estimated from random
        pairs. It depends only on their angle, not on the data.
        """
        dimensions = max(1 << (width - 1).bit_length(), _MIN_DIMENSIONS)
        axes = [dimensions]
        while (
            remaining_factor := n_buckets / math.prod(2 * n_axes for n_axes in axes)
        ) > 1:
            axes.append(min(math.ceil(remaining_factor / 2), dimensions))

        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, dimensions)
        )
        left = l2_normalize_rows(left)
        orthogonal = l2_normalize_rows(
            noise - (noise * left).sum(axis=1, keepdims=True) * left
        )
        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        trial_lsh = cls(dimensions, tuple(axes), probes, 1, seed)
        n_collisions = (
            (
                trial_lsh.buckets(left)[:, :, None]
                == trial_lsh.buckets(right)[:, None, :]
            )
            .any(axis=(1, 2))
            .sum()
        )
        miss_rate = 1 - (n_collisions + 1) / (_TRIAL_PAIRS + 2)
        return cls(
            dimensions,
            tuple(axes),
            probes,
            math.ceil(math.log(1 - recall) / math.log(miss_rate)),
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the ``tables * probes`` bucket ids of each row, ordered by table. Later tables have higher ids."""
        columns = np.zeros((self.dimensions, len(unit_vectors)))
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return np.hstack([self._probe(columns, table) for table in range(self.tables)])

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        n_vectors = columns.shape[1]
        buckets = np.full((n_vectors, 1), table)
        costs = np.zeros((n_vectors, 1))
        for hash_index, n_axes in enumerate(self.axes):
            rotated = columns
            for signs in np.random.default_rng([self.seed, table, hash_index]).choice(
                [-1, 1], (3, self.dimensions, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            vertices, scores = _top_k_per_row(
                np.hstack([rotated[:n_axes].T, -rotated[:n_axes].T]), self.probes
            )
            shape = n_vectors, buckets.shape[1] * vertices.shape[1]
            buckets = (buckets[:, :, None] * 2 * n_axes + vertices[:, None, :]).reshape(
                shape
            )
            costs = (
                costs[:, :, None] + (scores[:, :1] - scores)[:, None, :] ** 2
            ).reshape(shape)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            buckets = np.take_along_axis(buckets, best_probes, 1)
            costs = np.take_along_axis(costs, best_probes, 1)
        return buckets
