"""Sign random projection sketches, used to prune dissimilar pairs before shuffling full vectors.

Each bit records which side of a random hyperplane a vector lies on. Two vectors differ in a given bit with probability
angle / pi (Charikar, 2002), so the Hamming distance between their sketches is binomial regardless of the data.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattloom.llm.batches import get_utf8_bytes

_SKETCH_BITS = 256


@dataclass(frozen=True)
class SignSketch:
    """Random hyperplane normals (``planes``) and the maximum Hamming distance for a candidate pair."""

    planes: np.ndarray
    max_distance: int

    @classmethod
    def tuned(
        cls, dim: int, min_cosine: float, max_miss_rate: float, seed: int
    ) -> "SignSketch":
        """Create a sketch with a false negative rate of at most ``max_miss_rate`` at or above ``min_cosine``."""
        flip_prob = math.acos(min_cosine) / math.pi
        pmf = [
            math.comb(_SKETCH_BITS, n)
            * flip_prob**n
            * (1 - flip_prob) ** (_SKETCH_BITS - n)
            for n in range(_SKETCH_BITS + 1)
        ]
        max_distance = next(
            n for n in range(_SKETCH_BITS + 1) if sum(pmf[n + 1 :]) <= max_miss_rate
        )
        return cls(
            np.random.default_rng([seed, _SKETCH_BITS]).standard_normal(
                (dim, _SKETCH_BITS)
            ),
            max_distance,
        )

    def of(self, vectors: np.ndarray) -> pa.Array:
        """Compute the bit-packed sketch of each row."""
        return pa.array(
            [row.tobytes() for row in np.packbits(vectors @ self.planes > 0, axis=1)],
            pa.binary(),
        )

    def may_match(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return a boolean matrix marking the ``left`` x ``right`` sketch pairs within ``max_distance`` bits."""
        return (
            _unpack_signs(left) @ _unpack_signs(right).T
            >= _SKETCH_BITS - 2 * self.max_distance
        )


def _unpack_signs(sketches: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(get_utf8_bytes(sketches)[0])
        .reshape(-1, _SKETCH_BITS)
        .astype(np.float32)
        * 2
        - 1
    )
