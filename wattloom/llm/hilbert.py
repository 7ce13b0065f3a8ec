"""Randomly shifted Hilbert curves over projected vectors, for approximate maximum inner product search."""

from dataclasses import dataclass

import numpy as np

from wattloom.llm.vectors import l2_normalize_rows

_GRID_BITS = 8

# Grid width in standard deviations. Each curve shifts the grid by up to half a standard deviation along every axis.
_GRID_SPAN = 8


def compute_hilbert_keys(coords: np.ndarray, bits: int) -> list[bytes]:
    """Return the Hilbert index of each row of ``bits``-bit coordinates, as bytes that sort in curve order.

    This is a vectorized version of the transpose algorithm of Skilling (2004).
    """
    axes = coords.T.astype(np.uint32)
    for bit_mask in (1 << bit for bit in reversed(range(1, bits))):
        for axis in axes:
            should_invert = axis & bit_mask > 0
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & bit_mask - 1)
            axes[0] ^= np.where(should_invert, bit_mask - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    parity = np.zeros_like(axes[-1])
    for shift in range(1, bits):
        parity ^= axes[-1] >> shift
    bit_planes = [
        ((axes ^ parity) >> bit & 1).astype(np.uint8) for bit in reversed(range(bits))
    ]
    return [key.tobytes() for key in np.packbits(np.vstack(bit_planes).T, axis=1)]


@dataclass(frozen=True)
class ShiftedCurves:
    """A set of Hilbert curves, each with its own random shift and rotation of the data's principal components."""

    max_norm: float
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        max_norm: float,
        n_curves: int,
        dimensions: int,
        seed: int,
    ) -> "ShiftedCurves":
        """Fit to a sample of vectors with norms up to ``max_norm``. Each curve has at most ``dimensions`` axes."""
        rng = np.random.default_rng(seed)
        augmented = _augment_to_unit_norm(sample / max_norm)
        mean = augmented.sum(axis=0) / max(len(sample), 1)
        variances, eigenvectors = np.linalg.eigh(
            (augmented - mean).T @ (augmented - mean) / max(len(sample), 1)
        )
        components = eigenvectors[:, -n_curves * dimensions :]
        span = _GRID_SPAN * np.sqrt(
            max(variances[-components.shape[1] :].mean(), 1e-18)
        )
        rotations = np.linalg.qr(
            rng.standard_normal((n_curves, components.shape[1], components.shape[1]))
        ).Q
        projections = components @ rotations[:, :, :dimensions] / span
        centres = mean @ projections
        return cls(
            max_norm,
            projections,
            0.5 - centres + rng.uniform(-0.5, 0.5, centres.shape) / _GRID_SPAN,
        )

    def keys(self, vectors: np.ndarray, are_queries: bool) -> list[bytes]:
        """Return the Hilbert key of every vector on every curve, ordered by curve and then by vector."""
        augmented = _augment_to_unit_norm(
            l2_normalize_rows(vectors) if are_queries else vectors / self.max_norm
        )
        coords = np.vstack(augmented @ self.projections + self.shifts[:, None, :])
        return compute_hilbert_keys(
            np.clip(coords * (1 << _GRID_BITS), 0, (1 << _GRID_BITS) - 1), _GRID_BITS
        )


def _augment_to_unit_norm(vectors: np.ndarray) -> np.ndarray:
    """Append a dimension that gives each vector unit norm.

    The nearest neighbour of a unit-norm query is then the vector with the largest inner product.
    """
    return np.column_stack(
        [vectors, np.sqrt(np.maximum(0, 1 - (vectors * vectors).sum(axis=1)))]
    )
