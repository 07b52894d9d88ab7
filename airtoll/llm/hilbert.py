"""Shifted Hilbert curves: multiple sort orders that each tend to keep nearby vectors together."""

from dataclasses import dataclass

import numpy as np

CURVE_DIMENSIONS = 16
_BITS = 8


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each cell as big-endian bytes.

    A cell is a row of 8-bit coordinates. See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = cells.T.astype(np.uint8, order="C")
    for level in range(_BITS - 1, 0, -1):
        lower_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * lower_bits
            swap_mask = (axes[0] ^ axis) & lower_bits & ~invert_mask
            axes[0] ^= invert_mask ^ swap_mask
            axis ^= swap_mask
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(
        len(cells), _BITS * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


@dataclass(frozen=True)
class Curves:
    """Hilbert curves, each with a low-dimensional, unit-variance projection and a grid shift."""

    centre: np.ndarray
    projections: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_curves: int, seed: int) -> "Curves":
        """Fit random projections biased towards the high-variance directions of unit vectors."""
        rng = np.random.default_rng(seed)
        centre = sample.mean(axis=0)
        centred = sample - centre
        n_axes = min(CURVE_DIMENSIONS, len(centre))
        directions = centred.T @ rng.normal(size=(n_curves, len(sample), n_axes))
        axes, _ = np.linalg.qr(directions)
        std_devs = np.maximum((centred @ axes).std(axis=1, keepdims=True), 1e-6)
        return cls(centre, axes / std_devs, rng.random((n_curves, 1, n_axes)))

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the Hilbert key bytes of unit vectors, indexed by vector and curve."""
        # tanh spreads points about evenly over two thirds of each axis, leaving room for the shift.
        scaled = 1 + np.tanh(0.85 * ((unit_vectors - self.centre) @ self.projections))
        cells = (scaled + self.shifts) * ((1 << _BITS) / 3)
        return np.stack([hilbert_keys(curve_cells) for curve_cells in cells], axis=1)
