"""Hilbert curve sort keys for vectors, using projections onto randomly shifted grids."""

from dataclasses import dataclass

import numpy as np

GRID_BITS = 8


def hilbert_keys(cells: np.ndarray, bits: int = GRID_BITS) -> np.ndarray:
    """Return each grid cell's Hilbert index as a row of big-endian bytes (Skilling, 2004)."""
    axes = cells.T.astype(np.uint8)
    bit_masks = [1 << level for level in range(bits - 1, 0, -1)]
    # From the coarsest level down, rotate and reflect each sub-cube to match the orientation of the full cube.
    for mask in bit_masks:
        low_mask = np.uint8(mask - 1)
        for axis in axes:
            is_bit_set = (axis & mask) > 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_bits)
            axis ^= swap_bits
    # Interleaving the bits by level now gives the Gray code of the Hilbert index.
    gray_code = np.concatenate([(axes & mask) > 0 for mask in (*bit_masks, 1)])
    return np.packbits(np.logical_xor.accumulate(gray_code).T, axis=1)


@dataclass(frozen=True)
class Curve:
    """Orders vectors by their grid cell in a low-dimensional projection, offset by a random ``shift``.

    Two nearby points can fall on opposite sides of a coarse cell boundary, but are unlikely to do so
    under every shift (Liao, Lopez and Leutenegger, 2001).
    """

    centre: np.ndarray
    directions: np.ndarray
    shift: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, dimensions: int, seed: int) -> "Curve":
        """Fit a curve with random orthogonal directions biased towards the sample's principal components."""
        rng = np.random.default_rng(seed)
        centre = np.median(sample, axis=0)
        scale = np.abs(sample - centre).max() or 1.0
        centred = (sample - centre) / scale
        random_directions = rng.standard_normal(
            (len(centre), min(dimensions, len(centre)))
        )
        directions = np.linalg.qr(
            centred.T @ (centred @ random_directions) + 1e-9 * random_directions
        ).Q
        max_std = scale * (centred @ directions).std(axis=0).max() or 1.0
        return cls(centre, directions / max_std, rng.random(directions.shape[1]))

    def keys(self, vectors: np.ndarray) -> list[bytes]:
        # tanh keeps outliers inside the grid and distributes points roughly evenly across cells.
        normalised = (
            1 + np.tanh(np.nan_to_num((vectors - self.centre) @ self.directions))
        ) / 2
        cells = np.minimum(
            (normalised + self.shift) * 2 ** (GRID_BITS - 1), 2**GRID_BITS - 1
        )
        return [key.tobytes() for key in hilbert_keys(cells)]
