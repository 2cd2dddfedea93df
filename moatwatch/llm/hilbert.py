"""Hilbert curve indexing."""

import numpy as np


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of grid coordinates, using ``bits`` bits per axis.

    Consecutive indices map to adjacent cells. This is a vectorized implementation of Skilling,
    "Programming the Hilbert curve" (2004).
    """
    if points.shape[1] * bits > 63:
        raise ValueError("a position must fit 63 bits")
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    # Decode the interleaved bits, which are the Gray code of the Hilbert index.
    for shift in (1, 2, 4, 8, 16, 32):
        keys ^= keys >> shift
    return keys
