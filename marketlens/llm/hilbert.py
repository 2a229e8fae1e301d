"""Positions of points on a Hilbert curve, for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates below 2**bits.

    Works from the highest bit down: each level's orthant decides how the curve is reflected and
    rotated below it; a Gray code then gives the order of the orthants. Columns times bits is at most 63.
    """
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for row in x:
            upper = row >> level & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ row) & below)
            x[0] ^= np.where(upper, below, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | (row >> level & 1)
    return keys
