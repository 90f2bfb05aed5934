"""Place vectors on several shifted Hilbert curves, so that near vectors get near keys."""

from __future__ import annotations

import numpy as np

AXES, BITS = 8, 7  # a key has AXES * BITS bits


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Positions on the Hilbert curve of rows of grid coordinates (0 to ``2**bits - 1``).

    Follows J. Skilling, *Programming the Hilbert curve* (AIP 2004), for all
    rows at once.
    """
    x = cells.astype(np.int64).T.copy()
    axes = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(axes):
            high = (x[axis] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(high, below, swap)
            x[axis] ^= swap
    for axis in range(1, axes):
        x[axis] ^= x[axis - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(axes):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


class Curves:
    """Random rotations and shifts, one for each curve, fitted to a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        size = sample.shape[1]
        self.mean = sample.mean(axis=0)
        axes = min(AXES, size)
        self.turns = [np.linalg.qr(random.normal(size=(size, axes)))[0] for _ in range(curves)]
        spread = [((sample - self.mean) @ turn).std(axis=0) + 1e-12 for turn in self.turns]
        self.scales = [(1 << BITS) / (7 * s) for s in spread]
        self.shifts = random.uniform(3.0, 4.0, (curves, axes))

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """A row of keys (one for each curve) for every unit vector."""
        moved = vectors - self.mean
        out = np.empty((len(vectors), len(self.turns)), np.int64)
        for i, (turn, scale, shift) in enumerate(zip(self.turns, self.scales, self.shifts)):
            cells = np.floor((moved @ turn) * scale + shift * (1 << BITS) / 7)
            out[:, i] = hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))
        return out
