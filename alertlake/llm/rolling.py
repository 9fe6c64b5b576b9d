"""Hashes of any stretch of a byte buffer, computed for whole arrays of stretches at once."""

from __future__ import annotations

import numpy as np


class RollingHash:
    """Polynomial hash modulo 2**64 over random byte values: equal bytes have equal hashes, wherever they lie."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        draw = np.random.default_rng(seed)
        values = draw.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        base = int(draw.integers(1 << 40, 1 << 62)) * 8 + 3
        self.powers = _powers(base, len(data) + 1)
        self.inverse = _powers(pow(base, -1, 1 << 64), len(data) + 1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data] * self.powers[:-1])])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.inverse[start]


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base & ((1 << 64) - 1), np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread hashes evenly, so that their order looks random."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    padded = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1: len(values)])
