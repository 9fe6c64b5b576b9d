"""Sort suffixes of a byte buffer into classes that agree in their first bytes, deep-shallow.

Suffixes are first split by multikey quicksort on eight bytes at a time, to a shallow depth. What is still together
has a long common prefix, where comparing byte by byte would waste time. Those groups are split by blind tries: each
suffix is only tested for where it leaves the path of one member of its group, and by which byte.
"""

from __future__ import annotations

import numpy as np

from alertlake.llm.rolling import RollingHash

SHALLOW_BYTES = 32


def suffix_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, the number of the first one with the same first ``length`` bytes, itself included.

    Every suffix must have at least ``length`` bytes; ``length`` is at least ``SHALLOW_BYTES``.
    """
    classes = np.arange(len(starts))
    if len(starts) < 2:
        return classes
    words = np.lib.stride_tricks.sliding_window_view(data, 8)
    left, group = classes, np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW_BYTES, 8):
        keys = np.ascontiguousarray(words[starts[left] + depth]).view(">u8").ravel().astype(np.uint64)
        left, group = _split(left, group, keys)
    if len(left):
        hashes = RollingHash(data)
    while len(left):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        pivot = left[first][np.cumsum(np.diff(group, prepend=-1) != 0) - 1]
        depth = _common(hashes, starts[left], starts[pivot], length)
        same = depth == length
        classes[left[same]] = pivot[same]
        left, group, depth = left[~same], group[~same], depth[~same]
        branch = depth.astype(np.uint64) << np.uint64(8) | data[starts[left] + depth].astype(np.uint64)
        left, group = _split(left, group, branch)
    return classes


def _split(left: np.ndarray, group: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by key, in order, and leave out suffixes that are then alone."""
    order = np.lexsort((left, keys, group))
    left, group, keys = left[order], group[order], keys[order]
    new = np.ones(len(left), bool)
    new[1:] = (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])
    number = np.cumsum(new) - 1
    shared = np.bincount(number, minlength=1)[number] > 1
    return left[shared], number[shared]


def _common(hashes: RollingHash, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Length of the common prefix of suffixes a and b, up to ``length``, by halving."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (low < high).any():
        middle = (low + high + 1) // 2
        equal = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low
