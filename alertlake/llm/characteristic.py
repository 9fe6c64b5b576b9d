"""Eigenvalues and eigenvectors of an integer scatter matrix from its exact characteristic polynomial.

The polynomial comes from its residues modulo many primes: a Hessenberg reduction modulo each prime, then the Chinese
remainder theorem. A scatter matrix has real roots only, so the number of roots above a point is the number of sign
changes in the polynomial shifted to that point. Halving intervals by that count isolates the largest roots to many
more digits than a double has. Inverse iteration with so precise a root finds its null space.

All functions work on one matrix of the vectors' dimensions; its size doesn't depend on the number of vectors.
"""

from __future__ import annotations

import decimal
import math
import random
from functools import cache

import numpy as np

# Roots are located to this many bits below the largest one. Roots closer than CLUSTER_BITS share one null space.
ROOT_BITS = 160
CLUSTER_BITS = 120
DIGITS = 110

LARGEST_PRIME = 1 << 31


def primes(product_bits: int) -> list[int]:
    """The largest primes below 2^31 whose product has more than ``product_bits`` bits."""
    found: list[int] = []
    high, small = LARGEST_PRIME, _small_primes(math.isqrt(LARGEST_PRIME) + 1)
    while len(found) * 30 <= product_bits:
        low = high - (1 << 16)
        free = np.ones(high - low, bool)
        for p in small:
            free[-low % p:: p] = False
        found += (np.flatnonzero(free)[::-1] + low).tolist()
        high = low
    return found[: product_bits // 30 + 1]


def _small_primes(below: int) -> list[int]:
    free = np.ones(below, bool)
    free[:2] = False
    for p in range(2, math.isqrt(below) + 1):
        free[p * p:: p] &= not free[p]
    return np.flatnonzero(free).tolist()


def coefficient_bits(matrix: list[list[int]]) -> int:
    """A bound on the size of the polynomial's coefficients: its roots aren't negative and add up to the trace."""
    size = len(matrix)
    return size * (1 + sum(matrix[i][i] for i in range(size)) // size).bit_length() + size + 2


def residue(matrix: list[list[int]], p: int) -> list[int]:
    """Coefficients of the characteristic polynomial modulo ``p``, lowest power first."""
    a = np.array([[x % p for x in row] for row in matrix], np.int64)
    n = len(a)
    for k in range(n - 2):
        below = np.flatnonzero(a[k + 1:, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factors = a[k + 2:, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2:] = (a[k + 2:] - factors[:, None] * a[k + 1] % p) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2:] * factors % p).sum(axis=1)) % p
    # The polynomials of the leading blocks of a Hessenberg matrix follow from each other.
    blocks = np.zeros((n + 1, n + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(n):
        weights, product = np.zeros(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * product % p
            product = product * int(a[i, i - 1]) % p if i else 0
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(axis=0)) % p
    return blocks[n].tolist()


def combine(residues: dict[int, list[int]]) -> list[int]:
    """The integer coefficients, of either sign, that have these residues modulo each prime."""
    whole = math.prod(residues)
    parts = [(whole // p * pow(whole // p, -1, p), r) for p, r in residues.items()]
    found = [sum(unit * r[i] for unit, r in parts) % whole for i in range(len(parts[0][1]))]
    return [c - whole if 2 * c > whole else c for c in found]


class Roots:
    """The largest roots of a polynomial that has real, non-negative roots only, as integers over ``2 ** scale``."""

    def __init__(self, coefficients: list[int], total: int):
        """``total``: the sum of the roots, above which none lies."""
        zeros = next(i for i, c in enumerate(coefficients) if c)
        self.count = len(coefficients) - 1 - zeros  # of roots above zero
        self.scale = max(0, ROOT_BITS - total.bit_length() + len(coefficients).bit_length())
        top = len(coefficients) - 1
        self.scaled = [c << self.scale * (top - i) for i, c in enumerate(coefficients)][zeros:]
        self.high = (total << self.scale) + 1
        self.above = cache(self._above)

    def _above(self, point: int) -> int:
        """How many roots lie above ``point``: the sign changes of the polynomial shifted there."""
        shifted = list(self.scaled)
        for i in range(len(shifted) - 1):
            for k in range(len(shifted) - 2, i - 1, -1):
                shifted[k] += point * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def _value(self, point: int) -> int:
        value = 0
        for c in reversed(self.scaled):
            value = value * point + c
        return value

    def largest(self, k: int) -> int:
        """The k-th largest root, counted with multiplicity, rounded up."""
        low, high = 0, self.high
        while high - low > 1 and not self.above(low) == k == self.above(high) + 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        if high - low > 1:  # alone between them: the sign tells on which side it lies
            side = self._value(high) > 0 or not self._value(high) and self._value(low) < 0
            while high - low > 1:
                middle = (low + high) // 2
                value = self._value(middle)
                low, high = (low, middle) if not value or (value > 0) == side else (middle, high)
        return high


def largest_pairs(matrix: list[list[int]], coefficients: list[int], most: int) -> list[tuple[float, np.ndarray]]:
    """(root, unit vector) of the ``most`` largest roots above zero, largest first; vectors are orthogonal."""
    roots = Roots(coefficients, sum(matrix[i][i] for i in range(len(matrix))))
    wanted = min(most, roots.count)
    if not wanted:
        return []
    found = [roots.largest(k) for k in range(1, wanted + 1)]
    apart = found[0] >> CLUSTER_BITS
    clusters: list[list[int]] = []
    for root in found:
        if clusters and clusters[-1][-1] - root <= apart:
            clusters[-1].append(root)
        else:
            clusters.append([root])
    with decimal.localcontext(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN):
        unit = decimal.Decimal(1 << roots.scale)
        pairs = []
        for cluster in clusters:
            vectors = _null_space(matrix, decimal.Decimal(cluster[0]) / unit, len(cluster))
            pairs += [(float(decimal.Decimal(r) / unit), v.astype(float)) for r, v in zip(cluster, vectors)]
    return pairs


def _null_space(matrix: list[list[int]], root: decimal.Decimal, dimensions: int) -> list[np.ndarray]:
    """Orthogonal unit vectors that the matrix only stretches, by ``root``: inverse iteration in decimal arithmetic."""
    size = len(matrix)
    a = np.array([[decimal.Decimal(x) for x in row] for row in matrix], object)
    a[range(size), range(size)] -= root
    least = abs(root).scaleb(10 - DIGITS)
    order = np.arange(size)
    for k in range(size):  # LU with row pivots; a pivot that vanishes marks the null space
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        if abs(a[k, k]) < least:
            a[k, k] = least
        a[k + 1:, k] /= a[k, k]
        a[k + 1:, k + 1:] -= np.outer(a[k + 1:, k], a[k, k + 1:])
    draw = random.Random(size)
    vectors = [np.array([decimal.Decimal(draw.randint(-999, 999)) for _ in range(size)], object) for _ in range(dimensions)]
    for _ in range(3):
        solved: list[np.ndarray] = []
        for vector in vectors:
            x = vector[order]
            for k in range(size):
                x[k + 1:] -= a[k + 1:, k] * x[k]
            for k in range(size - 1, -1, -1):
                x[k] /= a[k, k]
                x[:k] -= a[:k, k] * x[k]
            for _ in range(2):
                for other in solved:
                    x = x - other * (other * x).sum()
                x = x / (x * x).sum().sqrt()
            solved.append(x)
        vectors = solved
    return vectors
