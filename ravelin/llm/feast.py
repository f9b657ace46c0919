"""Largest eigenvalues of a symmetric matrix by contour integration (FEAST).

The eigenvalue range is cut into intervals.  For each, the resolvent is integrated
around the interval, which projects a few vectors onto its eigenspace; Rayleigh-Ritz
takes the eigenvectors out of that space.  Inertia counts tell beforehand how many
eigenvalues an interval has, so that none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8  # quadrature points on the upper half of a contour
PER_INTERVAL = 12  # eigenvalues sought at once
ROUNDS = 40
TOLERANCE = 1e-13  # residual, relative to the matrix
LEAST = 1e-12  # smallest eigenvalue that is not zero, likewise


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of matrix - shift * I."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(initial=0), abs(shift), 1e-300)
    positive = 0
    for i in range(len(rest)):
        pivot = rest[i, i] if abs(rest[i, i]) > tiny else -tiny
        positive += pivot > 0
        column = rest[i + 1:, i]
        rest[i + 1:, i + 1:] -= np.outer(column / pivot, column)
    return positive


def _rayleigh_ritz(matrix: np.ndarray, space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and eigenvectors of ``matrix`` within ``space``."""
    basis = np.linalg.qr(space)[0]
    inner = basis.T @ matrix @ basis
    values, inside = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], (basis @ inside)[:, ::-1]


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with eigenvalues between ``low`` and ``high``."""
    size = len(matrix)
    rng = np.random.default_rng(size)
    width = min(size, count + count // 2 + 4)
    space = rng.standard_normal((size, width))
    x, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (x + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    for _ in range(ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, space)
            projected += weight / 2 * (radius * turn * solved).real
        values, vectors = _rayleigh_ritz(matrix, projected)
        inside = (values > low) & (values < high)
        residual = np.abs(matrix @ vectors - vectors * values)[:, inside].max(initial=0)
        if inside.sum() == count and residual <= TOLERANCE:
            return vectors[:, inside]
        space = vectors
    raise ArithmeticError(f"{count} eigenvalues between {low} and {high} did not converge")


def _near(matrix: np.ndarray, place: int) -> float:
    """A value just below the eigenvalue at ``place``, counted from 1 at the largest."""
    low, high = LEAST, 1.001
    while high > 1.001 * low:
        middle = (low * high) ** 0.5
        low, high = (middle, high) if count_above(matrix, middle) >= place else (low, middle)
    return low


def _gap(matrix: np.ndarray, low: float, high: float) -> float:
    """A value between ``low`` and ``high`` that is away from all eigenvalues, if there is one."""
    places = low + (high - low) * np.arange(1, 16) / 16
    for share in (32, 128, 1024, 1 << 20):
        reach = (high - low) / share
        for place in sorted(places, key=lambda p: abs(p - places[7])):
            if count_above(matrix, place - reach) == count_above(matrix, place + reach):
                return place
    return places[7]


def _intervals(matrix: np.ndarray, low: float, high: float) -> list[tuple[float, float, int]]:
    """Cut (low, high) so that each part has few eigenvalues, of similar size, or equal ones."""
    count = count_above(matrix, low) - count_above(matrix, high)
    wide = high > 8 * low
    if not count or not wide and (count <= PER_INTERVAL or high < (1 + 1e-6) * low):
        return [(low, high, count)] if count else []
    middle = _gap(matrix, low, 8 * low if wide else high)
    return _intervals(matrix, middle, high) + _intervals(matrix, low, middle)


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a positive semidefinite matrix, falling, and
    their unit eigenvectors as columns.

    Eigenvalues of at most ``LEAST`` times the largest row sum count as zero and are left
    out, so that there can be fewer.  Of equal eigenvalues at the end any are taken.
    """
    scale = np.abs(matrix).sum(axis=0).max(initial=0)  # no eigenvalue is larger
    unit = matrix / (scale or 1)
    count = min(count, count_above(unit, LEAST))
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    last = 0.999 * _near(unit, count)
    rest = count_above(unit, last)  # with those equal to the last one wanted
    below = _near(unit, rest + 1) if rest < len(unit) else last / 2
    spaces = [_in_interval(unit, *part) for part in _intervals(unit, (last + below) / 2, 1.001)]
    values, vectors = _rayleigh_ritz(matrix, np.hstack(spaces))
    return values[:count], vectors[:, :count]
