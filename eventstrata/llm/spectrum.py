"""Leading eigenvectors of a symmetric matrix by spectrum slicing.

The LDL' factors of a shifted matrix have as many positive pivots as the matrix has eigenvalues above the shift.
Halving intervals by these counts isolates each of the highest eigenvalues; Rayleigh quotient iteration then
converges cubically, and the counts on both sides of its value certify which eigenvalue it is. The matrix is first
brought to three diagonals by reflections, which keep its eigenvalues and make a count cheap and stable.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a matrix with the same eigenvalues."""
    a = np.array(matrix, dtype=float)
    off = np.zeros(max(len(a) - 1, 0))
    for k in range(len(a) - 1):
        normal = a[k + 1 :, k].copy()
        off[k] = -np.copysign(np.linalg.norm(normal), normal[0])
        normal[0] -= off[k]
        if (length := np.linalg.norm(normal)) > 0:
            normal /= length
            rest = a[k + 1 :, k + 1 :]
            image = rest @ normal
            image -= (normal @ image) * normal
            rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
    return np.diag(a).copy(), off


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix."""
    tiny = EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) + np.finfo(float).tiny
    pivot = diagonal[0] - shifts
    count = (pivot > 0).astype(int)
    for d, o in zip(diagonal[1:], off):
        pivot = d - shifts - o * o / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def isolate(diagonal: np.ndarray, off: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the ``n`` highest eigenvalues.

    An interval is halved until it holds one eigenvalue and is narrow against its distance from the others, or
    until no further halving is possible, as for equal eigenvalues.
    """
    reach = np.abs(diagonal) + np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    number = np.arange(1, n + 1)
    low, high = np.full(n, -reach.max() * (1 + 8 * EPS)), np.full(n, reach.max() * (1 + 8 * EPS))
    for _ in range(80):
        gap = np.minimum(np.append(np.inf, low[:-1] - high[1:]), np.append(low[:-1] - high[1:], np.inf))
        wide = (high - low > 4 * EPS * reach.max()) & (high - low > gap / 16)
        if not wide.any():
            break
        middle = (low + high) / 2
        above = count_above(diagonal, off, middle) >= number
        low, high = np.where(wide & above, middle, low), np.where(wide & ~above, middle, high)
    return low, high


def leading_eigenpairs(matrix: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` highest eigenvalues above rounding error in falling order, and their unit vectors as columns."""
    n = min(n, len(matrix))
    if n == 0 or not matrix.any():
        return np.empty(0), np.empty((len(matrix), 0))
    diagonal, off = tridiagonal(matrix)
    low, high = isolate(diagonal, off, n)
    norm = np.abs(matrix).sum(axis=1).max()
    slack = 4 * len(matrix) * EPS * norm
    rng = np.random.default_rng(0)
    values, vectors = [], np.empty((len(matrix), 0))
    for number in range(1, n + 1):
        bottom, top = low[number - 1], high[number - 1]
        if top <= slack:
            break
        while True:
            value, vector = rayleigh(matrix, (bottom + top) / 2, vectors, rng.standard_normal(len(matrix)), norm)
            sides = count_above(diagonal, off, np.array([value - slack, value + slack]))
            if sides[0] >= number > sides[1] or top - bottom <= slack:
                break
            middle = (bottom + top) / 2  # it went to another eigenvalue: start nearer
            above = count_above(diagonal, off, np.array([middle]))[0] >= number
            bottom, top = (middle, top) if above else (bottom, middle)
        if value <= slack:
            break
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, vector: np.ndarray, norm: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near the shift and its vector, at right angles to those already found."""
    identity = np.eye(len(matrix))
    value, best = shift, np.inf
    result = (value, vector)
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:  # the value is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + 2 * EPS * norm) * identity, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector -= found @ (found.T @ vector)
        vector = vector / np.linalg.norm(vector)
        image = matrix @ vector
        if step < 2:  # settle on the nearest eigenvector before the shift moves
            continue
        value = vector @ image
        error = np.linalg.norm(image - value * vector)
        if error >= best / 2:
            break
        result, best = (value, vector), error
    return result
