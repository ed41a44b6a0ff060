"""Leading eigenvalues and eigenvectors of a symmetric matrix.

Reflections bring the matrix to three diagonals, bisection on the number of eigenvalues below a
value finds the largest ones, and inverse iteration their vectors. The work on a matrix of d rows
grows with d ** 3 in array operations for the reflections, and with d for each eigenvalue.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues closer than this share of the largest have their vectors made orthogonal


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a similar matrix, and the normal vector of each reflection."""
    a = np.array(matrix, float)
    off, normals = np.zeros(max(0, len(a) - 1)), []
    for k in range(len(a) - 2):
        column, rest = a[k + 1 :, k], a[k + 1 :, k + 1 :]
        off[k] = -np.copysign(np.linalg.norm(column), column[0])
        normal = column.copy()
        normal[0] -= off[k]
        length = np.linalg.norm(normal)
        if length:
            normal /= length
            image = rest @ normal
            image -= (normal @ image) * normal
            rest -= 2 * (np.outer(normal, image) + np.outer(image, normal))
        normals.append(normal)
    if len(off):
        off[-1] = a[-1, -2]
    return np.diag(a).copy(), off, normals


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each of `values`: the sign changes of a Sturm sequence."""
    tiny = np.finfo(float).tiny
    ratio = diagonal[0] - values
    below = (ratio < 0).astype(int)
    for entry, square in zip(diagonal[1:], off * off):
        ratio = entry - values - square / np.where(ratio == 0, tiny, ratio)
        below += ratio < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The `count` largest eigenvalues in falling order, by bisection."""
    around = np.r_[0, np.abs(off)] + np.r_[np.abs(off), 0]
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    enough = EPS * max(np.abs(low[0]), np.abs(high[0]))
    high += enough
    smaller = len(diagonal) - 1 - np.arange(count)  # eigenvalues below the wanted one
    while (high - low).max() > enough:
        middle = (low + high) / 2
        if ((middle == low) | (middle == high)).all():
            break
        over = count_below(diagonal, off, middle) > smaller
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    return (low + high) / 2


def _solved(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """x in (T - shift) x = right for a tridiagonal T, by elimination with row exchanges. Pivots of 0 become `least`."""
    n = len(diagonal)
    main, first, second = (diagonal - shift).tolist(), [*off.tolist(), 0.0], [0.0] * n
    x = right.tolist()
    for i, below in enumerate(off.tolist()):
        if abs(main[i]) >= abs(below):
            factor = below / (main[i] or least)
            main[i + 1] -= factor * first[i]
            x[i + 1] -= factor * x[i]
        else:
            factor = main[i] / below
            main[i], main[i + 1], first[i] = below, first[i] - factor * main[i + 1], main[i + 1]
            second[i], first[i + 1] = first[i + 1], -factor * first[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
    for i in reversed(range(n)):
        known = (first[i] * x[i + 1] if i + 1 < n else 0.0) + (second[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = (x[i] - known) / (main[i] or least)
    return np.array(x)


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` largest eigenvalues in falling order and their unit eigenvectors, one in each row."""
    size = len(matrix)
    count = min(count, size)
    scale = np.abs(matrix).max() if size else 0.0
    if not scale:
        return np.zeros(count), np.eye(count, size)
    diagonal, off, normals = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, count)
    largest = np.abs(values).max()
    vectors = np.zeros((count, size))
    for k, value in enumerate(values):
        close = vectors[:k][values[:k] - value <= CLUSTER * largest]
        x = np.random.default_rng(k).standard_normal(size)
        for _ in range(5):
            for _ in range(2):
                x -= close.T @ (close @ x)
            x = _solved(diagonal, off, value, x / np.linalg.norm(x), EPS * largest)
            x /= np.abs(x).max()
        for _ in range(2):
            x -= close.T @ (close @ x)
        vectors[k] = x / np.linalg.norm(x)
    for k in reversed(range(len(normals))):
        part = vectors[:, k + 1 :]
        part -= 2 * np.outer(part @ normals[k], normals[k])
    return values * scale, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
