"""Leading eigenvalues and eigenvectors of a symmetric matrix that fits one machine, such as a covariance.

The matrix is brought to tridiagonal form by Householder reflections. Counting
sign changes (Sturm's rule) tells how many eigenvalues lie below a number, so
bisection pins down just the leading ones. Inverse iteration gives their
vectors, which are kept at right angles where eigenvalues lie close together.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps

#: Eigenvalues nearer to each other than this share of the largest form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and orthogonal Q such that ``matrix`` = Q T Q'."""
    a = np.array(matrix, float)
    n = len(a)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix in falling order."""
    n = len(diagonal)
    around = np.concatenate([[0], np.abs(off)]) + np.concatenate([np.abs(off), [0]])
    bound = float(np.max(np.abs(diagonal) + around, initial=0.0)) * (1 + 4 * EPS)
    low, high = np.full(count, -bound), np.full(count, bound)
    tiny = max(bound * EPS * EPS, np.finfo(float).tiny)
    wanted = n - np.arange(1, count + 1)  # as many eigenvalues lie below the one sought
    squares = off**2
    while True:
        middle = (low + high) / 2
        if not np.any((middle > low) & (middle < high) & (high - low > EPS * np.maximum(np.abs(low), np.abs(high)))):
            return middle
        below = np.zeros(count, int)
        pivot = np.ones(count)
        for i in range(n):
            pivot = diagonal[i] - middle - (squares[i - 1] / pivot if i else 0)
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below <= wanted, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solve (T - shift I) x = ``right`` by elimination with row exchanges; a zero pivot counts as a tiny one."""
    n = len(diagonal)
    tiny = EPS * (max(np.max(np.abs(diagonal)), np.max(np.abs(off), initial=0.0)) or 1.0)
    rows, x = [], right.tolist()
    own = [float(diagonal[0]) - shift, float(off[0]) if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [float(off[i]), float(diagonal[i + 1]) - shift, float(off[i + 1]) if i + 2 < n else 0.0]
        if abs(below[0]) > abs(own[0]):
            own, below = below, own
            x[i], x[i + 1] = x[i + 1], x[i]
        own[0] = own[0] or tiny
        factor = below[0] / own[0]
        x[i + 1] -= factor * x[i]
        rows.append(own)
        own = [below[1] - factor * own[1], below[2] - factor * own[2], 0.0]
    own[0] = own[0] if abs(own[0]) > tiny else tiny
    rows.append(own)
    for i in range(n - 1, -1, -1):
        after = rows[i][1] * x[i + 1] if i + 1 < n else 0.0
        after += rows[i][2] * x[i + 2] if i + 2 < n else 0.0
        x[i] = (x[i] - after) / rows[i][0]
    return np.array(x)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    count = min(count, n)
    scale = float(np.max(np.abs(matrix), initial=0.0)) or 1.0
    diagonal, off, q = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    vectors = np.zeros((n, count))
    rng = np.random.default_rng(1)
    first = 0  # where the current cluster begins
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER * abs(values[0]):
            first = k
        x = rng.standard_normal(n)
        for _ in range(5):
            x = solve_shifted(diagonal, off, float(values[k]), x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values * scale, q @ vectors
