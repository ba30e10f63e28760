"""Eigenvectors of a scatter matrix from its triangular factor."""

from __future__ import annotations

import numpy as np

_SWEEPS = 60
_SMALL = 1e-15


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``: triangular but for the order of its rows, largest pivots first.

    It has as many columns as the matrix has rank.
    """
    rest, columns = np.array(scatter, float), []
    least = len(rest) * np.finfo(float).eps * rest.diagonal().max(initial=0)
    while len(columns) < len(rest):
        pivot = int(rest.diagonal().argmax())
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot], rest[:, pivot] = 0, 0
    return np.array(columns).reshape(len(columns), len(rest)).T


def _rounds(n: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """All pairs of ``n`` columns in rounds of disjoint pairs, so that one round is one array operation."""
    seats = list(range(n)) + [-1] * (n % 2)
    rounds = []
    for _ in range(len(seats) - 1):
        pairs = [(a, b) for a, b in zip(seats[:len(seats) // 2], seats[::-1]) if min(a, b) >= 0]
        rounds.append((np.array([p[0] for p in pairs], int), np.array([p[1] for p in pairs], int)))
        seats = [seats[0], seats[-1], *seats[1:-1]]
    return rounds


def jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of ``factor @ factor.T``.

    Pairs of columns are rotated until all are orthogonal. Their squared norms
    are then the eigenvalues, and the normalised columns the eigenvectors. The
    matrix itself is never formed again, so small eigenvalues stay exact.
    """
    columns = np.array(factor, float)
    rounds = _rounds(columns.shape[1])
    for _ in range(_SWEEPS):
        turned = False
        for i, j in rounds:
            a, b = columns[:, i], columns[:, j]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            on = np.abs(ab) > _SMALL * np.sqrt(aa * bb)
            if not on.any():
                continue
            turned = True
            slope = (bb - aa) / np.where(on, 2 * ab, 1)
            tangent = np.where(on, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, i], columns[:, j] = cosine * (a - tangent * b), cosine * (tangent * a + b)
        if not turned:
            break
    norms = np.sqrt((columns * columns).sum(0))
    order = np.argsort(-norms, kind="stable")
    return norms[order] ** 2, columns[:, order] / norms[order]
