"""Ordinal cumulative-link regression on sparse rows."""

from __future__ import annotations

import numpy as np


class OrdinalModel:
    """P(grade > k) = logistic(weights . x - thresholds[k]), with one weight vector for all grades."""

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """P(grade > k) for every score and every k but the last grade."""
        return 0.5 + 0.5 * np.tanh(0.5 * (scores[:, None] - self.thresholds))


def fit(indices: np.ndarray, values: np.ndarray, starts: np.ndarray, grades: np.ndarray, n_grades: int, buckets: int,
        steps: int = 300, rate: float = 0.2, sparsity: float = 2e-3) -> OrdinalModel:
    """Maximum likelihood with an L1 penalty, by adaptive full-batch gradient steps.

    Weights are never positive: features only speak against a text. So a short
    text, or one in words never seen, isn't marked down for lacking evidence.
    Row i has ``values`` at ``indices`` from ``starts[i]`` on. Every grade
    weighs the same, however many rows it has.
    """
    rows = np.repeat(np.arange(len(grades)), np.diff(np.append(starts, len(indices))))
    share = 1 / np.bincount(grades, minlength=n_grades)[grades].astype(float)
    share /= share.sum()
    weights, gaps = np.zeros(buckets), np.ones(n_grades - 1)
    gaps[0] = -1.0
    square, square_gaps = np.full(buckets, 1e-10), np.full(n_grades - 1, 1e-10)
    for step in range(steps):
        scores = np.bincount(rows, weights[indices] * values, len(grades))
        thresholds = np.cumsum(gaps)
        above = np.concatenate([np.ones((len(grades), 1)), OrdinalModel(weights, thresholds).tails(scores), np.zeros((len(grades), 1))], 1)
        slope = above * (1 - above)
        own = np.arange(len(grades)), grades
        nxt = np.arange(len(grades)), grades + 1
        p = np.maximum(above[own] - above[nxt], 1e-9)
        d_score = share * (slope[own] - slope[nxt]) / p  # gradient of the log-likelihood
        d_threshold = np.zeros(n_grades + 1)
        np.add.at(d_threshold, grades, -share * slope[own] / p)
        np.add.at(d_threshold, grades + 1, share * slope[nxt] / p)
        gradient = np.bincount(indices, d_score[rows] * values, buckets)
        gradient_gaps = np.cumsum(d_threshold[1:-1][::-1])[::-1]
        square = 0.95 * square + 0.05 * gradient**2
        square_gaps = 0.95 * square_gaps + 0.05 * gradient_gaps**2
        pace = rate * (1 - step / steps) / np.sqrt(square)
        weights += pace * gradient
        weights = np.minimum(weights + pace * sparsity, 0)
        gaps += rate * (1 - step / steps) * gradient_gaps / np.sqrt(square_gaps)
        gaps[1:] = np.maximum(gaps[1:], 1e-3)
    return OrdinalModel(weights, np.cumsum(gaps))
