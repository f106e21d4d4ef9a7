"""Logistic regression on dense features, from rows at hand or from sums over a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np


@dataclass(frozen=True)
class Logistic:
    """Weights over standardised features, the last one for the constant."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return self.standardised(x) @ self.weights[:-1] + self.weights[-1]

    def standardised(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.centre) / self.scale, -10, 10)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.logit(x))


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(z / 2))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
    """Newton steps on the penalised likelihood; one class alone gives a constant model, no rows one half.

    ``x`` has a row for each of ``y``.
    """
    x, y = np.asarray(x, np.float64), np.asarray(y, np.float64)
    if not len(y):
        return Logistic(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1))
    centre, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-9] = 1.0
    z = np.hstack([np.clip((x - centre) / scale, -10, 10), np.ones((len(y), 1))])
    penalty = np.full(z.shape[1], ridge)
    penalty[-1] = 1e-2
    w = np.zeros(z.shape[1])

    def loss(w: np.ndarray) -> float:
        m = z @ w
        return float(np.sum(np.logaddexp(0, m) - y * m) + 0.5 * np.sum(penalty * w * w))

    now = loss(w)
    for _ in range(steps):
        p = sigmoid(z @ w)
        slope = z.T @ (p - y) + penalty * w
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while (after := loss(w - step)) > now and np.abs(step).max() > 1e-8:
            step /= 2
        w, gain, now = w - step, now - after, after
        if gain < 1e-6 * (1 + abs(now)):
            break
    return Logistic(centre, scale, w)


def newton_sums(model: Logistic, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Loss, gradient and Hessian of ``model`` in one row of numbers; those of parts of a table add up."""
    z = np.hstack([model.standardised(x), np.ones((len(y), 1))])
    m = z @ model.weights
    p = sigmoid(m)
    return np.concatenate([[np.sum(np.logaddexp(0, m) - y * m)], z.T @ (p - y), ((z * (p * (1 - p))[:, None]).T @ z).ravel()])


def fit_by_sums(models: list[Logistic], sums: Callable[[list[Logistic]], list[np.ndarray]], ridge: float = 1.0,
                steps: int = 25) -> list[Logistic]:
    """Newton steps for several models at once, from where they stand.

    ``sums`` returns the ``newton_sums`` of each model over all its rows.  Every call may be a
    pass over a table, so the steps end once one gains less than a ten-thousandth.
    """
    def at(models: list[Logistic]) -> tuple[float, list[np.ndarray]]:
        loss, moves = 0.0, []
        for model, total in zip(models, sums(models), strict=True):
            w = model.weights
            penalty = np.full(len(w), ridge)
            penalty[-1] = 1e-2
            loss += total[0] + 0.5 * np.sum(penalty * w * w)
            curve = total[1 + len(w):].reshape(len(w), -1) + np.diag(penalty)
            moves.append(np.linalg.solve(curve, total[1:1 + len(w)] + penalty * w))
        return loss, moves

    now, moves = at(models)
    for _ in range(steps):
        part = 1.0
        while True:
            tried = [replace(m, weights=m.weights - part * move) for m, move in zip(models, moves, strict=True)]
            after, next_moves = at(tried)
            if after <= now:
                break
            part /= 2
            if part < 1e-6:
                return models
        gain, models, now, moves = now - after, tried, after, next_moves
        if gain < 1e-4 * (1 + abs(now)):
            break
    return models
