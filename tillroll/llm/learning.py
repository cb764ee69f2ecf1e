"""Train small linear models on a bounded sample for distributed inference over a corpus."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillroll.llm import arrays

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Features(NamedTuple):
    """Sparse binary features for ``count`` examples, as (row, key) pairs sorted by row."""

    rows: np.ndarray
    keys: np.ndarray
    count: int

    def of_rows(self, wanted: np.ndarray) -> "Features":
        """Filter examples by the boolean mask ``wanted`` and reindex them from zero."""
        entry_mask = wanted[self.rows]
        new_row_idx = np.cumsum(wanted) - 1
        return Features(
            new_row_idx[self.rows[entry_mask]], self.keys[entry_mask], int(wanted.sum())
        )

    def among(self, vocabulary: np.ndarray) -> "Features":
        """Map keys to their indices in a sorted vocabulary, dropping out-of-vocabulary keys."""
        indices = arrays.lookup_sorted(vocabulary, self.keys)
        return Features(self.rows[indices >= 0], indices[indices >= 0], self.count)


@dataclass(frozen=True)
class LogisticModel:
    """Multinomial logistic regression with one row of ``weights`` per vocabulary key."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        num_classes: int,
        vocabulary: np.ndarray,
        l2: float,
    ) -> "LogisticModel":
        """Fit the maximum a posteriori model under a Gaussian prior with precision ``l2``."""
        rows, columns, num_examples = features.among(vocabulary)
        column_order = np.argsort(columns)
        targets = np.eye(num_classes)[labels]

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = log_softmax(
                _sum_by_group(parameters[columns], rows, num_examples) + parameters[-1]
            )
            errors = np.exp(log_probs) - targets
            gradient = _sum_by_group(
                errors[rows[column_order]], columns[column_order], len(parameters)
            )
            gradient[-1] = errors.sum(axis=0)
            loss = l2 / 2 * np.sum(parameters**2) - np.sum(targets * log_probs)
            return loss, gradient + l2 * parameters

        parameters = minimize(objective, np.zeros((len(vocabulary) + 1, num_classes)))
        return cls(vocabulary, parameters[:-1], parameters[-1])

    def scores(self, features: Features) -> np.ndarray:
        """Return the logits (unnormalized log probabilities) for each example and class."""
        rows, columns, num_examples = features.among(self.vocabulary)
        return _sum_by_group(self.weights[columns], rows, num_examples) + self.bias


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Normalize each row of logits to log probabilities."""
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


def minimize(
    objective: Objective, x0: np.ndarray, max_iterations: int = 80
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` returns its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=10)
    for _ in range(max_iterations):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(np.sum(step * direction) / curvature)
            direction = direction - alphas[-1] * grad_diff
        if history:
            direction *= history[-1][2] / np.sum(history[-1][1] ** 2)
        else:
            direction /= 1 + np.abs(gradient).max()
        for step, grad_diff, curvature in history:
            direction += (
                alphas.pop() - np.sum(grad_diff * direction) / curvature
            ) * step
        slope = np.sum(direction * gradient)
        step_size = 1.0
        if slope > -1e-7 * (1 + abs(value)):
            break
        while (trial := objective(x + step_size * direction))[
            0
        ] > value + 1e-4 * step_size * slope:
            step_size /= 2
        step = step_size * direction
        grad_diff = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if (curvature := np.sum(step * grad_diff)) > 0:
            history.append((step, grad_diff, curvature))
    return x


def _sum_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    sums = np.zeros((num_groups, values.shape[1]))
    group_starts = arrays.find_runs(groups)[0]
    sums[groups[group_starts]] = np.add.reduceat(values, group_starts)
    return sums
