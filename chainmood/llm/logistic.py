"""L2-regularized logistic regression for small, sparse training sets."""

from collections import deque
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class DesignMatrix:
    """Sparse examples-by-features matrix in COO format. Duplicate entries are summed."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return each example's log-odds. The last weight is the intercept."""
        products = self.values * weights[self.columns]
        return np.bincount(self.rows, products, self.shape[0]) + weights[-1]

    def gradient(self, residuals: np.ndarray) -> np.ndarray:
        """Compute the weight gradient by applying the transpose of `margins` to the residuals."""
        products = self.values * residuals[self.rows]
        return np.append(
            np.bincount(self.columns, products, self.shape[1]), residuals.sum()
        )


def fit_logistic(design: DesignMatrix, labels: np.ndarray, l2_reg: float) -> np.ndarray:
    """Minimize the L2-regularized log loss with L-BFGS and return the weights, intercept last.

    Regularization keeps the weights finite on single-class data. Empty input gives all zeros.
    """

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = design.margins(weights)
        loss = (
            np.sum(np.logaddexp(0, margins) - labels * margins)
            + l2_reg * weights @ weights / 2
        )
        return loss, design.gradient(sigmoid(margins) - labels) + l2_reg * weights

    weights = np.zeros(design.shape[1] + 1)
    loss, gradient = loss_and_gradient(weights)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        if -step @ gradient <= TOLERANCE * max(loss, 1):
            break
        while (trial := loss_and_gradient(weights + step))[
            0
        ] > loss + 1e-4 * step @ gradient:
            step /= 2
        history.append((step, trial[1] - gradient))
        weights, (loss, gradient) = weights + step, trial
    return weights


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
