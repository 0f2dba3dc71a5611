"""Reference solvers for the linear objectives. The first column of x must be all ones, and y = ±1."""

import numpy as np


def _l2_penalty_matrix(x: np.ndarray) -> np.ndarray:
    return np.diag([0.0] + [1.0] * (x.shape[1] - 1))


def logistic_objective(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, c: float = 1
) -> float:
    return weights[1:] @ weights[1:] / 2 + c * np.logaddexp(0, -y * (x @ weights)).sum()


def hinge_objective(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    return weights[1:] @ weights[1:] / 2 + np.maximum(1 - y * (x @ weights), 0).sum()


def solve_logistic_weights(x: np.ndarray, y: np.ndarray, c: float = 1) -> np.ndarray:
    """Minimise the L2-regularised logistic loss using Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        error_prob = np.exp(-np.logaddexp(0, y * (x @ weights)))
        hessian = _l2_penalty_matrix(x) + c * (x.T * error_prob * (1 - error_prob)) @ x
        weights -= np.linalg.solve(
            hessian, _l2_penalty_matrix(x) @ weights - c * x.T @ (y * error_prob)
        )
    return weights


def solve_hinge_weights(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised hinge loss using iteratively reweighted least squares."""
    weights = np.zeros(x.shape[1])
    for _ in range(500):
        abs_residual = np.maximum(abs(1 - y * (x @ weights)), 1e-8)
        rhs = x.T @ (y * (1 + abs_residual) / (2 * abs_residual))
        weights = np.linalg.solve(
            _l2_penalty_matrix(x) + (x.T / (2 * abs_residual)) @ x, rhs
        )
    return weights
