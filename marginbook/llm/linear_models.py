"""Newton solvers for linear SVM and logistic regression on small matrices, with balanced class weights."""

import numpy as np

_MAX_ITERATIONS = 50


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise the squared hinge loss (Keerthi and DeCoste, 2005)."""
    design, sample_weights, ridge = _prepare_training_inputs(
        features, is_positive, l2_penalty
    )
    targets = np.where(is_positive, 1.0, -1.0)

    def compute_loss(coef: np.ndarray) -> float:
        return (
            sample_weights @ np.maximum(1 - targets * (design @ coef), 0) ** 2
            + coef @ ridge @ coef
        )

    coef = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        is_support = targets * (design @ coef) < 1
        weighted = design[is_support].T * sample_weights[is_support]
        newton_coef = np.linalg.solve(
            weighted @ design[is_support] + ridge, weighted @ targets[is_support]
        )
        if np.allclose(newton_coef, coef):
            break
        coef = min(
            [coef + (newton_coef - coef) / 2**halvings for halvings in range(8)],
            key=compute_loss,
        )
    return coef[:-1], float(coef[-1])


def fit_logistic(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and bias."""
    design, sample_weights, ridge = _prepare_training_inputs(
        features, is_positive, l2_penalty
    )
    coef = np.zeros(design.shape[1])
    for _ in range(_MAX_ITERATIONS):
        probs = sigmoid(design @ coef)
        hessian = (design.T * (sample_weights * probs * (1 - probs))) @ design + ridge
        coef -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (probs - is_positive)) + ridge @ coef
        )
    return coef[:-1], float(coef[-1])


def _prepare_training_inputs(
    features: np.ndarray, is_positive: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, ...]:
    design = np.column_stack([features, np.ones(len(features))])
    sample_weights = 0.5 / np.where(
        is_positive, is_positive.sum(), (~is_positive).sum()
    )
    return design, sample_weights, np.diag([*[l2_penalty] * features.shape[1], 1e-9])
