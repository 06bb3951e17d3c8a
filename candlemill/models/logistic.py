"""L2-regularised logistic regression, solved with Newton's method."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from candlemill.models.linear import Coefficients

MAX_ITERATIONS = 1000
# Newton's method converges quadratically, so a step this small reaches machine precision.
_STEP_TOLERANCE = 1e-7
_ROUNDING_TOLERANCE = 1e-13

# Maps a parameter vector (weights, then intercept) to the unpenalised loss, gradient and Hessian.
Derivatives = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def fit(
    inputs: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, c: float = 1.0
) -> Coefficients:
    """Minimise the weighted sum of log losses plus the L2 penalty, `sum(weights**2) / (2 * c)`."""
    x = np.column_stack([inputs, np.ones(len(labels))])

    def compute_derivatives(
        parameters: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        logits = x @ parameters
        probs = sigmoid(logits)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return (
            loss,
            (sample_weights * (probs - labels)) @ x,
            x.T * (sample_weights * probs * (1 - probs)) @ x,
        )

    return minimise(compute_derivatives, inputs.shape[1], c)


def minimise(
    compute_derivatives: Derivatives, n_inputs: int, c: float = 1.0
) -> Coefficients:
    """Return the coefficients that minimise the L2-regularised log loss. The intercept is not penalised.

    Backtracks by halving any step that increases the objective. Calls `compute_derivatives` once per iteration.
    """
    penalty = np.append(np.full(n_inputs, 1 / c), 0.0)
    parameters = np.zeros(n_inputs + 1)
    step = np.zeros(n_inputs + 1)
    best_objective = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = parameters - step
        loss, gradient, hessian = compute_derivatives(candidate)
        objective = loss + penalty @ candidate**2 / 2
        if objective > best_objective * (1 + _ROUNDING_TOLERANCE):
            step = step / 2
        else:
            parameters, best_objective = candidate, objective
            step = np.linalg.solve(
                hessian + np.diag(penalty), gradient + penalty * candidate
            )
        if np.abs(step).max() < _STEP_TOLERANCE:
            break
    # Drop rounding noise from the last step so that uninformative inputs give a logit of exactly 0.
    parameters = parameters - np.where(np.abs(step) < _ROUNDING_TOLERANCE, 0.0, step)
    return Coefficients(parameters[:-1], float(parameters[-1]))
