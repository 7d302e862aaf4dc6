"""A linear-chain conditional random field (Lafferty et al., 2001) with binary labels: bad (0) and good (1).

With binary labels, each forward-backward message is a single log-odds value. Sequences are concatenated
into one array and processed as a batch, with one vectorized operation per position.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5
_REMEMBERED_STEPS = 12


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores each good position as `features @ weights + bias` and each adjacent label pair as `transitions[a, b]`."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of the good label at each position. `lengths` holds the sequence lengths."""
        emissions, forward, backward = self.messages(features, lengths)
        return _sigmoid(forward + backward - emissions)

    def messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's emission, forward and backward log odds. Both messages include the emission."""
        emissions = features @ self.weights + self.bias
        backward = _forward_pass(emissions[::-1], lengths[::-1], self.transitions.T)[
            ::-1
        ]
        return emissions, _forward_pass(emissions, lengths, self.transitions), backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    (bad_to_bad, bad_to_good), (good_to_bad, good_to_good) = transitions
    log_odds = emissions.copy()
    ends = np.cumsum(lengths)
    positions = ends - lengths + 1
    while (is_active := positions < ends).any():
        positions = positions[is_active]
        ends = ends[is_active]
        prev = log_odds[positions - 1]
        log_odds[positions] += np.logaddexp(
            bad_to_good, prev + good_to_good
        ) - np.logaddexp(bad_to_bad, prev + good_to_bad)
        positions += 1
    return log_odds


def loss_and_gradient(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, LinearChainCRF]:
    """Return the negative log-likelihood of `labels` and its gradient with respect to the model parameters."""
    emissions, forward, backward = model.messages(features, lengths)
    last_idx = np.cumsum(lengths) - 1
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    observed_counts = np.bincount(
        2 * labels[left_idx] + labels[left_idx + 1], minlength=4
    ).reshape(2, 2)

    log_normalizers = np.logaddexp(
        model.transitions[0, 0], forward[left_idx] + model.transitions[1, 0]
    )
    log_partition = log_normalizers.sum() + np.logaddexp(0, forward[last_idx]).sum()
    loss = (
        log_partition - emissions @ labels - (observed_counts * model.transitions).sum()
    )

    alpha = forward[left_idx]
    beta = backward[left_idx + 1]
    pair_scores = np.stack(
        [np.zeros(len(left_idx)), beta, alpha, alpha + beta]
    ) + model.transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1).reshape(2, 2)
    errors = _sigmoid(forward + backward - emissions) - labels
    return loss, LinearChainCRF(
        errors @ features, errors.sum(), expected_counts - observed_counts
    )


def fit_chain_model(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Maximize the conditional likelihood with an L2 `penalty`. All parameters are 0 if there is no training data."""
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0, dtype=np.float64)
    scale = features.std(axis=0) + 0.05
    standardized = features - mean
    standardized /= scale

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-5], params[-5], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, grads = loss_and_gradient(unpack(params), standardized, labels, lengths)
        gradient = np.concatenate(
            [grads.weights, [grads.bias], grads.transitions.ravel()]
        )
        return loss + penalty * params @ params / 2, gradient + penalty * params

    fitted = unpack(_minimise_lbfgs(objective, np.zeros(features.shape[1] + 5)))
    return LinearChainCRF(
        fitted.weights / scale,
        fitted.bias - fitted.weights @ (mean / scale),
        fitted.transitions,
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(params), []
    for _ in range(_MAX_ITERATIONS):
        step = _lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= _TOLERANCE * loss:
            break
        history = [*history[1 - _REMEMBERED_STEPS :], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params


def _lbfgs_direction(
    gradient: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / (np.linalg.norm(gradient) + 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
