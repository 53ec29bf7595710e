"""A NumPy linear-chain conditional random field with binary labels: bad (0) and good (1).

Sequences are concatenated and processed together, one position at a time. With two labels, each
forward or backward message is a scalar: the log odds of the good label.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from rinkhouse.llm.batches import sizes_to_offsets, positions_within_groups

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for the good label and ``transitions`` scores for label pairs."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each position is good, given its full sequence."""
        emissions = features @ self.weights
        forward, backward = _forward_backward(emissions, self.transitions, lengths)
        return _sigmoid(forward + backward - emissions)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of the labeled sequences."""

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            _unpack_parameters(parameters), features, labels, lengths
        )
        return (
            loss + l2_penalty * parameters @ parameters / 2,
            gradient + l2_penalty * parameters,
        )

    return _unpack_parameters(
        _minimise_bfgs(objective, np.zeros(features.shape[1] + 4))
    )


def negative_log_likelihood(
    model: LinearChainCRF, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient with respect to the weights, then the four transitions."""
    emissions = features @ model.weights
    transitions = model.transitions
    forward, backward = _forward_backward(emissions, transitions, lengths)
    next_indices = np.flatnonzero(positions_within_groups(lengths))
    prev_indices = next_indices - 1
    last_indices = sizes_to_offsets(lengths[lengths > 0])[1:] - 1
    # Accumulate the bad label's log forward score per step, then marginalize over the final label.
    log_partition = np.logaddexp(
        transitions[0, 0], transitions[1, 0] + forward[prev_indices]
    ).sum()
    log_partition += np.logaddexp(0, forward[last_indices]).sum()
    observed_pair_counts = np.bincount(
        2 * labels[prev_indices] + labels[next_indices], minlength=4
    )
    loss = (
        log_partition - emissions @ labels - transitions.ravel() @ observed_pair_counts
    )

    prev_forward = forward[prev_indices]
    next_backward = backward[next_indices]
    pair_scores = np.stack(
        [
            np.zeros_like(next_backward),
            next_backward,
            prev_forward,
            prev_forward + next_backward,
        ]
    )
    pair_scores += transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_pair_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    residuals = _sigmoid(forward + backward - emissions) - labels
    return loss, np.concatenate(
        [residuals @ features, expected_pair_counts - observed_pair_counts]
    )


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's forward and backward log odds, both including its own emission."""
    forward = emissions.copy()
    backward = emissions.copy()
    for forward_indices, backward_indices in _iter_chain_positions(lengths):
        forward[forward_indices] += _carried(forward[forward_indices - 1], transitions)
        backward[backward_indices] += _carried(
            backward[backward_indices + 1], transitions.T
        )
    return forward, backward


def _iter_chain_positions(
    lengths: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices 1, 2, ... steps from the start and end of every long enough sequence."""
    longest_first = np.argsort(-lengths)
    offsets = sizes_to_offsets(lengths)
    first_indices = offsets[:-1][longest_first]
    last_indices = offsets[1:][longest_first] - 1
    steps = np.arange(1, lengths.max(initial=0))
    for step, num_active in zip(
        steps, np.searchsorted(-lengths[longest_first], -steps)
    ):
        yield first_indices[:num_active] + step, last_indices[:num_active] - step


def _carried(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    label_scores = np.logaddexp(transitions[0], transitions[1] + log_odds[:, None])
    return label_scores[:, 1] - label_scores[:, 0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _unpack_parameters(parameters: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))


def _minimise_bfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], point: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using BFGS with a backtracking line search."""
    value, gradient = objective(point)
    identity = np.eye(len(point))
    inverse_hessian = identity
    for _ in range(_MAX_ITERATIONS):
        step = -inverse_hessian @ gradient
        if -step @ gradient <= _TOLERANCE * max(value, 1):
            break
        step /= max(np.linalg.norm(step), 1)
        while (trial := objective(point + step))[
            0
        ] > value + 1e-4 * step @ gradient + 1e-9:
            step /= 2
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) > 0:
            update_matrix = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                update_matrix @ inverse_hessian @ update_matrix.T
                + np.outer(step, step) / curvature
            )
        point, (value, gradient) = point + step, trial
    return point
