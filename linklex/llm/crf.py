"""A binary linear-chain conditional random field (Lafferty et al., 2001).

A label sequence scores the sum of its positive items' unary scores, plus the transition weight
``cohesion`` for each adjacent pair with the same label. With two labels, each forward or backward
message is a single log-odds value.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Longer sequences are split into blocks of this size so the recursion is vectorized across blocks.
BLOCK_ITEMS = 1024


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _message(log_odds: np.ndarray, cohesion: float) -> np.ndarray:
    """Return the log-odds message that an item passes to the next."""
    return np.logaddexp(log_odds + cohesion, 0) - np.logaddexp(log_odds, cohesion)


def _block_transfer_matrices(
    unary_scores: np.ndarray, cohesion: float, starts: np.ndarray
) -> np.ndarray:
    """Return the total log-weight of all label paths, indexed by full block, last and first label."""
    negative, positive = np.full((2, 2, len(starts)), -np.inf)
    negative[0], positive[1] = 0, unary_scores[starts]
    for step in range(1, BLOCK_ITEMS):
        negative, positive = (
            np.logaddexp(negative + cohesion, positive),
            np.logaddexp(negative, positive + cohesion) + unary_scores[starts + step],
        )
    return np.moveaxis([negative, positive], 2, 0)


def _forward(
    unary_scores: np.ndarray, cohesion: float, lengths: np.ndarray
) -> np.ndarray:
    """Return each item's log-odds given its sequence up to and including that item.

    Messages are first propagated between the blocks of long sequences, then within all blocks at once.
    """
    log_odds = unary_scores.copy()
    ends = np.cumsum(lengths)
    positions = ends - lengths
    is_long = lengths > BLOCK_ITEMS
    if is_long.any():
        spans = zip(positions[is_long], ends[is_long] - BLOCK_ITEMS)
        block_starts = np.concatenate(
            [np.arange(start, end, BLOCK_ITEMS) for start, end in spans]
        )
        for start, transfer in zip(
            block_starts, _block_transfer_matrices(unary_scores, cohesion, block_starts)
        ):
            end_scores = np.logaddexp(
                transfer[:, 0], transfer[:, 1] + log_odds[start] - unary_scores[start]
            )
            log_odds[start + BLOCK_ITEMS] += _message(
                end_scores[1] - end_scores[0], cohesion
            )
        positions = np.union1d(positions, block_starts + BLOCK_ITEMS)
        ends = np.union1d(ends, block_starts + BLOCK_ITEMS)
    while (has_next := positions + 1 < ends).any():
        positions = positions[has_next] + 1
        ends = ends[has_next]
        log_odds[positions] += _message(log_odds[positions - 1], cohesion)
    return log_odds


def _forward_backward(
    unary_scores: np.ndarray, cohesion: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    backward = _forward(unary_scores[::-1], cohesion, lengths[::-1])[::-1]
    return _forward(unary_scores, cohesion, lengths), backward


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature ``weights`` and a ``cohesion`` weight for adjacent items sharing a label.

    Sequences are passed as one feature matrix, with a row per item, and their nonzero ``lengths``.
    """

    weights: np.ndarray
    cohesion: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is positive, given its whole sequence."""
        return self.marginals_of(features @ self.weights, lengths)

    def marginals_of(self, unary_scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return marginals from precomputed unary scores, which use far less memory than features."""
        forward, backward = _forward_backward(unary_scores, self.cohesion, lengths)
        return _sigmoid(forward + backward - unary_scores)

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient with respect to weights and cohesion."""
        unary_scores = features @ self.weights
        forward, backward = _forward_backward(unary_scores, self.cohesion, lengths)
        last_idx = np.cumsum(lengths) - 1
        left_idx = np.delete(np.arange(len(labels)), last_idx)
        left = forward[left_idx]
        right = backward[left_idx + 1]

        agreements = np.sum(labels[left_idx] == labels[left_idx + 1])
        log_partition = (
            np.logaddexp(left, self.cohesion).sum()
            + np.logaddexp(forward[last_idx], 0).sum()
        )
        agreement_log_odds = (
            self.cohesion + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        weight_gradient = (
            _sigmoid(forward + backward - unary_scores) - labels
        ) @ features
        gradient = np.append(
            weight_gradient, _sigmoid(agreement_log_odds).sum() - agreements
        )
        return (
            log_partition - unary_scores @ labels - self.cohesion * agreements,
            gradient,
        )


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by MAP estimation under a Gaussian prior with precision ``l2_penalty``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = LinearChainCRF(params[:-1], params[-1]).loss(
            features, lengths, labels
        )
        return loss + l2_penalty * (params @ params) / 2, gradient + l2_penalty * params

    best_params = _minimize(objective, np.zeros(features.shape[1] + 1))
    return LinearChainCRF(best_params[:-1], float(best_params[-1]))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Minimize a strictly convex function with BFGS until the gradient or five-step gain is negligible."""
    value, gradient = objective(params)
    identity = np.eye(len(params))
    recent_values = deque([np.inf], maxlen=5)
    inv_hessian = identity
    while (
        recent_values[0] - value > tolerance * (1 + value)
        and np.abs(gradient).max() > tolerance
    ):
        recent_values.append(value)
        step = -inv_hessian @ gradient
        while (trial := objective(params + step))[0] > value + 1e-4 * (gradient @ step):
            step /= 4
        gradient_delta = trial[1] - gradient
        if (curvature := step @ gradient_delta) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
        params, (value, gradient) = params + step, trial
    return params
