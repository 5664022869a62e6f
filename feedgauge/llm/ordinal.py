"""Cumulative-link (proportional odds) regression on sparse features (McCullagh, 1980).

``P(grade > k) = sigmoid(score - threshold[k])``, where the score is a weighted sum of the
features. All thresholds share the weights.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from feedgauge.llm import arrays

_L1_PENALTY = 0.1
_L2_PENALTY = 0.05
_FIRST_STEP = 0.1
_LARGEST_STEP = 1.0
_FINAL_STEP = 1e-3
# The maximum step size decays by this factor each iteration, which bounds the iteration count.
_DECAY_RATE = 0.99


class CsrMatrix(NamedTuple):
    """Row ``i`` has ``values[n]`` in ``columns[n]`` for ``n`` in ``offsets[i]:offsets[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return arrays.segment_sums(weights[self.columns] * self.values, self.offsets)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of a rank above ``k`` for each score and threshold ``k``."""
    return _sigmoid(scores[:, None] - thresholds)


def _spacing_to_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the log gaps to thresholds, which are always ascending."""
    return np.cumsum(np.append(spacing[:1], np.exp(spacing[1:])))


def _gradients(
    scores: np.ndarray, ranks: np.ndarray, spacing: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and the spacing."""
    edges = np.concatenate([[-np.inf], _spacing_to_thresholds(spacing), [np.inf]])
    prob_below = _sigmoid(edges[ranks] - scores)
    prob_above = _sigmoid(scores - edges[ranks + 1])
    gap_term = (1 / np.expm1(np.minimum(np.diff(edges), 700)))[ranks]
    edge_grad = np.bincount(ranks, prob_below + gap_term, len(edges))
    edge_grad -= np.bincount(ranks + 1, prob_above + gap_term, len(edges))
    gap_grad = edge_grad[1:-1][::-1].cumsum()[::-1]
    return prob_above - prob_below, gap_grad * np.append(1, np.exp(spacing[1:]))


def fit(
    features: CsrMatrix, ranks: np.ndarray, feature_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and ascending thresholds to examples with ranks 0, 1, 2, ...

    Every rank must occur. The elastic-net penalised likelihood is maximised with Rprop (Igel and
    Hüsken, 2000), whose per-parameter step sizes suit features of very different frequency.
    """
    if not ranks.any():
        return np.zeros(feature_count), np.zeros(0)
    row_indices = arrays.offsets_to_parent_indices(features.offsets)
    parameters = np.zeros(feature_count + ranks.max())
    weights = parameters[:feature_count]
    spacing = parameters[feature_count:]
    steps = np.full(len(parameters), _FIRST_STEP)
    prev_sign = np.zeros(len(parameters))
    max_step = _LARGEST_STEP
    while max_step > _FINAL_STEP:
        score_grad, spacing_grad = _gradients(features.times(weights), ranks, spacing)
        weight_grad = np.bincount(
            features.columns, score_grad[row_indices] * features.values, feature_count
        )
        grad_sign = np.sign(
            np.append(weight_grad + _L1_PENALTY + _L2_PENALTY * weights, spacing_grad)
        )
        sign_changed = grad_sign * prev_sign < 0
        steps = np.minimum(
            steps * np.select([sign_changed, grad_sign * prev_sign > 0], [0.5, 1.2], 1),
            max_step,
        )
        prev_sign = np.where(sign_changed, 0, grad_sign)
        parameters -= prev_sign * steps
        np.maximum(weights, 0, out=weights)
        max_step *= _DECAY_RATE
    return weights, _spacing_to_thresholds(spacing)
