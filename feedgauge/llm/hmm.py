"""Scaled forward-backward algorithm for a hidden Markov model (Rabiner, 1989).

Sequences are batched and sorted longest first, so each time step is one small matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_SELF_TRANSITION_PROB = 0.9
_PSEUDO_COUNT = 0.01


class Hmm(NamedTuple):
    """HMM parameters.

    Indexed as ``start[state]``, ``transition[state, next_state]`` and ``emission[symbol, state]``.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Hmm:
        """Run the M-step on vertically stacked start, transition and emission counts."""
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        row_sums = transition.sum(1, keepdims=True)
        return cls(
            start[0] / start.sum(), transition / row_sums, emission / emission.sum(0)
        )

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> Hmm:
        """Initialise with likely self-transitions and randomly perturbed symbol frequencies."""
        noise = np.random.default_rng(seed).lognormal(
            0, 0.5, (len(symbol_counts), n_states)
        )
        transition = (
            _SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _SELF_TRANSITION_PROB) / n_states
        )
        counts = [np.ones(n_states), 1_000 * transition, symbol_counts[:, None] * noise]
        return cls.from_counts(np.vstack(counts))

    def _forward(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each active sequence's symbol, state distribution and scaling factor per step.

        The scaling factor is the probability of the symbol given the preceding symbols.
        """
        active_counts = (-lengths).searchsorted(-np.arange(lengths.max(initial=0)))
        predicted = self.start[None, :]
        ones = np.ones(len(self.start))
        for step, n_active in enumerate(active_counts.tolist()):
            observed = symbols.take(starts[:n_active] + step)
            alpha = self.emission.take(observed, axis=0)
            alpha *= predicted[:n_active]
            scale = alpha @ ones
            alpha /= scale[:, None]
            predicted = alpha @ self.transition
            yield observed, alpha, scale

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        totals = np.zeros(len(lengths))
        for _, _, scale in self._forward(symbols, offsets[order], lengths[order]):
            totals[: len(scale)] += np.log10(scale)
        return totals[order.argsort()]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step on non-empty sequences and return counts in the ``from_counts`` layout."""
        lengths = np.diff(offsets)
        order = np.argsort(-lengths)
        steps = list(self._forward(symbols, offsets[order], lengths[order]))
        transition_sums = np.zeros_like(self.transition)
        weighted_beta = np.zeros((0, len(self.start)))
        for observed, alpha, scale in reversed(steps):
            n_continuing = len(weighted_beta)
            transition_sums += alpha[:n_continuing].T @ weighted_beta
            beta = weighted_beta @ self.transition.T
            alpha[:n_continuing] *= beta
            weighted_beta = self.emission.take(observed, axis=0) / scale[:, None]
            weighted_beta[:n_continuing] *= beta
        observed = np.concatenate([step[0] for step in steps], dtype=np.int64)
        posterior = np.concatenate([step[1] for step in steps])
        emission_counts = [
            np.bincount(observed, weights, len(self.emission))
            for weights in posterior.T
        ]
        return np.vstack(
            [
                steps[0][1].sum(0),
                transition_sums * self.transition,
                np.column_stack(emission_counts),
            ]
        )
