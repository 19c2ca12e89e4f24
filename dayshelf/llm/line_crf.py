"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with the labels 0 and 1."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from dayshelf.llm.training import Adam

UNKNOWN_LABEL = -1


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    A label sequence scores ``features @ weights`` for each item labelled 1, plus ``transitions[previous, next]``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely labels, as booleans, of the sequences ``bounds[i]:bounds[i + 1]``. Ties go to label 1.

        With two labels, the only state needed is the margin of the best path ending in 1 over the best ending in 0.
        """
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        margins = (features * self.weights).sum(axis=1).tolist()
        labels = [False] * len(margins)
        for start, end in pairwise(bounds.tolist()):
            for i in range(start + 1, end):
                margins[i] += max(trans_01, margins[i - 1] + trans_11) - max(
                    trans_00, margins[i - 1] + trans_10
                )
            threshold = 0.0
            for i in reversed(range(start, end)):
                labels[i] = margins[i] >= threshold
                threshold = trans_01 - trans_11 if labels[i] else trans_00 - trans_10
        return np.array(labels, bool)

    def fit(
        self,
        features: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
        steps: int = 60,
    ) -> Self:
        """Fit a new model by maximising the likelihood of the labels, with a Gaussian prior centred on this model.

        Items labelled :data:`UNKNOWN_LABEL` are marginalised out, so a few known labels in each sequence are enough.
        """
        fitted = ChainCrf(self.weights.copy(), self.transitions.copy())
        parameters = [fitted.weights, fitted.transitions]
        optimiser = Adam(parameters)
        for step in range(steps):
            expected = fitted.expected_counts(
                features, bounds, np.full_like(labels, UNKNOWN_LABEL)
            )
            observed = fitted.expected_counts(features, bounds, labels)
            terms = zip(
                expected, observed, parameters, (self.weights, self.transitions)
            )
            optimiser.step(
                [exp - obs + param - prior for exp, obs, param, prior in terms],
                0.2 * (1 - step / steps),
            )
        return fitted

    def expected_counts(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute expected feature counts for label 1 and expected transition counts using forward-backward."""
        scores = np.stack(
            [np.zeros(len(features)), (features * self.weights).sum(axis=1)], axis=1
        )
        allowed = (labels[:, None] == UNKNOWN_LABEL) | (labels[:, None] == np.arange(2))
        emissions = np.exp(scores.clip(-50, 50)) * allowed
        transition_potentials = np.exp(self.transitions)
        lengths = np.diff(bounds)
        # Vectorise across sequences: each entry holds the item indices of one time step, starting with the second.
        step_indices = [
            bounds[:-1][lengths > step] + step
            for step in range(1, lengths.max(initial=0))
        ]
        forward = _normalise_rows(emissions)
        backward = np.ones_like(emissions)
        transition_counts = np.zeros((2, 2))
        for indices in step_indices:
            forward[indices] = _normalise_rows(
                forward[indices - 1] @ transition_potentials * emissions[indices]
            )
        for indices in reversed(step_indices):
            weighted_backward = emissions[indices] * backward[indices]
            backward_message = weighted_backward @ transition_potentials.T
            normaliser = (forward[indices - 1] * backward_message).sum(
                axis=1, keepdims=True
            )
            transition_counts += transition_potentials * (
                forward[indices - 1].T @ (weighted_backward / normaliser)
            )
            backward[indices - 1] = backward_message / normaliser
        return (features * _normalise_rows(forward * backward)[:, 1:]).sum(
            axis=0
        ), transition_counts


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
