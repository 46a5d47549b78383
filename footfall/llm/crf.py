"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one array, and each recurrence is vectorized across all of them.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.arrays import lengths_to_offsets, concat_ranges
from footfall.llm.fitting import optimize_adam, softmax

NUM_STATES = 2
TRAINING_STEPS = 80
WEIGHT_DECAY = 1e-3


def _indexes_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Group item indices by position within their sequence, starting at the second position."""
    positions = concat_ranges(0, lengths)
    order = np.argsort(positions, kind="stable")
    return np.split(order, np.cumsum(np.bincount(positions)))[1:-1]


@dataclass(frozen=True)
class ChainField:
    """A CRF with `weights[feature, state]`, `bias[state]` and `transitions[from, to]`."""

    weights: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find each sequence's most likely states with Viterbi. Ties go to the lower state."""
        scores = features @ self.weights + self.bias
        steps = _indexes_by_position(lengths)
        backpointers = np.zeros(scores.shape, np.intp)
        for indices in steps:
            path_scores = scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            scores[indices] += path_scores.max(axis=1)
        states = scores.argmax(axis=1)
        for indices in reversed(steps):
            states[indices - 1] = backpointers[indices, states[indices]]
        return states

    def _expectations(
        self, features: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute state marginals and expected transition counts with forward-backward."""
        emissions = features @ self.weights + self.bias
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for indices in steps:
            forward[indices] += np.logaddexp.reduce(
                forward[indices - 1, :, None] + self.transitions, 1
            )
        expected_transitions = np.zeros(NUM_STATES * NUM_STATES)
        for indices in reversed(steps):
            suffix_scores = (
                self.transitions + (emissions[indices] + backward[indices])[:, None]
            )
            backward[indices - 1] = np.logaddexp.reduce(suffix_scores, 2)
            path_scores = forward[indices - 1, :, None] + suffix_scores
            expected_transitions += softmax(path_scores.reshape(len(indices), -1)).sum(
                axis=0
            )
        return softmax(forward + backward), expected_transitions.reshape(
            NUM_STATES, NUM_STATES
        )

    @classmethod
    def fit(
        cls, features: np.ndarray, states: np.ndarray, lengths: np.ndarray
    ) -> "ChainField":
        """Maximize the likelihood of `states`. If any state is absent, all weights stay zero."""
        shapes = (features.shape[1], NUM_STATES), NUM_STATES, (NUM_STATES, NUM_STATES)
        model = cls(*map(np.zeros, shapes))
        if len(np.unique(states)) < NUM_STATES:
            return model
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.01
        standardized = (features - mean) / scale
        steps = _indexes_by_position(lengths)
        one_hot = np.eye(NUM_STATES)[states]
        non_start_indices = np.setdiff1d(
            np.arange(len(states)), lengths_to_offsets(lengths)
        )
        observed_transitions = (
            one_hot[non_start_indices - 1].T @ one_hot[non_start_indices]
        )

        def compute_gradients() -> list[np.ndarray]:
            marginals, expected_transitions = model._expectations(standardized, steps)
            errors = (marginals - one_hot) / len(states)
            return [
                standardized.T @ errors + WEIGHT_DECAY * model.weights,
                errors.sum(axis=0),
                (expected_transitions - observed_transitions) / len(states)
                + WEIGHT_DECAY * model.transitions,
            ]

        optimize_adam(
            list(vars(model).values()), compute_gradients, [0.1] * 3, TRAINING_STEPS
        )
        weights = model.weights / scale[:, None]
        return cls(weights, model.bias - mean @ weights, model.transitions)
