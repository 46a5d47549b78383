"""The optimizer used to train the small classifiers."""

from collections.abc import Callable, Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


def optimize_adam(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    learning_rates: Sequence[np.ndarray | float],
    num_steps: int,
) -> None:
    """Update `parameters` in place using Adam (Kingma and Ba, 2015) with full-batch gradients."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, num_steps + 1):
        bias_correction = np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        for parameter, gradient, learning_rate, first_moment, second_moment in zip(
            parameters,
            compute_gradients(),
            learning_rates,
            first_moments,
            second_moments,
            strict=True,
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            parameter -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-12)
            )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    return np.exp(logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True))
