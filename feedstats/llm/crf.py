"""A linear-chain conditional random field (Lafferty et al., 2001) over hashed binary features."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from feedstats.llm.arrays import sizes_to_offsets, get_row_indices, concat_ranges

N_FEATURES = 1 << 18

_LEARNING_RATE = 0.05
_TRANSITION_RATE = 0.5
# Clamp scores so that every label has a nonzero potential and products of potentials do not underflow.
_LOWEST_SCORE = -30.0


class Features(NamedTuple):
    """Dictionary-encoded words, with the (form, feature) pairs of the distinct word forms in two parallel arrays."""

    codes: np.ndarray
    n_forms: int
    forms: np.ndarray
    features: np.ndarray


class ChainCrf:
    """Linear-chain CRF that scores a label sequence as the sum of its feature weights and transition weights."""

    def __init__(self, n_labels: int):
        self.weights = np.zeros((n_labels, N_FEATURES), np.float32)
        self.transitions = np.zeros((n_labels, n_labels), np.float32)

    def fit(self, batches: Iterable[tuple[Features, np.ndarray, np.ndarray]]) -> None:
        """Maximize the conditional likelihood with one AdaGrad step per (features, sequence offsets, labels) batch."""
        n_labels = len(self.transitions)
        weight_grad_sq = np.ones_like(self.weights)
        transition_grad_sq = np.ones_like(self.transitions)
        for words, offsets, labels in batches:
            marginals, expected_counts = self.forward_backward(words, offsets)
            one_hot = np.eye(n_labels, dtype=np.float32)[labels]
            next_indices = concat_ranges(
                offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0)
            )
            observed_counts = one_hot[next_indices - 1].T @ one_hot[next_indices]
            _adagrad_step(
                self.transitions,
                observed_counts - expected_counts,
                transition_grad_sq,
                _TRANSITION_RATE,
            )
            for label, residuals in enumerate((one_hot - marginals).T):
                form_residuals = np.bincount(words.codes, residuals, words.n_forms)
                gradient = np.bincount(
                    words.features, form_residuals[words.forms], N_FEATURES
                )
                _adagrad_step(
                    self.weights[label], gradient, weight_grad_sq[label], _LEARNING_RATE
                )

    def scores(self, words: Features) -> np.ndarray:
        """Return the emission score of each distinct word form for each label."""
        return np.stack(
            [
                np.bincount(words.forms, row.take(words.features), words.n_forms)
                for row in self.weights
            ],
            1,
        )

    def forward_backward(
        self, words: Features, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's marginal label probabilities and the expected transition counts.

        The computation is vectorized across sequences. Rows are in time-major order with the longest sequence
        first, so each time step is a matrix product over a contiguous slice.
        """
        scores = self.scores(words)
        potentials = np.exp(
            np.maximum(scores - scores.max(axis=1, keepdims=True), _LOWEST_SCORE),
            dtype=np.float32,
        )
        packed_indices, steps = _index_by_position(offsets)
        packed_codes = np.empty_like(words.codes)
        packed_codes[packed_indices] = words.codes
        emissions = potentials.take(packed_codes, axis=0)
        transition_potentials = np.exp(self.transitions)
        ones = np.ones_like(transition_potentials)

        forward = emissions.copy()
        for prev_rows, curr_rows in steps:
            unnormalized = (forward[prev_rows] @ transition_potentials) * emissions[
                curr_rows
            ]
            np.divide(unnormalized, unnormalized @ ones, out=forward[curr_rows])
        backward = np.ones_like(emissions)
        pair_sums = np.zeros_like(transition_potentials)
        for prev_rows, curr_rows in reversed(steps):
            weighted_backward = emissions[curr_rows] * backward[curr_rows]
            message = weighted_backward @ transition_potentials.T
            normalizer = (forward[prev_rows] * message) @ ones
            np.divide(message, normalizer, out=backward[prev_rows])
            pair_sums += forward[prev_rows].T @ (weighted_backward / normalizer)

        forward *= backward
        forward /= forward @ ones
        return forward.take(packed_indices, axis=0), pair_sums * transition_potentials


def _index_by_position(
    offsets: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return each word's time-major row index, and the (previous, current) row slices for each step after the first."""
    lengths = np.diff(offsets)
    sequence_ids = get_row_indices(offsets)
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(offsets[-1]) - offsets[sequence_ids]
    starts = sizes_to_offsets(np.bincount(positions))
    step_bounds = zip(starts.tolist(), starts[1:].tolist(), starts[2:].tolist())
    steps = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in step_bounds
    ]
    return starts[positions] + ranks[sequence_ids], steps


def _adagrad_step(
    parameters: np.ndarray,
    gradient: np.ndarray,
    grad_sq_sum: np.ndarray,
    learning_rate: float,
) -> None:
    grad_sq_sum += gradient**2
    parameters += learning_rate * gradient / np.sqrt(grad_sq_sum)
