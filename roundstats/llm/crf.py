"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from roundstats.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    take_rows,
)

# A word has dozens of features but only one transition, so transitions need a higher learning rate.
_FEATURE_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 1.0
_CHAINS_PER_BATCH = 64
# Clip log potentials so that no single word can rule out a label, which also prevents underflow in the products.
_MIN_LOG_POTENTIAL = -30.0


@dataclass(frozen=True)
class WordFeatures:
    """Feature IDs for a set of distinct words. The IDs of word `i` are `numbers[offsets[i]:offsets[i + 1]]`.

    ID 0 is padding (no feature), and its weights stay 0.
    """

    numbers: np.ndarray
    offsets: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the emission score of each word for each label."""
        return row_sums(
            sum(weights.take(column, axis=0) for column in self.numbers.T), self.offsets
        )


def forward_backward(
    scores: np.ndarray,
    offsets: np.ndarray,
    transitions: np.ndarray,
    start_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position of each sequence, and the expected transition counts.

    `scores`, `transitions` and `start_scores` are log potentials. Sequences are packed in time-major order,
    longest first, so that one matrix product advances all sequences that are still active.
    """
    lengths = np.diff(offsets)
    time_steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(time_steps))
    packed_indices = step_offsets[time_steps] + np.repeat(
        np.argsort(np.argsort(-lengths, kind="stable")), lengths
    )
    emissions = np.empty(scores.shape)
    emissions[packed_indices] = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), _MIN_LOG_POTENTIAL)
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones((scores.shape[1], 1))
    step_ranges = list(zip(step_offsets[:-1].tolist(), step_offsets[1:].tolist()))

    forward = np.empty_like(emissions)
    incoming = np.exp(start_scores)[None]
    for start, end in step_ranges:
        unnormalized = incoming[: end - start] * emissions[start:end]
        scale = unnormalized @ ones
        emissions[start:end] /= scale
        incoming = (
            np.divide(unnormalized, scale, out=forward[start:end]) @ exp_transitions
        )

    # Apply each step's backward factors in place to avoid allocating another array over all positions.
    pair_sums = np.zeros_like(exp_transitions)
    for (prev_start, _), (start, end) in zip(step_ranges[-2::-1], step_ranges[:0:-1]):
        weighted_emissions = emissions[start:end]
        prev_rows = slice(prev_start, prev_start + end - start)
        backward = weighted_emissions @ exp_transitions.T
        pair_sums += forward[prev_rows].T @ weighted_emissions
        forward[prev_rows] *= backward
        emissions[prev_rows] *= backward
    return (
        forward.take(packed_indices, axis=0, out=emissions, mode="clip"),
        pair_sums * exp_transitions,
    )


def fit(
    features: WordFeatures,
    word_ids: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_labels: int,
    epochs: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature and transition weights with AdaGrad to maximize the likelihood of labelled word sequences."""
    weights = np.zeros((features.numbers.max(initial=0) + 1, n_labels))
    transitions = np.zeros((n_labels, n_labels))
    start_scores = np.zeros(n_labels)
    param_groups = [
        (weights, np.ones_like(weights), _FEATURE_LEARNING_RATE),
        (transitions, np.ones_like(transitions), _TRANSITION_LEARNING_RATE),
    ]
    labelled_words = np.column_stack([word_ids, labels])
    n_sequences = len(offsets) - 1
    for _ in range(epochs):
        for batch_indices in np.array_split(
            rng.permutation(n_sequences), max(1, n_sequences // _CHAINS_PER_BATCH)
        ):
            batch, batch_offsets = take_rows(labelled_words, offsets, batch_indices)
            batch_features = WordFeatures(
                *take_rows(features.numbers, features.offsets, batch[:, 0])
            )
            posteriors, expected_counts = forward_backward(
                batch_features.scores(weights), batch_offsets, transitions, start_scores
            )
            gradients = (
                _sum_residuals_by_feature(
                    batch_features,
                    np.eye(n_labels)[batch[:, 1]] - posteriors,
                    len(weights),
                ),
                _count_transitions(batch[:, 1], batch_offsets, n_labels)
                - expected_counts,
            )
            for (params, squared_grad_sum, learning_rate), gradient in zip(
                param_groups, gradients
            ):
                squared_grad_sum += gradient**2
                params += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights, transitions


def _sum_residuals_by_feature(
    features: WordFeatures, residuals: np.ndarray, n_features: int
) -> np.ndarray:
    """Sum the per-word residuals by feature ID."""
    word_indices = np.repeat(
        offsets_to_row_indices(features.offsets), features.numbers.shape[1]
    )
    feature_ids = features.numbers.ravel()
    sums = np.column_stack(
        [
            np.bincount(feature_ids, column[word_indices], n_features)
            for column in residuals.T
        ]
    )
    sums[0] = 0
    return sums


def _count_transitions(
    labels: np.ndarray, offsets: np.ndarray, n_labels: int
) -> np.ndarray:
    sequence_ids = offsets_to_row_indices(offsets)
    transition_ids = (labels[:-1] * n_labels + labels[1:])[
        sequence_ids[:-1] == sequence_ids[1:]
    ]
    return np.bincount(transition_ids, minlength=n_labels**2).reshape(
        n_labels, n_labels
    )
