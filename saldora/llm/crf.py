"""A linear-chain conditional random field with batched maximum-likelihood training and Viterbi decoding.

Sequences are passed concatenated in one array, with their lengths in a separate array.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_FORBIDDEN_TRANSITION_SCORE = -1e4


@dataclass(frozen=True)
class LinearChainCRF:
    """Weights per (feature, label) and per label pair. The last row of ``transitions`` holds the start scores."""

    feature_weights: np.ndarray
    transitions: np.ndarray

    def decode(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the labels on each sequence's Viterbi path, given each token's summed feature weights."""
        order, steps = _pack_sequences(lengths)
        scores = np.ascontiguousarray(emissions[order].T)
        labels = np.empty(len(order), np.int64)
        transition_scores = self.transitions[:-1]
        start_scores = self.transitions[-1]
        if not steps:
            return labels
        scores[:, steps[0]] += start_scores[:, None]
        for prev_step, step in zip(steps, steps[1:]):
            scores[:, step] += (
                scores[:, None, _continuing_slice(prev_step, step)]
                + transition_scores[:, :, None]
            ).max(axis=0)
        for step, next_step in reversed(list(zip(steps, [*steps[1:], slice(0, 0)]))):
            scores[:, _continuing_slice(step, next_step)] += transition_scores[
                :, labels[order[next_step]]
            ]
            labels[order[step]] = scores[:, step].argmax(axis=0)
        return labels


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    feature_count: int,
    allowed_transitions: np.ndarray,
    iterations: int = 60,
    l2_penalty: float = 0.1,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``labels`` with Adam.

    ``features`` has one row of feature IDs per token. ``allowed_transitions`` is a mask with the shape of the
    transition matrix that excludes invalid label pairs.
    """
    label_count = allowed_transitions.shape[1]
    order, steps = _pack_sequences(lengths)
    prev_labels = np.roll(labels, 1)
    prev_labels[order[steps[0]] if steps else []] = label_count
    observed_transitions = np.zeros(allowed_transitions.shape)
    np.add.at(observed_transitions, (prev_labels, labels), 1)
    feature_columns, labels = features[order].T.copy(), labels[order]

    def build_model(weights: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            weights[:feature_count],
            np.where(
                allowed_transitions,
                weights[feature_count:],
                np.float32(_FORBIDDEN_TRANSITION_SCORE),
            ),
        )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        model = build_model(weights)
        emissions = sum(
            model.feature_weights.take(column, axis=0) for column in feature_columns
        )
        errors, expected_transitions = _compute_marginals(
            emissions, model.transitions, steps
        )
        errors[np.arange(len(labels)), labels] -= 1
        feature_grads = [
            sum(np.bincount(column, error, feature_count) for column in feature_columns)
            for error in errors.T.copy()
        ]
        return (
            np.vstack(
                [
                    np.transpose(feature_grads),
                    expected_transitions - observed_transitions,
                ]
            )
            + l2_penalty * weights
        )

    weights, first_moment, second_moment = np.zeros(
        (3, feature_count + label_count + 1, label_count), np.float32
    )
    for iteration in range(1, iterations + 1 if steps else 0):
        gradient = compute_gradient(weights)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        bias_correction = 1 - 0.9**iteration
        weights -= (
            0.2
            * (1 - iteration / (iterations + 1))
            * first_moment
            / bias_correction
            / (np.sqrt(second_moment / bias_correction) + 1e-8)
        )
    return build_model(weights)


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order, and the slice of that order for each time step.

    Longer sequences come first within a slice, so those that continue always form a prefix and no padding is needed.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    ends = np.cumsum(batch_sizes)
    positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    ranks = np.arange(len(positions)) - (ends - batch_sizes)[positions]
    order = (np.cumsum(lengths) - lengths)[longest_first][ranks] + positions
    return order, list(map(slice, (ends - batch_sizes).tolist(), ends.tolist()))


def _continuing_slice(step: slice, next_step: slice) -> slice:
    return slice(step.start, step.start + next_step.stop - next_step.start)


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(
        emissions - emissions.max(axis=1, keepdims=True), dtype=np.float64
    )
    exp_transitions = np.exp(transitions[:-1], dtype=np.float64)
    exp_start = np.exp(transitions[-1], dtype=np.float64)
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    scale = np.ones((len(exp_emissions), 1))
    for prev_step, step in zip([None, *steps], steps):
        forward[step] *= (
            forward[_continuing_slice(prev_step, step)] @ exp_transitions
            if prev_step
            else exp_start
        )
        scale[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scale[step]
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev_step, step in reversed(list(zip(steps, steps[1:]))):
        weighted_backward = exp_emissions[step] * backward[step] / scale[step]
        backward[_continuing_slice(prev_step, step)] = (
            weighted_backward @ exp_transitions.T
        )
        pairwise_sums += (
            forward[_continuing_slice(prev_step, step)].T @ weighted_backward
        )
    marginals = forward * backward
    return marginals, np.vstack(
        [pairwise_sums * exp_transitions, marginals[steps[0]].sum(axis=0)]
    )
