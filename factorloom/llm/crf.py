"""A linear-chain conditional random field, trained on a small dataset and decoded in batches.

Label 0 means "outside" and also serves as the start and end state of every sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from factorloom.llm import ragged

# A token's label depends on the features of the tokens at these offsets.
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_PADDING_FEATURES = ("edge",)


@dataclass(frozen=True)
class Sequences:
    """Token sequences delimited by ``bounds``. Token ``t`` has features ``profiles[tokens[t]]``."""

    profiles: Sequence[tuple[str, ...]]
    tokens: np.ndarray
    bounds: np.ndarray

    def indicators(self, features: dict[str, int]) -> np.ndarray:
        """Return a binary feature matrix with a padding row followed by one row per profile."""
        matrix = np.zeros((len(self.profiles) + 1, len(features)), np.float32)
        for row, profile in enumerate([_PADDING_FEATURES, *self.profiles]):
            matrix[row, [features[name] for name in profile if name in features]] = 1
        return matrix

    def contexts(self) -> list[np.ndarray]:
        """Return the indicator row index of each token's neighbor at each of ``CONTEXT_OFFSETS``."""
        pad_width = max(CONTEXT_OFFSETS)
        positions = np.arange(len(self.tokens)) + pad_width * (
            ragged.owners(np.diff(self.bounds)) + 1
        )
        padded = np.zeros(len(self.tokens) + pad_width * len(self.bounds), np.int64)
        padded[positions] = self.tokens + 1
        return [padded[positions + offset] for offset in CONTEXT_OFFSETS]


@dataclass(frozen=True)
class Crf:
    """A trained CRF with ``weights[offset, feature, label]`` and ``transitions[label, next]``."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequences) -> np.ndarray:
        """Return each token's label id in the most probable labeling of its sequence."""
        score_tables = sequences.indicators(self.features) @ self.weights
        scores = sum(
            t.take(rows, axis=0) for t, rows in zip(score_tables, sequences.contexts())
        )
        return decode_labels(scores, self.transitions, sequences.bounds)


def decode_labels(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences.

    Where the "outside" score leads by more than any transition gain, the best path must use that
    label. This splits even very long texts into short segments without changing the result.
    """
    gain_in = transitions - transitions[:, :1]
    gain_out = transitions - transitions[:1]
    upper_bounds = scores + (gain_in.max(axis=0) + gain_out.max(axis=1))
    ambiguous = np.unique(
        np.flatnonzero(upper_bounds > scores[:, :1]) // len(transitions)
    )
    sequence_ids = np.searchsorted(bounds, ambiguous, side="right")
    starts, lengths = ragged.runs(ambiguous - np.arange(len(ambiguous)), sequence_ids)
    labels = np.zeros(len(scores), np.int64)
    labels[ambiguous] = _viterbi(scores[ambiguous], transitions, starts, lengths)
    return labels


def fit(
    sequences: Sequences,
    targets: np.ndarray,
    labels: tuple[str, ...],
    l2_penalty: float = 0.05,
    n_steps: int = 120,
) -> Crf:
    """Maximize the L2-regularized log-likelihood of the label ids ``targets`` using Adam."""
    feature_names = sorted(
        {
            name
            for profile in (_PADDING_FEATURES, *sequences.profiles)
            for name in profile
        }
    )
    features = {name: idx for idx, name in enumerate(feature_names)}
    indicators = sequences.indicators(features)
    contexts = sequences.contexts()
    n_labels = len(labels)
    flat_indices = [
        (rows[:, None] * n_labels + np.arange(n_labels)).ravel() for rows in contexts
    ]
    starts, lengths = ragged.runs(ragged.owners(np.diff(sequences.bounds)))
    target_path = np.insert(targets, [*starts, len(targets)], 0)
    observed_counts = np.zeros((n_labels, n_labels))
    np.add.at(observed_counts, (target_path[:-1], target_path[1:]), 1)

    weights = np.zeros((len(CONTEXT_OFFSETS), len(features), n_labels))
    transitions = np.zeros((n_labels, n_labels))
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in (weights, transitions)]
    for step in range(1, n_steps + 1):
        scores = sum(table[rows] for table, rows in zip(indicators @ weights, contexts))
        score_grad, expected_counts = forward_backward(
            scores, transitions, starts, lengths
        )
        score_grad[np.arange(len(targets)), targets] -= 1
        row_grad = [
            np.bincount(idx, score_grad.ravel(), len(indicators) * n_labels)
            for idx in flat_indices
        ]
        feature_grad = indicators.T @ np.reshape(
            row_grad, (len(CONTEXT_OFFSETS), -1, n_labels)
        )
        # Every token contributes to the few transition weights, so they need stronger regularization.
        grads = (
            feature_grad + l2_penalty * weights,
            expected_counts - observed_counts + 20 * l2_penalty * transitions,
        )
        for param, grad, (avg_grad, avg_sq_grad) in zip(
            (weights, transitions), grads, moments
        ):
            avg_grad += 0.1 * (grad - avg_grad)
            avg_sq_grad += 0.1 * (grad**2 - avg_sq_grad)
            param -= (
                0.3
                * (1 - (step - 1) / n_steps)
                * avg_grad
                / (np.sqrt(avg_sq_grad) + 1e-8)
            )
    return Crf(
        labels, features, weights.astype(np.float32), transitions.astype(np.float32)
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected transition counts."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    timesteps = _positions_by_timestep(starts, lengths)
    ends = starts + lengths - 1
    forward = np.empty_like(exp_scores)
    backward = np.empty_like(exp_scores)
    forward[starts], backward[ends] = (
        _normalize_rows(exp_trans[0] * exp_scores[starts]),
        exp_trans[:, 0],
    )
    for pos in timesteps:
        forward[pos] = _normalize_rows(forward[pos - 1] @ exp_trans * exp_scores[pos])
    expected_counts = np.zeros_like(exp_trans)
    for pos in reversed(timesteps):
        weighted_backward = exp_scores[pos] * backward[pos]
        prev_backward = weighted_backward @ exp_trans.T
        expected_counts += exp_trans * (
            forward[pos - 1].T
            / (forward[pos - 1] * prev_backward).sum(axis=1)
            @ weighted_backward
        )
        backward[pos - 1] = _normalize_rows(prev_backward)
    marginals = _normalize_rows(forward * backward)
    expected_counts[0] += marginals[starts].sum(axis=0)
    expected_counts[:, 0] += marginals[ends].sum(axis=0)
    return marginals, expected_counts


def _viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    timesteps = _positions_by_timestep(starts, lengths)
    ends = starts + lengths - 1
    best_scores = scores.astype(np.float64)
    best_scores[starts] += transitions[0]
    for pos in timesteps:
        best_scores[pos] += (best_scores[pos - 1, :, None] + transitions).max(axis=1)
    labels = np.zeros(len(scores), np.int64)
    labels[ends] = (best_scores[ends] + transitions[:, 0]).argmax(axis=1)
    for pos in reversed(timesteps):
        labels[pos - 1] = (best_scores[pos - 1] + transitions.T[labels[pos]]).argmax(
            axis=1
        )
    return labels


def _positions_by_timestep(starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Group token positions by timestep, starting from the second token of each sequence."""
    starts_by_length = starts[np.argsort(-lengths)]
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))
    return [starts_by_length[:n] + step for step, n in enumerate(n_active[1:-1], 1)]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
