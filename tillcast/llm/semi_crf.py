"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

A sequence is segmented into single outside tokens, which score 0, and entities of bounded length. An entity's score
is the sum of its span-level feature weights for its type, plus the transition weight from the previous label.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

FEATURE_BUCKETS = 1 << 17

# Scores are clipped so that the product over a whole sequence does not overflow a double.
_MAX_LOG_PRODUCT = 600
_ERROR_TOLERANCE = 1e-4


class Weights(NamedTuple):
    """`features` is buckets x types. `transitions` is (types + 1) x types; its last row is from the outside label."""

    features: np.ndarray
    transitions: np.ndarray


class Batch(NamedTuple):
    """Candidate segments for a batch of sequences, with features and gold labels. Most are non-entities (label -1)."""

    sequence: np.ndarray
    start: np.ndarray
    length: np.ndarray
    features: np.ndarray
    truth: np.ndarray


def score_segments(weights: Weights, features: np.ndarray) -> np.ndarray:
    """Compute a candidates x types score matrix from a features x candidates matrix of bucket indices."""
    return sum(weights.features.take(feature, axis=0) for feature in features)


def compute_marginals(
    batch: Batch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get the marginal of each (candidate, type) pair and the expected transition counts."""
    num_positions = (batch.start + batch.length).max()
    max_length = batch.length.max()
    num_types = scores.shape[1]
    factors = np.zeros((num_positions, max_length, batch.sequence.max() + 1, num_types))
    segment_factors = np.exp(
        np.minimum(scores, batch.length[:, None] * _MAX_LOG_PRODUCT / num_positions),
        dtype=float,
    )
    factors[batch.start, batch.length - 1, batch.sequence] = segment_factors
    transition_factors = np.exp(transitions, dtype=float)

    forward = np.zeros((num_positions + max_length, factors.shape[2], num_types + 1))
    forward[0, :, num_types] = 1
    for pos in range(num_positions):
        forward[pos + 1, :, num_types] = forward[pos].sum(axis=1)
        forward[pos + 1 : pos + 1 + max_length, :, :num_types] += factors[pos] * (
            forward[pos] @ transition_factors
        )

    backward = np.ones_like(forward)
    entity_backward = np.empty((num_positions, factors.shape[2], num_types))
    for pos in reversed(range(num_positions)):
        entity_backward[pos] = (
            factors[pos] * backward[pos + 1 : pos + 1 + max_length, :, :num_types]
        ).sum(axis=0)
        backward[pos] = (
            entity_backward[pos] @ transition_factors.T
            + backward[pos + 1, :, num_types:]
        )

    normalized_forward = forward[:num_positions] / backward[0, :, num_types:]
    backward_at_end = backward[batch.start + batch.length, batch.sequence, :num_types]
    marginals = (
        (normalized_forward @ transition_factors)[batch.start, batch.sequence]
        * segment_factors
        * backward_at_end
    )
    return (
        marginals,
        np.einsum("psa,psb->ab", normalized_forward, entity_backward)
        * transition_factors,
    )


def _count_gold_transitions(batch: Batch, num_types: int) -> np.ndarray:
    entities = np.stack(
        [batch.sequence, batch.start, batch.length, batch.truth], axis=1
    )[batch.truth >= 0].tolist()
    label_by_end = {
        (sequence, start + length): label for sequence, start, length, label in entities
    }
    counts = np.zeros((num_types + 1, num_types))
    for sequence, start, _, label in entities:
        counts[label_by_end.get((sequence, start), num_types), label] += 1
    return counts


def train(
    batches: Sequence[Batch], num_types: int, epochs: int, learning_rate: float = 0.5
) -> Weights:
    """Maximize the likelihood of the gold segmentations with AdaGrad, updating only mispredicted segments' features."""
    weights = Weights(
        np.zeros((FEATURE_BUCKETS, num_types), np.float32),
        np.zeros((num_types + 1, num_types)),
    )
    squared_grad_sums = Weights(
        np.full_like(weights.features, 0.01), np.full_like(weights.transitions, 0.01)
    )
    for batch in list(batches) * epochs:
        errors, expected_counts = compute_marginals(
            batch, score_segments(weights, batch.features), weights.transitions
        )
        errors[batch.truth >= 0, batch.truth[batch.truth >= 0]] -= 1
        error_mask = np.abs(errors).max(axis=1) > _ERROR_TOLERANCE
        buckets, inverse_indices = np.unique(
            batch.features[:, error_mask], return_inverse=True
        )
        tiled_errors = np.tile(errors[error_mask], (len(batch.features), 1))
        grad = np.stack(
            [
                np.bincount(inverse_indices.ravel(), column, len(buckets))
                for column in tiled_errors.T
            ],
            axis=1,
        )
        squared_grad_sums.features[buckets] += grad**2
        weights.features[buckets] -= (
            learning_rate * grad / np.sqrt(squared_grad_sums.features[buckets])
        )

        grad = expected_counts - _count_gold_transitions(batch, num_types)
        squared_grad_sums.transitions[:] += grad**2
        weights.transitions[:] -= (
            learning_rate * grad / np.sqrt(squared_grad_sums.transitions)
        )
    return weights


def prune_candidates(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (candidate, type) indices that outscore outside tokens given best-case transitions.

    No other candidate can be on the best path.
    """
    max_transition_gain = transitions.max(axis=0) + np.maximum(
        transitions[:-1] - transitions[-1], 0
    ).max(axis=1)
    return np.nonzero(scores + max_transition_gain > 0)


def viterbi_decode(
    entities: Sequence[tuple], transitions: np.ndarray
) -> list[tuple[int, int, int]]:
    """Run Viterbi over (start, end, type, score) entities and return (start, end, type) for those on the best path."""
    entities_by_start = defaultdict(list)
    outside_label = len(transitions) - 1
    for entity in entities:
        entities_by_start[entity[0]].append(entity)
    # Each path stores its score and its last entity, with a backpointer to the previous one.
    paths_by_end: dict[int, dict[int, tuple]] = defaultdict(dict)
    best_path = (0.0, None)
    for pos in sorted({bound for entity in entities for bound in entity[:2]}):
        paths = {outside_label: best_path} | paths_by_end.pop(pos, {})
        for start, end, label, score in entities_by_start[pos]:
            prev_label = max(
                paths,
                key=lambda prev_label: paths[prev_label][0]
                + transitions[prev_label, label],
            )
            path_score = paths[prev_label][0] + transitions[prev_label, label] + score
            if path_score > paths_by_end[end].get(label, (-np.inf,))[0]:
                paths_by_end[end][label] = (
                    path_score,
                    ((start, end, label), paths[prev_label][1]),
                )
        best_path = max(paths.values(), key=lambda path: path[0])
    decoded, backpointer = [], best_path[1]
    while backpointer:
        entity, backpointer = backpointer
        decoded.append(entity)
    return decoded[::-1]
