"""A linear-chain conditional random field with binary labels.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). Each item in a sequence has named
features, whose weights add to the score of label 1, and a *joint*: an integer transition type that selects
the matrix of transition weights between the previous item and this one.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from sendledger.llm.batches import sizes_to_offsets


class FeatureSequence(NamedTuple):
    """The features and transition type (joint) of each item. The first item's transition type is ignored."""

    features: Sequence[Sequence[str]]
    joints: Sequence[int]


@dataclass(frozen=True)
class CrfModel:
    """Feature weights, and transition weights indexed as ``transitions[joint][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, sequence: FeatureSequence) -> list[int]:
        """Return the most likely labels using Viterbi decoding. Unknown features are ignored; ties resolve to 0."""
        score_0 = score_1 = 0.0
        backpointers = []
        for features, transition_type in zip(*sequence):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[transition_type] if backpointers else ((0, 0), (0, 0))
            )
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                score_0 + trans_01, score_1 + trans_11
            )
            score_1 += sum(filter(None, map(self.weights.get, features)))
        labels, label = [], score_1 > score_0
        for backpointer in reversed(backpointers):
            labels.append(int(label))
            label = backpointer[label]
        return labels[::-1]


def train_crf(
    sequences: Sequence[FeatureSequence],
    labels: Sequence[Sequence[int]],
    joints: int,
    l2_penalty: float = 1.0,
    n_steps: int = 150,
) -> CrfModel:
    """Train a CRF by maximizing the L2-regularized conditional log-likelihood with full-batch Adam."""
    # Pack items by position, longest sequence first, so one NumPy call advances every sequence by one item.
    order = sorted(range(len(sequences)), key=lambda index: -len(labels[index]))
    items = sorted(
        (position, rank)
        for rank, index in enumerate(order)
        for position in range(len(labels[index]))
    )
    position_offsets = sizes_to_offsets(
        np.bincount([position for position, _ in items])
    )
    features = [sequences[order[rank]].features[position] for position, rank in items]
    transition_types = np.array(
        [sequences[order[rank]].joints[position] for position, rank in items], int
    )
    targets = np.array([labels[order[rank]][position] for position, rank in items], int)

    feature_names, feature_ids = np.unique(
        [name for item_features in features for name in item_features],
        return_inverse=True,
    )
    item_ids = np.repeat(
        np.arange(len(items)), [len(item_features) for item_features in features]
    )
    curr_indices = np.array(
        [index for index, (position, _) in enumerate(items) if position], int
    )
    prev_indices = np.array(
        [position_offsets[position - 1] + rank for position, rank in items if position],
        int,
    )
    observed_transitions = np.zeros((joints, 2, 2))
    np.add.at(
        observed_transitions,
        (transition_types[curr_indices], targets[prev_indices], targets[curr_indices]),
        1,
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[: len(feature_names)]
        transitions = parameters[len(feature_names) :].reshape(joints, 2, 2)
        emission_scores = np.bincount(item_ids, weights[feature_ids], len(items))[
            :, None
        ] * np.array([0.0, 1.0])
        edge_scores = transitions[transition_types] + emission_scores[:, None, :]
        forward, backward = _forward_backward(
            emission_scores, edge_scores, position_offsets
        )
        log_beliefs = forward + backward
        log_z = np.logaddexp(log_beliefs[:, 0], log_beliefs[:, 1])
        log_edge_marginals = (
            forward[prev_indices, :, None]
            + (edge_scores + backward[:, None, :] - log_z[:, None, None])[curr_indices]
        )
        expected_transitions = np.stack(
            [
                np.exp(
                    log_edge_marginals[transition_types[curr_indices] == type_id]
                ).sum(0)
                for type_id in range(joints)
            ]
        )
        weight_gradient = np.bincount(
            feature_ids,
            (np.exp(log_beliefs[:, 1] - log_z) - targets)[item_ids],
            len(feature_names),
        )
        return (
            np.append(weight_gradient, expected_transitions - observed_transitions)
            + l2_penalty * parameters
        )

    parameters, first_moment, second_moment = np.zeros(
        (3, len(feature_names) + 4 * joints)
    )
    for step in range(1, n_steps + 1):
        gradient = compute_gradient(parameters)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters = parameters - 0.3 * (1 - step / n_steps) * first_moment / (
            np.sqrt(second_moment) + 1e-8
        )
    weights = dict(
        zip(feature_names.tolist(), parameters[: len(feature_names)].tolist())
    )
    return CrfModel(
        weights, parameters[len(feature_names) :].reshape(joints, 2, 2).tolist()
    )


def _forward_backward(
    emission_scores: np.ndarray, edge_scores: np.ndarray, position_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-space forward and backward scores for each item and label."""
    forward = emission_scores.copy()
    backward = np.zeros_like(emission_scores)
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, start), (_, end) in pairwise(pairwise(position_offsets))
    ]
    for previous, current in step_slices:
        path_scores = forward[previous, :, None] + edge_scores[current]
        forward[current] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
    for previous, current in reversed(step_slices):
        path_scores = edge_scores[current] + backward[current, None, :]
        backward[previous] = np.logaddexp(path_scores[:, :, 0], path_scores[:, :, 1])
    return forward, backward
