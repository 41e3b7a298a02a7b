"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A labelling splits a token sequence into segments. Label 0 is "outside" and covers one token. Every other label covers
a candidate segment and is scored using segment-level features and the transition from the previous label.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from snapshot_lake.llm import arrays
from snapshot_lake.llm.network import Adam

Labelling = Mapping[tuple[int, int], int]

_BATCH_SIZE = 128


@dataclass(frozen=True)
class Lattice:
    """A sequence of ``length`` tokens, and the features of each candidate segment ``(start, end)``."""

    length: int
    segments: Mapping[tuple[int, int], Sequence[str]]


@dataclass(frozen=True)
class SemiCrf:
    features: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def segment_scores(self, features: Sequence[str]) -> np.ndarray:
        """Return a segment's score for each entity label (1 and above). Unknown features are ignored."""
        return self.weights[
            [self.features[name] for name in features if name in self.features]
        ].sum(axis=0)

    def decode(self, lattice: Lattice) -> dict[tuple[int, int], int]:
        """Return the entities in the highest-scoring labelling, decoding boundaries and labels jointly with Viterbi."""
        starts_by_end: list[list[int]] = [[] for _ in range(lattice.length + 1)]
        for start, end in lattice.segments:
            starts_by_end[end].append(start)
        steps = (
            {
                end - start: self.segment_scores(lattice.segments[start, end])
                for start in starts_by_end[end]
            }
            for end in range(1, lattice.length + 1)
        )
        return self.decode_steps(
            steps, max((end - start for start, end in lattice.segments), default=1)
        )

    def decode_steps(
        self, steps: Iterable[Mapping[int, np.ndarray]], max_length: int
    ) -> dict[tuple[int, int], int]:
        """Streaming version of ``decode``. Each step holds the scores of segments ending at that token, keyed by length.

        Scores are kept for the last ``max_length`` tokens (at most 255). Earlier tokens retain only their backpointers,
        which take two bytes per label.
        """
        n_labels = len(self.transitions)
        best_scores = np.array([0, *[-np.inf] * (n_labels - 1)])
        prefix_scores = deque(maxlen=max_length)
        segment_lengths = bytearray(n_labels)
        backpointers = bytearray()
        for segments in steps:
            transition_scores = best_scores[:, None] + self.transitions
            prefix_scores.append(transition_scores.max(axis=0))
            backpointers += transition_scores.argmax(axis=0).astype(np.uint8).tobytes()
            best_scores = np.full(n_labels, -np.inf)
            best_lengths = np.ones(n_labels, np.uint8)
            best_scores[0] = prefix_scores[-1][0]
            if segments:
                scores = np.array(
                    [
                        prefix_scores[-length][1:] + emissions
                        for length, emissions in segments.items()
                    ]
                )
                best_scores[1:], best_lengths[1:] = (
                    scores.max(axis=0),
                    np.array(list(segments))[scores.argmax(axis=0)],
                )
            segment_lengths += best_lengths.tobytes()

        entities = {}
        end = len(backpointers) // n_labels
        label = int(best_scores.argmax())
        while end:
            start = end - segment_lengths[end * n_labels + label]
            if label:
                entities[start, end] = label
            end = start
            label = backpointers[start * n_labels + label]
        return entities


def fit_semi_crf(
    examples: Sequence[tuple[Lattice, Labelling]],
    n_labels: int,
    epochs: int = 8,
    weight_decay: float = 1e-4,
) -> SemiCrf:
    """Fit a model by maximising the L2-regularised conditional likelihood. Labels range from 1 to ``n_labels``."""
    feature_names = sorted(
        {
            name
            for lattice, _ in examples
            for features in lattice.segments.values()
            for name in features
        }
    )
    model = SemiCrf(
        {name: i for i, name in enumerate(feature_names)},
        np.zeros((len(feature_names), n_labels)),
        np.zeros((n_labels + 1,) * 2),
    )
    batches = [
        Batch(model, examples[start : start + _BATCH_SIZE])
        for start in range(0, len(examples), _BATCH_SIZE)
    ]
    optimiser = Adam([model.weights, model.transitions], rate=0.1)
    for batch in batches * epochs:
        _, weight_grad, transition_grad = batch.loss(model)
        optimiser.step(
            [
                weight_grad + weight_decay * model.weights,
                transition_grad + weight_decay * model.transitions,
            ]
        )
    return model


class Batch:
    """A training batch stored as a single graph, with token boundaries as nodes and segments as arcs."""

    def __init__(
        self, model: SemiCrf, examples: Sequence[tuple[Lattice, Labelling]]
    ) -> None:
        self._nodes = arrays.lengths_to_offsets(
            [lattice.length + 1 for lattice, _ in examples]
        )
        self._gold_moves = np.zeros_like(model.transitions)
        arcs, arc_features = [], []
        for node_offset, (lattice, gold) in zip(self._nodes.tolist(), examples):
            for (start, end), feature_names in lattice.segments.items():
                arcs.append(
                    (node_offset + start, node_offset + end, gold.get((start, end), 0))
                )
                arc_features.append([model.features[name] for name in feature_names])
            end_by_start = {start: end for start, end in gold}
            position = 0
            prev_label = 0
            while position < lattice.length:
                end = end_by_start.get(position, position + 1)
                label = gold.get((position, end), 0)
                self._gold_moves[prev_label, label] += 1
                position, prev_label = end, label
        self._starts, self._ends, labels = np.array(arcs, int).reshape(-1, 3).T
        self._gold = np.eye(len(model.transitions))[labels][:, 1:]
        self._feature_offsets = arrays.lengths_to_offsets(
            [len(ids) for ids in arc_features]
        )
        self._feature_ids = np.array(
            [feature_id for ids in arc_features for feature_id in ids], int
        )

    def loss(self, model: SemiCrf) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the mean negative log-likelihood and its gradients using the forward-backward algorithm."""
        scores = np.add.reduceat(
            model.weights[self._feature_ids], self._feature_offsets[:-1]
        )
        example_ids = arrays.offsets_to_row_indices(self._nodes)
        node_positions = arrays.concat_ranges(0, np.diff(self._nodes))
        start_nodes = self._nodes[:-1]
        end_nodes = self._nodes[1:] - 1
        alpha_end, alpha_start, beta_start, beta_end = np.full(
            (4, len(node_positions), len(model.transitions)), -np.inf
        )
        alpha_end[start_nodes, 0] = 0
        for position in range(node_positions.max() + 1):
            nodes = np.flatnonzero(node_positions == position)
            arcs = np.flatnonzero(node_positions[self._ends] == position)
            if position:
                alpha_end[nodes, 0] = alpha_start[nodes - 1, 0]
            np.logaddexp.at(
                alpha_end[:, 1:],
                self._ends[arcs],
                alpha_start[self._starts[arcs], 1:] + scores[arcs],
            )
            alpha_start[nodes] = np.logaddexp.reduce(
                alpha_end[nodes, :, None] + model.transitions, axis=1
            )
        beta_end[end_nodes] = 0
        for position in range(node_positions.max() - 1, -1, -1):
            nodes = np.setdiff1d(np.flatnonzero(node_positions == position), end_nodes)
            arcs = np.flatnonzero(node_positions[self._starts] == position)
            beta_start[nodes, 0] = beta_end[nodes + 1, 0]
            np.logaddexp.at(
                beta_start[:, 1:],
                self._starts[arcs],
                scores[arcs] + beta_end[self._ends[arcs], 1:],
            )
            beta_end[nodes] = np.logaddexp.reduce(
                model.transitions + beta_start[nodes, None, :], axis=2
            )

        log_z = beta_end[start_nodes, 0]
        node_log_z = log_z[example_ids][:, None]
        marginals = np.exp(
            alpha_start[self._starts, 1:]
            + scores
            + beta_end[self._ends, 1:]
            - node_log_z[self._starts]
        )
        expected_transitions = np.exp(
            (alpha_end - node_log_z)[:, :, None]
            + model.transitions
            + beta_start[:, None, :]
        ).sum(axis=0)
        weight_grad = np.zeros_like(model.weights)
        np.add.at(
            weight_grad,
            self._feature_ids,
            (marginals - self._gold)[
                arrays.offsets_to_row_indices(self._feature_offsets)
            ],
        )
        gold_score = (scores * self._gold).sum() + (
            model.transitions * self._gold_moves
        ).sum()
        n_examples = len(start_nodes)
        return (
            (log_z.sum() - gold_score) / n_examples,
            weight_grad / n_examples,
            (expected_transitions - self._gold_moves) / n_examples,
        )
