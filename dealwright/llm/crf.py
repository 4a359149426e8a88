"""A linear-chain conditional random field, vectorized across sequences.

See Lafferty, McCallum and Pereira, "Conditional Random Fields" (ICML 2001).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from dealwright.llm.batches import lengths_to_offsets, positions_in_rows

# Adam's learning rate and the decay rates of its first and second moments.
STEP, MEAN_DECAY, SQUARE_DECAY = 0.2, 0.8, 0.9


class SequencePacking:
    """A time-major token layout: every sequence's first token, then every second token, and so on.

    Sequences are sorted by descending length, so those active at each time step are a prefix of
    those at the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        time_steps = positions_in_rows(lengths)
        length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
        self.bounds = lengths_to_offsets(np.bincount(time_steps))
        self.place_of_token = self.bounds[time_steps] + np.repeat(length_ranks, lengths)
        self.token_at_place = np.empty_like(time_steps)
        self.token_at_place[self.place_of_token] = np.arange(len(time_steps))

    def moves(self) -> list[tuple[slice, slice]]:
        """Return aligned (previous, current) packed slices for each time step after the first."""
        step_bounds = pairwise(self.bounds.tolist())
        return [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, _), (start, end) in pairwise(step_bounds)
        ]


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with feature-by-label emission ``weights`` and label-to-label ``transitions``.

    Features are passed as one array per template, containing each token's feature index.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: Iterable[np.ndarray], lengths: np.ndarray) -> np.ndarray:
        """Return each token's label by Viterbi decoding. Ties go to the lower label."""
        packing = SequencePacking(lengths)
        step_slices = packing.moves()
        scores = self._label_scores(
            template[packing.token_at_place] for template in features
        )
        path_scores = np.ascontiguousarray(scores.T)
        transitions = self.transitions[:, :, None]
        for prev, curr in step_slices:
            path_scores[:, curr] += (path_scores[:, None, prev] + transitions).max(
                axis=0
            )
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(step_slices):
            labels[prev] = (
                path_scores[:, prev] + self.transitions[:, labels[curr]]
            ).argmax(axis=0)
        return labels[packing.place_of_token]

    def expectations(
        self, packed_features: Sequence[np.ndarray], packing: SequencePacking
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts by forward-backward."""
        scores = self._label_scores(packed_features).astype(np.float64)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions.astype(np.float64))
        step_slices = packing.moves()
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        for prev, curr in step_slices:
            forward[curr] = _normalize_rows(
                (forward[prev] @ exp_transitions) * emissions[curr]
            )
        pair_sums = np.zeros_like(exp_transitions)
        for prev, curr in reversed(step_slices):
            weighted_backward = backward[curr] * emissions[curr]
            prev_backward = weighted_backward @ exp_transitions.T
            normalizer = (forward[prev] * prev_backward).sum(axis=1, keepdims=True)
            pair_sums += (forward[prev] / normalizer).T @ weighted_backward
            backward[prev] = _normalize_rows(prev_backward)
        return _normalize_rows(forward * backward), pair_sums * exp_transitions

    def _label_scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        scores = 0
        for template in features:
            scores += self.weights.take(template, axis=0)
        return scores


def fit_crf(
    features: Iterable[np.ndarray],
    labels: np.ndarray,
    lengths: np.ndarray,
    shape: tuple[int, int],
    l2: float = 0.1,
    epochs: int = 50,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. ``shape`` is (features, labels)."""
    model = LinearChainCRF(
        np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32)
    )
    packing = SequencePacking(lengths)
    packed_features = [template[packing.token_at_place] for template in features]
    one_hot = np.eye(shape[1])[labels[packing.token_at_place]]
    observed_transitions = sum(
        one_hot[prev].T @ one_hot[curr] for prev, curr in packing.moves()
    )

    params = (model.weights, model.transitions)
    first_moments, second_moments = (
        [np.zeros(p.shape) for p in params] for _ in range(2)
    )
    for epoch in range(epochs):
        marginals, expected_transitions = model.expectations(packed_features, packing)
        label_gradients = [
            sum(np.bincount(template, errors, shape[0]) for template in packed_features)
            for errors in np.ascontiguousarray((marginals - one_hot).T)
        ]
        gradients = (
            np.stack(label_gradients, axis=1),
            expected_transitions - observed_transitions,
        )
        for param, gradient, m, v in zip(
            params, gradients, first_moments, second_moments
        ):
            gradient = gradient + l2 * param
            m += (1 - MEAN_DECAY) * (gradient - m)
            v += (1 - SQUARE_DECAY) * (gradient**2 - v)
            param -= STEP * min(1, 2 - 2 * epoch / epochs) * m / (np.sqrt(v) + 1e-8)
    return model


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
