"""A batched linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are sorted by descending length and packed in time-major order. The tokens at time step t then form one
contiguous slice, and their predecessors are a prefix of the slice for step t - 1. Viterbi and forward-backward
therefore loop only over time steps, with no padding or truncation.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rankfolio.llm.batches import sizes_to_offsets


class Sequences(NamedTuple):
    """A batch of sequences: ``features`` holds feature ids by (template, token), ``bounds`` the sequence offsets."""

    features: np.ndarray
    bounds: np.ndarray


class _Lattice:
    """The packed, time-major layout of a batch.

    ``tokens`` holds the token indices in packed order, ``first`` is the slice for the first time step, and ``links``
    holds the aligned (previous, current) slices for each later step.
    """

    def __init__(self, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=2))[:-1]
        step_offsets = sizes_to_offsets(batch_sizes)
        time_steps = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_starts = offsets[np.argsort(-lengths, kind="stable")]
        self.tokens = (
            sequence_starts[np.arange(step_offsets[-1]) - step_offsets[time_steps]]
            + time_steps
        )
        self.first = slice(0, step_offsets[1])
        self.links = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, (start, end) in zip(
                step_offsets.tolist(), pairwise(step_offsets[1:].tolist())
            )
        ]


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature weights, transition scores and start scores. A score of ``-inf`` means disallowed."""

    weights: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        scores = np.zeros((features.shape[1], len(self.initial)), self.weights.dtype)
        for feature_ids in features:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def decode(self, batch: Sequences) -> np.ndarray:
        """Return each token's tag on the Viterbi path. Ties resolve to the lower tag during backtracking."""
        lattice = _Lattice(batch.bounds)
        scores = self.emissions(batch.features).take(lattice.tokens, axis=0).T.copy()
        scores[:, lattice.first] += self.initial[:, None]
        transitions = self.transitions[:, :, None]
        for prev, curr in lattice.links:
            # Only relative scores matter, so subtract the max to preserve precision on very long sequences.
            prev_scores = scores[:, prev] - scores[:, prev].max(axis=0)
            scores[:, curr] += (prev_scores[:, None, :] + transitions).max(axis=0)
        # Recomputing the best predecessor of the chosen tag is cheaper than storing backpointers for every tag.
        for prev, curr in reversed(lattice.links):
            scores[:, prev] += self.transitions[:, scores[:, curr].argmax(axis=0)]
        tags = np.empty(len(lattice.tokens), np.int64)
        tags[lattice.tokens] = scores.argmax(axis=0)
        return tags


class TaggedBatch:
    """A batch of sequences with ground-truth tags. ``rows`` holds the distinct feature ids in the batch."""

    def __init__(self, batch: Sequences, tags: np.ndarray) -> None:
        self._lattice = _Lattice(batch.bounds)
        self._features, self._tags = (
            batch.features[:, self._lattice.tokens],
            tags[self._lattice.tokens],
        )
        feature_order = np.argsort(self._features, axis=None, kind="stable")
        self.rows, self._row_starts = np.unique(
            self._features.ravel()[feature_order], return_index=True
        )
        self._cells_by_feature = feature_order % len(tags)

    def gradient(self, model: Crf) -> Crf:
        """Compute the negative log-likelihood gradient by forward-backward. Weight gradients cover only ``rows``."""
        first_step = self._lattice.first
        links = self._lattice.links
        tags = self._tags
        scores = model.emissions(self._features)
        scores[first_step] += model.initial
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(model.transitions)

        forward = exp_scores / exp_scores.sum(axis=1, keepdims=True)
        scale = np.ones((len(exp_scores), 1))
        for prev, curr in links:
            unscaled = forward[prev] @ exp_transitions * exp_scores[curr]
            scale[curr] = unscaled.sum(axis=1, keepdims=True)
            forward[curr] = unscaled / scale[curr]

        backward = np.ones_like(exp_scores)
        transition_grad = np.zeros_like(exp_transitions)
        for prev, curr in reversed(links):
            weighted_backward = exp_scores[curr] * backward[curr] / scale[curr]
            backward[prev] = weighted_backward @ exp_transitions.T
            transition_grad += forward[prev].T @ weighted_backward * exp_transitions
            np.subtract.at(transition_grad, (tags[prev], tags[curr]), 1)

        emission_grad = forward * backward
        emission_grad[np.arange(len(tags)), tags] -= 1
        weight_grad = np.add.reduceat(
            emission_grad[self._cells_by_feature], self._row_starts
        )
        return Crf(weight_grad, transition_grad, emission_grad[first_step].sum(axis=0))


@dataclass(frozen=True)
class CrfTrainingParams:
    """Settings for deterministic maximum-likelihood training with AdaGrad. ``l2`` penalizes each batch's features."""

    epochs: int = 8
    learning_rate: float = 0.3
    l2: float = 0.002
    seed: int = 0

    def fit(
        self,
        batches: list[TaggedBatch],
        n_features: int,
        transition_mask: np.ndarray,
        start_mask: np.ndarray,
    ) -> Crf:
        """Fit a CRF where tag j can follow tag i only if ``transition_mask[i, j]``, and start only if ``start_mask[j]``."""
        constraint_scores = [
            np.where(allowed, 0.0, -np.inf) for allowed in (transition_mask, start_mask)
        ]
        params = [np.zeros((n_features, len(start_mask))), *constraint_scores]
        model = Crf(*params)
        grad_sq_sums = [np.zeros(param.shape) for param in params]
        rng = np.random.default_rng(self.seed)
        for _ in range(self.epochs):
            for batch in (batches[index] for index in rng.permutation(len(batches))):
                gradient = batch.gradient(model)
                grads = (
                    gradient.weights + self.l2 * model.weights[batch.rows],
                    gradient.transitions,
                    gradient.initial,
                )
                for param, grad_sq_sum, grad, rows in zip(
                    params, grad_sq_sums, grads, (batch.rows, ..., ...)
                ):
                    grad_sq_sum[rows] += grad**2
                    param[rows] -= (
                        self.learning_rate * grad / np.sqrt(grad_sq_sum[rows] + 1)
                    )
        return Crf(*(param.astype(np.float32) for param in params))
