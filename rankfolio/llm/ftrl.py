"""Sparse multinomial logistic regression trained with follow-the-regularised-leader, plus temperature scaling.

The optimizer is FTRL-Proximal with per-coordinate learning rates (McMahan et al., "Ad Click Prediction: a View from
the Trenches", 2013). L1 regularisation leaves most weights at exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_TEMPERATURES = np.geomspace(0.02, 50, 321)


class Example(NamedTuple):
    """A labelled sparse vector: distinct feature indices, their values and a class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters: learning rate, elastic-net penalties, number of epochs and shuffle seed.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    seed: int = 0


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def fit_weights(
    examples: Sequence[Example],
    n_features: int,
    n_classes: int,
    params: FtrlParams = FtrlParams(),
) -> np.ndarray:
    """Fit a weight matrix of shape ``(n_features, n_classes)`` with FTRL-Proximal."""
    z_accumulators = np.zeros((n_features, n_classes), np.float32)
    gradient_norms = np.zeros_like(z_accumulators)

    def compute_weights(z: np.ndarray, norm: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -params.l1, params.l1)
        return -soft_thresholded / ((params.beta + norm) / params.alpha + params.l2)

    rng = np.random.default_rng(params.seed)
    for _ in range(params.epochs):
        for index in rng.permutation(len(examples)):
            features, values, label = examples[index]
            z, norm = z_accumulators[features], gradient_norms[features]
            weights = compute_weights(z, norm)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradients = np.outer(values, errors)
            gradient_norms[features] = new_norm = np.sqrt(norm**2 + gradients**2)
            z_accumulators[features] = (
                z + gradients - (new_norm - norm) / params.alpha * weights
            )
    return compute_weights(z_accumulators, gradient_norms)


def fit_temperature(examples: Sequence[Example], weights: np.ndarray) -> float:
    """Grid-search the softmax temperature that minimizes cross-entropy on held-out examples.

    Labels are smoothed with a pseudocount of one per class; otherwise a perfectly classified sample would drive the
    temperature to zero. Returns 1 if there are no examples.
    """
    if not examples:
        return 1.0
    logits = np.stack(
        [example.values @ weights[example.features] for example in examples]
    )
    targets = np.ones_like(logits)
    targets[np.arange(len(examples)), [example.label for example in examples]] += len(
        examples
    )
    return float(
        max(
            _TEMPERATURES,
            key=lambda temperature: (targets * log_softmax(logits / temperature)).sum(),
        )
    )
