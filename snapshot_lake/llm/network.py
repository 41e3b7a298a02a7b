"""A two-layer binary classifier with temperature scaling (Guo et al., 2017), and its Adam optimiser."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

_CALIBRATION_ONE_IN = 5
_BATCH_SIZE = 128
_CLIP = 6.0


class Adam:
    """Adam optimiser that updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = 0
        self._moments = [
            (np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for param, gradient, (first_moment, second_moment) in zip(
            self._parameters, gradients, self._moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardize(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.centre) / self.scale, -_CLIP, _CLIP)

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.maximum(
            self.standardize(features) @ self.hidden_weights + self.hidden_bias, 0
        )
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    n_hidden: int = 32,
    steps: int = 1500,
    weight_decay: float = 1e-3,
    seed: int = 0,
) -> Network:
    """Train the weights on 80% of the rows and calibrate the temperature on the held-out 20%.

    If fewer than two classes are present, return a constant model that predicts the smoothed positive rate.
    """
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    prior = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
    if len(np.unique(labels)) < 2:
        return Network(
            np.zeros(n_features),
            np.ones(n_features),
            np.zeros((n_features, 1)),
            np.zeros(1),
            np.zeros(1),
            prior,
        )

    is_holdout = np.arange(len(labels)) % _CALIBRATION_ONE_IN == _CALIBRATION_ONE_IN - 1
    weights = [
        rng.normal(0, n_features**-0.5, (n_features, n_hidden)),
        np.zeros(n_hidden),
        rng.normal(0, 0.1, n_hidden),
        prior,
    ]
    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, *weights)
    inputs = network.standardize(features[~is_holdout])
    targets = labels[~is_holdout]
    optimiser = Adam(weights, rate=3e-3)
    for _ in range(steps):
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        hidden = np.maximum(
            inputs[batch] @ network.hidden_weights + network.hidden_bias, 0
        )
        grad_logits = (
            sigmoid(hidden @ network.output_weights + network.output_bias)
            - targets[batch]
        ) / _BATCH_SIZE
        grad_hidden = np.outer(grad_logits, network.output_weights) * (hidden > 0)
        optimiser.step(
            [
                inputs[batch].T @ grad_hidden + weight_decay * network.hidden_weights,
                grad_hidden.sum(axis=0),
                hidden.T @ grad_logits + weight_decay * network.output_weights,
                grad_logits.sum(keepdims=True),
            ]
        )
    return replace(
        network,
        temperature=fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        ),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss by grid search.

    Targets are smoothed as in Platt scaling, so a perfectly classified sample does not drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    positives = labels.sum()
    targets = labels * (positives + 1) / (positives + 2) + (1 - labels) / (
        len(labels) - positives + 2
    )
    candidates = np.geomspace(0.1, 10, 201)
    losses = [
        np.sum(np.logaddexp(0, logits / value) - targets * logits / value)
        for value in candidates
    ]
    return float(candidates[np.argmin(losses)])
