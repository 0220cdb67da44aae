"""Sparse linear classifiers trained with follow-the-regularised-leader (FTRL-proximal).

Every coordinate has its own learning rate, and the elastic-net penalty leaves
most weights at exactly zero, so a trained model is small enough to send to every
task whatever the number of hashed features.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np


class Example(NamedTuple):
    """Distinct features of one document, their values and its target per class."""

    features: np.ndarray
    values: np.ndarray
    target: np.ndarray


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -60, 60)))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(examples: Sequence[Example], n_features: int, link: Callable[[np.ndarray], np.ndarray],
          epochs: int, alpha: float, l1: float, l2: float, beta: float = 1.0, seed: int = 7) -> np.ndarray:
    """Weights (features x classes) after ``epochs`` passes in seeded random order."""
    classes = len(examples[0].target) if examples else 1
    pull, squares = np.zeros((2, n_features, classes))
    order = np.random.default_rng(seed)

    def weights(pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        rate = (beta + np.sqrt(squares)) / alpha + l2
        return -np.sign(pull) * np.maximum(np.abs(pull) - l1, 0) / rate

    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            at, values, target = examples[i]
            z, n = pull[at], squares[at]
            w = weights(z, n)
            slope = values[:, None] * (link(values @ w) - target)
            grown = n + slope * slope
            pull[at] = z + slope - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[at] = grown
    return weights(pull, squares)
