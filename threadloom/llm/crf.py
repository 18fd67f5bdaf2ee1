"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Training chains are split into segments of this length so that forward-backward can be vectorized across them.
_SEGMENT_LENGTH = 48


class Chain(NamedTuple):
    """An input sequence: the feature names at each position, and whether it is ``joined`` to the previous position."""

    features: Sequence[Sequence[str]]
    joined: Sequence[bool]


@dataclass(frozen=True)
class ChainModel:
    weights: dict[str, float]
    """Emission weight of each feature for the positive label."""
    transitions: list[list[list[float]]]
    """Transition scores, indexed by ``[joined][previous label][label]``."""

    @classmethod
    def fit(
        cls,
        examples: Sequence[tuple[Chain, Sequence[bool]]],
        penalty: float = 0.3,
        steps: int = 150,
    ) -> ChainModel:
        """Maximise the conditional log-likelihood of the labels with an L2 ``penalty``, using full-batch Adam."""
        data = _TrainingData(examples)
        params, grad_avg, grad_sq_avg = np.zeros((3, len(data.names) + 8))
        for step in range(1, steps + 1):
            gradient = data.gradient(params) - penalty * params
            grad_avg = 0.9 * grad_avg + 0.1 * gradient
            grad_sq_avg = 0.9 * grad_sq_avg + 0.1 * gradient**2
            params += (
                0.3
                * (1 - step / (steps + 1))
                * grad_avg
                / (np.sqrt(grad_sq_avg) + 1e-8)
            )
        return cls(
            dict(zip(data.names, params[:-8].tolist())),
            params[-8:].reshape(2, 2, 2).tolist(),
        )

    def decode(self, chain: Chain) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to False; unknown features are ignored."""
        scores, backpointers = (0.0, 0.0), []
        for features, joined in zip(*chain):
            transitions = (
                self.transitions[joined] if backpointers else ((0.0, 0.0), (0.0, 0.0))
            )
            prev = [
                scores[1] + transitions[1][label] > scores[0] + transitions[0][label]
                for label in (0, 1)
            ]
            emission = sum([self.weights.get(name, 0.0) for name in features])
            scores = (
                scores[prev[0]] + transitions[prev[0]][0],
                scores[prev[1]] + transitions[prev[1]][1] + emission,
            )
            backpointers.append(prev)
        label, labels = scores[1] > scores[0], []
        for prev in reversed(backpointers):
            labels.append(label)
            label = prev[label]
        return labels[::-1]


class _TrainingData:
    """Labelled chains stored as right-padded matrices with one segment per row."""

    def __init__(self, examples: Sequence[tuple[Chain, Sequence[bool]]]) -> None:
        feature_ids: dict[str, int] = {}
        cells, entries = [], []
        for chain, labels in examples:
            for features, joined, label in zip(*chain, labels, strict=True):
                entries += [
                    (len(cells), feature_ids.setdefault(name, len(feature_ids)))
                    for name in features
                ]
                cells.append((True, joined, label))
            cells += [(False, False, False)] * (-len(cells) % _SEGMENT_LENGTH)
        self.names = list(feature_ids)
        self._real, self._joined, self._labels = (
            np.array(cells, np.int64).reshape(-1, _SEGMENT_LENGTH, 3).transpose(2, 0, 1)
        )
        self._cell, self._feature = np.array(entries, np.int64).reshape(-1, 2).T

    def gradient(self, params: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature and transition counts, using the scaled forward-backward algorithm."""
        shape = self._real.shape
        scores = np.bincount(
            self._cell, params[self._feature], self._real.size
        ).reshape(shape)
        emissions = np.exp(np.stack([np.zeros(shape), scores], axis=-1))
        has_prev = (self._real * (np.arange(_SEGMENT_LENGTH) > 0)).astype(bool)
        factors = (
            np.exp(
                params[-8:].reshape(2, 2, 2)[self._joined] * has_prev[..., None, None]
            )
            * emissions[..., None, :]
        )

        forward, backward = np.ones((2, *shape, 2))
        for t in range(1, _SEGMENT_LENGTH):
            forward[:, t] = _normalize(
                np.einsum("pi,pij->pj", forward[:, t - 1], factors[:, t - 1]), -1
            )
            backward[:, -t - 1] = _normalize(
                np.einsum("pij,pj->pi", factors[:, -t], backward[:, -t]), -1
            )
        pair_marginals = _normalize(
            forward[..., None] * factors * backward[..., None, :], (-2, -1)
        )

        residuals = (self._labels - pair_marginals[..., 1].sum(axis=-1)).ravel()
        transition_ids = (
            4 * self._joined + 2 * np.roll(self._labels, 1, axis=1) + self._labels
        )
        expected = np.ravel(
            [
                pair_marginals[has_prev & (self._joined == joined)].sum(axis=0)
                for joined in (0, 1)
            ]
        )
        feature_gradient = np.bincount(
            self._feature, residuals[self._cell], len(self.names)
        )
        return np.concatenate(
            [
                feature_gradient,
                np.bincount(transition_ids[has_prev], minlength=8) - expected,
            ]
        )


def _normalize(weights: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
