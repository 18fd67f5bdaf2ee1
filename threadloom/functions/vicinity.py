"""Batched nearest-neighbor search over the bounding balls that a task collects from multiple cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from threadloom.functions.boxes import BALL_ROWS, TOLERANCE_FACTOR, Balls, ball_order
from threadloom.functions.matrices import (
    pair_distances,
    squared_distances,
    true_entries,
)

# Computing one pair's distance directly costs as much as ranking this many matrix entries.
_PAIR_COST = 32

# Larger than any squared distance, but small enough not to overflow in a matrix product.
_SENTINEL_DISTANCE = np.finfo(np.float64).max / 8


@dataclass(frozen=True)
class Vicinity:
    """Candidate points in fixed-size ``balls``. The ``real`` mask is false for padding in a cell's last ball."""

    balls: Balls
    real: np.ndarray

    @classmethod
    def of(cls, balls: Balls, ball_ids: np.ndarray) -> Vicinity:
        """Build a vicinity from the selected balls of one cell."""
        rows = _rows_of(ball_ids)
        subset = Balls(
            balls.points.take(rows, axis=0, mode="clip"),
            balls.centres[ball_ids],
            balls.radii[ball_ids],
        )
        return cls(subset, rows < len(balls.points))

    @classmethod
    def joined(cls, parts: Sequence[Vicinity]) -> Vicinity:
        balls = Balls(
            *map(np.concatenate, zip(*(vars(part.balls).values() for part in parts)))
        )
        return cls(balls, np.concatenate([part.real for part in parts]))

    def lower_distances(
        self, vectors: np.ndarray, search_radii: np.ndarray, distances: np.ndarray
    ) -> np.ndarray:
        """Update each vector's k smallest ``distances`` (largest last) in place with points in its search radius."""
        count = distances.shape[1]
        for rows, ball_ids, partial_dists, cutoffs, error in self._blocks(
            vectors, search_radii, count
        ):
            mask = partial_dists <= cutoffs
            if (np.count_nonzero(mask) - count * len(rows)) * _PAIR_COST > mask.size:
                mask &= (
                    partial_dists
                    <= np.partition(partial_dists, count - 1, axis=1)[
                        :, count - 1, None
                    ]
                    + 2 * error
                )
            query_idx, point_idx = _listed_pairs(mask, ball_ids)
            n_candidates = np.bincount(query_idx, minlength=len(rows))
            is_new = np.arange(n_candidates.max()) < n_candidates[:, None]
            merged = np.hstack([distances[rows], np.full(is_new.shape, np.inf)])
            merged[:, count:][is_new] = pair_distances(
                vectors, rows[query_idx], self.balls.points, point_idx
            )
            merged.partition(count - 1, axis=1)
            distances[rows] = merged[:, :count]
        return distances

    def _blocks(
        self, vectors: np.ndarray, search_radii: np.ndarray, count: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Group query vectors by position and search radius, and yield each block's row indices and candidate balls.

        Each block also has partial distances (squared distance minus the query's squared norm), their cutoffs and
        their error bounds. The search radius is capped to cover just the nearest balls that hold ``count`` points.
        """
        balls = self.balls
        origin = vectors[0]
        n_dims = vectors.shape[1]
        point_terms = np.empty((len(balls.points), n_dims + 1))
        centred = np.subtract(balls.points, origin, out=point_terms[:, :n_dims])
        point_norms = np.einsum("ij,ij->i", centred, centred)
        point_terms[:, n_dims] = np.where(
            self.real, point_norms, 2 * _SENTINEL_DISTANCE
        )
        point_terms = point_terms.T.reshape(n_dims + 1, -1, BALL_ROWS).copy()
        full_radii = np.where(
            self.real[BALL_ROWS - 1 :: BALL_ROWS], balls.radii, np.inf
        )
        min_balls = -(-count // BALL_ROWS)

        order = ball_order(vectors, search_radii)
        centred = vectors[order] - origin
        search_radii = search_radii[order]
        query_norms = np.einsum("ij,ij->i", centred, centred)[:, None]
        errors = (
            8
            * (n_dims + 4)
            * np.finfo(np.float64).eps
            * (query_norms + point_norms.max())
        )
        query_terms = np.column_stack([-2 * centred, np.ones(len(order))])
        for chunk, squared, error in squared_distances(
            vectors[order], balls.centres, BALL_ROWS
        ):
            squared += error
            dists = np.sqrt(squared, out=squared)
            radius = search_radii[chunk, None]
            if min_balls <= len(full_radii):
                radius = np.minimum(
                    radius,
                    np.partition(dists + full_radii, min_balls - 1, axis=1)[
                        :, min_balls - 1, None
                    ]
                    * TOLERANCE_FACTOR,
                )
            dists -= balls.radii * TOLERANCE_FACTOR
            in_range = dists <= radius * TOLERANCE_FACTOR + np.sqrt(2 * error)
            cutoffs = np.minimum(
                radius**2 * TOLERANCE_FACTOR - query_norms[chunk] + errors[chunk],
                _SENTINEL_DISTANCE,
            )
            for start in range(0, len(in_range), BALL_ROWS):
                block = slice(start, start + BALL_ROWS)
                if len(ball_ids := np.flatnonzero(in_range[block].any(axis=0))):
                    partial_dists = query_terms[chunk][block] @ point_terms.take(
                        ball_ids, axis=1
                    ).reshape(n_dims + 1, -1)
                    yield order[chunk][block], ball_ids, partial_dists, cutoffs[
                        block
                    ], errors[chunk][block]


def _rows_of(ball_ids: np.ndarray) -> np.ndarray:
    return (ball_ids[:, None] * BALL_ROWS + np.arange(BALL_ROWS)).ravel()


def _listed_pairs(
    mask: np.ndarray, ball_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    query_idx, column_idx = true_entries(mask)
    return query_idx, _rows_of(ball_ids)[column_idx]
