"""Executor-side helpers that prune neighbor search candidates using bounding boxes and bounding balls."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from threadloom.functions.matrices import row_chunks, squared_distances, true_entries

# Maximum number of query vectors that share a candidate list.
GROUP_ROWS = 96

# Number of points per bounding ball.
BALL_ROWS = 32

# Widens a search radius enough to absorb floating-point error.
TOLERANCE_FACTOR = 1 + 1e-9

_MATMUL_SPEEDUP = 10


@dataclass(frozen=True)
class Balls:
    """Bounding balls (``centres`` and ``radii``), one per block of :data:`BALL_ROWS` consecutive ``points``."""

    points: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray) -> Balls:
        starts = np.arange(0, len(points), BALL_ROWS)
        centres = (
            np.minimum.reduceat(points, starts) / 2
            + np.maximum.reduceat(points, starts) / 2
        )
        distances = np.linalg.norm(
            points - centres[np.arange(len(points)) // BALL_ROWS], axis=1
        )
        return cls(points, centres, np.maximum.reduceat(distances, starts))

    def reached(self, queries: np.ndarray, search_radii: np.ndarray) -> np.ndarray:
        """Return the indices of all points in balls that overlap any query's search radius."""
        return self._rows_of(
            np.any(
                [
                    overlaps.any(axis=0)
                    for _, overlaps in self._touched(queries, search_radii)
                ],
                axis=0,
            )
        )

    def contacts(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of queries whose search radius overlaps a ball, and the indices of those balls."""
        query_mask = np.zeros(len(queries), bool)
        ball_mask = np.zeros(len(self.radii), bool)
        for batch, overlaps in self._touched(queries, search_radii):
            query_mask[batch] = overlaps.any(axis=1)
            ball_mask |= overlaps.any(axis=0)
        return np.flatnonzero(query_mask), np.flatnonzero(ball_mask)

    def pairs_within(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, point) index pairs within the search radius in bounded chunks, each sorted by query index."""
        num_points, num_dims = self.points.shape
        blocks = np.resize(self.points, (len(self.radii), BALL_ROWS * num_dims))
        for batch, overlaps in self._touched(queries, search_radii):
            # For balls that overlap many queries, matrix multiplication is cheaper than checking each pair.
            use_matmul = np.count_nonzero(overlaps, axis=0) * _MATMUL_SPEEDUP > len(
                overlaps
            )
            if len(candidates := self._rows_of(use_matmul)):
                for chunk, sq_dists, error in squared_distances(
                    queries[batch], self.points.take(candidates, axis=0)
                ):
                    query_idx, point_idx = true_entries(
                        sq_dists
                        <= search_radii[batch][chunk, None] ** 2 * TOLERANCE_FACTOR
                        + error
                    )
                    if len(query_idx):
                        yield query_idx + batch.start + chunk.start, candidates[
                            point_idx
                        ]
            pair_queries, pair_balls = true_entries(overlaps & ~use_matmul)
            for chunk in row_chunks(len(pair_balls), 2 * blocks.shape[1]):
                query_idx = pair_queries[chunk] + batch.start
                ball_idx = pair_balls[chunk]
                diffs = blocks.take(ball_idx, axis=0).reshape(-1, num_dims)
                diffs -= queries.take(query_idx, axis=0).repeat(BALL_ROWS, axis=0)
                sq_dists = (np.square(diffs, out=diffs) @ np.ones(num_dims)).reshape(
                    -1, BALL_ROWS
                )
                pair_idx, offsets = np.divmod(
                    np.flatnonzero(
                        sq_dists
                        <= search_radii[query_idx, None] ** 2 * TOLERANCE_FACTOR
                    ),
                    BALL_ROWS,
                )
                point_idx = ball_idx[pair_idx] * BALL_ROWS + offsets
                if (in_bounds := point_idx < num_points).any():
                    yield query_idx[pair_idx[in_bounds]], point_idx[in_bounds]

    def _rows_of(self, ball_mask: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.repeat(ball_mask, BALL_ROWS)[: len(self.points)])

    def _touched(
        self, queries: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[slice, np.ndarray]]:
        for batch, sq_dists, error in squared_distances(queries, self.centres):
            sq_dists -= error
            radius_sums = (
                search_radii[batch, None] * TOLERANCE_FACTOR
                + self.radii * TOLERANCE_FACTOR
            )
            yield batch, sq_dists <= np.square(radius_sums, out=radius_sums)


def ball_order(vectors: np.ndarray, radii: np.ndarray) -> np.ndarray:
    """Return an ordering that keeps :class:`Balls` small, separating outliers (large ``radii``) from dense regions."""
    keys = _split_keys(vectors, 8 * radii)
    stack = [np.arange(len(vectors))]
    leaves = []
    while stack:
        indices = stack.pop()
        if len(indices) > BALL_ROWS:
            stack += reversed(_split_on_widest_axis(keys, indices, BALL_ROWS))
        else:
            leaves.append(indices)
    return np.concatenate(leaves)


def iter_candidate_groups(
    queries: np.ndarray,
    radii: np.ndarray,
    points: np.ndarray,
    reach: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group queries by position and radius, and yield each group's indices with its sorted candidate point indices.

    A group's search radius is its largest radius, or the per-point value of ``reach(query_idx, candidates)`` if given.
    Either may shrink during iteration.
    """
    keys = _split_keys(queries, 4 * radii)
    stack = [
        (
            np.arange(len(queries)),
            np.arange(len(points)),
            np.ascontiguousarray(points.T),
        )
    ]
    while stack:
        query_idx, candidates, points_t = stack.pop()
        nearby_idx = _points_near_bounding_box(
            points_t,
            queries[query_idx],
            reach(query_idx, candidates) if reach else radii[query_idx].max(),
        )
        if len(nearby_idx) and len(query_idx) <= GROUP_ROWS:
            yield query_idx, candidates[nearby_idx]
        elif len(nearby_idx):
            candidates, points_t = candidates[nearby_idx], points_t.take(
                nearby_idx, axis=1
            )
            stack += [
                (half, candidates, points_t)
                for half in _split_on_widest_axis(keys, query_idx)
            ]


def knn_radius_bounds(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return per-vector upper bounds on the radius containing ``count`` vectors, or infinity if there are fewer."""
    radii = np.full(len(vectors), np.inf)
    stack = [np.arange(len(vectors))] if len(vectors) >= count else []
    while stack:
        indices = stack.pop()
        if len(indices) > max(8 * count, 1024):
            stack += _split_on_widest_axis(vectors, indices)
            continue
        for chunk, sq_dists, error in squared_distances(
            vectors[indices], vectors[indices]
        ):
            sq_dists.partition(count - 1, axis=1)
            radii[indices[chunk]] = (
                np.sqrt(sq_dists[:, count - 1] + 2 * error[:, 0]) * TOLERANCE_FACTOR
            )
    return radii


def _points_near_bounding_box(
    points_t: np.ndarray, queries: np.ndarray, reach: np.ndarray | float
) -> np.ndarray:
    """Return the indices of points (columns of ``points_t``) within ``reach`` of the queries' bounding box."""
    diffs = np.maximum(points_t, queries.min(axis=0)[:, None])
    np.minimum(diffs, queries.max(axis=0)[:, None], out=diffs)
    diffs -= points_t
    return np.flatnonzero(
        np.einsum("ij,ij->j", diffs, diffs) <= reach * np.abs(reach) * TOLERANCE_FACTOR
    )


def _split_keys(vectors: np.ndarray, radii: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.where(radii < np.inf, radii, 0)])


def _split_on_widest_axis(
    keys: np.ndarray, indices: np.ndarray, block_size: int = 1
) -> list[np.ndarray]:
    """Split ``indices`` in two at a multiple of ``block_size``, along the axis with the largest key range."""
    keys_t = np.ascontiguousarray(keys.take(indices, axis=0).T)
    split_at = -(-len(indices) // (2 * block_size)) * block_size
    partitioned = indices[
        np.argpartition(keys_t[np.ptp(keys_t, axis=1).argmax()], split_at)
    ]
    return [partitioned[:split_at], partitioned[split_at:]]
