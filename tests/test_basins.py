"""Tests for the basin-based spanning tree, which must be exact and keep shuffle volume low."""

import numpy as np
import pytest
from threadloom.functions.boxes import Balls, ball_order


def clusters_in_noise(rng, num_clusters, cluster_size, num_noise_points):
    clusters = [
        rng.normal(centre, 0.1, (cluster_size, 5))
        for centre in rng.uniform(0, 10, (num_clusters, 5))
    ]
    return np.vstack([*clusters, rng.uniform(0, 10, (num_noise_points, 5))])


@pytest.mark.parametrize("size", [1, 32, 333])
def test_radius_search_includes_boundary_pairs(size):
    rng = np.random.default_rng(size)
    points, query_vectors = (
        rng.integers(0, 9, (num_rows, 3)) / 10 + 1e6 for num_rows in (size, 50)
    )
    points = points[ball_order(points, np.ones(size))]
    distances = np.linalg.norm(query_vectors[:, None] - points, axis=2)
    search_radii = np.sort(distances)[:, size // 10]
    actual_pairs = {
        pair
        for batch in Balls.around(points).pairs_within(query_vectors, search_radii)
        for pair in zip(*batch)
    }
    assert actual_pairs >= set(zip(*np.nonzero(distances <= search_radii[:, None])))
    assert actual_pairs <= set(
        zip(*np.nonzero(distances <= search_radii[:, None] + 1e-6))
    )
