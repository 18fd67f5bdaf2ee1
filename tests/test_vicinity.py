"""Tests that core distances computed from a cell's neighborhood are exact."""

import numpy as np
import pytest
from threadloom.functions.boxes import Balls, ball_order
from threadloom.functions.vicinity import Vicinity


def make_full_vicinity(points):
    balls = Balls.around(points[ball_order(points, np.ones(len(points)))])
    return Vicinity.of(balls, np.arange(len(balls.radii)))


@pytest.mark.parametrize("count", [1, 32, 75, 600])
@pytest.mark.parametrize("bounded", [False, True])
def test_knn_distances_are_exact_across_cells_with_ties_and_outlier(count, bounded):
    rng = np.random.default_rng(count)
    points, queries = (
        rng.integers(0, 9, (num_rows, 3)) / 10 + 1e6 for num_rows in (500, 70)
    )
    points[7] = -1e9
    vicinity = Vicinity.joined(
        [make_full_vicinity(cell) for cell in np.split(points, [1, 33, 200])]
    )
    expected = np.sort(np.linalg.norm(queries[:, None] - points, axis=2))
    expected = np.pad(expected, ((0, 0), (0, count)), constant_values=np.inf)[:, :count]
    search_radii = expected[:, -1] if bounded else np.full(len(queries), np.inf)
    actual = vicinity.lower_distances(
        queries, search_radii, np.full((len(queries), count), np.inf)
    )
    np.testing.assert_allclose(np.sort(actual), expected, rtol=1e-14)
