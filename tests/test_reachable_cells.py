"""Tests that pruning cells by centroid distance never drops a cell within the search radius."""

import numpy as np
import pytest

from threadloom.operators.cells import (
    _pruned_lower_bounds,
    distance_lower_bounds,
    within_search_radius,
)


@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-6, 1e3), (1e6, 0)])
def test_pruning_skips_distant_cells_and_keeps_cells_within_radius(scale, offset):
    rng = np.random.default_rng(0)
    vectors, centres = (
        rng.integers(0, 30, (num_rows, 3)) * float(scale) + offset
        for num_rows in (500, 301)
    )
    cell_radii = rng.uniform(1, 9, len(centres)) * scale
    lower_bounds = distance_lower_bounds(vectors, centres, cell_radii)
    boundary_radii = np.sort(lower_bounds)[:, 3, None]
    for search_radii in (
        boundary_radii,
        np.where(rng.random(lower_bounds.shape) < 0.5, boundary_radii, -1.0),
        np.full_like(boundary_radii, np.inf),
    ):
        assert (
            within_search_radius(vectors, centres, cell_radii, search_radii)
            == (lower_bounds <= search_radii)
        ).all()
    assert (
        np.isfinite(
            _pruned_lower_bounds(vectors, centres, cell_radii, boundary_radii)
        ).mean()
        < 0.1
    )
