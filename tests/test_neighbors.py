import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    create_df,
    nums_and_matrix,
    read_table,
    measure_shuffle_bytes,
    collect_sorted,
    create_vector_df,
)
from threadloom import schemas
from threadloom.operators.cells import build_index
from threadloom.operators.copies import deduplicate_vectors
from threadloom.operators.neighbors import explode_neighbors, find_nearest_neighbors

POINTS_SCHEMA = "num bigint, vector array<double>"


def make_edge_case_vectors(count):
    """Return IDs and vectors on a coarse grid far from the origin. Many distances tie, and a third of the vectors are identical."""
    rng = np.random.default_rng(count)
    vectors = rng.integers(0, 5, (count, 6)) / 4 + 1000
    vectors[::3] = 1000.5
    return np.arange(count) * 7 - 20, vectors


def assert_exact_neighbors(edges_df, nums, vectors, count):
    neighbor_indices, distances = brute_force.nearest_neighbors(vectors, count)
    actual = collect_sorted(edges_df)
    assert [edge[:3] for edge in actual] == [
        (num, rank, nums[index])
        for num, neighbors in zip(nums, neighbor_indices)
        for rank, index in enumerate(neighbors, start=1)
    ]
    np.testing.assert_allclose(
        [edge[3] for edge in actual], distances.ravel(), rtol=1e-12
    )


def assert_good_approximation(edges_df, nums, vectors, count):
    actual = np.array(collect_sorted(edges_df)).reshape(len(nums), count, 4)
    neighbor_indices = np.searchsorted(nums, actual[:, :, 2])
    distances = actual[:, :, 3]
    assert (actual[:, :, 0] == nums[:, None]).all()
    assert all(
        len({query_index, *neighbors}) == count + 1
        for query_index, neighbors in enumerate(neighbor_indices)
    )
    assert (np.diff(distances) >= 0).all()
    np.testing.assert_allclose(
        distances,
        np.take_along_axis(brute_force.distance_matrix(vectors), neighbor_indices, 1),
        atol=1e-9,
    )
    assert (
        distances <= brute_force.nearest_neighbors(vectors, count)[1][:, -1:] + 1e-12
    ).mean() >= 0.93


@pytest.mark.parametrize("rows", [1, 2, 8, 9, 700])
def test_exact_neighbors_with_ties_and_duplicates(spark, rows):
    nums, vectors = make_edge_case_vectors(rows)
    neighbors_df = find_nearest_neighbors(
        create_vector_df(spark, nums, vectors, schemas.VECTORS), 8
    )
    assert_exact_neighbors(explode_neighbors(neighbors_df), nums, vectors, 8)


def test_oversized_cells_are_hash_partitioned_at_max_depth(spark, monkeypatch):
    monkeypatch.setattr("threadloom.operators.cells.MAX_LEVELS", 2)
    monkeypatch.setattr("threadloom.operators.cells.MAX_CHILDREN", 8)
    monkeypatch.setattr("threadloom.operators.neighbors.EXACT_CELL_ROWS", 20)
    nums = np.arange(800)
    vectors = np.random.default_rng(0).integers(0, 99, (800, 3)).astype(float)
    index = build_index(
        create_vector_df(spark, nums, vectors, POINTS_SCHEMA), cell_rows=20, min_rows=5
    )
    assert index.lower[0].select("centre").distinct().count() < index.cells
    assert (
        max(size for _, size in collect_sorted(index.points.groupBy("cell").count()))
        <= 80
    )
    neighbors_df = find_nearest_neighbors(
        create_vector_df(spark, nums, vectors, schemas.VECTORS), 4
    )
    assert_exact_neighbors(explode_neighbors(neighbors_df), nums, vectors, 4)


def test_deduplication_keeps_lowest_ids_per_vector(spark):
    rows = [(5, [0.0]), (4, [-0.0]), (3, [0.0]), (2, [1.0]), (1, [1.0]), (9, [0.0])]
    result = deduplicate_vectors(
        create_df(spark, rows, POINTS_SCHEMA), "vector", keep=2
    )
    assert [num for num, _ in collect_sorted(result.kept)] == [1, 2, 3, 4]
    assert collect_sorted(result.surplus) == [(5, 3), (9, 3)]


def test_multi_cell_search_has_bounded_shuffle_volume(spark, monkeypatch):
    monkeypatch.setattr("threadloom.operators.neighbors.APPROXIMATE_CELL_ROWS", 200)
    monkeypatch.setattr("threadloom.operators.neighbors.TRIAL_QUERIES", 100)
    vectors = np.random.default_rng(0).normal(size=(10_000, 64)).astype(np.float32)
    vectors_df = create_vector_df(spark, range(len(vectors)), vectors, schemas.VECTORS)
    neighbors, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: find_nearest_neighbors(vectors_df, 20, recall=0.96).toArrow()
    )
    radii = np.sort(
        brute_force.distance_matrix(vectors[:200].astype(float), vectors.astype(float))
    )[:, 20, None]
    assert (
        nums_and_matrix(neighbors, "distances")[1][:200] <= radii + 1e-9
    ).mean() >= 0.93
    assert shuffle_bytes < 4 * vectors.nbytes


def assert_fuzzy_weights(graph_df, expected):
    assert {
        (a, b): weight for a, b, weight in collect_sorted(graph_df)
    } == pytest.approx(expected, abs=1e-9)
