"""Tests for neighbor retention after dimensionality reduction, and for adding new posts to an existing study."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    create_df,
    nums_and_matrix,
    read_table,
    collect_sorted,
    write_dataset,
)
from threadloom import schemas
from threadloom.jobs.discovery import Workspace, place_new_posts
from threadloom.plans import discovery
from threadloom.sources.tables import Table


def neighbor_retention(vectors, reduced_vectors):
    distances = brute_force.distance_matrix(vectors)
    neighbor_distances = np.take_along_axis(
        distances, brute_force.nearest_neighbors(reduced_vectors, 60)[0], axis=1
    )
    return (neighbor_distances <= np.sort(distances)[:, 60, None] + 1e-12).mean(axis=1)


def load_vectors_and_coords(data_dir):
    """Return the post numbers, embeddings and coordinates of comments present in both tables."""
    vector_nums, vectors = nums_and_matrix(
        read_table(data_dir, "comment_vectors"), "embedding"
    )
    point_nums, coords = nums_and_matrix(
        read_table(data_dir, "comment_coords"), "coords"
    )
    nums, vector_idx, point_idx = np.intersect1d(
        vector_nums, point_nums, return_indices=True
    )
    return nums, vectors[vector_idx], coords[point_idx]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_layout_retention_matches_brute_force(spark, request, folder):
    nums, vectors, coords = load_vectors_and_coords(
        folder := request.getfixturevalue(folder)
    )
    actual_nums, retention = zip(
        *collect_sorted(discovery.layout_retention(spark, folder))
    )
    assert list(actual_nums) == nums.tolist()
    assert np.abs(retention - neighbor_retention(vectors, coords)).mean() <= 0.02


@pytest.mark.parametrize("rows, expected", [(0, []), (1, [None]), (3, [1, 1, 1])])
def test_layout_retention_handles_tiny_inputs(spark, tmp_path, rows, expected):
    tables = {
        "comment_vectors": [(num, [num]) for num in range(rows)],
        "comment_coords": [(n, [0.0]) for n in range(9)],
    }
    retention_df = discovery.layout_retention(spark, write_dataset(tmp_path, tables))
    assert [retention for _, retention in collect_sorted(retention_df)] == expected


def test_new_comments_are_placed_near_their_neighbors(spark, data_dir):
    _, study_vectors, study_coords = load_vectors_and_coords(data_dir)
    nums, vectors = nums_and_matrix(
        read_table(data_dir, "comment_vectors"), "embedding"
    )
    point_nums, points = nums_and_matrix(
        read_table(data_dir, "comment_coords"), "coords"
    )
    is_new = ~np.isin(nums, point_nums)
    actual_nums, coords, topics = map(
        np.array, zip(*collect_sorted(discovery.place_new_posts(spark, data_dir)))
    )
    assert actual_nums.tolist() == nums[is_new].tolist()

    distances = brute_force.distance_matrix(vectors[is_new], study_vectors)

    def mean_retention(new_coords):
        nearest = np.argsort(
            brute_force.distance_matrix(new_coords, study_coords), kind="stable"
        )[:, :60]
        return (
            np.take_along_axis(distances, nearest, 1) <= np.sort(distances)[:, 59, None]
        ).mean()

    assert (
        mean_retention(coords)
        >= mean_retention(
            study_coords[np.argsort(distances, kind="stable")[:, :60]].mean(axis=1)
        )
        - 0.03
    )
    labels = brute_force.assign_topics(
        brute_force.build_point_hierarchy(point_nums, points, 75, 200)[0], 10_000
    )
    assert topics.tolist() == [
        labels[num]
        for num in point_nums[
            brute_force.distance_matrix(coords, points).argmin(axis=1)
        ]
    ]


def test_posts_are_placed_once_and_labeled_noise_when_study_has_no_vectors(
    spark, tmp_path
):
    workspace = Workspace(spark, str(tmp_path))
    workspace.assignments.replace(
        create_df(spark, [(0, [0.0], 3)], f"{schemas.COORDINATES}, topic int")
    )
    vectors_df = create_df(spark, [(num, [1.0]) for num in range(3)], schemas.VECTORS)
    assert collect_sorted(place_new_posts(workspace, vectors_df.filter("num < 2"))) == [
        (1, None, -1)
    ]
    assert collect_sorted(place_new_posts(workspace, vectors_df)) == [(2, None, -1)]
    assert (workspace.placed.read().count(), workspace.assignments.read().count()) == (
        2,
        1,
    )
