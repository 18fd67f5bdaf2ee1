import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    arrow_table,
    assert_same_rows,
    nums_and_matrix,
    read_table,
    run_sql,
    collect_sorted,
    write_dataset,
)
from threadloom import schemas
from threadloom.plans import discovery, vocabulary_sql

HIERARCHY_SCHEMA = "node int, parent int, first_num bigint, size bigint, birth_weight double, stability double"


def make_blobs(rng):
    centres = rng.uniform(-20, 20, (9, 3))
    clusters = [
        rng.normal(centre, rng.uniform(0.1, 2), (rng.integers(10, 120), 3))
        for centre in centres
    ]
    return np.vstack([*clusters, rng.uniform(-25, 25, (60, 3))])


def make_separated_clusters(rng):
    """Generate compact, well-separated clusters with no background noise and one distant outlier."""
    return np.vstack(
        [
            *(
                rng.normal(centre, 0.01, (25, 2))
                for centre in rng.uniform(0, 1000, (24, 2))
            ),
            [[1e7, 1e7]],
        ]
    )


def make_grid_points(rng):
    """Generate grid points with few distinct distances, so nearly all edge weights are tied."""
    return rng.integers(0, 22, (600, 2)).astype(float)


def make_duplicate_points(rng):
    """Generate a dataset in which a third of the points are identical."""
    return np.vstack(
        [
            np.zeros((200, 4)),
            np.full((30, 4), 3.0),
            np.ones((4, 4)),
            rng.normal(0, 2, (366, 4)),
        ]
    )


def shuffle_with_ids(points, rng):
    return np.sort(
        rng.choice(10**6, len(points), replace=False)
    ) - 1000, rng.permutation(points)


def assert_minimum_spanning_tree(tree_df, nums, points, min_samples):
    reachability = brute_force.mutual_reachability_matrix(points, min_samples)
    ranks, src, dst, actual_weights = (
        np.array(column) for column in zip(*collect_sorted(tree_df))
    )
    assert ranks.tolist() == list(range(1, len(nums)))
    assert (src < dst).all()
    assert len(brute_force.connected_components(nums, zip(src, dst))) == 1
    np.testing.assert_allclose(
        actual_weights,
        reachability[np.searchsorted(nums, src), np.searchsorted(nums, dst)],
        rtol=1e-12,
    )
    np.testing.assert_allclose(
        actual_weights,
        [edge[0] for edge in brute_force.minimum_spanning_tree(reachability)],
        rtol=1e-12,
    )


@pytest.fixture(scope="module")
def stored_points(data_dir):
    return nums_and_matrix(read_table(data_dir, "comment_coords"), "coords")


@pytest.fixture(scope="module")
def stored_hierarchy(stored_points):
    return brute_force.build_point_hierarchy(*stored_points, 75, 200)


def test_reachability_tree_is_minimum_spanning_tree(spark, data_dir, stored_points):
    assert_minimum_spanning_tree(
        discovery.reachability_tree(spark, data_dir), *stored_points, 75
    )


def test_cluster_hierarchy_matches_brute_force(spark, data_dir, stored_hierarchy):
    expected = arrow_table(
        brute_force.hierarchy_rows(stored_hierarchy), HIERARCHY_SCHEMA
    )
    assert_same_rows(discovery.cluster_hierarchy(spark, data_dir).toArrow(), expected)


def test_cluster_labels_match_brute_force(spark, data_dir, stored_hierarchy):
    labels = dict(collect_sorted(discovery.density_clusters_exact(spark, data_dir)))
    assert labels == brute_force.assign_topics(stored_hierarchy[0], 10_000)
    assert max(labels.values()) > 0


def test_labelled_comments_and_topic_summary_match_reference(
    spark, data_dir, stored_hierarchy, tmp_path
):
    labels = brute_force.assign_topics(stored_hierarchy[0], 10_000)
    coords = {
        row["num"]: row["coords"]
        for row in read_table(data_dir, "comment_coords").to_pylist()
    }
    comments = [
        row
        for row in read_table(data_dir, "post_comments").to_pylist()
        if row["num"] in coords
    ]
    expected = [
        row | {"coords": coords[row["num"]], "topic": labels[row["num"]]}
        for row in comments
    ]
    schema = f"{schemas.COMMENTS}, coords array<double>, topic int"
    assert_same_rows(
        discovery.cluster_posts(spark, data_dir).toArrow(),
        arrow_table(expected, schema),
    )

    submission_tables = {"submissions": expected, "submission_topics": expected}
    reference_dir = write_dataset(
        tmp_path,
        submission_tables
        | {"stop_words": read_table(data_dir, "stop_words").to_pylist()},
    )
    summary = discovery.comment_topic_summary(spark, data_dir).toArrow()
    assert_same_rows(summary, run_sql(vocabulary_sql.TOPIC_SUMMARY, reference_dir))


def test_parameter_sweep_matches_individual_runs(
    spark, data_dir, stored_points, stored_hierarchy
):
    roots = {
        75: stored_hierarchy[0],
        200: brute_force.build_point_hierarchy(*stored_points, 200, 200)[0],
    }
    expected = []
    for min_samples, root in roots.items():
        for max_size in (1_000, 10_000):
            sizes = [
                len(cluster.points)
                for cluster in brute_force.select_clusters(root, max_size)
            ]
            expected.append(
                (
                    min_samples,
                    max_size,
                    len(sizes),
                    max(sizes, default=0),
                    len(root.points) - sum(sizes),
                )
            )
    assert collect_sorted(discovery.cluster_settings_sweep(spark, data_dir)) == expected
