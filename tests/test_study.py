"""End-to-end tests for studies, restarts and the CLI. All posts defined here are synthetic."""

import random
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.awkward_tables import compress
from tests.support import create_df, nums_and_matrix, read_table, collect_sorted
from threadloom import cli
from threadloom.operators.selection import select_posts
from threadloom.operators.terms import read_stop_words, summarize_topics
from threadloom.plans import discovery
from threadloom.settings import Selection
from threadloom.sources.dataset import Dataset

THEMES = ("ferry", "garden", "chess")
SETTINGS_TEMPLATE = """
archives = "{folder}"
output = "{folder}/study"
keywords = ["ferry"]
community = "ferry"
profile_topics = [1, 2]
layout = {{ neighbors = 10, dimensions = 2, epochs = 100, passes = 2 }}
clustering = {{ min_samples = 5, min_size = 35 }}
"""


def assert_clustered_exactly(result):
    nums, coords = nums_and_matrix(result, "coords")
    expected = brute_force.assign_topics(
        brute_force.build_point_hierarchy(nums, coords, 75, 200)[0], 10_000
    )
    assert dict(zip(result["num"].to_pylist(), result["topic"].to_pylist())) == expected


def assert_neighbors_preserved(result, data_dir):
    result_nums, coords = nums_and_matrix(result, "coords")
    nums, vectors = nums_and_matrix(
        read_table(data_dir, "submission_vectors"), "embedding"
    )
    vectors = vectors[np.isin(nums, result_nums)]
    baseline = brute_force.sampled_retention(
        vectors, brute_force.pca_projection(vectors, 5), every=1
    )
    assert brute_force.sampled_retention(vectors, coords, every=1) >= baseline + 0.03


def load_constant_model(value):
    class ConstantModel:
        def encode(self, texts):
            return [[value]] * len(texts)

    return ConstantModel()


def test_discovers_topics_from_stored_vectors(spark, data_dir):
    result = discovery.discover_topics(spark, data_dir).toArrow()
    vector_nums = set(read_table(data_dir, "submission_vectors")["num"].to_pylist())
    posts = (
        read_table(data_dir, "submissions")
        .select(["num", "title"])
        .sort_by("num")
        .to_pylist()
    )
    expected = [post for post in posts if post["num"] in vector_nums]
    assert result.select(["num", "title"]).sort_by("num").to_pylist() == expected
    assert_clustered_exactly(result)
    assert_neighbors_preserved(result, data_dir)


def test_discovers_topics_within_selected_communities(spark, large_dir):
    result = discovery.discover_community_topics(spark, large_dir).toArrow()
    community_lists = read_table(large_dir, "community_lists").to_pylist()
    subreddits = {
        row["subreddit"] for row in community_lists if row["list_name"] == "chosen"
    }
    selected_nums = {
        post["num"]
        for post in read_table(large_dir, "submissions").to_pylist()
        if post["subreddit"] in subreddits
    }
    vector_nums = set(read_table(large_dir, "submission_vectors")["num"].to_pylist())
    assert sorted(result["num"].to_pylist()) == sorted(selected_nums & vector_nums)
    assert len(result) >= 2_000 and max(result["topic"].to_pylist()) >= 1
    assert_clustered_exactly(result)
    assert_neighbors_preserved(result, large_dir)


def test_engaged_study_filters_clusters_and_aggregates_posts(spark, any_data_dir):
    result_df = discovery.engaged_study(spark, any_data_dir)
    rows = sorted(result_df.collect())
    vector_nums = set(read_table(any_data_dir, "submission_vectors")["num"].to_pylist())
    assert [row[:4] for row in rows] == sorted(
        (post["num"], post["subreddit"], post["author"], post["created_utc"])
        for post in read_table(any_data_dir, "submissions").to_pylist()
        if post["num"] in vector_nums
        and (post["score"] or 0) > 20
        and (post["num_comments"] or 0) > 10
    )
    if rows:
        assert_clustered_exactly(result_df.toArrow())
    posts_df = Dataset(spark, any_data_dir)["submissions"].join(
        result_df.select("num", "topic"), "num"
    )
    top_terms_df = summarize_topics(
        posts_df, Dataset(spark, any_data_dir)["stop_words"], count=1
    ).select("topic", "size", "term")
    assert {(row.topic, row.size, row.lead_term) for row in rows} == set(
        collect_sorted(top_terms_df)
    )

    def get_group_rows(row, key_fn):
        return (
            []
            if key_fn(row) is None
            else [
                other
                for other in rows
                if (other.topic, key_fn(other)) == (row.topic, key_fn(row))
            ]
        )

    for row in rows[::7]:
        key_fns = (
            lambda post: post.author,
            lambda post: post.subreddit,
            lambda post: post.created_utc and post.created_utc // 86_400,
        )
        groups = [get_group_rows(row, key_fn) for key_fn in key_fns]
        daily_author_count = (
            len({post.author for post in groups[2]} - {None}) if groups[2] else None
        )
        assert row[-4:] == (
            *(len(group) or None for group in groups),
            daily_author_count,
        )


@pytest.mark.parametrize(
    "selection, expected",
    [
        (Selection(), [0, 1, 4, 9, 16, 25]),
        (Selection(engaged=True), [4, 9, 16, 25]),
        (Selection(engaged=True, start=1, step=2), [9, 25]),
        (Selection(stop=2), [0, 1]),
    ],
)
def test_select_posts_applies_engagement_filter_and_slice(spark, selection, expected):
    posts_df = create_df(
        spark,
        [(i**2, 19 + i, 11) for i in range(6)],
        "num bigint, score int, num_comments int",
    )
    assert [
        row[0] for row in collect_sorted(select_posts(posts_df, selection))
    ] == expected


def test_reads_stop_words_from_text_file(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("The\r\n\nof and\nthe")
    assert collect_sorted(read_stop_words(spark, str(tmp_path / "stop.txt"))) == [
        ("and",),
        ("of",),
        ("the",),
    ]


def test_study_without_archives_is_empty(spark, empty_dir):
    assert discovery.archive_to_topics(spark, empty_dir).count() == 0


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    cli.main(["list"])
    assert "topic_sizes" in capsys.readouterr().out
    cli.main(["query", "table_stats", data_dir, "--output", str(tmp_path / "result")])
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
