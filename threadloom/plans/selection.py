"""Queries that filter, sample and count stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.operators import inventory, sampling, selection
from threadloom.operators.keywords import matching
from threadloom.settings import STUDIED_COMMUNITY, EventWindow
from threadloom.sources.dataset import Dataset


def all_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``num`` of every submission in ascending order."""
    return Dataset(spark, data_dir)["submissions"].select("num").orderBy("num")


def engaged_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions that exceed the score and comment count thresholds for embedding."""
    return selection.engaged(Dataset(spark, data_dir)["submissions"]).select(
        "num", "score", "num_comments"
    )


def ids_in_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions from the communities on the ``chosen`` list."""
    dataset = Dataset(spark, data_dir)
    return selection.filter_by_communities(
        dataset["submissions"], dataset.community_list("chosen")
    ).select("num", "subreddit")


def exclude_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out submissions from the non-English communities on the ``foreign`` list."""
    dataset = Dataset(spark, data_dir)
    filtered_posts = selection.filter_out_communities(
        dataset["submissions"], dataset.community_list("foreign")
    )
    return filtered_posts.select("num", "subreddit", "title")


def match_any_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submissions whose title contains any keyword."""
    dataset = Dataset(spark, data_dir)
    return matching(dataset["submissions"], dataset.keywords()).select("num", "title")


def slice_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the studied community's event-window posts for manual review, excluding noise and unknown authors."""
    posts = Dataset(spark, data_dir).labelled_submissions()
    filtered_posts = selection.slice_posts(
        posts,
        community=STUDIED_COMMUNITY,
        window=EventWindow(),
        drop_noise=True,
        drop_deleted=True,
    )
    return filtered_posts.select("num", "topic", "author", "created_utc", "title")


def titles_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split submission titles into ordered batches by ``num`` range for an external encoder."""
    return selection.batch_titles(Dataset(spark, data_dir)["submissions"])


def random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible uniform sample of submissions, using the default sample size for fitting a layout."""
    submission_nums = Dataset(spark, data_dir)["submissions"].select("num")
    return sampling.random_sample(
        submission_nums, sampling.default_fit_sample_size(submission_nums.count())
    )


def stride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample every second submission from the start of the table, up to a row limit, for a quick trial run."""
    return sampling.stride_sample(Dataset(spark, data_dir)["submissions"].select("num"))


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post table's row count and next ``num``, treating missing tables as empty."""
    dataset = Dataset(spark, data_dir)
    return inventory.table_stats(
        {name: dataset.or_empty(name) for name in ("submissions", "post_comments")}
    )


def stage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submissions, vectors and labels on ``num``, counting the keys present in or missing from each."""
    dataset = Dataset(spark, data_dir)
    return inventory.stage_coverage(
        post=dataset["submissions"],
        vector=dataset["submission_vectors"],
        topic=dataset["submission_topics"],
    )
