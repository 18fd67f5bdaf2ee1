"""Queries that describe the topics of labelled submissions by size, participants and activity over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.jobs.discovery import Workspace, label_posts
from threadloom.jobs.reports import write_size_report
from threadloom.operators import activity, participants, replies, sizes
from threadloom.settings import EventWindow
from threadloom.sources.dataset import Dataset


def info_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table of topic-labelled submissions that all reports read."""
    dataset = Dataset(spark, data_dir)
    return label_posts(
        Workspace.temporary(spark), dataset["submissions"], dataset["submission_topics"]
    )


def reply_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each comment's root submission, reply depth and thread topic."""
    dataset = Dataset(spark, data_dir)
    return replies.assign_reply_topics(
        dataset["post_comments"], dataset["submissions"], dataset["submission_topics"]
    )


def topic_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per topic, including noise."""
    return sizes.topic_sizes(Dataset(spark, data_dir).labelled_submissions())


def size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by size."""
    return sizes.size_ranks(Dataset(spark, data_dir).labelled_submissions())


def period_size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by post count within the event window."""
    return sizes.size_ranks(
        Dataset(spark, data_dir).labelled_submissions(), EventWindow()
    )


def rank_size_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rank-size regression statistics to assess whether topic sizes follow a power law."""
    return sizes.rank_size_fit(size_ranks(spark, data_dir))


def topic_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the all-time and event-window size rankings, with the power-law fit."""
    return write_size_report(
        Workspace.temporary(spark), Dataset(spark, data_dir).labelled_submissions()
    )


def topic_event_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each topic's size rank within the event window to its overall rank."""
    return sizes.event_shift(Dataset(spark, data_dir).labelled_submissions())


def community_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the topics in each community by descending post count."""
    return participants.topics_per_community(
        Dataset(spark, data_dir).labelled_submissions()
    )


def cluster_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the communities in each topic by descending post count."""
    return participants.communities_per_topic(
        Dataset(spark, data_dir).labelled_submissions()
    )


def top_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 40 communities by post count, plus an ``Other`` row aggregating the rest."""
    return participants.top_communities(Dataset(spark, data_dir).labelled_submissions())


def cluster_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the authors in each topic by descending post count."""
    return participants.authors_per_topic(
        Dataset(spark, data_dir).labelled_submissions()
    )


def author_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of posts per author for each topic."""
    return participants.author_histogram(
        Dataset(spark, data_dir).labelled_submissions()
    )


def topic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of each topic's posts from its top author and its top community."""
    return participants.concentration(Dataset(spark, data_dir).labelled_submissions())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts, distinct authors and distinct communities per topic and day."""
    return activity.daily_activity(Dataset(spark, data_dir).labelled_submissions())


def daily_activity_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each topic's daily activity into three long-format series for charting."""
    return activity.as_series(daily_activity(spark, data_dir))


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct authors, and daily distinct communities, per topic."""
    return activity.estimated_daily_activity(
        Dataset(spark, data_dir).labelled_submissions()
    )


def cumulative_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's running post count in order of creation time."""
    return activity.cumulative_timeline(Dataset(spark, data_dir).labelled_submissions())
