"""Filters for selecting posts by column value, list membership and row number."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.numbers import floor_div
from threadloom.functions.times import in_window
from threadloom.operators.sampling import stride_sample
from threadloom.operators.skew import lookup_join
from threadloom.settings import (
    DELETED_AUTHOR,
    MIN_COMMENTS,
    MIN_SCORE,
    NOISE_TOPIC,
    EventWindow,
    Selection,
)


def slice_posts(
    posts: DataFrame,
    *,
    topic: int | None = None,
    community: str | None = None,
    window: EventWindow | None = None,
    drop_noise: bool = False,
    drop_deleted: bool = False,
) -> DataFrame:
    """Return the posts that match all given filters. Rows with a null in a filtered column are dropped."""
    if topic is not None:
        posts = posts.filter(F.col("topic") == topic)
    if community is not None:
        posts = posts.filter(F.col("subreddit") == community)
    if window is not None:
        posts = posts.filter(in_window(F.col("created_utc"), window))
    if drop_noise:
        posts = posts.filter(F.col("topic") != NOISE_TOPIC)
    if drop_deleted:
        posts = posts.filter(F.col("author") != DELETED_AUTHOR)
    return posts


def engaged(
    submissions: DataFrame, min_score: int = MIN_SCORE, min_comments: int = MIN_COMMENTS
) -> DataFrame:
    """Return the submissions with a score above ``min_score`` and more than ``min_comments`` comments."""
    return submissions.filter(
        (F.col("score") > min_score) & (F.col("num_comments") > min_comments)
    )


def select_posts(posts: DataFrame, selection: Selection) -> DataFrame:
    """Return the posts that match a :class:`Selection`. The engagement filter only supports submissions."""
    posts = engaged(posts) if selection.engaged else posts
    if selection == Selection(selection.engaged):
        return posts
    stop = sys.maxsize if selection.stop is None else selection.stop
    return semi_join_posts(
        posts, stride_sample(posts.select("num"), selection.start, stop, selection.step)
    )


def filter_by_communities(
    posts: DataFrame, communities: DataFrame | Sequence[str]
) -> DataFrame:
    """Keep posts whose community exactly matches one in a list, or in a DataFrame's ``subreddit`` column."""
    if isinstance(communities, DataFrame):
        return lookup_join(
            posts, communities, "subreddit", ["num"], "left_semi"
        ).select(*posts.columns)
    return posts.filter(F.col("subreddit").isin(list(communities)))


def filter_out_communities(posts: DataFrame, communities: DataFrame) -> DataFrame:
    """Keep posts whose lowercased community is null or not in the ``subreddit`` column of ``communities``."""
    normalized = posts.withColumn("_name", F.lower("subreddit"))
    excluded = communities.select(F.col("subreddit").alias("_name"))
    return lookup_join(normalized, excluded, "_name", ["num"], "left_anti").drop(
        "_name"
    )


def semi_join_posts(df: DataFrame, posts: DataFrame) -> DataFrame:
    """Filter a table keyed by ``num``, such as a vector store, to the rows that match the given posts."""
    return df.join(posts.select("num"), "num", "left_semi")


def batch_titles(
    posts: DataFrame,
    start: int = 0,
    length: int = 100_000_000,
    batch_size: int = 100_000,
) -> DataFrame:
    """Return the titles with ``num`` in ``[start, start + length)``, each with its batch and position within it."""
    in_range = posts.filter((F.col("num") >= start) & (F.col("num") < start + length))
    batched = in_range.withColumn(
        "batch_start", floor_div(F.col("num"), batch_size) * batch_size
    )
    # num is unique, so each window partition has at most batch_size rows.
    position = F.row_number().over(Window.partitionBy("batch_start").orderBy("num")) - 1
    return batched.select("num", "batch_start", position.alias("position"), "title")
