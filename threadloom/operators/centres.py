"""Topic centroids, exemplar posts, and nearest-centroid topic assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.numbers import euclidean
from threadloom.operators.neighbors import NearestTargetIndex
from threadloom.operators.selection import slice_posts
from threadloom.operators.skew import lookup_join, top_per_group
from threadloom.runtime import repartition_if_small

CENTROID_SCHEMA = "topic int, centre array<double>"


def compute_topic_centroids(members: DataFrame) -> DataFrame:
    """Return ``(topic, centre)`` with the mean ``embedding`` of each topic, excluding noise."""
    members = slice_posts(members, drop_noise=True)
    exploded = members.select(
        "topic", F.posexplode("embedding").alias("dimension", "value")
    )
    means = exploded.groupBy("topic", "dimension").agg(F.avg("value").alias("mean"))
    sorted_means = F.sort_array(F.collect_list(F.struct("dimension", "mean")))
    return means.groupBy("topic").agg(sorted_means["mean"].alias("centre"))


def find_topic_exemplars(
    posts: DataFrame, vectors: DataFrame, count: int = 10
) -> DataFrame:
    """Return ``(topic, rank, num, title, distance)`` for the ``count`` posts in each topic nearest to its centroid."""
    members = (
        slice_posts(posts, drop_noise=True)
        .select("num", "topic", "title")
        .join(vectors, "num")
    )
    distances = lookup_join(
        repartition_if_small(members),
        compute_topic_centroids(members),
        "topic",
        ["num"],
    ).select(
        "topic",
        "num",
        "title",
        euclidean(F.col("embedding"), F.col("centre")).alias("distance"),
    )
    exemplars = top_per_group(distances, ["topic"], ["distance", "num"], count)
    return exemplars.select("topic", "rank", "num", "title", "distance")


class NearestTopicAssigner:
    """Assigns vectors to the topic with the nearest centroid, breaking ties by lowest topic id."""

    def __init__(self, centres: DataFrame) -> None:
        self._centres = NearestTargetIndex(
            centres.select(F.col("topic").cast("bigint"), "centre").toDF(
                "num", "vector"
            )
        )

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return ``(num, topic, distance)`` for ``(num, embedding)`` rows, with nulls if there are no centroids."""
        matches = self._centres.find(
            vectors.select("num", F.col("embedding").alias("vector"))
        )
        return matches.select(
            "num", F.col("target").cast("int").alias("topic"), "distance"
        )
