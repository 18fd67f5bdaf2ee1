"""Persisted stages of the topic discovery pipeline: posts, vectors, coordinates, assignments and labelled posts."""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.jobs.vector_stores import replace_vectors
from threadloom.operators.clustering import density_clusters
from threadloom.operators.encoders import Encoder
from threadloom.operators.layout import Layout, lay_out
from threadloom.operators.neighbors import NearestTargetIndex
from threadloom.operators.records import SUBMISSIONS, RecordKind
from threadloom.operators.selection import semi_join_posts
from threadloom.operators.skew import lookup_join
from threadloom.runtime import checkpoint, new_scratch_path
from threadloom.settings import NOISE_TOPIC, ClusterSettings, LayoutSettings
from threadloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Workspace:
    """The tables for one kind of post, stored at ``<folder>/<kind>/<table>``.

    Studies of the same posts share the posts and vectors tables; each stores downstream tables under its own ``name``.
    """

    spark: SparkSession
    folder: str
    kind: RecordKind = SUBMISSIONS
    name: str = "all"

    @classmethod
    def temporary(
        cls, spark: SparkSession, kind: RecordKind = SUBMISSIONS, name: str = "all"
    ) -> Workspace:
        """Create a workspace in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "workspace"), kind, name)

    @property
    def posts(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/{self.kind.name}/posts", self.kind.schema
        )

    @property
    def vectors(self) -> Table:
        return Table(
            self.spark, f"{self.folder}/{self.kind.name}/vectors", schemas.VECTORS
        )

    @property
    def coordinates(self) -> Table:
        return self.table("coordinates")

    @property
    def assignments(self) -> Table:
        """Topic assignments ``(num, coords, topic)`` for all points."""
        return self.table("assignments")

    @property
    def info(self) -> Table:
        """The labelled posts, used as the input to all reports."""
        return self.table("info")

    @property
    def placed(self) -> Table:
        """Topic assignments ``(num, coords, topic)`` for posts added after the study was run."""
        return Table(
            self.spark, self.table("placed").path, f"{schemas.COORDINATES}, topic int"
        )

    def table(self, name: str) -> Table:
        return Table(
            self.spark, f"{self.folder}/{self.kind.name}/studies/{self.name}/{name}"
        )


def fingerprint(*inputs: object) -> str:
    """Hash the inputs into a cache tag: tables by version, DataFrames by content and settings by ``repr``."""

    def get_signature(value: object) -> object:
        if isinstance(value, DataFrame):
            return tuple(
                value.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).collect()[0]
            )
        return value.version() if isinstance(value, Table) else value

    return hashlib.sha256(
        repr([get_signature(value) for value in inputs]).encode()
    ).hexdigest()[:20]


def embed_posts(workspace: Workspace, posts: DataFrame, encoder: Encoder) -> DataFrame:
    """Embed the posts, overwrite the workspace's vector store, and return the stored vectors."""
    replace_vectors(posts, encoder, workspace.vectors)
    return workspace.vectors.read()


def reduce_posts(
    workspace: Workspace,
    posts: DataFrame,
    vectors: DataFrame,
    settings: LayoutSettings = LayoutSettings(),
    tag: str = "",
) -> DataFrame:
    """Reduce the posts' vectors to layout coordinates, overwrite the coordinates table, and return its contents."""
    return workspace.coordinates.replace(
        lay_out(semi_join_posts(vectors, posts), settings), tag
    )


def cluster_posts(
    workspace: Workspace,
    posts: DataFrame,
    coordinates: DataFrame,
    settings: ClusterSettings = ClusterSettings(),
    tag: str = "",
) -> DataFrame:
    """Cluster all stored coordinates, overwrite the assignments and info tables, and return the info table."""
    coordinates = coordinates.select("num", "coords")
    assignments = workspace.assignments.replace(
        coordinates.join(density_clusters(coordinates, settings), "num")
    )
    return label_posts(workspace, posts, assignments, tag)


def label_posts(
    workspace: Workspace, posts: DataFrame, assignments: DataFrame, tag: str = ""
) -> DataFrame:
    """Inner join posts to their assignments (including noise), overwrite the info table, and return its contents."""
    return workspace.info.replace(posts.join(assignments, "num"), tag)


def discover_topics(
    workspace: Workspace,
    posts: DataFrame,
    vectors: DataFrame,
    layout: LayoutSettings = LayoutSettings(),
    clustering: ClusterSettings = ClusterSettings(),
) -> DataFrame:
    """Run the layout and clustering stages on stored vectors and return the info table.

    A stage is skipped if its stored result has the same inputs and settings, so a run that was interrupted during
    clustering resumes from the stored coordinates.
    """
    input_fingerprint = fingerprint(posts, vectors)
    ensure_layout(workspace, posts, vectors, layout, input_fingerprint)
    return ensure_clusters(workspace, posts, clustering, input_fingerprint)


def place_new_posts(
    workspace: Workspace,
    vectors: DataFrame,
    settings: LayoutSettings = LayoutSettings(),
) -> DataFrame:
    """Project new vectors into a stored study's layout and assign each the topic of its nearest stored point.

    The new rows are appended to ``workspace.placed`` and returned. The study is unchanged, and posts that were already
    placed are skipped. If the study has no vectors with coordinates, new posts get null coordinates and the noise topic.
    """
    assignments = workspace.assignments.read()
    # Reset the table when the assignments change: coordinates from an earlier layout are no longer valid.
    if not workspace.placed.has(tag := fingerprint(workspace.assignments)):
        workspace.placed.create(tag)
    new_vectors = vectors.join(
        assignments.select("num").union(workspace.placed.read().select("num")),
        "num",
        "left_anti",
    )
    layout = Layout.stored(workspace.vectors.read(), assignments, settings)
    if layout.index is None:
        return workspace.placed.append(
            new_vectors.select("num", F.lit(NOISE_TOPIC).alias("topic"))
        )
    new_coordinates = checkpoint(layout.place(new_vectors))
    nearest = NearestTargetIndex(
        assignments.select("num", F.col("coords").alias("vector"))
    ).find(new_coordinates.toDF("num", "vector"))
    topics = lookup_join(
        checkpoint(nearest),
        assignments.select(F.col("num").alias("target"), "topic"),
        "target",
        ["num"],
    )
    return workspace.placed.append(new_coordinates.join(topics, "num"))


def ensure_layout(
    workspace: Workspace,
    posts: DataFrame,
    vectors: DataFrame,
    settings: LayoutSettings,
    input_fingerprint: str,
) -> None:
    """Run :func:`reduce_posts` unless the stored coordinates match ``settings`` and ``input_fingerprint``."""
    tag = fingerprint(input_fingerprint, settings)
    if workspace.coordinates.has(tag):
        log.info("keeping the coordinates in %s", workspace.coordinates.path)
    else:
        reduce_posts(workspace, posts, vectors, settings, tag)


def ensure_clusters(
    workspace: Workspace,
    posts: DataFrame,
    settings: ClusterSettings,
    input_fingerprint: str,
) -> DataFrame:
    """Run :func:`cluster_posts`, or reuse its result if the stored coordinates, settings and inputs are unchanged."""
    tag = fingerprint(input_fingerprint, workspace.coordinates, settings)
    if workspace.info.has(tag):
        log.info("keeping the topics in %s", workspace.info.path)
        return workspace.info.read()
    return cluster_posts(workspace, posts, workspace.coordinates.read(), settings, tag)
