"""Topic discovery queries: dimensionality reduction, density clustering, end-to-end studies and classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.jobs import discovery
from threadloom.jobs.discovery import Workspace
from threadloom.jobs.learning import train_and_predict
from threadloom.jobs.study import Study, StudySettings
from threadloom.operators import clustering, reachability, retention
from threadloom.operators.activity import with_topic_counts
from threadloom.operators.classifiers import TitleClassifier, VectorClassifier
from threadloom.operators.layout import lay_out
from threadloom.operators.records import COMMENTS, SUBMISSIONS
from threadloom.operators.sampling import default_fit_sample_size
from threadloom.operators.selection import filter_by_communities, semi_join_posts
from threadloom.operators.skew import lookup_join
from threadloom.operators.terms import summarize_topics
from threadloom.runtime import new_scratch_path
from threadloom.settings import (
    PCA_COMPONENTS,
    ClusterSettings,
    LayoutSettings,
    Selection,
)
from threadloom.sources.dataset import Dataset
from threadloom.sources.tables import Table

MIN_FIT_SAMPLE = 500
SWEEP_MIN_SAMPLES = (75, 200)
SWEEP_MAX_SIZES = (1_000, 10_000)


def reduce_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the submission vectors to five dimensions and write the coordinates."""
    dataset = Dataset(spark, data_dir)
    return discovery.reduce_posts(
        Workspace.temporary(spark),
        dataset["submissions"],
        dataset["submission_vectors"],
    )


def reduce_posts_sampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the layout on a sample of the submission vectors, project the rest into it, and write all coordinates."""
    dataset = Dataset(spark, data_dir)
    posts = dataset["submissions"]
    vectors = dataset["submission_vectors"]
    settings = LayoutSettings(
        sample_size=default_fit_sample_size(
            semi_join_posts(vectors, posts).count(), at_least=MIN_FIT_SAMPLE
        )
    )
    return discovery.reduce_posts(Workspace.temporary(spark), posts, vectors, settings)


def reduce_posts_after_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce all vectors to 50 principal components, compute their layout, and write the coordinates."""
    coordinates = lay_out(
        Dataset(spark, data_dir)["submission_vectors"],
        LayoutSettings(pca_components=PCA_COMPONENTS),
    )
    return Workspace.temporary(spark).coordinates.replace(coordinates)


def layout_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's nearest-neighbour recall in the stored layout, to evaluate it before clustering."""
    dataset = Dataset(spark, data_dir)
    return retention.layout_retention(
        dataset["comment_vectors"], dataset["comment_coords"]
    )


def place_new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comment study, then assign coordinates and a topic to new comments without refitting."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace.temporary(spark, COMMENTS)
    vectors = dataset["comment_vectors"]
    coordinates = dataset["comment_coords"]
    workspace.vectors.replace(semi_join_posts(vectors, coordinates))
    workspace.assignments.replace(
        coordinates.join(clustering.density_clusters(coordinates), "num")
    )
    return discovery.place_new_posts(workspace, vectors)


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each comment's core distance, which measures how isolated it is in the layout."""
    return reachability.core_distances(
        Dataset(spark, data_dir)["comment_coords"], ClusterSettings.min_samples
    )


def reachability_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the comments' minimum spanning tree, from which clusters can be extracted for any size limits."""
    tree = reachability.reachability_tree(
        Dataset(spark, data_dir)["comment_coords"], ClusterSettings.min_samples
    )
    return Table.temporary(spark, "reachability_tree").replace(tree)


def density_clusters_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a topic to each comment using exact density clustering."""
    return clustering.density_clusters(Dataset(spark, data_dir)["comment_coords"])


def cluster_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments' cluster hierarchy with stability scores, showing how topics split into subtopics."""
    return clustering.cluster_hierarchy(
        Dataset(spark, data_dir)["comment_coords"]
    ).numbered_clusters()


def cluster_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep density and size settings on the comments, and report the clusters and noise for each combination."""
    return clustering.sweep_settings(
        Dataset(spark, data_dir)["comment_coords"], SWEEP_MIN_SAMPLES, SWEEP_MAX_SIZES
    )


def cluster_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stored comment coordinates, and overwrite the assignments and the labelled comments."""
    dataset = Dataset(spark, data_dir)
    return discovery.cluster_posts(
        Workspace.temporary(spark, COMMENTS),
        dataset["post_comments"],
        dataset["comment_coords"],
    )


def comment_topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the comments and describe each topic by its size and top terms."""
    return summarize_topics(
        cluster_posts(spark, data_dir), Dataset(spark, data_dir)["stop_words"]
    )


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the stored submission vectors, write and cluster the coordinates, and return the labelled posts."""
    dataset = Dataset(spark, data_dir)
    labelled_posts = discovery.discover_topics(
        Workspace.temporary(spark),
        dataset["submissions"],
        dataset["submission_vectors"],
    )
    return labelled_posts.select("num", "title", "coords", "topic")


def discover_community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover topics within the ``chosen`` communities only, as a separately named study."""
    dataset = Dataset(spark, data_dir)
    posts = filter_by_communities(
        dataset["submissions"], dataset.community_list("chosen")
    )
    labelled_posts = discovery.discover_topics(
        Workspace.temporary(spark, name="chosen"), posts, dataset["submission_vectors"]
    )
    return labelled_posts.select("num", "subreddit", "coords", "topic")


def archive_to_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end study on the archives, and return each post with its topic's size and top term."""
    dataset = Dataset(spark, data_dir)
    settings = StudySettings(
        archives=dataset.archive_folder(SUBMISSIONS.file_prefixes()),
        output=new_scratch_path(spark, "study"),
        stop_words=dataset.path("stop_words"),
        keywords=tuple(dataset.keywords()),
    )
    posts = _posts_with_topic_summary(Study(spark, settings).run())
    return posts.select("num", "id", "title", "coords", "topic", "size", "lead_term")


def engaged_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a study on high-engagement submissions using stored vectors and no keywords, and profile every topic."""
    dataset = Dataset(spark, data_dir)
    settings = StudySettings(
        archives=data_dir,
        output=new_scratch_path(spark, "study"),
        name="engaged",
        selection=Selection(engaged=True),
        stop_words=dataset.path("stop_words"),
        profile_topics="all",
    )
    study = Study(
        spark, settings, dataset["submissions"], dataset["submission_vectors"]
    )
    posts = _posts_with_topic_summary(
        study.run(["layout", "cluster", "summarize", "report"])
    )
    columns = [
        "num",
        "subreddit",
        "author",
        "created_utc",
        "coords",
        "topic",
        "size",
        "lead_term",
    ]
    return with_topic_counts(posts.select(columns))


def topic_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic classifier on titles, and predict the topic of every submission outside the training set."""
    dataset = Dataset(spark, data_dir)
    classifier = TitleClassifier(dataset["stop_words"])
    model_table = Table.temporary(spark, "title_model")
    return train_and_predict(
        dataset["submissions"], dataset["submission_topics"], classifier, model_table
    ).predictions


def topic_from_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a topic classifier on vectors, and predict the topic of every vector outside the training set."""
    dataset = Dataset(spark, data_dir)
    model_table = Table.temporary(spark, "vector_model")
    return train_and_predict(
        dataset["submission_vectors"],
        dataset["submission_topics"],
        VectorClassifier(),
        model_table,
    ).predictions


def _posts_with_topic_summary(workspace: Workspace) -> DataFrame:
    """Return a study's labelled posts, joined with the ``size`` and ``lead_term`` of their topics."""
    lead_terms = (
        workspace.table("summary")
        .read()
        .filter(F.col("rank") <= 1)
        .withColumnRenamed("term", "lead_term")
    )
    return lookup_join(
        workspace.info.read(),
        lead_terms.select("topic", "size", "lead_term"),
        "topic",
        ["num"],
    )
