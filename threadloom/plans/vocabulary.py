"""Queries on topic vocabulary: extracted terms and analyst-defined keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadloom.jobs.discovery import Workspace
from threadloom.jobs.reports import focus_topic, keyword_report, write_topic_profile
from threadloom.operators import coherence, keywords, similarity, terms
from threadloom.operators.selection import slice_posts
from threadloom.settings import STUDIED_COMMUNITY, EventWindow
from threadloom.sources.dataset import Dataset


def topic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's size and top 50 terms by TF-IDF score."""
    dataset = Dataset(spark, data_dir)
    return terms.summarize_topics(dataset.labelled_submissions(), dataset["stop_words"])


def cluster_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full topic-by-term TF-IDF matrix with its vocabulary."""
    return terms.tfidf_matrix(_term_counts(spark, data_dir))


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top 50 terms by TF-IDF score, omitting topics with no terms."""
    return terms.top_terms(_term_counts(spark, data_dir))


def event_window_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's top terms using only posts within the event window."""
    return terms.top_terms(_term_counts(spark, data_dir, EventWindow()))


def similar_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar topics for each topic, based on their top terms."""
    return similarity.find_similar_topics(top_terms(spark, data_dir))


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NPMI coherence of each topic's top ten terms to distinguish coherent topics from mixed clusters."""
    dataset = Dataset(spark, data_dir)
    return coherence.compute_topic_coherence(
        dataset.labelled_submissions(), dataset["stop_words"]
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each topic's most frequent terms."""
    dataset = Dataset(spark, data_dir)
    return terms.estimate_frequent_terms(
        dataset.labelled_submissions(), dataset["stop_words"]
    )


def cluster_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each topic's titles into a deterministic document, split into chunks of bounded size."""
    return terms.build_topic_documents(Dataset(spark, data_dir).labelled_submissions())


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each topic that match any keyword."""
    dataset = Dataset(spark, data_dir)
    return keywords.matches_per_topic(
        dataset.labelled_submissions(), dataset.keywords()
    )


def term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank topics by the number of posts that match any keyword."""
    return keywords.rank_by_matches(term_counts(spark, data_dir))


def focus_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic with the most keyword matches, excluding noise."""
    return keywords.leading_topics(term_counts(spark, data_dir))


def keyword_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily matches per keyword across all submissions to identify the event dates."""
    dataset = Dataset(spark, data_dir)
    return keywords.keyword_timeline(dataset["submissions"], dataset.keywords())


def keyword_community_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between keyword matches and the studied community's posts per topic."""
    dataset = Dataset(spark, data_dir)
    return keywords.community_agreement(
        dataset.labelled_submissions(), dataset.keywords(), STUDIED_COMMUNITY
    )


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sizes, terms and communities of the topics with the most keyword matches."""
    dataset = Dataset(spark, data_dir)
    return keyword_report(
        dataset.labelled_submissions(),
        dataset["stop_words"],
        dataset.keywords(),
        STUDIED_COMMUNITY,
    ).rows


def topic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the activity, communities and authors of the topic with the most keyword matches."""
    dataset = Dataset(spark, data_dir)
    posts = dataset.labelled_submissions()
    return write_topic_profile(
        Workspace.temporary(spark), posts, focus_topic(posts, dataset.keywords())
    )


def _term_counts(
    spark: SparkSession, data_dir: str, window: EventWindow | None = None
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return terms.count_terms(
        slice_posts(dataset.labelled_submissions(), window=window),
        dataset["stop_words"],
    )
