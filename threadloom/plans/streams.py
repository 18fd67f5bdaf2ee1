"""Queries that replay a stored table through a streaming job, with restarts, and return its persisted output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from threadloom.operators.centres import compute_topic_centroids
from threadloom.operators.encoders import HashingEncoder
from threadloom.operators.records import COMMENTS, SUBMISSIONS
from threadloom.runtime import new_scratch_path
from threadloom.sources.dataset import Dataset
from threadloom.sources.tables import Table
from threadloom.streaming.monitors import (
    DailyActivity,
    KeywordRanking,
    LineAudit,
    TopicTerms,
)
from threadloom.streaming.posts import (
    TOPIC_ASSIGNMENT_SCHEMA,
    LINE_VECTOR_SCHEMA,
    assign_arriving,
    encode_arriving,
    label_arriving,
    load_arriving,
)
from threadloom.streaming.sources import read_parquet_stream, run_available_now, replay


def stream_ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter, number and load a stream of submission lines with exactly-once semantics."""
    table = Table.temporary(
        spark, "submissions", f"file_name string, line_no bigint, {SUBMISSIONS.schema}"
    )
    replay(
        Dataset(spark, data_dir)["submission_lines"],
        partial(load_arriving, table=table, kind=SUBMISSIONS),
    )
    return table.read()


def stream_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of read, kept, filtered and bad comment lines per file."""
    audit = LineAudit(spark, new_scratch_path(spark, "line_audit"), COMMENTS)
    replay(Dataset(spark, data_dir)["comment_lines"], audit.follow)
    return audit.read()


def stream_embed_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed a stream of comment lines and append the embeddings to a vector store."""
    vector_store = Table.temporary(spark, "comment_vectors", LINE_VECTOR_SCHEMA)
    job = partial(
        encode_arriving, store=vector_store, kind=COMMENTS, encoder=HashingEncoder()
    )
    replay(Dataset(spark, data_dir)["comment_lines"], job)
    return vector_store.read()


def stream_assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign incoming unlabelled vectors to the nearest existing topic centroid, without reclustering."""
    dataset = Dataset(spark, data_dir)
    vectors = dataset["submission_vectors"]
    labels = dataset["submission_topics"]
    centroids = Table.temporary(spark, "centres").replace(
        compute_topic_centroids(vectors.join(labels, "num"))
    )
    table = Table.temporary(spark, "assigned_topics", TOPIC_ASSIGNMENT_SCHEMA)
    replay(
        vectors,
        partial(assign_arriving, table=table, centres=centroids, known_labels=labels),
    )
    return table.read()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily post, author and community counts per topic, including arbitrarily late data."""
    return _monitor_submissions(
        Dataset(spark, data_dir),
        DailyActivity(spark, new_scratch_path(spark, "daily_activity")),
    )


def stream_term_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ranking of topics by keyword matches as posts arrive."""
    dataset = Dataset(spark, data_dir)
    return _monitor_submissions(
        dataset,
        KeywordRanking(
            spark, new_scratch_path(spark, "keyword_ranking"), dataset.keywords()
        ),
    )


def stream_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each topic's top terms incrementally, without reprocessing earlier posts."""
    dataset = Dataset(spark, data_dir)
    return _monitor_submissions(
        dataset,
        TopicTerms(
            spark, new_scratch_path(spark, "topic_terms"), dataset["stop_words"]
        ),
    )


def _monitor_submissions(
    dataset: Dataset, monitor: DailyActivity | KeywordRanking | TopicTerms
) -> DataFrame:
    staging_dir = new_scratch_path(dataset.spark, "labelled")
    schema = dataset.labelled_submissions().schema

    def label_and_monitor(posts: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        run_available_now(
            label_arriving(
                posts,
                f"{checkpoint_dir}/labels",
                staging_dir,
                dataset["submission_topics"],
            )
        )
        return monitor.follow(
            read_parquet_stream(posts.sparkSession, f"{staging_dir}/*", schema),
            f"{checkpoint_dir}/monitor",
        )

    replay(dataset["submissions"], label_and_monitor)
    return monitor.read()
