"""Streaming jobs that load, encode and label incoming posts, appending one row per post.

Each returns a writer for the caller to start. ``progress`` is the query's checkpoint location on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadloom.jobs.loading import load_lines
from threadloom.operators.centres import NearestTopicAssigner
from threadloom.operators.encoders import Encoder, encode_posts
from threadloom.operators.records import (
    RecordKind,
    count_lines,
    select_kept_posts,
    parse_lines,
)
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint
from threadloom.sources.files import Folder
from threadloom.sources.tables import Table
from threadloom.streaming.sinks import get_batch_tag, build_idempotent_writer

LINE_VECTOR_SCHEMA = (
    "file_name string, line_no bigint, id string, embedding array<float>"
)
TOPIC_ASSIGNMENT_SCHEMA = "num bigint, topic int, distance double"


def load_arriving(
    lines: DataFrame,
    progress: str,
    table: Table,
    kind: RecordKind,
    quality_filter: bool = True,
) -> DataStreamWriter:
    """Parse incoming lines and append the posts to a table, with consecutive row numbers in arrival order."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        load_lines(batch_df, table, kind, quality_filter, tag=tag)

    return build_idempotent_writer(lines, progress, table, write_batch)


def encode_arriving(
    lines: DataFrame, progress: str, store: Table, kind: RecordKind, encoder: Encoder
) -> DataStreamWriter:
    """Append one ``LINE_VECTOR_SCHEMA`` row per incoming post to ``store``, attaching each batch's line counts."""

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        parsed_df = checkpoint(batch_df)
        vectors = encode_posts(
            select_kept_posts(parsed_df), encoder, keys=("file_name", "line_no", "id")
        )
        store.append(vectors, tag, line_counts=count_lines(parsed_df))

    return build_idempotent_writer(
        parse_lines(lines, kind).drop("line"), progress, store, write_batch
    )


def assign_arriving(
    vectors: DataFrame,
    progress: str,
    table: Table,
    centres: DataFrame,
    known_labels: DataFrame,
) -> DataStreamWriter:
    """Assign unlabelled incoming vectors to the nearest fixed centroid and append ``TOPIC_ASSIGNMENT_SCHEMA`` rows."""
    assigner = NearestTopicAssigner(centres)

    def write_batch(batch_df: DataFrame, tag: str) -> None:
        table.append(
            assigner.assign(
                batch_df.join(
                    get_batch_labels(batch_df, known_labels), "num", "left_anti"
                )
            ),
            tag,
        )

    return build_idempotent_writer(vectors, progress, table, write_batch)


def label_arriving(
    posts: DataFrame, progress: str, outbox: str, labels: DataFrame
) -> DataStreamWriter:
    """Join incoming posts to their labels and publish them to ``<outbox>/*`` for any number of downstream monitors.

    A stream-static join would scan all labels on every micro-batch. Each batch is written to a staging folder and
    then renamed to its tag, so it is published atomically and exactly once.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        folder = Folder(batch_df.sparkSession, outbox)
        tag = get_batch_tag(batch_df, batch_id)
        if not folder.has(tag):
            staging_path = f"_unfinished/_{uuid.uuid4().hex}"
            batch_df.join(get_batch_labels(batch_df, labels), "num").write.parquet(
                f"{outbox}/{staging_path}"
            )
            folder.rename(staging_path, tag)

    return posts.writeStream.option("checkpointLocation", progress).foreachBatch(
        write_batch
    )


def get_batch_labels(batch_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labels for a batch. New posts have high ``num`` values, so a range filter prunes most of the scan."""
    batch_keys = LookupTable.of(batch_df.select("num"))
    min_num, max_num = batch_keys.rows.agg(F.min("num"), F.max("num")).collect()[0]
    return labels.filter(F.col("num").between(min_num, max_num)).join(
        batch_keys.join_side(), "num", "left_semi"
    )
