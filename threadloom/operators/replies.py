"""Resolve each comment's reply chain to the submission that started the thread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.forests import find_roots
from threadloom.operators.skew import lookup_join
from threadloom.runtime import checkpoint

# A parent_id is one of these prefixes followed by the parent's forum ID.
COMMENT_PREFIX = "t1_"
SUBMISSION_PREFIX = "t3_"


def assign_reply_topics(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``(num, submission_num, depth, topic)`` for every comment; a direct reply has depth 1.

    A duplicate forum ID resolves to the row with the lowest ``num``. A comment whose reply chain has a missing parent
    or a cycle gets nulls in every column but ``num``. ``topic`` is also null if the thread has no label.
    """

    def build_parent_lookup(
        posts: DataFrame, prefix: str, output_col: str
    ) -> DataFrame:
        join_key = F.concat(F.lit(prefix), "id").alias("parent_id")
        return (
            posts.filter(F.col("id").isNotNull())
            .groupBy(join_key)
            .agg(F.min("num").alias(output_col))
        )

    threads = build_parent_lookup(submissions, SUBMISSION_PREFIX, "num").join(
        labels.select("num", "topic"), "num", "left"
    )
    parents = build_parent_lookup(comments, COMMENT_PREFIX, "parent").unionByName(
        threads.withColumnRenamed("num", "submission_num"), allowMissingColumns=True
    )
    with_parents = checkpoint(
        lookup_join(
            comments.select("num", "parent_id"), parents, "parent_id", ["num"], "left"
        )
    )
    nested_replies = with_parents.filter(F.col("parent").isNotNull()).select(
        F.col("num").alias("node"), "parent"
    )
    root_comments = with_parents.filter(F.col("parent").isNull()).select(
        "num", "submission_num", "topic"
    )

    reply_roots = nested_replies.select("node").join(
        find_roots(nested_replies), "node", "left"
    )
    reply_topics = lookup_join(
        reply_roots,
        root_comments.withColumnRenamed("num", "root"),
        "root",
        ["node"],
        "left",
    )
    comment_topics = (
        reply_topics.withColumnRenamed("node", "num")
        .drop("root")
        .unionByName(root_comments.withColumn("steps", F.lit(0)))
    )
    depth = F.when(F.col("submission_num").isNotNull(), F.col("steps") + 1).cast("int")
    return comment_topics.select("num", "submission_num", depth.alias("depth"), "topic")
