"""Streaming jobs that incrementally update counts and rankings.

Running totals are kept in Spark's state store, and each micro-batch writes only the totals that changed. No watermarks
are used, because posts can arrive days late and must still be counted. State therefore grows with the number of
distinct keys, which is why :func:`threadloom.runtime.build_session` keeps it in RocksDB instead of on the heap.

A monitor's ``follow(stream, checkpoint_location)`` returns a writer for the caller to start, and ``read()`` returns
the current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadloom import schemas
from threadloom.operators.activity import with_day
from threadloom.operators.keywords import matching, rank_by_matches
from threadloom.operators.records import RecordKind, count_lines, parse_lines
from threadloom.operators.terms import explode_terms, top_terms, remove_stop_words
from threadloom.runtime import checkpoint
from threadloom.settings import TOP_TERMS
from threadloom.sources.tables import Table
from threadloom.streaming.sinks import KeyedTable, build_idempotent_writer


class LineAudit:
    """Per-file counts of read, kept, filtered and bad lines, computed from a stream of raw lines."""

    def __init__(self, spark: SparkSession, path: str, kind: RecordKind) -> None:
        self._counts = KeyedTable(spark, path, schemas.LINE_COUNTS, ["file_name"])
        self._kind = kind

    def follow(self, lines: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        counts = count_lines(parse_lines(lines, self._kind))
        return build_idempotent_writer(
            counts,
            checkpoint_location,
            self._counts.changes,
            self._counts.upsert,
            "update",
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class DailyActivity:
    """Exact counts of posts, distinct authors and distinct communities per topic and day, from labelled posts."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "topic int, day date, posts bigint, authors bigint, subreddits bigint"
        self._days = KeyedTable(spark, path, schema, ["topic", "day"])

    def follow(self, posts: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        # Deduplicate with one state key per name, so no state row has to hold every author of a high-volume day.
        dated_posts = with_day(posts)
        names = dated_posts.unpivot(
            ["topic", "day"], ["author", "subreddit"], "role", "name"
        )
        first_occurrences = names.dropna(subset="name").dropDuplicates().drop("name")
        events = first_occurrences.union(
            dated_posts.select("topic", "day", F.lit("post"))
        )
        counts = events.groupBy("topic", "day").agg(
            *(
                F.count_if(F.col("role") == role).alias(f"{role}s")
                for role in ("post", "author", "subreddit")
            )
        )
        return build_idempotent_writer(
            counts, checkpoint_location, self._days.changes, self._days.upsert, "update"
        )

    def read(self) -> DataFrame:
        return self._days.read()


class KeywordRanking:
    """Topics ranked by the number of labelled posts matching a keyword, with first and last match timestamps."""

    def __init__(self, spark: SparkSession, path: str, keywords: list[str]) -> None:
        schema = "topic int, matches bigint, first_utc bigint, last_utc bigint"
        self._matches = KeyedTable(spark, f"{path}/matches", schema, ["topic"])
        self._ranking = Table(spark, f"{path}/ranking", f"{schema}, rank int")
        self._keywords = keywords

    def follow(self, posts: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        def write_batch(updates_df: DataFrame, tag: str) -> None:
            self._matches.upsert(updates_df)
            self._ranking.replace(rank_by_matches(self._matches.read()), tag)

        matches_by_topic = matching(posts, self._keywords).groupBy("topic")
        created_utc = F.col("created_utc")
        totals = matches_by_topic.agg(
            F.count("*").alias("matches"),
            F.min(created_utc).alias("first_utc"),
            F.max(created_utc).alias("last_utc"),
        )
        return build_idempotent_writer(
            totals, checkpoint_location, self._ranking, write_batch, "update"
        )

    def read(self) -> DataFrame:
        return self._ranking.read()


class TopicTerms:
    """Top TF-IDF terms per topic, from labelled posts. Scores use running counts, so old posts are never rescanned."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stop_words: DataFrame,
        count: int = TOP_TERMS,
    ) -> None:
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "topic int, term string, tf bigint",
            ["topic", "term"],
        )
        self._terms = Table(
            spark, f"{path}/terms", "topic int, rank int, term string, score double"
        )
        self._stop_words = stop_words
        self._count = count

    def follow(self, posts: DataFrame, checkpoint_location: str) -> DataStreamWriter:
        def write_batch(updates_df: DataFrame, tag: str) -> None:
            self._counts.upsert(remove_stop_words(updates_df, self._stop_words))
            self._terms.replace(
                top_terms(checkpoint(self._counts.read()), self._count), tag
            )

        counts = (
            explode_terms(posts).groupBy("topic", "term").agg(F.count("*").alias("tf"))
        )
        return build_idempotent_writer(
            counts, checkpoint_location, self._terms, write_batch, "update"
        )

    def read(self) -> DataFrame:
        return self._terms.read()
