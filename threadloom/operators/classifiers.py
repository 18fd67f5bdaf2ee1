"""Classifiers that train on known topics and label new posts. Models are DataFrames, so they scale with topic count."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.functions.matrices import flat_values, rebatch, rows_by_key, to_lists
from threadloom.functions.text import tokens
from threadloom.operators.centres import NearestTopicAssigner, compute_topic_centroids
from threadloom.operators.skew import lookup_join
from threadloom.operators.stored_cells import CellFiles
from threadloom.operators.terms import count_terms
from threadloom.runtime import get_parallelism

# Number of title terms and model topics scored against each other per call.
GROUP_TERMS = 1 << 15
BLOCK_TOPICS = 512

# Number of titles classified per scan of the model.
BATCH_TITLES = 1 << 16

# Bias term appended once to every title. Its weights are the topic priors.
_ALL_TITLES_TERM = ""


class Classifier(Protocol):
    """Predicts a topic from the single column named by ``feature``."""

    feature: ClassVar[str]

    def train(self, examples: DataFrame) -> DataFrame:
        """Fit a model on rows labelled with a ``topic``."""

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Return ``(num, topic)`` for each row. An empty model may drop rows or return null topics."""


@dataclass(frozen=True)
class VectorClassifier:
    """Labels an ``embedding`` with the topic whose centroid is nearest."""

    feature: ClassVar[str] = "embedding"

    def train(self, examples: DataFrame) -> DataFrame:
        return compute_topic_centroids(examples)

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        return NearestTopicAssigner(model).assign(df).select("num", "topic")


@dataclass(frozen=True)
class TitleClassifier:
    """Labels a ``title`` using multinomial naive Bayes with Jelinek-Mercer smoothing.

    Each topic's term frequencies are interpolated with the global frequencies, which have weight ``smoothing``. A term
    then scores the same for every topic that lacks it, so the model stores only observed (topic, term) pairs.
    """

    feature: ClassVar[str] = "title"

    stop_words: DataFrame
    smoothing: float = 0.7

    def train(self, examples: DataFrame) -> DataFrame:
        """Return ``(topic, term, weight, prior)`` rows, including one extra null-term row per topic."""
        counts = count_terms(examples, self.stop_words)
        tf = F.col("tf")
        is_term = F.col("term").isNotNull()
        term_totals = (
            counts.filter(is_term).groupBy("term").agg(F.sum(tf).alias("term_total"))
        )
        topic_stats = counts.groupBy("topic").agg(
            F.sum(F.when(is_term, tf)).alias("topic_total"),
            F.ln(F.sum(F.when(~is_term, tf))).alias("prior"),
        )
        global_freq = (
            F.col("term_total") / counts.filter(is_term).agg(F.sum(tf)).scalar()
        )
        freq_ratio = (
            (1 - self.smoothing)
            * tf
            / F.col("topic_total")
            / (self.smoothing * global_freq)
        )
        features = lookup_join(
            counts.join(term_totals, "term", "left"), topic_stats, "topic", ["term"]
        )
        return features.select(
            "topic", "term", F.log1p(freq_ratio).alias("weight"), "prior"
        )

    def predict(self, model: DataFrame, df: DataFrame) -> DataFrame:
        """Predict topics by writing the model once in topic blocks and scanning them per batch of distinct titles."""
        blocks = 1 + model.filter(F.col("term").isNull()).count() // BLOCK_TOPICS
        block = F.pmod(F.hash("topic"), F.lit(blocks))
        term = F.coalesce("term", F.lit(_ALL_TITLES_TERM))
        entries = F.collect_list(
            F.struct("topic", F.coalesce("weight", "prior").alias("weight"))
        )
        weights = model.groupBy(block.alias("cell"), term.alias("term")).agg(
            entries["topic"].alias("topics"), entries["weight"].alias("weights")
        )
        classify = partial(
            _classify_titles, CellFiles.of(weights, blocks), blocks, GROUP_TERMS
        )

        cores = get_parallelism(df.sparkSession)
        titles = df.select("title").repartition(
            cores * (1 + df.count() // (cores * BATCH_TITLES)), "title"
        )
        titles = titles.distinct().withColumn(
            "terms", F.array_append(tokens(F.col("title")), _ALL_TITLES_TERM)
        )
        predictions = titles.mapInArrow(classify, "title string, topic int").withColumn(
            "title", F.struct("title")
        )
        keyed_df = df.select("num", F.struct("title").alias("title"))
        return lookup_join(keyed_df, predictions, "title", ["num"]).drop("title")


def _classify_titles(
    model: CellFiles, blocks: int, group_terms: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each title's top-scoring topic across all blocks (lowest id on ties). An empty model yields no rows."""
    for titles in rebatch(batches, BATCH_TITLES):
        terms = titles["terms"].combine_chunks()
        encoded = terms.flatten().dictionary_encode()
        term_ids = to_lists(
            encoded.indices.to_numpy(), terms.value_lengths().to_numpy()
        )
        groups = [
            rows
            for _, rows in rows_by_key(term_ids.offsets.to_numpy()[:-1] // group_terms)
        ]
        best_scores = np.full(len(titles), -np.inf)
        best_topics = np.zeros(len(titles), np.int32)
        for block in range(blocks):
            if (weights := model.read(block, term=encoded.dictionary)) is None:
                continue
            weight_indices = pc.index_in(
                encoded.dictionary, weights["term"].combine_chunks()
            )
            weights = weights.combine_chunks().take(weight_indices)
            for rows in groups:
                scores, topics = _predict_block_topics(term_ids.take(rows), weights)
                is_better = (scores > best_scores[rows]) | (
                    (scores == best_scores[rows]) & (topics < best_topics[rows])
                )
                best_scores[rows[is_better]], best_topics[rows[is_better]] = (
                    scores[is_better],
                    topics[is_better],
                )
        yield from pa.table({"title": titles["title"], "topic": best_topics}).filter(
            best_scores > -np.inf
        ).to_batches()


def _predict_block_topics(
    term_ids: pa.ListArray, model: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return each title's best score and topic within one model block.

    ``term_ids`` lists each title's terms as row indices into ``model``. Unknown terms map to null rows.
    """
    unique_ids, inverse = np.unique(flat_values(term_ids), return_inverse=True)
    model = model.take(unique_ids)
    topic_lists = model["topics"].combine_chunks()
    topics = topic_lists.flatten().unique().sort()
    weights = np.zeros((len(model), len(topics)))
    weights[
        pc.list_parent_indices(topic_lists), pc.index_in(topic_lists.flatten(), topics)
    ] = flat_values(model["weights"])
    scores = np.array(
        [
            weights[rows].sum(axis=0)
            for rows in np.split(inverse, np.cumsum(term_ids.value_lengths())[:-1])
        ]
    )
    return scores.max(axis=1), topics.to_numpy()[scores.argmax(axis=1)]
