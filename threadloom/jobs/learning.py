"""Train and save a topic classifier, then label the remaining posts with the saved model."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.classifiers import Classifier
from threadloom.runtime import checkpoint
from threadloom.settings import NOISE_TOPIC
from threadloom.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LabellingResult:
    """``predictions`` has ``(num, known_topic, predicted_topic)``. ``accuracy`` is None if no rows were held out."""

    predictions: DataFrame
    held_out: int
    accuracy: float | None


def train_and_predict(
    df: DataFrame,
    labels: DataFrame,
    classifier: Classifier,
    model_table: Table,
    hold_out_every: int = 5,
) -> LabellingResult:
    """Train on labelled rows, save the model, and predict topics for the held-out, noise and unlabelled rows.

    Rows whose ``num`` is a multiple of ``hold_out_every`` are held out of training to measure accuracy.
    """
    df = checkpoint(
        df.select("num", classifier.feature).join(
            labels.select("num", "topic"), "num", "left"
        )
    )
    is_train = F.coalesce(F.col("topic") != NOISE_TOPIC, F.lit(False)) & (
        F.col("num") % hold_out_every != 0
    )
    saved_model = model_table.replace(classifier.train(df.filter(is_train)))

    scoring_df = df.filter(~is_train)
    predicted = classifier.predict(
        saved_model, scoring_df.drop("topic")
    ).withColumnRenamed("topic", "predicted_topic")
    predictions = checkpoint(
        scoring_df.select("num", F.col("topic").alias("known_topic")).join(
            predicted, "num", "left"
        )
    )
    is_correct = (
        F.col("known_topic").eqNullSafe(F.col("predicted_topic")).cast("double")
    )
    n_held_out, accuracy = (
        predictions.filter(F.col("known_topic") != NOISE_TOPIC)
        .agg(F.count("*"), F.avg(is_correct))
        .collect()[0]
    )
    log.info(
        "%s has accuracy %s on %d held-out rows", model_table.path, accuracy, n_held_out
    )
    return LabellingResult(predictions, n_held_out, accuracy)
