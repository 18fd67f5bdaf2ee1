"""Build packed training sequences from raw documents: filter, deduplicate lines and documents, mix and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All stages except the last
preserve the columns of ``docs``.
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import line_dedup, mixing, near_dedup, quality
from threadloom.llm.queries import MIX, MIX_WEIGHTS, pack_with_checksums, read_table
from threadloom.runtime import build_session, repartition_if_small, new_scratch_path
from threadloom.sources.tables import Table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the fixed quality rules and those learned from the ``labels`` table. Empty and null texts are dropped."""
    docs = repartition_if_small(docs)
    return quality.drop_low_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. Rows left empty are retained."""
    deduped_df = line_dedup.drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id. Rows with no words or a null id are retained."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights. Upsampled rows keep their id; empty texts are dropped."""
    return mixing.mix_sources(docs, mixing.round_robin_weights(docs, MIX_WEIGHTS), MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and return the training sequence segments with their ids."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each under ``folder`` (default: a new shared scratch path).

    A rerun with the same ``sf_dir`` and ``folder`` resumes after the last completed stage, so use a new ``folder``
    whenever the input tables or settings change.
    """
    folder = folder or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    input_version = sf_dir
    for name, stage in STAGES:
        table = Table(spark, f"{folder}/{name}")
        tag = hashlib.sha256(input_version.encode()).hexdigest()[:16]
        docs = (
            table.read()
            if table.has(tag)
            else table.replace(stage(spark, docs, sf_dir), tag)
        )
        input_version = table.version()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output",
        help="the folder for the result of every stage; a stopped run goes on from there",
    )
    args = parser.parse_args()
    spark = build_session()
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        print(name, *Table(spark, f"{args.output}/{name}").folders())


if __name__ == "__main__":
    main()
