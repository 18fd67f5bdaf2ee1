"""Deduplication of identical vectors, such as the embeddings of a bot's title or of ``[deleted]``.

A k-nearest-neighbour search cannot distinguish k identical vectors from any larger number. Only the first few rows of
each duplicate group are therefore processed, and the rest inherit the result of the group's canonical row. No cell or
task ever has to hold a large duplicate group.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.operators.skew import LookupTable, lookup_join, top_per_group
from threadloom.runtime import checkpoint, parquet_checkpoint, repartition_if_small


@dataclass(frozen=True)
class DeduplicationResult:
    """The retained rows and the duplicates removed by :func:`deduplicate_vectors`.

    ``kept`` holds the retained ``(num, vector)`` rows. ``surplus`` maps each removed duplicate to its canonical row as
    ``(num, twin)``, and may be None if nothing was removed. ``stored`` holds all checkpointed ``(num, vector)`` rows.
    """

    kept: DataFrame
    surplus: DataFrame | None
    stored: DataFrame

    def extend(self, results: DataFrame) -> DataFrame:
        """Given one result per retained ``num``, append a copy of the canonical result for each removed duplicate."""
        if self.surplus is None:
            return results
        results = checkpoint(results)
        canonical_ids = LookupTable.of(self.surplus.select("twin").distinct())
        canonical_results = results.withColumnRenamed("num", "twin").join(
            canonical_ids.join_side(), "twin"
        )
        return results.unionByName(
            lookup_join(self.surplus, canonical_results, "twin", ["num"]).drop("twin")
        )

    def with_masses(self, df: DataFrame) -> DataFrame:
        """Add a ``mass`` column to retained rows: the number of input rows each represents, including itself."""
        if self.surplus is None:
            return df.withColumn("mass", F.lit(1))
        masses = self.surplus.groupBy(F.col("twin").alias("num")).agg(
            (F.count("*") + 1).alias("mass")
        )
        return df.join(LookupTable.of(masses).join_side(), "num", "left").fillna(
            {"mass": 1}
        )


def deduplicate_vectors(
    df: DataFrame, vector_col: str, keep: int
) -> DeduplicationResult:
    """Retain the ``keep`` rows with the lowest ``num`` for each distinct vector; the lowest is the canonical row."""
    # A 128-bit hash identifies vectors without having to shuffle them.
    fingerprint = F.struct(
        F.xxhash64("vector").alias("high"), F.xxhash64(F.lit(1), "vector").alias("low")
    )
    points = parquet_checkpoint(
        repartition_if_small(
            df.select("num", F.col(vector_col).alias("vector"))
        ).withColumn("pile", fingerprint)
    )
    all_vectors = points.drop("pile")
    # Counting is far cheaper than ranking, so only rank rows whose hash is frequent.
    hashes = points.select("pile.high", "pile", "num")
    frequent_hashes = LookupTable.of(
        hashes.groupBy("high").count().filter(F.col("count") > keep)
    )
    if frequent_hashes.is_empty:
        return DeduplicationResult(all_vectors, None, all_vectors)
    first_rows = top_per_group(
        frequent_hashes.join_to(hashes, "high", ["num"]).select("pile", "num"),
        ["pile"],
        ["num"],
        keep + 1,
    )
    group_bounds = first_rows.groupBy("pile").agg(
        F.min("num").alias("twin"), F.max("num").alias("cut"), F.count("*").alias("n")
    )
    duplicate_groups = LookupTable.of(group_bounds.filter(F.col("n") > keep))
    with_cutoffs = duplicate_groups.join_to(points, "pile", ["num"], "left")
    is_retained = F.col("cut").isNull() | (F.col("num") < F.col("cut"))
    return DeduplicationResult(
        with_cutoffs.filter(is_retained).select("num", "vector"),
        with_cutoffs.filter(~is_retained).select("num", "twin"),
        all_vectors,
    )
