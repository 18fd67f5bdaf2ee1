"""Exact top-k similarity search over sparse term vectors, without scoring every pair that shares a term.

Each query is first scored against the highest-weighted postings of each of its terms. This sets a score threshold,
and further targets are looked up only for terms that could still put them above it (MaxScore pruning, Turtle and
Flood, 1995). Frequent terms are pruned first. For the remaining terms, queries are scored against whole pages of
postings within a task, which emits only their top matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.matrices import flat_values
from threadloom.operators.groups import cogroup_by_cell
from threadloom.operators.selection import slice_posts
from threadloom.operators.skew import LookupTable, lookup_join, top_per_group
from threadloom.runtime import checkpoint, checkpoint_with_metrics

# Number of a term's postings returned by one lookup.
POSTINGS_PER_PAGE = 4096

# Products are summed in fixed point, so that equal sums tie exactly regardless of summation order.
_FIXED_POINT_UNIT = 2.0**-40
_TOLERANCE = 1e-8
_MATCH_SCHEMA = "query bigint, target bigint, shared_terms bigint, units bigint"


def find_similar_topics(top_terms: DataFrame, count: int = 5) -> DataFrame:
    """Return ``(topic, rank, other_topic, shared_terms, similarity)`` from ``(topic, term, score)`` rows.

    The noise topic is excluded. Topics that share their top terms may be one discussion split into several clusters.
    """
    terms = checkpoint(
        slice_posts(top_terms, drop_noise=True).select(
            "topic", "term", F.col("score").alias("weight")
        )
    )
    # Ties between identical topics go to the lowest IDs, so the rest can never be a top match.
    profiles = terms.groupBy("topic").agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("profile")
    )
    candidates = top_per_group(profiles, ["profile"], ["topic"], count + 1)
    targets = candidates.select(F.col("topic").alias("target"), F.inline("profile"))
    matches = find_top_matches(
        terms.withColumnRenamed("topic", "query"), targets, count + 1
    )
    non_self_matches = _keep_top_matches(
        matches.filter(F.col("query") != F.col("target")), count
    )
    return non_self_matches.toDF(
        "topic", "rank", "other_topic", "shared_terms", "similarity"
    )


def find_top_matches(queries: DataFrame, targets: DataFrame, count: int) -> DataFrame:
    """Return each query's top ``count`` targets as ``(query, rank, target, shared_terms, similarity)``.

    The inputs are materialized ``(query, term, weight)`` and ``(target, term, weight)`` rows with positive weights.
    Similarity is the dot product of the weights over shared terms. Ties go to the lower target ID.
    """
    postings = LookupTable.of(
        targets.select("target", "term", F.col("weight").alias("strength"))
    )
    top_postings = checkpoint(
        top_per_group(
            postings.rows, ["term"], [F.desc("strength"), "target"], count + 1
        )
    )
    initial_candidates = lookup_join(
        queries, top_postings.filter(F.col("rank") <= count), "term", ["query"]
    )
    initial_matches = checkpoint(
        _keep_top_matches(
            _score_candidates(initial_candidates, queries, postings), count
        )
    )

    thresholds = initial_matches.filter(F.col("rank") == count).select(
        "query", (F.col("similarity") - _TOLERANCE).alias("bar")
    )
    upper_bounds = top_postings.filter(F.col("rank") > count).select(
        "term", F.col("strength").alias("ceiling")
    )
    remaining_candidates = _find_remaining_candidates(
        queries.join(thresholds, "query"), postings.rows, upper_bounds, count
    )
    initial_scores = initial_matches.drop("rank")
    remaining_scores = remaining_candidates.select(
        *(F.col(name).cast(data_type) for name, data_type in initial_scores.dtypes)
    )
    return _keep_top_matches(initial_scores.union(remaining_scores).distinct(), count)


def _find_remaining_candidates(
    queries: DataFrame, postings: DataFrame, upper_bounds: DataFrame, count: int
) -> DataFrame:
    """Find the top targets for each term that could be the rarest shared term of a pair scoring at least ``bar``.

    ``bar`` is the query's score threshold. ``ceiling`` is an upper bound on the term's weight in any unscored target.
    """
    term_stats = (
        postings.groupBy("term")
        .agg(F.count("*").alias("holders"))
        .join(upper_bounds, "term")
    )
    term_stats = term_stats.withColumn(
        "pages", F.ceil(F.col("holders") / POSTINGS_PER_PAGE)
    )
    preceding_terms = (
        Window.partitionBy("query")
        .orderBy(F.desc("holders"), "term")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_preceding_score = F.coalesce(
        F.sum(F.col("weight") * F.col("ceiling")).over(preceding_terms), F.lit(0.0)
    )
    probes = (
        lookup_join(queries, term_stats, "term", ["query"])
        .withColumn("needed", (F.col("bar") - max_preceding_score) / F.col("weight"))
        .filter(F.col("ceiling") >= F.col("needed"))
        .select(
            "query",
            "term",
            F.explode(F.sequence(F.lit(0), F.col("pages") - 1)).alias("page"),
        )
    )
    cell = F.shiftright(F.xxhash64("term", "page"), 2).alias("cell")
    probes, probe_count = checkpoint_with_metrics(
        probes.select(F.col("query").alias("num"), cell), F.count("*")
    )
    paged_postings = postings.join(term_stats, "term").withColumn(
        "page", F.pmod(F.xxhash64("target"), "pages")
    )
    probed_targets = paged_postings.select(F.col("target").alias("num"), cell).join(
        probes.select("cell").distinct(), "cell"
    )

    def build_term_vectors(df: DataFrame, id_col: str, weight_col: str) -> DataFrame:
        entries = F.collect_list(F.struct("term", weight_col))
        return df.groupBy(F.col(id_col).alias("num")).agg(
            entries["term"].alias("terms"), entries[weight_col].alias("weights")
        )

    query_vectors = probes.join(build_term_vectors(queries, "query", "weight"), "num")
    target_vectors = probed_targets.join(
        build_term_vectors(postings, "target", "strength"), "num"
    )
    matches = cogroup_by_cell(
        query_vectors,
        target_vectors,
        partial(_top_matches_in_page, count=count),
        _MATCH_SCHEMA,
        1 + probe_count // POSTINGS_PER_PAGE,
        probe_count,
    )
    return matches.withColumn("similarity", F.col("units") * _FIXED_POINT_UNIT)


def _top_matches_in_page(queries: pa.Table, page: pa.Table, count: int) -> pa.Table:
    targets = page["num"].to_numpy()
    target_terms = pc.list_flatten(page["terms"]).combine_chunks().dictionary_encode()
    term_codes = target_terms.indices.to_numpy()
    target_weights = flat_values(page["weights"])
    offsets = np.cumsum([0, *pc.list_value_length(page["terms"]).to_numpy()[:-1]])
    matches = []
    for query, terms, weights in zip(
        queries["num"].to_numpy(), queries["terms"], queries["weights"].to_numpy()
    ):
        query_weights = np.append(weights, 0)[
            pc.index_in(target_terms.dictionary, terms.values).fill_null(-1).to_numpy()
        ][term_codes]
        scores = np.add.reduceat(
            (query_weights * target_weights / _FIXED_POINT_UNIT + 0.5).astype(np.int64),
            offsets,
        )
        shared_counts = np.add.reduceat(query_weights > 0, offsets, dtype=np.int64)
        matches += [
            (query, targets[i], shared_counts[i], scores[i])
            for i in np.lexsort((targets, -scores))[:count]
            if shared_counts[i]
        ]
    return pa.table(
        dict(
            zip(
                ("query", "target", "shared_terms", "units"),
                np.array(matches, np.int64).reshape(-1, 4).T,
            )
        )
    )


def _score_candidates(
    candidates: DataFrame, queries: DataFrame, postings: LookupTable
) -> DataFrame:
    candidate_terms = (
        candidates.select("query", "target").distinct().join(queries, "query")
    )
    fixed_point_product = (
        F.col("weight") * F.col("strength") / _FIXED_POINT_UNIT + 0.5
    ).cast("bigint")
    return (
        postings.join_to(candidate_terms, ["target", "term"], ["query"])
        .groupBy("query", "target")
        .agg(
            F.count("*").cast("int").alias("shared_terms"),
            (F.sum(fixed_point_product) * _FIXED_POINT_UNIT).alias("similarity"),
        )
    )


def _keep_top_matches(matches: DataFrame, count: int) -> DataFrame:
    top_matches = top_per_group(
        matches, ["query"], [F.desc("similarity"), "target"], count
    )
    return top_matches.select("query", "rank", "target", "shared_terms", "similarity")
