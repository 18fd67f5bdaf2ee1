"""Generate candidate pairs for large groups of overlapping documents without an all-pairs comparison.

Applies prefix filtering (Xiao, Wang, Lin and Yu, 2008) to full shingle sets. With shingles sorted by ascending
frequency, two similar sets must share a prefix shingle, and the position of the first shared shingle bounds their
overlap. Documents that only quote the same passage share it too late in that order and are pruned. Duplicates are first
linked to one leader, so only pairs from different components remain to be checked. No edge that would change a
component is lost.

Filtering cannot prune a group in which many pairs fall just below the similarity threshold. Such a *dense* group yields
no pairs here and is passed downstream in full for blockwise comparison. The ``crowd`` column holds the group id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.columns import trunc_div
from threadloom.operators.forests import components
from threadloom.operators.skew import LookupTable, lookup_join
from threadloom.runtime import checkpoint

# A shingle groups its documents if more than FEW_OUTSIDERS are outside its largest component. A group is dense if its
# estimated pair count is at least DENSE_SHARE of its size squared. Both affect only performance, not results.
FEW_OUTSIDERS = 64
DENSE_SHARE = 0.25


def build_prefix_index(shingle_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``(value, doc_id, size, room)`` for each shingle that could be the first shared with a similar document.

    ``room`` is the maximum size of another set that can still meet the threshold if this is their first shared shingle.
    """
    shingles = shingle_sets.select(
        "doc_id", F.col("n_shingles").alias("size"), F.explode("values").alias("value")
    )
    with_counts = lookup_join(
        shingles,
        shingles.groupBy("value").count().filter("count > 1"),
        "value",
        ["doc_id"],
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    shared = with_counts.groupBy("doc_id", "size").agg(
        F.count("*").alias("n_shared"), sorted_shingles.alias("values")
    )
    prefix_len = (
        F.col("n_shared") - trunc_div(threshold_pct * F.col("size") + 99, 100) + 1
    )
    prefixes = shared.filter(prefix_len > 0).select(
        "doc_id",
        "size",
        "n_shared",
        F.posexplode(F.slice("values", 1, prefix_len.cast("int"))).alias(
            "place", "value"
        ),
    )
    max_size = trunc_div(
        (100 + threshold_pct) * (F.col("n_shared") - F.col("place")), threshold_pct
    ) - F.col("size")
    return checkpoint(
        prefixes.select("value", "doc_id", "size", max_size.alias("room"))
    )


def leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each entry with its shingle's leader: the entry with the largest ``room``, so most likely to match all."""
    leader = F.max(
        F.struct("room", (-F.col("size")).alias("smallness"), "doc_id")
    ).alias("best")
    leaders = (
        entries.groupBy("value")
        .agg(leader, F.count("*").alias("members"))
        .filter("members > 1")
    )
    return _candidate_pairs(
        entries,
        leaders.select("value", "best.doc_id", -F.col("best.smallness"), "best.room"),
    )


def unresolved_entries(entries: DataFrame, labels: LookupTable) -> DataFrame:
    """Return the index entries that could still merge two components, given ``(doc_id, component_id)`` labels.

    In any such pair, at least one document is ``outside`` the largest component of their first shared shingle.
    """
    labelled = entries.join(labels.join_side(), "doc_id", "left")
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    size_bounds = F.min("least_size").alias("least_size"), F.max("most_room").alias(
        "most_room"
    )
    grouped = labelled.withColumnsRenamed(
        {"size": "least_size", "room": "most_room"}
    ).groupBy("value", "component_id")
    multi_component = (
        grouped.agg(F.count("*").alias("members"), *size_bounds)
        .groupBy("value")
        .agg(
            F.max(F.struct("members", "component_id"))["component_id"].alias("largest"),
            F.count("*").alias("parts"),
            *size_bounds,
        )
        .filter("parts > 1")
    )
    eligible = lookup_join(labelled, multi_component, "value", ["doc_id"]).filter(
        "size <= most_room AND least_size <= room"
    )
    return checkpoint(
        eligible.selectExpr(
            *entries.columns, "component_id", "component_id != largest AS outside"
        )
    )


def split_dense_groups(entries: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the unresolved entries left to pair, and ``(doc_id, crowd)`` for dense groups (None if there are none)."""
    shingle_stats = entries.groupBy("value").agg(
        F.min("doc_id").alias("first"),
        F.count("*").alias("members"),
        F.count_if("outside").alias("outsiders"),
    )
    hot_shingles = LookupTable.of(
        shingle_stats.filter(F.col("outsiders") > FEW_OUTSIDERS)
    )
    if hot_shingles.is_empty:
        return entries, None
    edges = (
        hot_shingles.join_to(entries, "value", ["doc_id"])
        .filter("doc_id != first")
        .select("doc_id", "first")
    )
    members = connected_components(edges.distinct()).renamed("doc_id", "crowd")
    shingle_stats = members.renamed("first", "crowd").join_to(
        hot_shingles.rows, "first", ["value"]
    )
    pair_counts = shingle_stats.groupBy("crowd").agg(
        F.sum(F.col("members").cast("double") * F.col("outsiders")).alias("pairs")
    )
    group_stats = pair_counts.join(members.rows.groupBy("crowd").count(), "crowd")
    dense_groups = LookupTable.of(
        group_stats.filter(F.col("pairs") >= DENSE_SHARE * F.col("count") ** 2).select(
            "crowd"
        )
    )
    if dense_groups.is_empty:
        return entries, None
    dense_shingles = dense_groups.join_to(shingle_stats, "crowd", ["value"]).select(
        "value"
    )
    remaining = lookup_join(entries, dense_shingles, "value", ["doc_id"], "left_anti")
    return remaining, dense_groups.join_to(members.rows, "crowd", ["doc_id"])


def unresolved_pairs(entries: DataFrame) -> DataFrame:
    """Pair each unresolved entry flagged ``outside`` with entries for the same shingle in other components."""
    outside_entries = entries.filter("outside").select(
        "value", "doc_id", "size", "room", "component_id"
    )
    return _candidate_pairs(entries, outside_entries, "component_id")


def connected_components(edges: DataFrame) -> LookupTable:
    """Return ``(doc_id, component_id)`` for every edge endpoint, identifying each component by its smallest id."""
    members = checkpoint(
        components(edges.toDF("num_a", "num_b").withColumn("weight", F.lit(0.0)))
    )
    roots = LookupTable.of(
        members.groupBy("root").agg(
            F.least(F.min("node"), F.col("root")).alias("component_id")
        )
    )
    labels = roots.join_to(members, "root", ["node"]).select("node", "component_id")
    return LookupTable.of(labels.union(roots.rows).toDF("doc_id", "component_id"))


def _candidate_pairs(
    entries: DataFrame, partners: DataFrame, group_col: str | None = None
) -> DataFrame:
    """Join entries to partners by shingle and return ``(doc_id, partner, n_both)`` for pairs within the size bounds."""
    partner_cols = [
        "value",
        "partner",
        "partner_size",
        "partner_room",
        "partner_group",
    ][: len(partners.columns)]
    joined = lookup_join(entries, partners.toDF(*partner_cols), "value", ["doc_id"])
    is_distinct = (
        F.col(group_col) != F.col("partner_group")
        if group_col
        else F.col("doc_id") != F.col("partner")
    )
    candidates = joined.filter(is_distinct).filter(
        "size <= partner_room AND partner_size <= room"
    )
    return candidates.select(
        "doc_id", "partner", (F.col("size") + F.col("partner_size")).alias("n_both")
    )
