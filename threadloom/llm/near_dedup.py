"""Near-duplicate detection using bottom-k sketches, verified against the full shingle sets.

1. Sketch each document as its k smallest shingle hashes, keeping one representative of identical sets.
2. Generate candidate pairs from the posting list of each retained hash.
3. Estimate each pair's similarity from the bottom-k sketch of its union, and prune unlikely pairs.
4. Verify the remaining pairs exactly, and compute connected components over the resulting edges.

Posting lists too long for pairwise expansion come from boilerplate or large groups of duplicates. Documents whose
matches may appear only in such lists are handled by :mod:`threadloom.llm.crowds`, with no loss of recall.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.llm import crowds
from threadloom.llm.columns import trunc_div
from threadloom.llm.shingle_sets import (
    find_links_within_groups,
    shingle_sets,
    similar_pairs,
)
from threadloom.operators.skew import LookupTable, lookup_join, top_per_group
from threadloom.runtime import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class NearDedupSettings:
    shingle_words: int = 5
    percent: int = 75
    """Minimum Jaccard similarity of shingle sets, as a percentage, for two documents to match."""
    sketch_size: int = 32
    list_size: int = 8
    """Maximum length of a posting list that is expanded into pairs. Affects performance only, not the result."""
    miss_probability: float = 1e-9
    """False negative probability of the sketches for a pair exactly at the similarity threshold."""

    @property
    def min_shared(self) -> int:
        """Minimum number of hashes a matching pair shares in its union sketch, except with ``miss_probability``."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size)
        )
        return sum(
            cumulative_prob <= self.miss_probability
            for cumulative_prob in accumulate(pmf)
        )

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or not self.min_shared:
            raise ValueError(
                "the sketch is too small for this threshold and miss probability"
            )


def near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept, n_rows)``, one row per id.

    Texts are split on ASCII whitespace with A-Z lowercased. ``component_id`` is the smallest id in the connected
    component, and that document is marked ``kept``. Texts without words never match. The ``n_rows`` rows sharing an id
    are treated as one document, using their largest shingle set. The null id never matches and is always kept.
    """
    documents = checkpoint(
        shingle_sets(docs, settings.shingle_words, settings.sketch_size)
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    representatives = documents.filter(is_eligible).groupBy("fingerprint")
    representatives = representatives.agg(
        F.count("*").alias("copies"),
        F.min(F.struct("doc_id", "n_shingles", "values")).alias("first"),
    )
    sketches = checkpoint(representatives.select("fingerprint", "copies", "first.*"))

    labelled = sketches.join(
        _cluster_distinct_sets(docs, sketches, settings).join_side(), "doc_id", "left"
    )
    duplicates = labelled.filter(
        (F.col("copies") > 1) | F.col("component_id").isNotNull()
    )
    component = F.coalesce("component_id", "doc_id").alias("component_id")
    joined = lookup_join(
        documents,
        duplicates.select("fingerprint", component),
        "fingerprint",
        ["doc_id"],
        "left",
    )
    component = F.when(F.col("doc_id").isNotNull(), component)
    return joined.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Keep one row per connected component, plus all rows with a null id. For duplicate ids, keep the longest text."""
    duplicates = near_duplicates(docs, settings).filter(
        F.col("doc_id").isNotNull() & (~F.col("kept") | (F.col("n_rows") > 1))
    )
    keep_flags = LookupTable.of(duplicates.select("doc_id", "kept"))
    rows = docs.select("doc_id", F.struct("*").alias("doc"))
    unaffected_rows = rows.join(keep_flags.join_side(), "doc_id", "left_anti")
    duplicate_ids = LookupTable.of(keep_flags.rows.filter("kept").select("doc_id"))
    if duplicate_ids.is_empty:
        return unaffected_rows.select("doc.*")
    duplicate_id_rows = rows.join(duplicate_ids.join_side(), "doc_id", "left_semi")
    longest = top_per_group(
        duplicate_id_rows, ["doc_id"], [F.length("doc.text").desc(), "doc.text"], 1
    )
    return unaffected_rows.select("doc").union(longest.select("doc")).select("doc.*")


def _cluster_distinct_sets(
    docs: DataFrame, sketches: DataFrame, settings: NearDedupSettings
) -> LookupTable:
    """Return ``(doc_id, component_id)`` for the documents in ``sketches`` that have at least one match."""
    postings = sketches.select(
        "doc_id", "n_shingles", F.explode("values").alias("value")
    )
    # Keep one entry beyond the limit to detect long posting lists without collecting them in full.
    truncated = top_per_group(
        postings.select("value", "doc_id"),
        ["value"],
        ["doc_id"],
        settings.list_size + 1,
    )
    posting_lists = checkpoint(
        truncated.groupBy("value")
        .agg(F.collect_list("doc_id").alias("docs"))
        .filter(F.size("docs") > 1)
    )
    is_long = F.size("docs") > settings.list_size

    candidate_pairs = checkpoint(
        _filter_candidate_pairs(posting_lists.filter(~is_long), sketches, settings)
    )
    hot_postings = lookup_join(
        postings, posting_lists.filter(is_long).select("value"), "value", ["doc_id"]
    )
    hot_key_counts = hot_postings.groupBy("doc_id", "n_shingles").count()
    hot_key_docs = LookupTable.of(
        hot_key_counts.filter(
            F.col("count") >= _min_shared_hashes(F.col("n_shingles"), settings)
        ).select("doc_id")
    )

    candidate_ids = LookupTable.of(
        candidate_pairs.select(F.explode(F.array("doc_id", "partner")).alias("doc_id"))
        .union(hot_key_docs.rows)
        .distinct()
    )
    texts = docs.select("doc_id", "text").join(
        candidate_ids.join_side(), "doc_id", "left_semi"
    )
    sets = checkpoint(shingle_sets(texts, settings.shingle_words))
    if hot_key_docs.is_empty:
        return crowds.connected_components(
            similar_pairs(candidate_pairs, sets, settings.percent)
        )

    prefix_index = crowds.build_prefix_index(
        sets.join(hot_key_docs.join_side(), "doc_id", "left_semi"), settings.percent
    )
    edges = checkpoint(
        similar_pairs(
            candidate_pairs.unionByName(crowds.leader_pairs(prefix_index)),
            sets,
            settings.percent,
        )
    )
    components = crowds.connected_components(edges)
    sparse, dense = crowds.split_dense_groups(
        crowds.unresolved_entries(prefix_index, components)
    )
    new_edges = similar_pairs(crowds.unresolved_pairs(sparse), sets, settings.percent)
    if dense is not None:
        new_edges = new_edges.union(
            find_links_within_groups(dense, sets, settings.percent)
        )
    new_edges, n_new_edges = checkpoint_with_metrics(new_edges, F.count("*"))
    return (
        crowds.connected_components(edges.union(new_edges))
        if n_new_edges
        else components
    )


def _min_shared_hashes(size: Column, settings: NearDedupSettings) -> Column:
    """Return how many sketch hashes a matching pair must share. The bound is exact if the union fits in the sketch."""
    return F.least(
        F.lit(settings.min_shared), trunc_div(settings.percent * size + 99, 100)
    )


def _filter_candidate_pairs(
    posting_lists: DataFrame, sketches: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Expand short posting lists into pairs, then filter them by set size and union sketch overlap.

    The number of pairs per document is bounded.
    """
    all_pairs = posting_lists.select("docs", F.explode("docs").alias("doc_id")).select(
        "doc_id", F.explode("docs").alias("partner")
    )
    pairs = (
        all_pairs.filter(F.col("partner") < F.col("doc_id"))
        .repartition("doc_id")
        .distinct()
    )
    doc_sketches = sketches.select("doc_id", "n_shingles", "values")
    joined = pairs.join(doc_sketches, "doc_id").join(
        doc_sketches.toDF("partner", "partner_shingles", "partner_values"), "partner"
    )
    union_sketch = F.slice(
        F.sort_array(F.array_union("values", "partner_values")), 1, settings.sketch_size
    )
    n_shared = F.size(
        F.array_intersect(union_sketch, F.array_intersect("values", "partner_values"))
    )
    sizes = F.col("n_shingles"), F.col("partner_shingles")
    is_candidate = (100 * F.least(*sizes) >= settings.percent * F.greatest(*sizes)) & (
        n_shared >= _min_shared_hashes(F.size(union_sketch), settings)
    )
    return joined.filter(is_candidate).select(
        "doc_id", "partner", (sizes[0] + sizes[1]).alias("n_both")
    )
