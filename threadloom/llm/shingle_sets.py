"""Word shingle sets and bottom-k sketches of documents, with exact Jaccard comparison of candidate pairs or groups."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import trunc_div, text_or_empty
from threadloom.operators.groups import apply_per_cell
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint, checkpoint_with_metrics

# Target number of shingles compared per cell, and the maximum number of a document's partners batched together.
CELL_SHINGLES = 1 << 22
CELL_PARTNERS = 256

# Upper limits on the average number of shingles and documents per block of a candidate group.
BLOCK_SHINGLES = 1 << 20
BLOCK_DOCS = 1024

_SETS_SCHEMA = (
    "doc_id bigint, n_shingles bigint, fingerprint string, values array<bigint>"
)
_LINKS_SCHEMA = "doc_id bigint, partner bigint"
_ROWS_PER_BATCH = 512
_SHINGLES_PER_PRODUCT = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(docs: DataFrame, width: int, smallest: int | None = None) -> DataFrame:
    """Return one ``(doc_id, n_rows, n_shingles, fingerprint, values)`` row per document id.

    ``values`` holds the shingle hashes in ascending order, truncated to the first ``smallest`` if given. Equal sets
    have equal fingerprints. The ``n_rows`` rows that share an id are deduplicated by keeping the largest set.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    sets = texts.mapInArrow(partial(_hash_texts, width, smallest), _SETS_SCHEMA)
    largest_set = F.max(F.struct("n_shingles", "fingerprint", "values")).alias("set")
    return (
        sets.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), largest_set)
        .select("doc_id", "n_rows", "set.*")
    )


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the ``(doc_id, partner)`` pairs whose full ``sets`` have a Jaccard similarity of at least ``percent``.

    ``pairs`` also needs ``n_both``, the sum of the two set sizes. Pairs are hash-partitioned into cells of bounded
    work, and each set is shuffled to a cell once, however many pairs use it there. A partner shared by millions of
    documents therefore does not become a hot key.
    """
    partner_rank = F.row_number().over(Window.partitionBy("doc_id").orderBy("partner"))
    distinct_pairs = (
        pairs.repartition("doc_id")
        .distinct()
        .withColumn("turn", trunc_div(partner_rank, CELL_PARTNERS))
    )
    distinct_pairs, total_shingles = checkpoint_with_metrics(
        distinct_pairs, F.sum("n_both")
    )
    if not total_shingles:
        return distinct_pairs.select("doc_id", "partner").filter(F.lit(False))
    cell_count = math.ceil(total_shingles / CELL_SHINGLES)
    endpoints = F.array(
        F.struct("doc_id", "partner"),
        F.struct(F.col("partner").alias("doc_id"), F.lit(None).alias("partner")),
    )
    cell_docs = distinct_pairs.select(
        F.pmod(F.xxhash64("doc_id", "turn"), F.lit(cell_count)).alias("cell"),
        F.inline(endpoints),
    )
    members = cell_docs.groupBy("cell", "doc_id").agg(
        F.collect_list("partner").alias("partners")
    )
    member_sets = members.hint("shuffle_hash").join(
        sets.select("doc_id", "values"), "doc_id"
    )
    return apply_per_cell(
        member_sets, partial(_compare_pairs, percent), _LINKS_SCHEMA, cell_count
    )


def find_links_within_groups(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return ``(doc_id, partner)`` edges that give the same connected components as all similar pairs in each group.

    ``members`` holds ``(doc_id, crowd)`` rows, where ``crowd`` is the group key. Each group is hash-partitioned into
    blocks, and a task compares the full sets of two blocks by matrix multiplication. It emits fewer edges than it has
    documents, so the full pair list is never output. Compute cost is still quadratic in the group size.
    """
    member_sizes = checkpoint(
        members.join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    required_blocks = F.greatest(
        F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCS
    )
    block_counts = LookupTable.of(
        member_sizes.groupBy("crowd").agg(F.ceil(required_blocks).alias("blocks"))
    )
    cell_count = (
        block_counts.rows.agg(
            F.sum(trunc_div(F.col("blocks") * (F.col("blocks") + 1), 2))
        ).first()[0]
        or 0
    )
    member_sets = (
        block_counts.join_to(member_sizes, "crowd", ["doc_id"])
        .hint("shuffle_hash")
        .join(sets.drop("n_shingles"), "doc_id")
    )
    replicated = member_sets.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    block = F.pmod(F.xxhash64("doc_id"), "blocks")
    other_block = F.col("other")
    cell = F.shiftrightunsigned(
        F.xxhash64(
            "crowd", F.least(block, other_block), F.greatest(block, other_block)
        ),
        2,
    )
    cell_docs = replicated.select(
        cell.alias("cell"), "doc_id", "values", (block - other_block).alias("side")
    )
    return apply_per_cell(
        cell_docs, partial(_compare_blocks, percent), _LINKS_SCHEMA, cell_count
    )


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the ``width``-word shingles in ``text``.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    width = max(min(width, len(word_hashes)), 1)
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (
            hashes ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _hash_texts(
    width: int, smallest: int | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            chunk = batch[offset : offset + _ROWS_PER_BATCH]
            sets = [hash_shingles(text, width) for text in chunk["text"].to_pylist()]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_hexdigest(hashes) for hashes in sets
                    ],
                    "values": pa.array(
                        [hashes[:smallest] for hashes in sets], pa.list_(pa.int64())
                    ),
                }
            )


def _compare_pairs(percent: int, cell: pa.Table) -> pa.Table:
    ids = cell["doc_id"].to_pylist()
    sets = dict(zip(ids, cell["values"].to_numpy()))

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return 100 * intersection_size >= percent * (len(merged) - intersection_size)

    pairs = (
        (doc_id, partner)
        for doc_id, partners in zip(ids, cell["partners"].to_pylist())
        for partner in partners
    )
    links = np.array(
        [pair for pair in pairs if is_similar(sets[pair[0]], sets[pair[1]])], np.int64
    ).reshape(-1, 2)
    return pa.table({"doc_id": links[:, 0], "partner": links[:, 1]})


def _compare_blocks(percent: int, cell: pa.Table) -> pa.Table:
    """Compare two blocks and link each non-root document to the root of its connected component.

    The sign of ``side`` identifies a row's block. It is 0 when a block is compared with itself.
    """
    ids, side, sets = (cell[name].to_numpy() for name in ("doc_id", "side", "values"))
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)
    sizes = np.fromiter(map(len, sets), np.int64)
    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    for incidence in _iter_incidence_matrices(np.concatenate(sets), sizes):
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    src, dst = np.nonzero(
        100 * intersection_sizes
        >= percent * (sizes[left, None] + sizes[right] - intersection_sizes)
    )
    roots = _find_component_roots(len(ids), left[src], right[dst])
    non_roots = np.flatnonzero(ids != ids[roots])
    return pa.table({"doc_id": ids[non_roots], "partner": ids[roots[non_roots]]})


def _iter_incidence_matrices(
    hashes: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column chunks, omitting shingles that occur only once."""
    order = np.argsort(hashes)
    hashes = hashes[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_duplicate = np.append(False, hashes[1:] == hashes[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    for start in range(0, columns.max(initial=-1) + 1, _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((len(sizes), columns[chunk][-1] - start + 1), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        yield incidence


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest index in its connected component, given ``(src, dst)`` edges."""
    roots = np.arange(count)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        src, dst = roots[src], roots[dst]
    return roots
