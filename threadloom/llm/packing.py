"""Pack tokenized documents into training sequences using first-fit decreasing bin packing."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadloom.llm.batches import ROW_BYTES, chunk_by_key, pack_token_ids
from threadloom.llm.columns import text_or_empty
from threadloom.llm.tokenization import DocumentEncoder

PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "row_id bigint, ids binary"
)

# Sequence and row ids store the group in the high bits and the index within the group in the low bits.
_GROUP_SHIFT = 36

# Each group runs in its own task, up to this limit.
_MAX_TASKS = 200_000


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = 2048,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``docs`` with the ``tokenizer`` file and pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split, into full sequences plus one remainder. A seeded hash assigns
    documents to groups of about ``group_bytes`` of text, regardless of source, and each group is packed independently.
    The text is shuffled once, and the result does not depend on the input partitioning.

    Returns one row per piece, with its ``start`` within the document's ``doc_tokens`` tokens, its ``length``, its
    ``sequence_id``, its ``offset`` in that sequence (pieces are contiguous), and its ``ids`` as little-endian 32-bit
    integers. Empty text is encoded as just ``end_id``. Every input row is packed, even if its ``doc_id`` is null or
    duplicated; ``row_id`` uniquely identifies the input row.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one id")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text").cast("bigint") + ROW_BYTES)).first()[0]
        or 0
    )
    num_groups = max(1, math.ceil(total_bytes / group_bytes))
    num_partitions = min(num_groups, _MAX_TASKS)
    partitioned = (
        texts.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .repartitionById(num_partitions, (F.col("group") % num_partitions).cast("int"))
        .sortWithinPartitions("group", "draw")
    )
    encoder = DocumentEncoder(docs.sparkSession, tokenizer, end_id)
    return partitioned.mapInArrow(
        partial(_pack_groups, encoder, capacity, 2 * group_bytes), PIECES_SCHEMA
    )


def padded_sequences(pieces: DataFrame, pad_id: int, capacity: int = 2048) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, ids)`` rows, padding unless ``n_tokens`` is a power of two."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
    )
    padded = F.rpad("ids", F.lit(4 * capacity), F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


class BinTournamentTree:
    """A complete binary tree over bins in which each node stores the maximum remaining capacity in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin it fits, in logarithmic time, and return the bin index and offset."""
        remaining, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (remaining[2 * node] < length)
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node > 1:
            node //= 2
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and offset of each item. Items of equal length are placed in input order."""
    tree = BinTournamentTree(len(lengths), capacity)
    order = np.argsort(-lengths, kind="stable")
    placements = np.empty((len(lengths), 2), np.int64)
    placements[order] = [tree.place(length) for length in lengths[order].tolist()]
    return placements[:, 0], placements[:, 1]


def _split_groups(
    batches: Iterable[pa.RecordBatch], most_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Yield ``(group, docs)`` for each chunk of documents to pack together.

    Any number of duplicate rows can hash to the same group, so oversized groups are split into chunks. Duplicates also
    have equal length and would be adjacent in one sequence, so a chunk with duplicates is split into alternating rows.
    """
    for group, docs in chunk_by_key(batches, "group", most_bytes):
        num_splits = 1 if len(docs["draw"].unique()) == len(docs) else 2
        for split_index in range(num_splits):
            yield group, docs[split_index::num_splits]


def _pack_groups(
    encoder: DocumentEncoder,
    capacity: int,
    most_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sequence_counts, row_counts = Counter(), Counter()
    for group, docs in _split_groups(batches, most_bytes):
        token_ids, doc_bounds = encoder.encode(docs["text"])
        doc_tokens = np.diff(doc_bounds)
        piece_counts = -(-doc_tokens // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        starts = (
            np.arange(len(doc_indices))
            - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
        ) * capacity
        lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
        bin_indices, offsets = first_fit_decreasing(lengths, capacity)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].combine_chunks().take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "sequence_id": (group << _GROUP_SHIFT)
                + sequence_counts[group]
                + bin_indices,
                "offset": offsets,
                "row_id": (group << _GROUP_SHIFT) + row_counts[group] + doc_indices,
                "ids": pack_token_ids(token_ids, np.append(0, np.cumsum(lengths))),
            }
        )
        sequence_counts[group] += int(bin_indices.max()) + 1
        row_counts[group] += len(docs)
