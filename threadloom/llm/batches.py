"""Rechunk a task's Arrow batches so that memory usage is independent of Spark's batch boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


def chunk_by_key(
    batches: Iterable[pa.RecordBatch], key: str, chunk_bytes: int
) -> Iterator[tuple[int, pa.Table]]:
    """Group consecutive rows by integer ``key`` into chunks of about ``chunk_bytes``. ``text`` must be non-null."""
    for key_value, slices in groupby(
        _split_by_key(batches, key), lambda batch: batch[key][0].as_py()
    ):
        for _, parts in groupby(
            _split_by_bytes(slices, chunk_bytes), lambda indexed_batch: indexed_batch[0]
        ):
            yield key_value, pa.Table.from_batches(batch for _, batch in parts)


def run_boundaries(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the ``(start, stop)`` indices of each run of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(values)] if len(values) else [])


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the ids between consecutive offsets into binary values of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _split_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in run_boundaries(batch[key].to_numpy()):
            yield batch[start:stop]


def _split_by_bytes(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    total_bytes = 0
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        chunk_ids = (total_bytes + np.cumsum(row_sizes) - row_sizes) // chunk_bytes
        total_bytes += row_sizes.sum()
        for start, stop in run_boundaries(chunk_ids):
            yield chunk_ids[start], batch[start:stop]
