"""Executor-side helpers for converting between Arrow list columns and NumPy matrices, and for computing distances."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Maximum number of elements in a temporary matrix built by a task.
CHUNK_VALUES = 1 << 18


def flat_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    combined = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return combined.flatten().to_numpy(zero_copy_only=False)


def to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert equal-length lists to a read-only matrix, one row per list. ``dtype=None`` keeps the source type."""
    return np.asarray(flat_values(column), dtype).reshape(
        len(column), -1 if len(column) else 0
    )


def to_lists(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.ListArray:
    """Build a list column from the rows of a matrix, or from flat values and per-list lengths."""
    if lengths is None:
        lengths = np.full(len(values), values.shape[1])
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values.ravel())
    )


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``batch_size`` rows; the last may be smaller."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        while sum(map(len, buffered)) >= batch_size:
            table = pa.Table.from_batches(buffered)
            yield table[:batch_size]
            buffered = table[batch_size:].to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def rows_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key paired with its row indices."""
    unique_keys, counts = np.unique(keys, return_counts=True)
    return zip(
        unique_keys.tolist(),
        np.split(np.argsort(keys, kind="stable"), np.cumsum(counts)[:-1]),
    )


def row_chunks(num_rows: int, num_cols: int, block_size: int = 1) -> Iterator[slice]:
    """Return row slices that split a matrix computation into bounded chunks aligned to ``block_size``."""
    step = block_size * max(1, CHUNK_VALUES // max(1, num_cols * block_size))
    return (
        slice(start, min(start + step, num_rows)) for start in range(0, num_rows, step)
    )


def true_entries(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a sparse mask's true entries in row-major order, scanning 8-byte words."""
    flat = mask.ravel()
    aligned_len = len(flat) - len(flat) % 8
    words = flat[:aligned_len].view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words[word_idx].view(bool))
    flat_idx = np.concatenate(
        [
            (word_idx << 3)[byte_idx >> 3] + (byte_idx & 7),
            aligned_len + np.flatnonzero(flat[aligned_len:]),
        ]
    )
    row_idx = flat_idx // max(mask.shape[1], 1)
    return row_idx, flat_idx - row_idx * mask.shape[1]


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys. ``keys`` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def squared_distances(
    queries: np.ndarray, targets: np.ndarray, block_size: int = 1
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Compute squared query-to-target distances by matrix multiplication, in bounded chunks aligned to ``block_size``.

    Yields each chunk's query slice, its squared distances, and a column of per-row floating-point error bounds.
    """
    origin, num_dims = targets[0], targets.shape[1]
    targets = targets - origin
    target_sq_norms = np.einsum("ij,ij->i", targets, targets)
    right = np.vstack([-2 * targets.T, np.ones(len(targets)), target_sq_norms])
    for chunk in row_chunks(len(queries), max(targets.shape), block_size):
        left = np.ones((chunk.stop - chunk.start, num_dims + 2))
        centred = np.subtract(queries[chunk], origin, out=left[:, :num_dims])
        left[:, num_dims] = sq_norms = np.einsum("ij,ij->i", centred, centred)
        yield chunk, left @ right, 8 * (num_dims + 4) * np.finfo(np.float64).eps * (
            sq_norms[:, None] + target_sq_norms.max()
        )


def nearest_rows(queries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of the nearest target for each query."""
    origin = targets[0]
    targets = targets - origin
    half_sq_norms = np.einsum("ij,ij->i", targets, targets) / 2
    chunks = row_chunks(len(queries), max(targets.shape))
    return np.concatenate(
        [
            (half_sq_norms - (queries[chunk] - origin) @ targets.T).argmin(axis=1)
            for chunk in chunks
        ]
    )


def pair_distances(
    left: np.ndarray, left_idx: np.ndarray, right: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute Euclidean distances for the given row pairs by direct subtraction, so results are exactly symmetric."""
    sq_dists = np.empty(len(left_idx))
    for chunk in row_chunks(len(left_idx), 8 * left.shape[1]):
        diffs = right.take(right_idx[chunk], axis=0).astype(np.float64, copy=False)
        diffs -= left.take(left_idx[chunk], axis=0)
        sq_dists[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return np.sqrt(sq_dists)
