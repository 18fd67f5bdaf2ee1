"""Pack many small records into one compressed row per cell, which is much cheaper to shuffle than a row per record."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadloom.functions.matrices import rows_by_key

BUNDLES_SCHEMA = "cell bigint, size bigint, content binary"

# Number of records a task packs per batch.
PACKED_RECORDS = 1 << 19


def bundle(
    cells: np.ndarray, columns: list[np.ndarray], record_dtype: str
) -> pa.RecordBatch:
    """Pack the columns into one compressed row per distinct cell. ``record_dtype`` lists their NumPy types."""
    record_bytes = (
        np.rec.fromarrays(columns, np.dtype(record_dtype))
        .view(np.uint8, np.ndarray)
        .reshape(len(cells), -1)
    )
    keys, groups = zip(*rows_by_key(cells))
    # Bytes at the same offset in each record are similar, so they compress better when stored contiguously.
    payloads = [
        pa.compress(
            record_bytes.take(indices, axis=0).T.tobytes(), "zstd", asbytes=True
        )
        for indices in groups
    ]
    return pa.record_batch(
        {"cell": keys, "size": list(map(len, groups)), "content": payloads}
    )


def unbundle(bundles: pa.Table, record_dtype: str) -> list[np.ndarray]:
    """Unpack rows produced by :func:`bundle` back into columns."""
    dtype, chunks = np.dtype(record_dtype), []
    for num_records, payload in zip(bundles["size"].to_pylist(), bundles["content"]):
        byte_planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), num_records * dtype.itemsize, "zstd"),
            np.uint8,
        )
        chunks.append(
            np.frombuffer(byte_planes.reshape(-1, num_records).T.tobytes(), dtype)
        )
    return [np.concatenate([chunk[name] for chunk in chunks]) for name in dtype.names]


def compress_array(values: np.ndarray) -> bytes:
    """Compress a numeric array losslessly using byte shuffling followed by zstd."""
    value_bytes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize)
    )
    return pa.compress(
        np.ascontiguousarray(value_bytes.T).ravel(), "zstd", asbytes=True
    )


def expand(payload: pa.Buffer, out: np.ndarray) -> None:
    """Decompress the output of :func:`compress_array` into the contiguous array ``out``."""
    byte_planes = np.frombuffer(
        pa.decompress(payload, out.nbytes, "zstd"), np.uint8
    ).reshape(out.itemsize, -1)
    for out_bytes, plane in zip(
        out.view(np.uint8).reshape(-1, out.itemsize).T, byte_planes
    ):
        out_bytes[:] = plane
