"""Tests that cell assignment of high-dimensional vectors uses little task memory and does not materialize groups."""

import tracemalloc

import numpy as np
import pyarrow as pa
from threadloom.functions.matrices import to_lists
from threadloom.operators.cells import _assign_nearest_branch


def test_branch_assignment_avoids_full_copy_of_vectors():
    vectors = np.random.default_rng(0).normal(size=(10_000, 384)).astype(np.float32)
    points = pa.table({"num": np.arange(len(vectors)), "vector": to_lists(vectors)})
    branches = pa.table(
        {"child": np.arange(5), "centre": to_lists(vectors[:5].astype(float))}
    )
    tracemalloc.start()
    try:
        assignments = _assign_nearest_branch(points, branches)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert assignments["child"].to_pylist()[:5] == list(range(5))
    assert peak_bytes < vectors.nbytes
