"""Tests that search vectors are stored compactly and losslessly, and are shuffled only when written."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import measure_shuffle_bytes, create_vector_df
from threadloom.operators.cells import build_index
from threadloom.operators.neighbors import search
from threadloom.operators.stored_cells import VectorFiles


def test_search_shuffles_less_than_half_the_size_of_quantized_vectors(spark):
    vectors = np.random.default_rng(0).integers(-8, 8, (2_000, 384)).astype(np.float32)
    index = build_index(
        create_vector_df(
            spark, range(len(vectors)), vectors, "num bigint, vector array<float>"
        ),
        200,
    )
    result, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: search(index, 3).toArrow()
    )
    assert sorted(result["num"].to_pylist()) == list(range(len(vectors)))
    assert [neighbors[0] for neighbors in result["neighbors"].to_pylist()] == result[
        "num"
    ].to_pylist()
    assert shuffle_bytes < vectors.nbytes / 2


@pytest.mark.parametrize(
    "element, dtype",
    [("float", np.float32), ("double", np.float64), ("tinyint", np.int8)],
)
def test_vectors_round_trip_with_duplicate_keys(spark, element, dtype):
    nums = np.arange(90) // 2
    vectors = np.random.default_rng(0).normal(0, 20, (90, 7)).astype(dtype)
    df = create_vector_df(spark, nums, vectors, f"num bigint, vector array<{element}>")
    fetched = VectorFiles.of(df.withColumn("cell", F.col("num") % 4), 4).fetch(
        nums % 4, nums
    )
    assert fetched.dtype == dtype
    assert sorted(zip(nums, fetched.tolist())) == sorted(zip(nums, vectors.tolist()))
