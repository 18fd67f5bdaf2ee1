"""Exact top-k search by inner product over impact-ordered indexes (Anh and Moffat, 2006)."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.llm.batches import run_boundaries
from threadloom.operators.groups import apply_per_cell
from threadloom.operators.skew import top_per_group

IMPACT_LEVELS = 32

# A query terminates early once at most this fraction of a shard's rows can still be in its top k.
RESCORE_SHARE = 1 / 32

# Pruning runs after reading postings down to each of these impacts. After the last, remaining candidates are rescored.
_PRUNING_LEVELS = (16, 8, 4, 3, 2, 1)
_QUERIES_PER_PASS = 128
_ROUNDING_TOLERANCE = 1e-9
_MAX_SCORE = np.iinfo(np.int64).max


def to_fixed_point(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, converting each component of ``embedding`` to ``floor(scale * x)``.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < math.inf, F.lit(False))

    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & F.forall("embedding", is_finite)
    )
    scaled = F.transform(
        "embedding", lambda value: F.floor(value.cast("double") * scale)
    )
    return valid_vectors.select(F.col("vec_id").cast("bigint"), scaled.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_rows: int = 8192,
    block_queries: int = 32_768,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` rows by inner product.

    Both inputs are integer ``(vec_id, vector)`` tables, as returned by :func:`to_fixed_point`. Rows are sharded by a
    hash of their id, so duplicate vectors do not cause skew. Each shard is indexed and searched per block of queries,
    and only its local top ``k`` results are merged. Rows with the query's own id are excluded.

    Ties are broken by the smaller id. Shorter vectors are zero-padded, and scores saturate at 64 bits. Rows with
    duplicate ids are separate candidates; queries with duplicate ids are deduplicated to the greatest vector.
    """
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    n_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)
    shard, block = (
        F.pmod(F.xxhash64("vec_id"), F.lit(count)) for count in (n_shards, n_blocks)
    )

    def replicate_to_cells(
        df: DataFrame, is_query: bool, cell_ids: Column
    ) -> DataFrame:
        return df.select(
            F.lit(is_query).alias("is_query"),
            "vec_id",
            "vector",
            F.explode(cell_ids).alias("cell"),
        )

    cells = replicate_to_cells(
        vectors, False, F.sequence(shard * n_blocks, shard * n_blocks + n_blocks - 1)
    ).union(
        replicate_to_cells(
            queries,
            True,
            F.sequence(block, F.lit(n_shards * n_blocks - 1), F.lit(n_blocks)),
        )
    )
    hits = apply_per_cell(
        cells,
        partial(_search_cell, k),
        "query_id bigint, vec_id bigint, score bigint",
        n_shards * n_blocks,
    )
    return top_per_group(hits, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


class ImpactIndex:
    """Inverted index for one shard. Each segment lists the rows with the same quantised value in one dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        self.postings_read = 0
        values = vectors.astype(np.float64)
        step = max(np.abs(values).max(initial=0) / IMPACT_LEVELS, 1)
        impacts = np.rint(values / step).astype(np.int8)

        dimensions, rows = np.nonzero(impacts.T)
        signed_impacts = impacts[rows, dimensions]
        order = np.lexsort((signed_impacts, -np.abs(signed_impacts)))
        dimensions, rows, signed_impacts = (
            dimensions[order],
            rows[order],
            signed_impacts[order],
        )
        self._segments = {level: [] for level in _PRUNING_LEVELS}
        for start, stop in run_boundaries(dimensions * 256 + signed_impacts):
            level = next(
                level
                for level in _PRUNING_LEVELS
                if level <= abs(signed_impacts[start])
            )
            self._segments[level].append(
                (dimensions[start], step * signed_impacts[start], rows[start:stop])
            )

        # Residual norm of each vector after reading the postings down to each level, including rounding error.
        tolerance = _ROUNDING_TOLERANCE * np.linalg.norm(values, axis=1)
        self._unread = {
            level: np.linalg.norm(
                values - step * impacts * (np.abs(impacts) >= level), axis=1
            )
            + tolerance
            for level in _PRUNING_LEVELS
        }

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> list[tuple[int, int, int]]:
        """Return ``(query id, row id, score)`` for the top ``k`` rows of each query.

        Segments are accumulated in descending impact order. By the Cauchy-Schwarz inequality, a row's score is at most
        its partial score plus the query norm times its residual norm. A row is pruned when this upper bound is below
        the exact scores of ``k`` other rows.
        """
        scores = np.where(self._ids[:, None] == query_ids, -np.inf, 0.0)
        hits = []
        for level, segments in self._segments.items():
            weights = np.ascontiguousarray(queries.T, np.float64)
            for dimension, impact, rows in segments:
                scores[rows] += impact * weights[dimension]
                self.postings_read += len(rows) * len(queries)

            is_active = np.ones(len(queries), bool)
            for i, (query, partial_scores) in enumerate(zip(queries, scores.T.copy())):
                candidates = self._possible(
                    query, partial_scores, self._unread[level], k
                )
                if (
                    len(candidates) <= max(k, RESCORE_SHARE * len(self._ids))
                    or level == _PRUNING_LEVELS[-1]
                ):
                    exact_scores, ids = (
                        self._exact(candidates, query),
                        self._ids[candidates],
                    )
                    top_k = np.lexsort((ids, ~exact_scores))[:k]
                    hits += [
                        (query_ids[i], *hit)
                        for hit in zip(ids[top_k], exact_scores[top_k])
                    ]
                    is_active[i] = False
            query_ids, queries, scores = (
                query_ids[is_active],
                queries[is_active],
                scores.compress(is_active, axis=1),
            )
            if not len(queries):
                break
        return hits

    def _possible(
        self,
        query: np.ndarray,
        partial_scores: np.ndarray,
        residual_norms: np.ndarray,
        k: int,
    ) -> np.ndarray:
        eligible = partial_scores > -np.inf
        if np.count_nonzero(eligible) <= k:
            return np.flatnonzero(eligible)
        threshold = self._exact(np.argpartition(partial_scores, -k)[-k:], query).min()
        upper_bounds = np.maximum(
            partial_scores + np.linalg.norm(query) * residual_norms, -_MAX_SCORE
        )
        return np.flatnonzero(eligible & (upper_bounds >= threshold))

    def _exact(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        vectors = self._vectors[rows]
        approx = vectors @ query.astype(np.float64)
        return np.where(
            np.abs(approx) < _MAX_SCORE,
            vectors @ query,
            np.where(approx > 0, _MAX_SCORE, -_MAX_SCORE),
        )


def _search_cell(k: int, cell: pa.Table) -> pa.Table:
    lengths = pc.list_value_length(cell["vector"]).to_numpy()
    matrix = np.zeros((len(cell), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        cell["vector"]
    ).to_numpy()
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()

    index = ImpactIndex(ids[~is_query], matrix[~is_query])
    query_rows = np.flatnonzero(is_query)
    hits = []
    for batch in np.split(
        query_rows, range(_QUERIES_PER_PASS, len(query_rows), _QUERIES_PER_PASS)
    ):
        hits.append(
            np.array(index.search(ids[batch], matrix[batch], k), np.int64).reshape(
                -1, 3
            )
        )
    return pa.table(dict(zip(("query_id", "vec_id", "score"), np.concatenate(hits).T)))
