"""Spatial partitioning of a vector table into cells of nearby points, each small enough for one task.

The cells are the leaves of a k-means tree. Its first level is fitted on a bounded sample and broadcast. Oversized
cells are split again on the executors, and those deeper levels stay distributed, so neither cell size nor broadcast
size grows with the table. A cell that k-means could not split by the last levels is hash-partitioned into children
with identical centroids, so that searches visit them all.

Every point is assigned to its nearest centroid at each level. That gives a lower bound on the distance from any
vector to all points in a cell, which lets searches prune most cells and still be exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.matrices import (
    nearest_rows,
    row_chunks,
    rows_by_key,
    squared_distances,
    to_lists,
    to_matrix,
    true_entries,
)
from threadloom.operators.groups import (
    assign_single_cell,
    cogroup_by_cell,
    apply_per_cell,
    checkpoint_for_cogroup,
)
from threadloom.operators.sampling import bernoulli_condition
from threadloom.operators.skew import LookupTable, lookup_join
from threadloom.runtime import checkpoint, parquet_checkpoint, checkpoint_with_metrics
from threadloom.settings import SEED

# Child ids of cell c start at c * MAX_CHILDREN, so six levels fit in a bigint.
MAX_CHILDREN = 1024
MAX_LEVELS = 6

# Sample size budget for fitting one split, in scalar values (rows times dimensions).
SAMPLE_VALUES = 1 << 24

# Cells may reach this multiple of their target size before another level is added.
OVERSIZE_FACTOR = 4

# Even a small table is partitioned into this many cells, provided it has enough points.
MIN_CELLS = 16

_KMEANS_STEPS = 8
_BRANCH_SCHEMA = "cell bigint, child bigint, centre array<double>"

# Maps (queries, branches) to each query's search radius for each branch, as a matrix or column vector.
SearchRadiusFn = Callable[[pa.Table, pa.Table], np.ndarray]
_StepFn = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellIndex:
    """A k-means tree index. ``points`` holds the indexed rows with their assigned ``cell``.

    ``top`` and each of the ``lower`` levels list branches: a ``child`` of a ``cell``, its ``centre`` and ``radius``.
    """

    points: DataFrame
    size: int
    cells: int
    top: pa.Table
    lower: tuple[DataFrame, ...] = ()

    def leaves(self) -> DataFrame:
        """Return one row per leaf ``cell`` without scanning the points."""
        if self.lower:
            return self.lower[-1].select(F.col("child").alias("cell"))
        single_row = self.points.sparkSession.range(1, numPartitions=1)
        return single_row.select(
            F.explode(F.lit(self.top["child"].to_numpy())).alias("cell")
        )

    def locate(self, queries: DataFrame, query_count: int) -> DataFrame:
        """Assign each ``(num, vector)`` query to the leaf ``cell`` that would contain it."""
        assigned = assign_single_cell(queries)
        for branches in (self.top, *self.lower):
            assigned = checkpoint_for_cogroup(
                _assign_child_cells(assigned, branches, self.cells, query_count).drop(
                    "radius"
                ),
                query_count,
            )
        return assigned

    def route(
        self, queries: DataFrame, query_count: int, reach: SearchRadiusFn
    ) -> DataFrame:
        """Replicate each ``(num, vector)`` query to every ``cell`` that may contain a point within its search radius.

        Each output row includes that radius as ``reach`` and the lower ``bound`` on the distance to the cell.
        """
        routed = assign_single_cell(queries).withColumn("bound", F.lit(0.0))
        step = partial(_find_candidate_branches, reach=reach)
        extra_schema = (
            "children array<bigint>, bounds array<double>, reaches array<double>"
        )
        for branches in (self.top, *self.lower):
            candidates = _apply_step(
                routed.drop("reach"),
                branches,
                step,
                extra_schema,
                self.cells,
                query_count,
            )
            candidates = checkpoint_for_cogroup(candidates, query_count)
            exploded = candidates.selectExpr(
                "*",
                "inline(arrays_zip(children, bounds, reaches)) AS (child, gap, reach)",
            )
            routed = exploded.selectExpr(
                *queries.columns,
                "child AS cell",
                "greatest(bound, gap) AS bound",
                "reach",
            )
        return routed

    def with_summary(
        self, per_cell_rows: DataFrame, name: str, agg_expr: Column
    ) -> CellIndex:
        """Add a column to every branch that aggregates ``per_cell_rows`` over the leaf cells in its subtree."""

        def aggregate_level(levels_below: int) -> DataFrame:
            child = F.call_function(
                "div", F.col("cell"), F.lit(MAX_CHILDREN**levels_below)
            )
            return per_cell_rows.groupBy(child.alias("child")).agg(agg_expr.alias(name))

        top = self.top.append_column(
            name, aggregate_level(len(self.lower)).toArrow().sort_by("child")[name]
        )
        depth = len(self.lower)
        lower = (
            level.join(aggregate_level(depth - i), "child")
            for i, level in enumerate(self.lower, start=1)
        )
        return replace(self, top=top, lower=tuple(lower))


def build_index(
    points: DataFrame, cell_rows: int, min_rows: int = 1, seed: int = SEED
) -> CellIndex | None:
    """Index materialized ``(num, vector)`` rows into cells of about ``cell_rows`` points. Return None if empty.

    Splits that would leave fewer than ``min_rows`` points in a cell are avoided. Identical vectors cannot be
    split, so large groups of duplicates must be removed first.
    """
    row_count, dim = points.agg(F.count("*"), F.max(F.size("vector"))).collect()[0]
    if not row_count:
        return None
    samples_per_child = 4 * max(min_rows, 32)
    cell_rows = max(cell_rows, 4 * min_rows)
    max_children = min(
        MAX_CHILDREN, max(2, SAMPLE_VALUES // (max(dim, 64) * samples_per_child))
    )
    split = partial(_split_cell, min_rows=min_rows, seed=seed)

    def sample_cells(df: DataFrame) -> DataFrame:
        """Sample enough points from each cell to fit its ``children``, given its ``size``."""
        fraction = F.col("children") * samples_per_child / F.col("size")
        return df.where(bernoulli_condition(fraction, seed)).select(
            "num", "vector", "cell", "children", "by_hash"
        )

    child_count = min(
        max_children,
        max(
            math.ceil(row_count / cell_rows),
            min(MIN_CELLS, row_count // samples_per_child),
        ),
    )
    points = assign_single_cell(points)
    root_plan = {
        "children": F.lit(child_count),
        "size": F.lit(row_count),
        "by_hash": F.lit(False),
    }
    top = split(sample_cells(points.withColumns(root_plan)).toArrow())
    points = parquet_checkpoint(
        _assign_child_cells(points, top, child_count, row_count)
    )
    cell_stats = _compute_cell_stats(points)
    top_stats = cell_stats.toArrow().sort_by("child")
    top = top.take(top_stats["child"]).append_column("radius", top_stats["radius"])
    cell_count = len(top)
    max_cell_size = top_stats["size"].to_numpy().max()

    lower = []
    while max_cell_size > OVERSIZE_FACTOR * cell_rows and len(lower) + 1 < MAX_LEVELS:
        fanout = F.least(F.ceil(F.col("size") / cell_rows), F.lit(max_children)).cast(
            "int"
        )
        by_hash = F.col("size") > float(
            OVERSIZE_FACTOR * cell_rows * max_children ** (MAX_LEVELS - len(lower) - 2)
        )
        plan = cell_stats.select(
            F.col("child").alias("cell"),
            "size",
            fanout.alias("children"),
            by_hash.alias("by_hash"),
        )
        branches = checkpoint(
            apply_per_cell(
                sample_cells(lookup_join(points, plan, "cell", ["num"])),
                split,
                _BRANCH_SCHEMA,
                cell_count,
            )
        )
        points = parquet_checkpoint(
            _assign_child_cells(points.drop("radius"), branches, cell_count, row_count)
        )
        cell_stats, cell_count, max_cell_size = checkpoint_with_metrics(
            _compute_cell_stats(points), F.count("*"), F.max("size")
        )
        lower.append(branches.join(cell_stats.drop("size"), "child"))
    return CellIndex(points.drop("radius"), row_count, cell_count, top, tuple(lower))


def get_parent_cell(child: int) -> int:
    """Return the id of the cell that ``child`` was split from."""
    return child // MAX_CHILDREN


def _compute_cell_stats(points: DataFrame) -> DataFrame:
    return points.groupBy(F.col("cell").alias("child")).agg(
        F.count("*").alias("size"), F.max("radius").alias("radius")
    )


def _assign_child_cells(
    rows: DataFrame, branches: pa.Table | DataFrame, cell_count: int, row_count: int
) -> DataFrame:
    """Assign each row to the nearest child of its cell; ``radius`` is its distance from that child's centroid."""
    assigned = _apply_step(
        rows,
        branches,
        _assign_nearest_branch,
        "child bigint, radius double",
        cell_count,
        row_count,
    )
    return assigned.drop("cell").withColumnRenamed("child", "cell")


def _apply_step(
    rows: DataFrame,
    branches: pa.Table | DataFrame,
    step: _StepFn,
    extra_schema: str,
    cell_count: int,
    row_count: int,
) -> DataFrame:
    """Apply ``step`` to each cell's rows and branches, appending the columns in ``extra_schema``.

    Rows are shuffled only if the branches are too large to broadcast.
    """
    schema = ", ".join(
        [*(f"{name} {data_type}" for name, data_type in rows.dtypes), extra_schema]
    )
    if isinstance(branches, DataFrame):
        level = LookupTable.of(branches)
        if not level.is_small:
            return cogroup_by_cell(
                rows,
                level.rows,
                lambda group, cell_branches: step(
                    group, cell_branches.sort_by("child")
                ),
                schema,
                cell_count,
                row_count,
            )
        branches = level.rows.toArrow().sort_by("child")
    broadcast_branches = rows.sparkSession.sparkContext.broadcast(branches)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents = broadcast_branches.value["cell"].to_numpy()
        for batch in batches:
            results = []
            for cell, row_indices in rows_by_key(batch["cell"].to_numpy()):
                start, stop = np.searchsorted(parents, [cell, cell + 1]).tolist()
                group = (
                    batch if len(row_indices) == len(batch) else batch.take(row_indices)
                )
                results.append(
                    step(
                        pa.Table.from_batches([group]),
                        broadcast_branches.value[start:stop],
                    )
                )
            if results:
                yield from pa.concat_tables(results).combine_chunks().to_batches()

    return rows.mapInArrow(process_batches, schema)


def _split_cell(sample: pa.Table, min_rows: int, seed: int) -> pa.Table:
    """Fit a cell's child centroids on a sample of its points."""
    vectors = to_matrix(sample.sort_by("num")["vector"])
    child_count = min(sample["children"][0].as_py(), len(vectors))
    if sample["by_hash"][0].as_py():
        centres = np.tile(vectors.mean(axis=0), (child_count, 1))
    else:
        centres = _k_means(vectors, child_count, min_rows, seed)
    cell = np.full(len(centres), sample["cell"][0].as_py())
    return pa.table(
        {
            "cell": cell,
            "child": cell * MAX_CHILDREN + np.arange(len(centres)),
            "centre": to_lists(centres),
        }
    )


def _k_means(vectors: np.ndarray, k: int, min_rows: int, seed: int) -> np.ndarray:
    centres = np.random.default_rng(seed).choice(vectors, k, replace=False)
    labels = nearest_rows(vectors, centres)
    # Outliers can pull centroids away from a dense region and leave it unsplit, so stop early if cluster sizes skew.
    max_cluster_size = max(np.bincount(labels).max(), 3 * len(vectors) / (k + 2))
    for _ in range(_KMEANS_STEPS):
        new_centres = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        new_labels = nearest_rows(vectors, new_centres)
        if np.bincount(new_labels).max() > max_cluster_size:
            break
        centres, labels = new_centres, new_labels
    # Dropping a centroid only adds points to the other clusters, so those still meet the minimum size.
    sizes = np.bincount(labels, minlength=len(centres))
    # Number children by descending size to balance the load when they are assigned to tasks round-robin.
    return centres[
        np.argsort(-sizes, kind="stable")[: max(1, np.count_nonzero(sizes >= min_rows))]
    ]


def _assign_nearest_branch(rows: pa.Table, branches: pa.Table) -> pa.Table:
    vectors = to_matrix(rows["vector"], None)
    centres = to_matrix(branches["centre"])
    if (centres == centres[0]).all():
        nearest = (hash_array(rows["num"].to_numpy()) % len(centres)).astype(np.int64)
    else:
        nearest = nearest_rows(vectors, centres)
    chunks = row_chunks(*vectors.shape)
    radius = np.concatenate(
        [
            np.linalg.norm(vectors[chunk] - centres[nearest[chunk]], axis=1)
            for chunk in chunks
        ]
    )
    return rows.append_column("child", branches["child"].take(nearest)).append_column(
        "radius", pa.array(radius)
    )


def _find_candidate_branches(
    queries: pa.Table, branches: pa.Table, reach: SearchRadiusFn
) -> pa.Table:
    search_radii = np.broadcast_to(
        reach(queries, branches), (len(queries), len(branches))
    )
    bounds = distance_lower_bounds(
        to_matrix(queries["vector"]),
        to_matrix(branches["centre"]),
        branches["radius"].to_numpy(),
    )
    is_candidate = bounds <= search_radii
    children = np.broadcast_to(branches["child"].to_numpy(), is_candidate.shape)
    for name, values in (
        ("children", children),
        ("bounds", bounds),
        ("reaches", search_radii),
    ):
        queries = queries.append_column(
            name, to_lists(values[is_candidate], is_candidate.sum(axis=1))
        )
    return queries


def distance_lower_bounds(
    vectors: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the distance from each vector to any point in each branch.

    A branch's points lie within its radius, and beyond the hyperplane halfway between its centroid and the centroid
    nearest to the vector. Both bounds are relaxed by more than the worst-case floating-point error.
    """
    return _pruned_lower_bounds(
        vectors, centres, radii, np.full((len(vectors), 1), np.inf)
    )


def within_search_radius(
    vectors: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    search_radii: np.ndarray,
) -> np.ndarray:
    """Return a mask of the :func:`distance_lower_bounds` within ``search_radii``, a matrix or column vector."""
    return (
        _pruned_lower_bounds(
            vectors, centres, radii, search_radii.max(axis=1, keepdims=True)
        )
        <= search_radii
    )


def _pruned_lower_bounds(
    vectors: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
    search_radii: np.ndarray,
) -> np.ndarray:
    """Return lower bounds, or infinity where a centroid is farther than the nearest by over twice the search radius."""
    centre_sq_dists = np.vstack(
        [sq_dists for _, sq_dists, _ in squared_distances(centres, centres)]
    )
    rel_error = 256 * (centres.shape[1] + 4) * np.finfo(np.float64).eps
    tiny = np.finfo(np.float64).tiny
    bounds = np.full((len(vectors), len(centres)), np.inf)
    for rows, sq_dists, _ in squared_distances(vectors, centres):
        nearest = sq_dists.argmin(axis=1)
        min_sq_dist = sq_dists[np.arange(len(sq_dists)), nearest]
        max_sq_dist = np.maximum(sq_dists.max(axis=1), -min_sq_dist)
        margin = 4 * np.sqrt(rel_error * (max_sq_dist + radii.max() ** 2) + tiny)
        row, branch = true_entries(
            sq_dists
            <= (
                (np.sqrt(np.abs(min_sq_dist)) + margin)[:, None]
                + 2 * search_radii[rows]
            )
            ** 2
        )
        sq_dists, tolerance = (
            sq_dists[row, branch],
            rel_error * (max_sq_dist[row] + radii[branch] ** 2) + tiny,
        )
        ball_bound = np.sqrt(np.maximum(sq_dists - tolerance, 0)) - radii[branch]
        plane_bound = (sq_dists - min_sq_dist[row] - tolerance) / (
            2 * np.sqrt(np.abs(centre_sq_dists[nearest[row], branch]) + tolerance)
        )
        bounds[rows.start + row, branch] = np.maximum(
            np.maximum(ball_bound, plane_bound), 0
        )
    return bounds
