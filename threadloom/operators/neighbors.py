"""Nearest-neighbour search by Euclidean distance, either exact or calibrated to a target recall.

A query first searches its home cell, which gives an upper bound on the distance to its neighbours. Its task then reads
the other cells whose lower bound lies within that radius from shared storage, so probing a cell needs no shuffle.

An approximate search uses only a fraction of that radius, calibrated on a small sample of exact queries. If the cells
separate the vectors poorly, even that would probe most of them. The search then probes a few cells and refines the
result with NN-descent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.functions.boxes import knn_radius_bounds
from threadloom.functions.matrices import rebatch, rows_by_key, to_lists, to_matrix
from threadloom.functions.neighbor_lists import (
    NEIGHBOR_LISTS,
    NearestPoints,
    nearest_in_cell,
)
from threadloom.functions.vicinity import Vicinity
from threadloom.operators.cells import CellIndex, build_index
from threadloom.operators.copies import deduplicate_vectors
from threadloom.operators.descent import descend
from threadloom.operators.groups import apply_per_cell
from threadloom.operators.sampling import bernoulli_condition
from threadloom.operators.skew import LookupTable, top_per_group
from threadloom.operators.stored_cells import BallFiles, Points, StoredCells
from threadloom.runtime import (
    checkpoint,
    parquet_checkpoint,
    checkpoint_with_metrics,
    get_parallelism,
    repartition_if_small,
)
from threadloom.settings import SEED
from threadloom.sources.tables import empty_frame

# An exact search of high-dimensional vectors probes many cells, so it uses fewer, larger ones.
EXACT_CELL_ROWS = 8192
APPROXIMATE_CELL_ROWS = 2048

DEFAULT_RECALL = 0.96
TRIAL_QUERIES = 400

# Probing more full cells than this per point costs more than NN-descent, which is initialized with a quarter as many.
# A probe takes about 20 microseconds and needs no shuffle; NN-descent takes about 10 milliseconds per point and
# shuffles each vector dozens of times.
CELL_PROBE_BUDGET = 512

# Number of queries a task searches per batch. Queries in a batch share each cell read.
QUERY_ROWS = 1 << 14

_MIN_TASK_QUERIES = 512
_INFINITY = float("inf")


def find_nearest_neighbors(
    vectors: DataFrame,
    count: int,
    vector_col: str = "embedding",
    recall: float = 1.0,
    seed: int = SEED,
    query_filter: Column | None = None,
) -> DataFrame:
    """Return each row's ``count`` nearest other rows as ``(num, neighbors, distances)``.

    Neighbours are ordered by distance, then ``num``. With ``recall`` below 1, about that fraction of them are true
    nearest neighbours; distances are always exact. If ``query_filter`` is given, only matching rows are queried.
    """
    deduplicated = deduplicate_vectors(vectors, vector_col, count + 1)
    index = build_index(
        deduplicated.kept,
        EXACT_CELL_ROWS if recall >= 1 else APPROXIMATE_CELL_ROWS,
        count + 1,
        seed,
    )
    if index is None:
        return empty_frame(vectors.sparkSession, NEIGHBOR_LISTS)
    if query_filter is None:
        return drop_self_neighbors(
            deduplicated.extend(search(index, count + 1, recall=recall, seed=seed)),
            count,
        )
    queries = checkpoint(
        vectors.filter(query_filter).select("num", F.col(vector_col).alias("vector"))
    )
    return drop_self_neighbors(search(index, count + 1, queries, recall, seed), count)


def explode_neighbors(neighbor_lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into ``(num, rank, neighbor, distance)`` rows."""
    pairs = neighbor_lists.select(
        "num",
        F.posexplode(F.arrays_zip("neighbors", "distances")).alias("position", "pair"),
    )
    return pairs.select(
        "num",
        (F.col("position") + 1).alias("rank"),
        F.col("pair.neighbors").alias("neighbor"),
        F.col("pair.distances").alias("distance"),
    )


def drop_self_neighbors(neighbor_lists: DataFrame, count: int) -> DataFrame:
    """Trim lists of ``count + 1`` neighbours to ``count`` by dropping the row itself or, if absent, the last entry."""
    self_position = F.coalesce(
        F.nullifzero(F.array_position("neighbors", F.col("num"))), F.lit(count + 1)
    ).cast("int")

    def drop_self(name: str) -> Column:
        return F.concat(
            F.slice(name, 1, F.col("own") - 1), F.slice(name, F.col("own") + 1, count)
        ).alias(name)

    return neighbor_lists.withColumn("own", self_position).select(
        "num", drop_self("neighbors"), drop_self("distances")
    )


def search(
    index: CellIndex,
    count: int,
    queries: DataFrame | None = None,
    recall: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Return neighbour lists of the ``count`` nearest indexed points for materialized ``(num, vector)`` queries.

    If ``queries`` is omitted, the indexed points are used as queries and each is included in its own results.
    """
    cells = StoredCells.of(index)
    query_count = index.size if queries is None else queries.count()
    assigned_queries = (
        index.points if queries is None else index.locate(queries, query_count)
    )

    def probe_cells(radius_fraction: float) -> DataFrame:
        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, QUERY_ROWS):
                query_ids = batch["num"].to_numpy()
                home_cells = batch["cell"].to_numpy()
                vectors = (
                    cells.points.fetch(home_cells, query_ids)
                    if is_self_search
                    else to_matrix(batch["vector"], None)
                )
                yield from _find_nearest_points(
                    cells, count, radius_fraction, home_cells, vectors
                ).lists(query_ids).to_batches()

        # Vectors of indexed points are read from the stored cells, so only their IDs are shuffled.
        is_self_search = queries is None
        query_df = (
            assigned_queries.select("num", "cell")
            if is_self_search
            else assigned_queries.select("num", "vector", "cell")
        )
        return _partition_by_home_cell(query_df, query_count).mapInArrow(
            search_batches, NEIGHBOR_LISTS
        )

    if recall >= 1 or index.cells == 1:
        return probe_cells(1.0)
    calibration = _RecallCalibration.run(
        index, cells, assigned_queries, query_count, count, recall, seed
    )
    if queries is not None or calibration.sufficient <= calibration.affordable:
        return probe_cells(calibration.sufficient)
    return descend(
        probe_cells(calibration.opening),
        index,
        count,
        partial(calibration.recall, count=count),
        recall,
        seed,
    )


def distances_at_ranks(index: CellIndex, ranks: Sequence[int]) -> DataFrame:
    """Return the indexed ``(num, vector, cell)`` rows with exact ``distances`` to their neighbours at ``ranks``.

    Rank 1 is the point itself, and ranks beyond the index size are clamped to the farthest point. Intended for
    low-dimensional coordinates, where bounding boxes and balls around small groups of points prune most of a cell.
    """
    positions = np.minimum(ranks, index.size) - 1
    count = max(ranks)
    points = index.points.select("cell", "num", "vector")
    files = BallFiles.of(
        points,
        index.cells,
        lambda cell: knn_radius_bounds(to_matrix(cell["vector"]), count),
    )
    cells = StoredCells.of(index, files)

    def search_cell(leaf: pa.Table) -> pa.Table:
        home_cell = leaf["cell"][0].as_py()
        cell_points, distances = _knn_distances(cells, home_cell, count)
        vectors = cell_points["vector"]
        distances = to_lists(distances[:, positions])
        return pa.table(
            {
                "num": cell_points["num"],
                "vector": to_lists(vectors),
                "cell": cell_points["cell"],
                "distances": distances,
            }
        )

    schema = "num bigint, vector array<double>, cell bigint, distances array<double>"
    return apply_per_cell(index.leaves(), search_cell, schema, index.cells)


def _knn_distances(
    cells: StoredCells, home_cell: int, count: int
) -> tuple[Points, np.ndarray]:
    """Return a cell's points and, for each, the distances to its ``count`` nearest points in ascending order."""
    cell_points, balls = cells.points.read(home_cell)
    vectors = cell_points["vector"]
    home_vicinity = Vicinity.of(balls, np.arange(len(balls.radii)))
    distances = home_vicinity.lower_distances(
        vectors, cell_points["reach"], np.full((len(vectors), count), np.inf)
    )
    search_radii = distances[:, -1].copy()
    for rows, vicinity in cells.vicinities(home_cell, vectors, search_radii):
        distances[rows] = vicinity.lower_distances(
            vectors[rows], search_radii[rows], distances[rows]
        )
        search_radii[rows] = distances[rows, -1]
    return cell_points, np.sort(distances, axis=1)


class NearestTargetIndex:
    """Nearest-neighbour lookup over a fixed set of ``(num, vector)`` targets, reusable across query batches.

    The targets are broadcast if their measured size is small. Larger sets are indexed, and searching them
    requires a shuffle.
    """

    def __init__(self, targets: DataFrame) -> None:
        target_lookup = LookupTable.of(targets)
        self._shared = self._index = None
        if not target_lookup.is_small:
            self._index = build_index(
                deduplicate_vectors(target_lookup.rows, "vector", 1).kept,
                EXACT_CELL_ROWS,
            )
        elif not target_lookup.is_empty:
            self._shared = targets.sparkSession.sparkContext.broadcast(
                target_lookup.rows.toArrow()
            )

    def find(self, queries: DataFrame) -> DataFrame:
        """Return the nearest target of each ``(num, vector)`` query as ``(num, target, distance)``.

        Ties go to the lowest target ID. ``target`` and ``distance`` are null if there are no targets.
        """
        broadcast_targets = self._shared

        def scan_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            targets = broadcast_targets.value["num"].to_numpy(), to_matrix(
                broadcast_targets.value["vector"], None
            )
            for batch in batches:
                yield from nearest_in_cell(
                    pa.Table.from_batches([batch]), *targets, 1
                ).to_batches()

        if broadcast_targets is not None:
            neighbor_lists = repartition_if_small(queries).mapInArrow(
                scan_targets, NEIGHBOR_LISTS
            )
        elif self._index is not None:
            neighbor_lists = search(self._index, 1, checkpoint(queries))
        else:
            neighbor_lists = queries.join(
                empty_frame(queries.sparkSession, NEIGHBOR_LISTS), "num", "left"
            )
        return neighbor_lists.select(
            "num",
            F.get("neighbors", 0).alias("target"),
            F.get("distances", 0).alias("distance"),
        )


@dataclass(frozen=True)
class _RecallCalibration:
    """Search radius fractions calibrated by an exact search on a sample of queries.

    The ``sufficient`` fraction achieves the target recall. The ``affordable`` fraction uses up
    :data:`CELL_PROBE_BUDGET`, and ``opening``, which initializes NN-descent, uses a quarter of it. ``radii`` holds the
    distance from each sampled query to its farthest true neighbour.
    """

    sufficient: float
    affordable: float
    opening: float
    radii: DataFrame

    @classmethod
    def run(
        cls,
        index: CellIndex,
        cells: StoredCells,
        assigned_queries: DataFrame,
        query_count: int,
        count: int,
        recall: float,
        seed: int,
    ) -> _RecallCalibration:
        sample_size = min(query_count, TRIAL_QUERIES)
        sample = assigned_queries.filter(
            bernoulli_condition(TRIAL_QUERIES / max(query_count, 1), seed + 1)
        )
        schema = f"{NEIGHBOR_LISTS}, vector {dict(assigned_queries.dtypes)['vector']}, home bigint"
        home_results = checkpoint(
            apply_per_cell(
                sample,
                partial(_search_home_cells, cells, count),
                schema,
                min(index.cells, sample_size),
            )
        )
        queries = home_results.select(
            "num",
            "vector",
            "home",
            F.coalesce(F.get("distances", count - 1), F.lit(_INFINITY)).alias("limit"),
        )
        probes = index.route(
            queries, sample_size, lambda batch, _: batch["limit"].to_numpy()[:, None]
        ).filter("cell != home")
        probes = probes.select(
            "num",
            "vector",
            "cell",
            "limit",
            F.coalesce(F.try_divide("bound", "limit"), F.lit(0.0)).alias("needed"),
        )
        probes = parquet_checkpoint(probes)
        probe_count = probes.count()

        probe_results = apply_per_cell(
            probes,
            partial(_search_probed_cells, cells, count),
            f"{NEIGHBOR_LISTS}, needed double",
            index.cells,
        )
        neighbor_lists = probe_results.unionByName(
            home_results.drop("vector", "home").withColumn("needed", F.lit(0.0))
        )
        candidates = neighbor_lists.select(
            "num", "needed", F.explode("distances").alias("distance")
        )
        true_neighbors = top_per_group(
            candidates, ["num"], ["distance", "needed"], count
        )
        true_neighbors, required_fraction = checkpoint_with_metrics(
            true_neighbors, F.percentile("needed", recall)
        )

        budget = (
            CELL_PROBE_BUDGET
            * APPROXIMATE_CELL_ROWS
            * index.cells
            / index.size
            * sample_size
        )
        budget_fractions = [1.0, 1.0]
        if probe_count > budget:
            budget_fractions = probes.agg(
                F.percentile("needed", [budget / probe_count, budget / probe_count / 4])
            ).first()[0]
        radii = true_neighbors.groupBy("num").agg(
            F.max("distance").alias("radius"), F.count("*").alias("wanted")
        )
        # Keep fractions positive so that a query whose home cell has too few points still probes every cell.
        return cls(
            *(
                max(fraction or 0.0, 1e-6)
                for fraction in (required_fraction, *budget_fractions)
            ),
            radii,
        )

    def recall(self, neighbor_lists: DataFrame, count: int) -> float:
        hits = F.filter(
            F.slice("distances", 1, count),
            lambda distance: distance <= F.col("radius") * (1 + 1e-6),
        )
        return (
            neighbor_lists.join(F.broadcast(self.radii), "num")
            .agg(F.sum(F.size(hits)) / F.sum("wanted"))
            .first()[0]
        )


def _search_home_cells(cells: StoredCells, count: int, queries: pa.Table) -> pa.Table:
    neighbor_lists = nearest_in_cell(
        queries, *cells.points.read(queries["cell"][0].as_py()), count
    )
    return neighbor_lists.append_column("vector", queries["vector"]).append_column(
        "home", queries["cell"]
    )


def _search_probed_cells(
    cells: StoredCells, count: int, visitors: pa.Table
) -> pa.Table:
    points = cells.points.read(visitors["cell"][0].as_py())
    neighbor_lists = nearest_in_cell(
        visitors, *points, count, visitors["limit"].to_numpy()
    )
    return neighbor_lists.append_column(
        "needed",
        visitors["needed"].take(pc.index_in(neighbor_lists["num"], visitors["num"])),
    )


def _partition_by_home_cell(assigned_queries: DataFrame, query_count: int) -> DataFrame:
    """Range-partition queries evenly over full task waves, co-locating each cell's queries so they share cell reads."""
    cores = get_parallelism(assigned_queries.sparkSession)
    # Range boundaries are estimated from a sample, so target less than a full batch per partition.
    waves = math.ceil(query_count / (0.8 * QUERY_ROWS * cores))
    task_count = max(1, min(waves * cores, query_count // _MIN_TASK_QUERIES))
    return assigned_queries.repartitionByRange(
        task_count, "cell", "num"
    ).sortWithinPartitions("cell")


def _find_nearest_points(
    cells: StoredCells,
    count: int,
    radius_fraction: float,
    home_cells: np.ndarray,
    vectors: np.ndarray,
) -> NearestPoints:
    """Search each vector's home cell, then probe the cells within ``radius_fraction`` of its k-NN radius there."""
    nearest = NearestPoints(vectors, count)
    for home_cell, rows in rows_by_key(home_cells):
        nearest.offer(rows, *cells.points.read(home_cell))
    for cell, rows, _ in cells.within_reach(
        nearest.vectors, radius_fraction * nearest.limits
    ):
        if len(rows := rows[home_cells[rows] != cell]):
            nearest.offer(rows, *cells.points.read(cell))
    return nearest
