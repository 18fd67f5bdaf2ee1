"""Cell-partitioned tables, written once to shared storage so that tasks read cells instead of shuffling copies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileType
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from threadloom.functions.boxes import Balls, ball_order
from threadloom.functions.bundles import expand, compress_array
from threadloom.functions.matrices import (
    positions_in_runs,
    row_chunks,
    rows_by_key,
    to_matrix,
)
from threadloom.functions.vicinity import Vicinity
from threadloom.operators.cells import CellIndex, within_search_radius
from threadloom.operators.groups import apply_per_cell, compute_task_count
from threadloom.runtime import new_scratch_path
from threadloom.sources.files import Folder, resolve_arrow_path

# Number of points from other cells that a task loads into one neighbourhood batch.
NEIGHBORHOOD_ROWS = 1 << 14

_ROUTING_BATCH_ROWS = 4096
_VECTOR_BLOCK_SCHEMA = "cell bigint, width bigint, nums binary, content binary"

# Points in columnar form, with the ``vector`` column as a matrix.
Points = dict[str, np.ndarray]

# One search radius per vector, or a function of (row indices, branches) that returns a matrix of radii.
SearchRadii = np.ndarray | Callable[[np.ndarray, pa.Table], np.ndarray]


@dataclass(frozen=True)
class CellFiles:
    """A Parquet table partitioned by ``cell``, with each partition small enough for one task to read."""

    uri: str

    @classmethod
    def of(cls, df: DataFrame, num_cells: int) -> CellFiles:
        return cls.of_grouped(df.repartition(compute_task_count(df, num_cells), "cell"))

    @classmethod
    def of_grouped(cls, df: DataFrame, compression: str | None = None) -> CellFiles:
        """Write a DataFrame that is already partitioned by cell, without another shuffle."""
        uri = Folder(df.sparkSession, new_scratch_path(df.sparkSession, "cells")).uri
        df.write.partitionBy("cell").parquet(uri, compression=compression)
        return cls(uri)

    def read(self, cell: int, **filters: pa.Array) -> pa.Table | None:
        """Read a cell's rows that match ``filters`` (allowed values by column). Return None if the cell is empty."""
        filesystem, path = resolve_arrow_path(self.uri)
        entries = filesystem.get_file_info(
            FileSelector(f"{path}/cell={cell}", allow_not_found=True)
        )
        part_files = (
            pq.ParquetFile(entry.path, filesystem=filesystem)
            for entry in entries
            if entry.extension == "parquet"
        )
        batches = []
        for batch in (
            batch
            for part_file in part_files
            for batch in part_file.iter_batches(use_threads=False)
        ):
            for name, values in filters.items():
                batch = batch.filter(pc.is_in(batch[name], values))
            batches.append(batch)
        if not batches and filesystem.get_file_info(path).type == FileType.NotFound:
            raise FileNotFoundError(f"this executor cannot reach {self.uri}")
        return pa.Table.from_batches(batches) if batches else None


@dataclass(frozen=True)
class VectorFiles:
    """``(cell, num, vector)`` rows in compressed blocks, far cheaper to shuffle, store and read than array columns."""

    files: CellFiles
    dtype: type

    @classmethod
    def of(cls, points: DataFrame, num_cells: int) -> VectorFiles:
        dtype = to_arrow_type(
            points.schema["vector"].dataType.elementType
        ).to_pandas_dtype()

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                nums = batch["num"].to_numpy().astype(np.int64)
                vectors = to_matrix(batch["vector"], None)
                yield _blocks(nums, vectors, rows_by_key(batch["cell"].to_numpy()))

        def compact_blocks(blocks: pa.Table) -> pa.Table:
            cell, (nums, vectors) = blocks["cell"][0].as_py(), _decode_vector_blocks(
                blocks, dtype
            )
            return pa.table(
                _blocks(
                    nums,
                    vectors,
                    ((cell, chunk) for chunk in row_chunks(*vectors.shape)),
                )
            )

        encoded = points.select("cell", "num", "vector").mapInArrow(
            encode_batches, _VECTOR_BLOCK_SCHEMA
        )
        return cls(
            CellFiles.of_grouped(
                apply_per_cell(encoded, compact_blocks, _VECTOR_BLOCK_SCHEMA, num_cells)
            ),
            dtype,
        )

    def read(self, cell: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``num`` values of a cell's points, and their vectors as a matrix."""
        return _decode_vector_blocks(self.files.read(cell), self.dtype)

    def fetch(self, cells: np.ndarray, nums: np.ndarray) -> np.ndarray:
        """Look up stored vectors by ``cell`` and ``num``."""
        result = None
        for cell, indices in rows_by_key(cells):
            stored_nums, vectors = self.read(cell)
            if result is None:
                result = np.empty((len(nums), vectors.shape[1]), self.dtype)
            # For a duplicate num, the nth occurrence maps to its nth stored vector.
            order = np.argsort(stored_nums, kind="stable")
            indices = indices[np.argsort(nums[indices], kind="stable")]
            result[indices] = vectors[
                order[
                    np.searchsorted(stored_nums[order], nums[indices])
                    + positions_in_runs(nums[indices])
                ]
            ]
        return result


def _blocks(
    nums: np.ndarray,
    vectors: np.ndarray,
    cell_groups: Iterable[tuple[int, np.ndarray | slice]],
) -> pa.RecordBatch:
    cells, block_indices = zip(*cell_groups)
    encoded = {
        "nums": [nums[indices].tobytes() for indices in block_indices],
        "content": [compress_array(vectors[indices]) for indices in block_indices],
    }
    return pa.record_batch(
        {"cell": cells, "width": [vectors.shape[1]] * len(block_indices)} | encoded
    )


def _decode_vector_blocks(
    blocks: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    nums = [np.frombuffer(chunk.as_buffer(), np.int64) for chunk in blocks["nums"]]
    vectors = np.empty((sum(map(len, nums)), blocks["width"][0].as_py()), dtype)
    for content, chunk in zip(
        blocks["content"], np.split(vectors, np.cumsum(list(map(len, nums))))
    ):
        expand(content.as_buffer(), chunk)
    return np.concatenate(nums), vectors


@dataclass(frozen=True)
class BallFiles:
    """Point coordinates and their bounding :class:`Balls`, stored as one row per cell and read without decoding."""

    files: CellFiles
    dtypes: dict[str, type]

    @classmethod
    def of(
        cls, points: DataFrame, num_cells: int, reach: Callable[[pa.Table], np.ndarray]
    ) -> BallFiles:
        """Write ``(cell, num, vector)``, any other numeric columns, and each point's neighbour radius (``reach``)."""
        fields = points.drop("cell", "vector").schema
        dtypes = {
            field.name: to_arrow_type(field.dataType).to_pandas_dtype()
            for field in fields
        } | {"reach": float}

        def serialize_cell(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("num")
            cell = cell.append_column("reach", pa.array(reach(cell)))
            cell = cell.take(
                ball_order(to_matrix(cell["vector"]), cell["reach"].to_numpy())
            )
            arrays = vars(Balls.around(to_matrix(cell["vector"]))) | {
                name: cell[name].to_numpy() for name in dtypes
            }
            return pa.table(
                {"cell": cell["cell"][:1]}
                | {name: [values.tobytes()] for name, values in arrays.items()}
            )

        schema = ", ".join(
            [
                "cell bigint",
                *(f"{name} binary" for name in ("points", "centres", "radii", *dtypes)),
            ]
        )
        # Skip compression: each cell is read by 100+ neighbouring cells, and decompression would dominate each read.
        return cls(
            CellFiles.of_grouped(
                apply_per_cell(points, serialize_cell, schema, num_cells), "none"
            ),
            dtypes,
        )

    def read(self, cell: int) -> tuple[Points, Balls]:
        row = self.files.read(cell)
        arrays = {
            name: np.frombuffer(row[name][0].as_buffer(), self.dtypes.get(name))
            for name in row.column_names
        }
        vectors = arrays.pop("points").reshape(len(arrays["num"]), -1)
        radii = arrays.pop("radii")
        balls = Balls(vectors, arrays.pop("centres").reshape(len(radii), -1), radii)
        return arrays | {"vector": vectors, "cell": np.full(len(vectors), cell)}, balls


@dataclass(frozen=True)
class StoredCells:
    """A stored cell index: the broadcast ``top`` level, the ``lower`` levels and the ``points`` of its leaf cells."""

    top: Broadcast
    lower: tuple[CellFiles, ...]
    points: VectorFiles | BallFiles

    @classmethod
    def of(cls, index: CellIndex, points: BallFiles | None = None) -> StoredCells:
        """Store an index, or only its branches if its ``points`` are already stored."""
        top = index.points.sparkSession.sparkContext.broadcast(index.top)
        lower = tuple(CellFiles.of(branches, index.cells) for branches in index.lower)
        return cls(top, lower, points or VectorFiles.of(index.points, index.cells))

    def branches(self, depth: int, cell: int) -> pa.Table:
        """Return the sorted children of a cell ``depth`` levels below the root."""
        return (
            self.lower[depth - 1].read(cell).sort_by("child")
            if depth
            else self.top.value
        )

    def within_reach(
        self, vectors: np.ndarray, search_radii: SearchRadii
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each cell that may have a point in range of some vectors, with their row indices and search radii.

        The children of a branch are visited in descending order of the number of vectors in range.
        """
        radius_fn = (
            search_radii
            if callable(search_radii)
            else lambda indices, _: search_radii[indices, None]
        )
        return self._visits(vectors, radius_fn, np.arange(len(vectors)), 0, 0)

    def vicinities(
        self, source_cell: int, vectors: np.ndarray, search_radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, Vicinity]]:
        """Yield bounded batches of the balls outside ``source_cell`` that are in range of the query vectors.

        Each batch comes with the row indices of the vectors in range. ``search_radii`` may shrink between batches.
        """
        query_indices = []
        neighborhoods = []
        batch_rows = 0
        for cell, indices, radii in self.within_reach(vectors, search_radii):
            if cell == source_cell:
                continue
            _, balls = self.points.read(cell)
            matched_queries, matched_balls = balls.contacts(vectors[indices], radii)
            query_indices.append(indices[matched_queries])
            neighborhoods.append(Vicinity.of(balls, matched_balls))
            batch_rows += len(neighborhoods[-1].real)
            if batch_rows >= NEIGHBORHOOD_ROWS:
                yield np.unique(np.concatenate(query_indices)), Vicinity.joined(
                    neighborhoods
                )
                query_indices = []
                neighborhoods = []
                batch_rows = 0
        if batch_rows:
            yield np.unique(np.concatenate(query_indices)), Vicinity.joined(
                neighborhoods
            )

    def _visits(
        self,
        vectors: np.ndarray,
        radius_fn: Callable,
        indices: np.ndarray,
        depth: int,
        cell: int,
    ) -> Iterator[tuple]:
        branches = self.branches(depth, cell)
        centres = to_matrix(branches["centre"])
        radii = branches["radius"].to_numpy()
        batches = np.split(
            indices, range(_ROUTING_BATCH_ROWS, len(indices), _ROUTING_BATCH_ROWS)
        )
        in_range = np.hstack(
            [
                within_search_radius(
                    vectors[batch], centres, radii, radius_fn(batch, branches)
                ).T
                for batch in batches
            ]
        )
        query_counts = in_range.sum(axis=1)
        for branch in np.argsort(-query_counts, kind="stable")[
            : np.count_nonzero(query_counts)
        ].tolist():
            child = branches["child"][branch].as_py()
            query_indices = indices[in_range[branch]]
            if depth == len(self.lower):
                yield child, query_indices, radius_fn(
                    query_indices, branches.slice(branch, 1)
                )[:, 0]
            else:
                yield from self._visits(
                    vectors, radius_fn, query_indices, depth + 1, child
                )
