"""Helpers for applying a NumPy function to many bounded-size groups of rows, keyed by a ``cell`` column."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadloom.operators.skew import shard_hot_keys
from threadloom.runtime import checkpoint, get_parallelism

# Target number of probe-side rows per call when a cell is sharded for a cogroup.
PROBE_SHARD_ROWS = 1 << 15

_GROUPS_PER_TASK = 16
_MAX_TASKS = 100_000


def assign_single_cell(df: DataFrame) -> DataFrame:
    """Assign all rows to cell 0."""
    return df.withColumn("cell", F.lit(0).cast("bigint"))


def apply_per_cell(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str, cell_count: int
) -> DataFrame:
    """Apply ``func`` to the rows of each cell. ``cell_count`` may be an estimate."""
    columns = df.columns
    return _group_by_cell(df, cell_count).applyInArrow(
        lambda group: func(group.select(columns)), schema
    )


def apply_in_single_task(
    df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to all rows in one task, without a shuffle.

    ``df`` should be materialized and known to be small. ``func`` is not called if it is empty.
    """

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from func(
                pa.Table.from_batches(batches).combine_chunks()
            ).to_batches()

    return df.coalesce(1).mapInArrow(apply_to_batches, schema)


def cogroup_by_cell(
    probe_df: DataFrame,
    build_df: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    cell_count: int,
    max_probe_rows: int = 0,
) -> DataFrame:
    """Call ``func(probe_rows, build_rows)`` for each cell that has rows on both sides.

    A cell's build side is bounded, but its probe side may have up to ``max_probe_rows`` rows. If that is too many for
    one call, the probe rows of hot cells are sharded by ``num`` and the build rows are replicated to each shard.
    ``probe_df`` is then read twice; see :func:`checkpoint_for_cogroup`.
    """
    probe_columns = probe_df.columns
    build_columns = build_df.columns
    if max_probe_rows > PROBE_SHARD_ROWS:
        probe_df, build_df = shard_hot_keys(
            probe_df, build_df, ["cell"], ["num"], PROBE_SHARD_ROWS
        )
    left, right = (
        _group_by_cell(side, cell_count + max_probe_rows // PROBE_SHARD_ROWS)
        for side in (probe_df, build_df)
    )
    output_schema = StructType.fromDDL(schema)
    empty_result = to_arrow_schema(output_schema).empty_table()

    def apply_to_cogroup(probe_rows: pa.Table, build_rows: pa.Table) -> pa.Table:
        if not len(probe_rows) or not len(build_rows):
            return empty_result
        return func(probe_rows.select(probe_columns), build_rows.select(build_columns))

    return left.cogroup(right).applyInArrow(apply_to_cogroup, output_schema)


def checkpoint_for_cogroup(df: DataFrame, count: int) -> DataFrame:
    """Checkpoint an expensive DataFrame of ``count`` rows if :func:`cogroup_by_cell` will read it twice."""
    return checkpoint(df) if count > PROBE_SHARD_ROWS else df


def compute_task_count(df: DataFrame, group_count: int) -> int:
    """Return the task count for ``group_count`` expensive groups, rounded up to full waves to avoid idle cores."""
    cores = get_parallelism(df.sparkSession)
    return max(
        1,
        min(
            group_count,
            _MAX_TASKS,
            cores * math.ceil(group_count / (cores * _GROUPS_PER_TASK)),
        ),
    )


def _group_by_cell(df: DataFrame, group_count: int) -> GroupedData:
    """Assign groups to tasks round-robin, so that each block of 1,024 consecutive cells is spread evenly.

    These groups are small in bytes but expensive to process, so size-based partitioning would leave cores idle.
    All columns are aliased because both sides of a cogroup may derive from the same DataFrame.
    """
    task_count = compute_task_count(df, group_count)
    shard_expr = "shard" if "shard" in df.columns else "0"
    with_task_ids = df.selectExpr(
        *(f"`{name}` AS `{name}`" for name in df.columns if name != "shard"),
        f"{shard_expr} AS shard",
        f"CAST(pmod(hash(cell div 1024, {shard_expr}) + cell, {task_count}) AS int) AS task",
    )
    return with_task_ids.repartitionById(task_count, "task").groupBy(
        "task", "cell", "shard"
    )
