"""Consecutive row numbering that avoids sorting a whole table, or a whole group, in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.functions.numbers import floor_div
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint_with_metrics
from threadloom.sources.archives import LINES_PER_RUN

# Upper bound on the size of one row of an offset table, excluding its group key.
_OFFSET_BYTES = 96


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows consecutively from ``start``. ``order_by`` should leave no ties.

    The rows are range-partitioned and sorted, and only one count per partition is collected to compute the offsets.
    """
    partitioned, max_partition_id = checkpoint_with_metrics(
        _range_partition_and_sort(df, order_by), F.max("_range")
    )
    stats_rows = (
        partitioned.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
        if max_partition_id
        else []
    )
    partition_stats = {row[0]: row[1:] for row in stats_rows}
    counts, first_ids = zip(
        *(
            partition_stats.get(partition_id, (0, 0))
            for partition_id in range(max(partition_stats, default=0) + 1)
        )
    )
    offsets = np.array(
        [
            first_number - first_id
            for first_number, first_id in zip(
                accumulate(counts, initial=start), first_ids
            )
        ]
    )
    return partitioned.withColumn(
        output_col, F.col("_serial") + F.lit(offsets)[F.col("_range")]
    ).drop("_range", "_serial")


def number_rows_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null group from 1.

    A large group spans many partitions, each offset by the group's row count in the preceding ones.
    """
    size_metrics = F.approx_count_distinct(F.xxhash64(group_col, "_range")), F.max(
        F.octet_length(F.col(group_col).cast("string"))
    )
    partitioned, run_count, max_key_bytes = checkpoint_with_metrics(
        _range_partition_and_sort(df, [group_col, *order_by]), *size_metrics
    )
    run_stats = partitioned.groupBy(group_col, "_range").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(group_col).orderBy("_range"))
    offsets = run_stats.select(
        group_col, "_range", (running_count - F.col("_last")).alias("_shift")
    )
    offsets = LookupTable(
        offsets, run_count * (_OFFSET_BYTES + (max_key_bytes or 0))
    ).join_side()
    return partitioned.join(offsets, [group_col, "_range"]).select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(output_col)
    )


def sort_lines_within_partitions(lines: DataFrame, group_col: str) -> DataFrame:
    """Sort each partition by ``group_col``, ``file_name`` and ``line_no``, and add partition and row IDs."""
    return _with_partition_positions(
        lines.sortWithinPartitions(group_col, "file_name", "line_no")
    )


def number_lines(
    lines: DataFrame, file_order: Sequence[Column | str], output_col: str, start: int
) -> DataFrame:
    """Number rows consecutively in file and line order.

    ``lines`` must be materialized output of :func:`sort_lines_within_partitions`, filtered to one ``group_col`` value.

    Only the row counts of runs of lines are sorted and summed, so the rows themselves are not shuffled. If lines are
    interleaved across partitions, which does not happen when reading archives, they are first shuffled by run.
    """
    lines = lines.withColumn(
        "_run",
        F.struct(
            "file_name", floor_div(F.col("line_no"), LINES_PER_RUN).alias("number")
        ),
    )
    run_stats = lines.groupBy("_range", "file_name", "_run").agg(
        F.count("*").alias("rows"),
        F.min("_serial").alias("serial"),
        F.min("line_no").alias("low"),
        F.max("line_no").alias("high"),
    )
    cumulative_window = Window.orderBy(
        *file_order, "_run", "low", "_range"
    ).rowsBetween(Window.unboundedPreceding, 0)
    run_window = Window.partitionBy("_run").orderBy("low", "_range")
    offsets = run_stats.withColumn(
        "first", F.sum("rows").over(cumulative_window) - F.col("rows") + start
    ).select(
        "_range",
        "_run",
        (F.col("first") - F.col("serial")).alias("_shift"),
        F.first("first").over(run_window).alias("_run_start"),
        (F.lag("high").over(run_window) > F.col("low")).alias("_interleaved"),
    )
    size_bytes = F.sum(_OFFSET_BYTES + F.octet_length("_run.file_name"))
    offsets, size_bytes, interleaved_count = checkpoint_with_metrics(
        offsets, size_bytes, F.count_if("_interleaved")
    )
    if interleaved_count:
        row_number = (
            F.col("_run_start")
            + F.row_number().over(Window.partitionBy("_run").orderBy("line_no"))
            - 1
        )
    else:
        row_number = F.col("_serial") + F.col("_shift")
    numbered = lines.join(
        LookupTable(offsets, size_bytes or 0).join_side(), ["_range", "_run"]
    ).withColumn(output_col, row_number)
    return numbered.drop("_serial", *offsets.columns)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_col: str | None = None,
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based ``int`` rank, either globally or within each group."""
    ranked = (
        number_rows_per_group(df, group_col, order_by, output_col)
        if group_col
        else number_rows(df, order_by, output_col)
    )
    return ranked.withColumn(output_col, F.col(output_col).cast("int"))


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort the rows, adding a partition ID and a row ID that is consecutive within the partition.

    Range boundaries are sampled, so the result must be materialized for downstream reads to see the same partitions.
    """
    return _with_partition_positions(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    )


def _with_partition_positions(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"_range": F.spark_partition_id(), "_serial": F.monotonically_increasing_id()}
    )
