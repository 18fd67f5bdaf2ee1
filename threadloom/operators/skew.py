"""Joins and top-k selection that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from threadloom.runtime import checkpoint_with_metrics

BROADCAST_BYTES = 32 << 20
JOIN_SHARD_ROWS = 1 << 19

_MAX_PUSHDOWN_LIMIT = 1000
_SALT_BUCKETS = 4096


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    Spark pushes limits of up to 1,000 below the shuffle, so a large group never ends up in a single partition.
    Larger limits are first applied to salted buckets of each group.
    """
    if count > _MAX_PUSHDOWN_LIMIT:
        salted_window = Window.partitionBy(
            *group_by, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        )
        df = df.withColumn(
            "rank", F.row_number().over(salted_window.orderBy(*order_by))
        ).filter(F.col("rank") <= count)
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= count)


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed lookup table with a measured size and a bounded number of rows per join key."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        checkpointed, size_bytes = checkpoint_with_metrics(
            df, F.expr(f"sum({_row_size_sql(df.schema)})")
        )
        return cls(checkpointed, size_bytes or 0)

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def renamed(self, *columns: str) -> LookupTable:
        return LookupTable(self.rows.toDF(*columns), self.size_bytes)

    def join_side(self) -> DataFrame:
        """Return the rows with a broadcast hint if small, or else a sort-merge hint, overriding planner estimates."""
        return self.rows.hint("broadcast" if self.is_small else "merge")

    def join_to(
        self,
        df: DataFrame,
        on: str | Sequence[str],
        salt_cols: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``df`` to this table, handling skewed join keys.

        If the join needs a shuffle, hot keys (including null) are salted by ``salt_cols``, which should distinguish
        rows with the same key. Detecting hot keys takes an extra pass over the keys of ``df``.
        """
        join_keys = [on] if isinstance(on, str) else list(on)
        if self.is_small:
            return df.join(self.join_side(), join_keys, how)
        df, lookup = shard_hot_keys(
            df, self.rows, join_keys, salt_cols, JOIN_SHARD_ROWS
        )
        return df.join(lookup.hint("merge"), [*join_keys, "shard"], how).drop("shard")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Apply :meth:`LookupTable.join_to` with a lookup table that is joined only once."""
    return LookupTable.of(lookup).join_to(df, on, salt_cols, how)


def shard_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    shard_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``shard`` column to both sides so that each (key, shard) pair has at most about ``shard_rows`` rows.

    The rows of a hot key are salted with a hash of ``salt_cols``, and its lookup rows are replicated to every shard.
    ``df`` is scanned twice.
    """
    key = F.struct(*join_keys)
    shard_counts = df.groupBy(key.alias("_hot")).agg(
        F.ceil(F.count("*") / shard_rows).alias("_shards")
    )
    hot_keys = LookupTable.of(shard_counts.filter(F.col("_shards") > 1)).join_side()
    num_shards = F.coalesce("_shards", F.lit(1))

    def with_shard(side: DataFrame, shard: Column) -> DataFrame:
        return (
            side.join(hot_keys, key == F.col("_hot"), "left")
            .withColumn("shard", shard)
            .drop("_hot", "_shards")
        )

    return (
        with_shard(df, F.pmod(F.xxhash64(*salt_cols), num_shards)),
        with_shard(lookup, F.explode(F.sequence(F.lit(0), num_shards - 1))),
    )


def _row_size_sql(schema: StructType, prefix: str = "") -> str:
    """Build SQL that estimates a row's size in bytes. Supports numbers, strings, numeric arrays and their structs."""
    size_exprs = [f"{16 + 8 * len(schema)}L"]
    for field in schema:
        column_ref = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            size_exprs.append(_row_size_sql(field.dataType, f"{column_ref}."))
        elif isinstance(field.dataType, StringType):
            size_exprs.append(f"coalesce(8 + octet_length({column_ref}), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"coalesce(16 + 8 * array_size({column_ref}), 0)")
    return " + ".join(size_exprs)
