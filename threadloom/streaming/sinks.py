"""Exactly-once delivery of micro-batches to tables.

On restart, Spark replays the batch that was in progress when the query stopped. Every write is therefore tagged with
its query ID and batch ID, and a batch is skipped if its tag is already committed to the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from threadloom.runtime import checkpoint
from threadloom.sources.tables import Table

# Number of appends or upserts to accumulate before compaction.
COMPACT_AFTER = 32


def get_batch_tag(batch_df: DataFrame, batch_id: int) -> str:
    """Return an idempotency key for the batch that is stable across replays and unique across queries."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"


def build_idempotent_writer(
    stream: DataFrame,
    checkpoint_location: str,
    table: Table,
    write_batch: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(batch_df, tag)`` unless the tag is already committed to ``table``.

    That commit marks the batch as complete, so ``write_batch`` must write to ``table`` last.

    ``checkpoint_location`` is a shared folder where Spark stores the query's offsets and state. The caller sets the
    trigger and starts the writer.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = get_batch_tag(batch_df, batch_id)
        # Computing an update-mode batch advances the query state, so do it exactly once even if the write is skipped.
        output_df = checkpoint(batch_df) if mode == "update" else batch_df
        if not table.has(tag):
            write_batch(output_df, tag)
        if mode == "append":
            table.compact(COMPACT_AFTER)

    return (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(process_batch)
    )


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts append only the changed rows, and reads return the latest revision for each key.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.changes = Table(spark, path, f"{schema}, revision bigint")
        self.keys = list(keys)

    def read(self) -> DataFrame:
        return self._newest(self.changes.read()).drop("revision")

    def upsert(self, df: DataFrame, tag: str = "") -> None:
        num_writes = len(self.changes.folders())
        updates_df = df.withColumn("revision", F.lit(num_writes))
        if num_writes < COMPACT_AFTER:
            self.changes.append(updates_df, tag)
        else:
            latest_df = self._newest(updates_df.unionByName(self.changes.read()))
            self.changes.replace(latest_df.withColumn("revision", F.lit(0)), tag)

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*df.columns), "revision").alias("row"))
            .select("row.*")
        )
