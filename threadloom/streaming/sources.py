"""Streaming file sources and utilities for replaying a stored table through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from threadloom.runtime import get_parallelism, new_scratch_path
from threadloom.sources.files import Folder

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files from a directory or glob pattern as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def create_stream_session(
    spark: SparkSession, max_state_partitions: int
) -> SparkSession:
    """Copy the session and cap its shuffle partitions at ``max_state_partitions`` without affecting other jobs.

    Spark coalesces small partitions in batch jobs, but a streaming query keeps a fixed number of state partitions
    and commits each one in every micro-batch.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS,
        min(int(spark.conf.get(_SHUFFLE_PARTITIONS)), max_state_partitions),
    )
    return session


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a streaming query until it has processed all available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame,
    build_writer: Callable[[DataFrame, str], DataStreamWriter],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` in batches through ``build_writer(stream_df, checkpoint_path)`` to backfill or test a job.

    Rows are hash-partitioned into batches, so they arrive out of order. The query stops after each batch and
    restarts from its checkpoint for the next, as a scheduled job would.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "replay")
    batch_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_batches))
    df.withColumn("delivery", batch_col).write.partitionBy("delivery").parquet(
        f"{path}/waiting"
    )
    Folder(spark, f"{path}/arrived").create()
    partition_dirs = [
        name
        for name in Folder(spark, f"{path}/waiting").names()
        if name.startswith("delivery=")
    ]
    for batch_index, name in enumerate(partition_dirs):
        Folder(spark, path).rename(f"waiting/{name}", f"arrived/{batch_index}")
        num_files = len(Folder(spark, f"{path}/arrived/{batch_index}").names())
        session = create_stream_session(spark, max(num_files, get_parallelism(spark)))
        run_available_now(
            build_writer(
                read_parquet_stream(session, f"{path}/arrived/*", df.schema),
                f"{path}/progress",
            )
        )
