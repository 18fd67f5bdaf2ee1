"""Spark session setup and reliable checkpointing of intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ROW_GROUP_BYTES = 128 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Matches a size estimate of 1E+1000 bytes or more.
_OVERSIZED_ESTIMATE_PATTERN = re.compile(r"E\+\d{4}")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("threadloom").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="threadloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/threadloom/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the checkpoint directory, yield its URI, and delete it on exit."""
    path = spark._jvm.org.apache.hadoop.fs.Path(new_scratch_path(spark, purpose))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield fs.makeQualified(path).toString()
    finally:
        fs.delete(path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory and truncate its lineage."""
    return checkpoint_with_metrics(df)[0]


def checkpoint_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return a :func:`checkpoint` of ``df``, followed by numeric aggregates computed in the same pass.

    Spark checkpoints inherit the planner's size estimate. Every join multiplies it, so in iterative jobs the
    arithmetic on it eventually stalls planning. An oversized estimate is reset by a round trip through Parquet.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    observed_df = df.observe("measures", *aggregates) if aggregates else df
    execution = observed_df._jdf.queryExecution()
    if _OVERSIZED_ESTIMATE_PATTERN.search(execution.optimizedPlan().stats().toString()):
        checkpointed_df = parquet_checkpoint(df)
        return checkpointed_df, *(
            checkpointed_df.agg(*aggregates).collect()[0] if aggregates else ()
        )
    checkpointed_df = observed_df.checkpoint()
    # Read the metrics from the executed plan, because a busy cluster may drop listener events.
    return checkpointed_df, *(
        execution.observedMetrics().apply("measures").get(i)
        for i in range(len(aggregates))
    )


def parquet_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` as Parquet. For wide rows, this is smaller than :func:`checkpoint` and allows column pruning."""
    return materialize_parquet(df, new_scratch_path(df.sparkSession, "step"))


def materialize_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. ``path`` must not already exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    Intended for long pipelines in which every step materializes its result.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` across all cores ahead of expensive per-row work, if it reads only a few small files.

    Larger inputs already get enough partitions from the scan and are not shuffled.
    """
    parallelism = get_parallelism(df.sparkSession)
    if df.isStreaming or not 0 < len(df._jdf.inputFiles()) < parallelism // 2:
        return df
    scans = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(scans.apply(i).stats().sizeInBytes() for i in range(scans.size()))
    return (
        df.repartition(parallelism)
        if input_bytes < parallelism // 2 * _ROW_GROUP_BYTES
        else df
    )


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], object]]) -> list:
    """Run independent Spark jobs concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
