"""Read and write zstd archives of newline-delimited text.

Forum dumps are compressed with windows of up to 2 GiB, which Spark's built-in codec rejects, so they are streamed in
Python tasks. A task holds at most one window in memory, regardless of file size.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.runtime import get_parallelism
from threadloom.sources.files import Folder, resolve_arrow_path

MAX_WINDOW_BYTES = 2**31

# Target compressed bytes per task, and the (min, max) bounds of the large-archive threshold.
TASK_BYTES = 32 << 20
LARGE_ARCHIVE_BYTES = (1 << 20, 1 << 30)

# Number of consecutive lines kept in the same partition when a large archive is repartitioned.
LINES_PER_RUN = 4096

_BATCH_BYTES = 8 << 20
_READ_CHUNK_BYTES = 8 << 10
_RAW_LINE_SCHEMA = "file_name string, line_no bigint, line binary"
_STAGING_DIR = "_unfinished"


class Archive(NamedTuple):
    file_name: str
    uri: str
    size: int


def list_archives(
    spark: SparkSession, folder: str, patterns: Sequence[str] = ("*.zst",)
) -> list[Archive]:
    """List the files in a folder that match any glob pattern, deduplicated and ordered by pattern, then name."""
    uri = Folder(spark, folder).uri
    fs, path = resolve_arrow_path(uri)
    sizes = {
        entry.base_name: entry.size
        for entry in fs.get_file_info(arrow_fs.FileSelector(path))
        if entry.is_file
    }
    names = dict.fromkeys(
        name
        for pattern in patterns
        for name in sorted(sizes)
        if fnmatchcase(name, pattern)
    )
    return [Archive(name, f"{uri}/{name}", sizes[name]) for name in names]


def archives_to_df(spark: SparkSession, archives: Sequence[Archive]) -> DataFrame:
    """Return a DataFrame with one ``(file_name, uri, position)`` row per archive."""
    columns = {
        "file_name": pa.array([archive.file_name for archive in archives], pa.string()),
        "uri": pa.array([archive.uri for archive in archives], pa.string()),
        "position": pa.array(range(len(archives)), pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def read_lines(spark: SparkSession, archives: Sequence[Archive]) -> DataFrame:
    """Read the archives into one ``(file_name, line_no, line)`` row per line.

    Lines are split on LF only, an unterminated last line is included, and lines with invalid UTF-8 become null. An
    archive truncated mid-frame fails the job instead of being partially loaded.

    A zstd frame is not splittable, so a single task must decompress it. If an archive exceeds the average input size
    per core, its lines are repartitioned immediately to parallelize the much slower parsing. Lines from smaller
    archives are not shuffled.
    """
    bytes_per_core = sum(archive.size for archive in archives) / get_parallelism(spark)
    size_threshold = np.clip(bytes_per_core, *LARGE_ARCHIVE_BYTES)
    small = [archive for archive in archives if archive.size <= size_threshold]
    large = [archive for archive in archives if archive.size > size_threshold]

    def get_num_partitions(group: Sequence[Archive]) -> int:
        return max(
            get_parallelism(spark),
            math.ceil(sum(archive.size for archive in group) / TASK_BYTES),
        )

    lines = _read_raw_lines(spark, small, min(len(small), get_num_partitions(small)))
    if large:
        num_partitions = get_num_partitions(large)
        partition_id = F.pmod(
            F.hash("file_name") + F.floor(F.col("line_no") / LINES_PER_RUN),
            F.lit(num_partitions),
        ).cast("int")
        lines = lines.unionByName(
            _read_raw_lines(spark, large, len(large)).repartitionById(
                num_partitions, partition_id
            )
        )
    return lines.withColumn("line", F.try_validate_utf8(F.col("line").cast("string")))


def write_lines(lines: DataFrame, folder: str, level: int = 3) -> list[str]:
    """Append the non-null values of ``line`` to a folder as standard zstd files, and return the new file names.

    Each task attempt writes its own staging file. Only files from attempts that Spark reports as successful are moved
    into the folder, so task retries never produce duplicates.
    """
    target = Folder(lines.sparkSession, folder)
    target.create()
    uri = target.uri

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        name = f"part-{uuid.uuid4().hex}.zst"
        with zstandard.ZstdCompressor(level, write_checksum=True).stream_writer(
            _open_staging_file(uri, name)
        ) as writer:
            for batch in batches:
                writer.write(b"".join(batch["line"].to_numpy(zero_copy_only=False)))
        yield pa.record_batch({"name": [name]})

    terminated_lines = lines.dropna(subset="line").select(
        F.concat("line", F.lit("\n")).cast("binary").alias("line")
    )
    names = [
        row.name
        for row in terminated_lines.mapInArrow(
            compress_partition, "name string"
        ).collect()
    ]
    for name in names:
        target.rename(f"{_STAGING_DIR}/{name}", name)
    return names


def restore_files(archives: DataFrame, folder: str) -> None:
    """Write each ``(file_name, zst_bytes)`` row as a file in a new or empty folder. Writes run on the executors."""
    target = Folder(archives.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    target.create()
    uri = target.uri

    def restore_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_arrow_path(uri)
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["zst_bytes"]
            ):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"{name!r} is not a plain file name")
                staging_name = uuid.uuid4().hex
                with _open_staging_file(uri, staging_name) as stream:
                    stream.write(content.as_buffer())
                fs.move(f"{path}/{_STAGING_DIR}/{staging_name}", f"{path}/{name}")
            yield batch.select(["file_name"])

    archives.select("file_name", "zst_bytes").mapInArrow(
        restore_partition, "file_name string"
    ).count()


def _open_staging_file(folder_uri: str, name: str) -> pa.NativeFile:
    fs, path = resolve_arrow_path(folder_uri)
    fs.create_dir(f"{path}/{_STAGING_DIR}")
    return fs.open_output_stream(f"{path}/{_STAGING_DIR}/{name}", compression=None)


def _read_raw_lines(
    spark: SparkSession, archives: Sequence[Archive], num_partitions: int
) -> DataFrame:
    """Read lines as bytes. Archives are partitioned round-robin, largest first, to balance the load."""
    archives_df = archives_to_df(
        spark, sorted(archives, key=lambda archive: -archive.size)
    )
    lines = archives_df.repartitionById(max(num_partitions, 1), "position").mapInArrow(
        _read_archives, _RAW_LINE_SCHEMA
    )
    # The planner would estimate the output size from the small file listing and broadcast the lines. A union with an
    # empty RDD of unknown size makes it wait for runtime statistics.
    return lines.union(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), _RAW_LINE_SCHEMA)
    )


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, uri in zip(batch["file_name"].to_pylist(), batch["uri"].to_pylist()):
            fs, path = resolve_arrow_path(uri)
            with fs.open_input_stream(
                path, compression=None, buffer_size=_BATCH_BYTES
            ) as stream:
                line_no = 0
                for lines in _split_lines(_decompress(stream, name)):
                    line_numbers = np.arange(line_no, line_no + len(lines))
                    yield pa.record_batch(
                        [
                            pa.repeat(name, len(lines)),
                            pa.array(line_numbers),
                            pa.array(lines, pa.binary()),
                        ],
                        names=["file_name", "line_no", "line"],
                    )
                    line_no += len(lines)


def _decompress(stream: BinaryIO, name: str) -> Iterator[bytes]:
    """Yield decompressed chunks from all frames. Small reads bound the chunk size even for highly compressible data."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=MAX_WINDOW_BYTES)
    frame_decoder = None
    while chunk := stream.read(_READ_CHUNK_BYTES):
        while chunk:
            if frame_decoder is None or frame_decoder.eof:
                frame_decoder = decompressor.decompressobj()
            yield frame_decoder.decompress(chunk)
            chunk = frame_decoder.unused_data
    if frame_decoder is not None and not frame_decoder.eof:
        raise EOFError(f"{name} is cut off inside a zstd frame")


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Yield batches of complete lines without the trailing LF."""
    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BATCH_BYTES and b"\n" in chunk:
            *lines, remainder = bytes(buffer).split(b"\n")
            buffer = bytearray(remainder)
            yield lines
    if buffer:
        yield bytes(buffer).removesuffix(b"\n").split(b"\n")
