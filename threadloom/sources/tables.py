"""Parquet tables with atomic commits, so a failed job cannot corrupt them."""

from __future__ import annotations

import re
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadloom.runtime import run_in_parallel, new_scratch_path
from threadloom.sources.files import Folder

_WRITE_NAME_PATTERN = re.compile(r"\d+-(append|replace|merge)-")


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match a schema. Missing columns become null and extra ones are dropped."""
    columns = {name.lower() for name in df.columns}
    return df.select(
        *(
            (F.col(field.name) if field.name.lower() in columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any plan."""
    return conform_to_schema(spark.range(1).select().limit(0), schema)


class _WriteName(NamedTuple):
    """The components of a write's folder name."""

    number: str
    mode: str
    attempt: str
    tag: str

    @property
    def name(self) -> str:
        return "-".join(self)


class Table:
    """A Parquet table with atomic writes.

    Each append or replace writes to a new subfolder and is then committed with an empty marker file in ``_finished``.
    The current snapshot is the last committed replace plus any later appends. A failed job therefore never exposes
    partial data, and a table can be replaced by a query that reads from it. Nothing is renamed or deleted, so these
    guarantees also hold on object stores. Concurrent writers are not supported.

    A write may include a ``tag``, an idempotency key that lets a restarted job detect a committed write, and small
    ``attachments``, which are committed atomically with its rows. If ``schema`` is set, columns are conformed to it
    by name and a table that does not exist yet reads as empty.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self._finished = Folder(spark, f"{self.path}/_finished")

    @classmethod
    def temporary(
        cls, spark: SparkSession, name: str, schema: str | None = None
    ) -> Table:
        """Return a new table at a scratch path under the checkpoint directory."""
        return cls(spark, new_scratch_path(spark, name), schema)

    def exists(self) -> bool:
        return bool(self._writes())

    def version(self) -> str | None:
        """Return the name of the latest commit, or None if there are no commits."""
        commits = self._writes()
        return commits[-1].name if commits else None

    def has(self, tag: str) -> bool:
        """Return whether the current snapshot includes a commit with this tag."""
        return any(
            commit.tag == tag and commit.mode != "merge" for commit in self._current()
        )

    def folders(self) -> list[str]:
        """Return the data folders of the current snapshot, which any Parquet reader can read."""
        return [f"{self.path}/{commit.name}/rows" for commit, _ in self._holding_rows()]

    def unused_folders(self) -> list[str]:
        """Return the folders of replaced, compacted and uncommitted writes, safe to delete while no job is running."""
        active = {commit.name for commit in self._current()}
        compacted = active - {commit.name for commit, _ in self._holding_rows()}
        written = (
            name
            for name in Folder(self.spark, self.path).names()
            if _WRITE_NAME_PATTERN.match(name)
        )
        unused = [name for name in written if name not in active] + [
            f"{name}/rows" for name in sorted(compacted)
        ]
        return [f"{self.path}/{name}" for name in unused]

    def read(self) -> DataFrame:
        return self._read(self.folders(), self.schema)

    def read_attachment(
        self, name: str, schema: str, last_write_only: bool = False
    ) -> DataFrame:
        """Read the named attachment from all current commits that have it, or only from the last append or replace."""
        folder = Folder(self.spark, self.path)
        commits = [commit for commit in self._current() if commit.mode != "merge"]
        paths = [
            f"{commit.name}/{name}"
            for commit in commits[-1 if last_write_only else 0 :]
        ]
        return self._read(
            [
                f"{self.path}/{attachment}"
                for attachment in paths
                if folder.has(attachment)
            ],
            schema,
        )

    def create(self, tag: str = "") -> None:
        """Create an empty table with the configured schema, replacing any existing rows."""
        self.replace(self._read([], self.schema), tag)

    def append(
        self, df: DataFrame, tag: str = "", **attachments: DataFrame
    ) -> DataFrame:
        """Append ``df``, creating the table if needed, and return the appended rows read back from storage."""
        return self._write("append", df, tag, attachments)

    def replace(
        self, df: DataFrame, tag: str = "", **attachments: DataFrame
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the new contents read back from storage."""
        return self._write("replace", df, tag, attachments)

    def compact(self, fan_in: int) -> None:
        """Compact the last ``fan_in`` folders into one, repeating while they each cover the same number of writes.

        When called after every append, this keeps both the folder count and write amplification logarithmic in the
        number of writes.
        """
        while (
            len(candidates := self._holding_rows()[-fan_in:]) == fan_in
            and candidates[0][1] <= candidates[-1][1]
        ):
            self._write(
                "merge",
                self._read(self.folders()[-fan_in:], self.schema),
                str(fan_in),
                {},
            )

    def _holding_rows(self) -> list[tuple[_WriteName, int]]:
        """Return the commits with live data, each with the number of writes it covers. A merge's tag is its fan-in."""
        stack = []
        for commit in self._current():
            write_counts = (
                [stack.pop()[1] for _ in range(int(commit.tag))]
                if commit.mode == "merge"
                else [1]
            )
            stack.append((commit, sum(write_counts)))
        return stack

    def _writes(self) -> list[_WriteName]:
        return [_WriteName(*name.split("-", 3)) for name in self._finished.names()]

    def _current(self) -> list[_WriteName]:
        commits = self._writes()
        return commits[
            max(
                (i for i, commit in enumerate(commits) if commit.mode == "replace"),
                default=0,
            ) :
        ]

    def _read(self, folders: list[str], schema: str | None) -> DataFrame:
        if folders:
            return (
                self.spark.read.schema(schema) if schema else self.spark.read
            ).parquet(*folders)
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return empty_frame(self.spark, schema)

    def _write(
        self, mode: str, df: DataFrame, tag: str, attachments: dict[str, DataFrame]
    ) -> DataFrame:
        previous_commits = self._writes()
        commit = _WriteName(
            f"{len(previous_commits):010d}", mode, uuid.uuid4().hex[:12], tag
        )
        folder = f"{self.path}/{commit.name}"
        df = conform_to_schema(df, self.schema) if self.schema else df
        outputs = {
            f"{folder}/{name}": output_df
            for name, output_df in {**attachments, "rows": df}.items()
        }
        jobs = [
            partial(output_df.write.parquet, path, compression="snappy")
            for path, output_df in outputs.items()
        ]
        run_in_parallel(self.spark, jobs)
        if self._writes() != previous_commits:
            raise RuntimeError(
                f"another job wrote to {self.path} at the same time; this write was not recorded"
            )
        self._finished.touch(commit.name)
        return self.spark.read.schema(df.schema).parquet(f"{folder}/rows")
