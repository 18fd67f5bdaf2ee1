"""Access to a folder of input tables, each stored as ``<name>.parquet``."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom import schemas
from threadloom.runtime import new_scratch_path
from threadloom.sources.archives import restore_files
from threadloom.sources.files import Folder
from threadloom.sources.tables import empty_frame

TABLE_SCHEMAS = {
    # Raw input: compressed archives, and decompressed lines that have not been loaded yet.
    "dump_files": schemas.ARCHIVE_FILES,
    "submission_lines": schemas.LINES,
    "comment_lines": schemas.LINES,
    # Loaded posts. A submission starts a thread, and a comment is a reply within it.
    "submissions": schemas.SUBMISSIONS,
    "post_comments": schemas.COMMENTS,
    # Outputs of upstream stages. Each may cover only a subset of the posts.
    "submission_vectors": schemas.VECTORS,
    "submission_topics": schemas.LABELS,
    "comment_vectors": schemas.VECTORS,
    "comment_coords": schemas.COORDINATES,
    # Small lookup tables maintained by the analyst.
    "search_terms": schemas.KEYWORDS,
    "stop_words": schemas.STOP_WORDS,
    "community_lists": schemas.COMMUNITY_LISTS,
}


class Dataset:
    """Read-only access to the input tables: ``Dataset(spark, folder)["submissions"]``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def or_empty(self, name: str) -> DataFrame:
        """Return the table, or an empty DataFrame if it does not exist yet."""
        exists = Folder(self.spark, self.folder).has(f"{name}.parquet")
        return self[name] if exists else empty_frame(self.spark, TABLE_SCHEMAS[name])

    def labelled_submissions(self) -> DataFrame:
        """Return the submissions that have a topic label, including the noise topic."""
        return self["submissions"].join(self["submission_topics"], "num")

    def keywords(self) -> list[str]:
        """Return the distinct, non-null search terms in sorted order."""
        return sorted(
            row.term for row in self["search_terms"].dropna().distinct().collect()
        )

    def community_list(self, name: str) -> DataFrame:
        """Return the ``subreddit`` names in the given curated list."""
        return (
            self["community_lists"]
            .filter(F.col("list_name") == name)
            .select("subreddit")
        )

    def archive_folder(self, prefixes: Sequence[str] = ("",)) -> str:
        """Write the ``dump_files`` archives whose names match a prefix to a new scratch folder and return its path."""
        folder = new_scratch_path(self.spark, "archives")
        has_prefix = reduce(
            operator.or_,
            (F.col("file_name").startswith(prefix) for prefix in prefixes),
            F.lit(False),
        )
        restore_files(self["dump_files"].filter(has_prefix), folder)
        return folder
