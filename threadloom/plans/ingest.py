"""Queries that read archives and raw lines and load them into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.jobs.loading import (
    load_archives,
    load_lines,
    merge_lines,
    quarantine_bad_lines,
    resume_load,
)
from threadloom.operators.records import (
    COMMENTS,
    SUBMISSIONS,
    RecordKind,
    count_lines,
    select_kept_posts,
    parse_lines,
)
from threadloom.runtime import new_scratch_path
from threadloom.sources.archives import (
    Archive,
    archives_to_df,
    list_archives,
    read_lines,
    write_lines,
)
from threadloom.sources.dataset import Dataset
from threadloom.sources.tables import Table


def scan_zst_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archive lines with their per-file line numbers."""
    return read_lines(
        spark, list_archives(spark, Dataset(spark, data_dir).archive_folder(), ["*"])
    )


def write_zst_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export comment lines as zstd archives, then read them back and count the occurrences of each line."""
    export_dir = new_scratch_path(spark, "export")
    write_lines(Dataset(spark, data_dir)["comment_lines"], export_dir)
    return (
        read_lines(spark, list_archives(spark, export_dir))
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw submission line as kept, filtered or bad, with a reason, and quarantine bad lines."""
    lines = Dataset(spark, data_dir)["submission_lines"]
    return quarantine_bad_lines(
        lines, Table.temporary(spark, "quarantine"), SUBMISSIONS
    )


def filter_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the submissions that pass the quality filter, with their source file and line number."""
    return select_kept_posts(
        parse_lines(Dataset(spark, data_dir)["submission_lines"], SUBMISSIONS)
    )


def filter_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the comments that pass the quality filter, with their source file and line number."""
    return select_kept_posts(
        parse_lines(Dataset(spark, data_dir)["comment_lines"], COMMENTS)
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count read, kept, filtered and bad lines in each submission and comment archive, without ingesting them."""
    archives = list_archives(spark, Dataset(spark, data_dir).archive_folder(), ["*"])
    comment_archives = [
        archive
        for archive in archives
        if archive.file_name.startswith(COMMENTS.file_prefix)
    ]
    submission_archives = [
        archive
        for archive in archives
        if not archive.file_name.startswith(COMMENTS.file_prefix)
    ]

    def audit_archives(archive_group: list[Archive], kind: RecordKind) -> DataFrame:
        return count_lines(
            parse_lines(read_lines(spark, archive_group), kind),
            archives_to_df(spark, archive_group),
        )

    return audit_archives(submission_archives, SUBMISSIONS).unionByName(
        audit_archives(comment_archives, COMMENTS)
    )


def ingest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study period's monthly submission archives into a new table, applying the quality filter."""
    table = Table.temporary(spark, "submissions", SUBMISSIONS.schema)
    load_archives(
        Dataset(spark, data_dir).archive_folder(SUBMISSIONS.file_prefixes()),
        table,
        SUBMISSIONS,
    )
    return table.read()


def ingest_comment_months_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the study period's monthly comment archives into a new table, skipping the quality filter."""
    table = Table.temporary(spark, "comments", COMMENTS.schema)
    archive_dir = Dataset(spark, data_dir).archive_folder(COMMENTS.file_prefixes())
    load_archives(archive_dir, table, COMMENTS, quality_filter=False)
    return table.read()


def ingest_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new submission lines to a copy of the stored table, continuing its ``num`` sequence."""
    dataset = Dataset(spark, data_dir)
    table = _create_working_copy(dataset["submissions"], SUBMISSIONS)
    load_lines(dataset["submission_lines"], table, SUBMISSIONS)
    return table.read()


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new comment lines to a copy of the stored table, continuing its ``num`` sequence."""
    dataset = Dataset(spark, data_dir)
    table = _create_working_copy(dataset["post_comments"], COMMENTS)
    load_lines(dataset["comment_lines"], table, COMMENTS)
    return table.read()


def ingest_submissions_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all submission lines without media into a new table, regardless of title length or engagement."""
    table = Table.temporary(spark, "submissions", SUBMISSIONS.schema)
    load_lines(
        Dataset(spark, data_dir)["submission_lines"],
        table,
        SUBMISSIONS,
        quality_filter=False,
    )
    return table.read()


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load submission lines incrementally in three runs: one file, then the remaining files, then a no-op."""
    lines = Dataset(spark, data_dir)["submission_lines"]
    table = Table.temporary(
        spark, "submissions", f"{SUBMISSIONS.schema}, file_name string, line_no bigint"
    )
    for max_files in (1, None, None):
        resume_load(lines, table, SUBMISSIONS, max_files=max_files)
    return table.read()


def upsert_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly fetched submissions into a copy of the stored table, using the forum ``id`` as the merge key."""
    dataset = Dataset(spark, data_dir)
    table = _create_working_copy(dataset["submissions"], SUBMISSIONS)
    merge_lines(dataset["submission_lines"], table, SUBMISSIONS)
    return table.read()


def _create_working_copy(posts: DataFrame, kind: RecordKind) -> Table:
    table = Table.temporary(posts.sparkSession, kind.name, kind.schema)
    table.replace(posts)
    return table
