"""Deduplicate lines across documents, such as menus and signatures. Only the line hashes are sorted."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import ascii_lower, let, row_key, text_or_empty
from threadloom.operators.skew import LookupTable
from threadloom.runtime import checkpoint_with_metrics

MIN_CHARS = 10

# A line hash is a hot key if its row count exceeds this fraction of an average shuffle partition.
_HOT_SHARE = 0.25

# Use two 64-bit hashes, since a single one would collide at a trillion lines.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def build_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return run-length encoded bitmaps of the lines to keep, as ``(row, run_starts, run_lengths)``.

    Only rows with dropped lines are returned. ``row`` is the :func:`row_key`.

    Texts are split on line feeds. The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased.
    A key of at least ``min_chars`` code points is owned by the smallest ``doc_id`` that contains it. The owner keeps
    every occurrence, and the line is dropped from all other documents. Rows with the same id are treated as one
    document, as are rows with a null id, which sorts last.
    """
    lines, line_count = checkpoint_with_metrics(
        _line_hashes(docs, min_chars), F.count("*")
    )
    lines_with_owners = _with_owners(lines, line_count)
    dropped_positions = (
        lines_with_owners.filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
    )
    keep_runs = F.zip_with(
        F.array_prepend("dropped", -1),
        F.array_append("dropped", F.col("n_lines")),
        lambda before, after: F.struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        ),
    )
    runs = dropped_positions.select(
        F.struct("doc_id", "text_hash").alias("row"),
        F.filter(keep_runs, lambda run: run["length"] > 0).alias("runs"),
    )
    return runs.select(
        "row",
        F.col("runs.start").alias("run_starts"),
        F.col("runs.length").alias("run_lengths"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Apply :func:`build_keep_bitmaps` to the texts and return ``(doc, n_lines, n_dropped, kept_text)`` for every row.

    ``doc`` is the input row as a struct. An empty text counts as one empty line. If every line is dropped,
    ``kept_text`` is empty.
    """
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("row"))
    with_bitmaps = rows.join(
        LookupTable.of(build_keep_bitmaps(docs, min_chars)).join_side(), "row", "left"
    )
    text = F.coalesce("doc.text", F.lit(""))
    with_lines = with_bitmaps.withColumn("lines", F.split(text, "\n"))
    n_lines = F.size("lines").cast("bigint")
    n_kept = F.aggregate("run_lengths", F.lit(0), lambda total, length: total + length)
    return with_lines.select(
        "doc",
        n_lines.alias("n_lines"),
        F.coalesce(n_lines - n_kept, F.lit(0)).alias("n_dropped"),
        F.coalesce(let(F.col("lines"), _kept_text), text).alias("kept_text"),
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Remove duplicate lines owned by other documents. Texts without any, including null texts, are unchanged."""
    text = F.when(F.col("n_dropped") > 0, F.col("kept_text")).otherwise(
        F.col("doc.text")
    )
    return (
        dedup_lines(docs, min_chars)
        .select(F.col("doc").withField("text", text).alias("doc"))
        .select("doc.*")
    )


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    with_lines = docs.select(
        row_key().alias("row"), F.split(text_or_empty(), "\n").alias("lines")
    )
    lines = with_lines.select(
        "row.*", "lines", F.size("lines").alias("n_lines")
    ).select(
        "doc_id",
        "text_hash",
        "n_lines",
        F.posexplode("lines").alias("position", "line"),
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    keys = lines.filter(F.length(stripped) >= min_chars).withColumn(
        "line", ascii_lower(stripped)
    )
    return keys.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in _HASH_COLUMNS}
    ).drop("line")


def _with_owners(lines: DataFrame, line_count: int) -> DataFrame:
    """Add ``owner``, the smallest ``doc_id`` for each line hash.

    Hot keys are salted across range partitions to avoid skew. A salted window may not contain the key's first row, so
    the owners of hot keys are precomputed and joined in. There are at most four hot keys per shuffle partition.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = lines.groupBy(*_HASH_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("hot_owner")
    )
    hot_keys = LookupTable.of(
        counts.filter(F.col("copies") > _HOT_SHARE * line_count / n_partitions)
    )
    joined = lines.join(hot_keys.join_side(), _HASH_COLUMNS, "left")
    salt = F.when(
        F.col("copies").isNotNull(), F.xxhash64("doc_id", "text_hash", "position")
    )
    keys = [*_HASH_COLUMNS, "lane"]
    order = [F.col("doc_id").asc_nulls_last(), "position"]
    partitioned = (
        joined.withColumn("lane", salt)
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, *order)
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.withColumn(
        "owner", F.coalesce("hot_owner", F.first("doc_id").over(window))
    )


def _kept_text(lines: Column) -> Column:
    """Rebuild the text from the lines selected by the row's bitmap, or return null if it has no bitmap."""
    runs = F.zip_with(
        "run_starts",
        "run_lengths",
        lambda start, length: F.slice(lines, start + 1, length),
    )
    return F.array_join(F.flatten(runs), "\n")
