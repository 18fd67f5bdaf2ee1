"""Queries that run each operator on a full table with production settings. Each takes ``(spark, data_dir)``.

When an operator's full output is large, the query returns a digest instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadloom.llm import (
    impact_search,
    licenses,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
)
from threadloom.llm.columns import text_or_empty, word_count
from threadloom.llm.token_store import TokenStore
from threadloom.llm.tokenization import get_tokenizer_path
from threadloom.runtime import checkpoint, repartition_if_small, new_scratch_path

MIX_WEIGHTS = (5, 2, 1)
MIX = mixing.MixSettings(budget=1.5, max_copies=2)
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
PACK_TOKENIZER = "byte_bpe_50k.json"
PACK_END_ID = 1
QUERY_EVERY = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices found in each document."""
    return licenses.scan_licenses(_read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    sizes = checkpoint(
        _read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(text_or_empty()).alias("size")
        )
    )
    plan = mixing.plan_mix(
        sizes, mixing.round_robin_weights(sizes, MIX_WEIGHTS), MIX, F.col("size")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "doc.source",
        "copies",
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and return a summary of each document."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(STORE_TOKENIZER),
        STORE_END_ID,
    )
    return store.read().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card and phone numbers in each document by format or learned context."""
    detections = personal_data.find_personal_data(_read_documents(spark, data_dir))
    base_spans = F.filter("spans", lambda span: ~span["learned"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    digests = F.sha2(format_spans(base_spans), 256).alias("base_sha256"), format_spans(
        F.col("spans")
    ).alias("spans")
    return detections.select(
        "row.doc_id", *map(count_spans, personal_data.BASE_KINDS), *digests
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return pack_with_checksums(read_table(spark, data_dir, "documents")).drop("ids")


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and return each piece with its token ids and their CRC-32 checksum."""
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(PACK_TOKENIZER), PACK_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(
        repartition_if_small(pages), main_text.train_block_model(pages)
    )
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, return the top 10 other vectors by fixed-point inner product."""
    vectors = impact_search.to_fixed_point(read_table(spark, data_dir, "embeddings"))
    return impact_search.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return each document's line counts and a hash of its remaining text."""
    deduplicated = line_dedup.dedup_lines(_read_documents(spark, data_dir))
    return deduplicated.select(
        "doc.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative to keep."""
    return near_dedup.near_duplicates(_read_documents(spark, data_dir)).drop("n_rows")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the first learned rule it matches."""
    docs = _read_documents(spark, data_dir)
    evaluated = quality.evaluate_quality(
        docs, quality.learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select("doc.doc_id", *count_columns, "base_failed", "kept", "rule")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
