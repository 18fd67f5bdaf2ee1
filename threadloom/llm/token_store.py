"""Token ids stored as grammar-compressed shards, in document order.

A store is a directory of two Parquet tables, so Spark's commit protocol protects it against executor loss:

``shards``
    One row per shard of about ``shard_tokens`` tokens, split on document boundaries. Each row holds ``doc_ids`` and
    ``doc_lengths``, the token ``offset`` and exclusive ``end`` within its ``part``, and a :class:`Grammar`. ``rules``
    and ``symbols`` are little-endian integers of ``symbol_bytes`` each; ``rule_lengths`` are four bytes each.
``parts``
    One row per ``shards`` file, with its global token offset. This table is written last and marks the store as
    complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from threadloom.llm.batches import chunk_by_key, run_boundaries, pack_token_ids
from threadloom.llm.columns import text_or_empty
from threadloom.llm.grammar import Grammar
from threadloom.llm.tokenization import DocumentEncoder

_SHARDS_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "end": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "symbol_bytes": pa.int32(),
        "first_rule": pa.int64(),
        "rules": pa.binary(),
        "rule_lengths": pa.binary(),
        "symbols": pa.binary(),
    }
)
_PARTS_SCHEMA = "part int, part_start bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_TEXT_BYTES_PER_CALL = 8 << 20
_MAX_OFFSET = (1 << 63) - 1

# Rows are large, so keep row groups small: readers buffer and skip data one whole row group at a time.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored in ``folder``, on any file system that Spark can write to."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        shard_tokens: int = 1 << 19,
    ) -> None:
        """Tokenize ``docs`` into a new store in ascending ``doc_id`` order, appending ``eos_id`` to each document.

        An empty text is encoded as just the EOS token. Every row is written: null ids sort last, and rows with the
        same id are ordered by a hash of their text.
        """
        sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
        texts = docs.select(
            F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
        )
        sorted_texts = (
            texts.repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", F.spark_partition_id())
        )
        compress = partial(
            _compress_shards,
            DocumentEncoder(self.spark, tokenizer_path, eos_id),
            shard_tokens,
        )
        shards = sorted_texts.mapInArrow(compress, from_arrow_schema(_SHARDS_SCHEMA))
        shards.write.options(**_PARQUET_OPTIONS).parquet(f"{self.folder}/shards")

        parts = self._shards().groupBy("part").agg(F.max("end").alias("n_tokens"))
        part_start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
        parts.select("part", part_start.alias("part_start")).write.parquet(
            f"{self.folder}/parts"
        )

    def read(self, start: int = 0, stop: int = _MAX_OFFSET) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)`` per document; ``ids`` are little-endian unsigned 32-bit integers.

        Documents are clipped to the global token range ``[start, stop)``. Only row groups that overlap the range are
        read, and only overlapping shards and rules are expanded. A range with no tokens returns no rows.
        """
        parts = self.spark.read.schema(_PARTS_SCHEMA).parquet(f"{self.folder}/parts")
        shards = (
            self._shards()
            .where(_overlaps_range(parts, start, stop))
            .join(F.broadcast(parts), "part")
        )
        with_global_offsets = shards.withColumn(
            "offset", F.col("part_start") + F.col("offset")
        )
        return with_global_offsets.mapInArrow(
            partial(_decompress_shards, start, max(start, stop)), _DOCUMENTS_SCHEMA
        )

    def _shards(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_SHARDS_SCHEMA)).parquet(
            f"{self.folder}/shards"
        )


def _overlaps_range(parts: DataFrame, start: int, stop: int) -> Column:
    """Build a predicate for shards that overlap the token range.

    It compares stored columns with literals, so predicate pushdown can skip row groups using Parquet statistics.
    """

    def find_part(position: int) -> Column:
        return F.max(
            F.when(
                F.col("part_start") <= max(position, 0), F.struct("part", "part_start")
            )
        )

    first, last = parts.agg(find_part(start), find_part(stop)).first()
    if first is None:
        return F.lit(False)
    part = F.col("part")
    after_start = (part > first.part) | (
        (part == first.part) & (F.col("end") > start - first.part_start)
    )
    before_stop = (part < last.part) | (
        (part == last.part) & (F.col("offset") < stop - last.part_start)
    )
    return after_start & before_stop


def _compress_shards(
    encoder: DocumentEncoder, shard_tokens: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for part, docs in chunk_by_key(batches, "part", _TEXT_BYTES_PER_CALL):
        token_ids, doc_offsets = encoder.encode(docs["text"])
        for start, stop in run_boundaries(doc_offsets[:-1] // shard_tokens):
            grammar = Grammar.compress(
                token_ids[doc_offsets[start] : doc_offsets[stop]]
            )
            shard = {
                "part": part,
                "offset": offset + doc_offsets[start],
                "end": offset + doc_offsets[stop],
                "doc_ids": docs["doc_id"][start:stop].to_pylist(),
                "doc_lengths": np.diff(doc_offsets[start : stop + 1]),
                "symbol_bytes": grammar.symbols.itemsize,
                "first_rule": grammar.first_rule,
                "rules": grammar.rules.tobytes(),
                "rule_lengths": grammar.rule_lengths.tobytes(),
                "symbols": grammar.symbols.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([shard], _SHARDS_SCHEMA)
        offset += len(token_ids)


def _decompress_shards(
    start: int, stop: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        symbol_dtype = f"<u{shard['symbol_bytes']}"
        offset = shard["offset"]
        grammar = Grammar(
            shard["first_rule"],
            np.frombuffer(shard["rules"], symbol_dtype).reshape(-1, 2),
            np.frombuffer(shard["rule_lengths"], "<u4"),
            np.frombuffer(shard["symbols"], symbol_dtype),
        )
        doc_offsets = np.cumsum([offset, *shard["doc_lengths"]]).clip(start, stop)
        token_ids = grammar.expand(doc_offsets[0] - offset, doc_offsets[-1] - offset)
        docs = {
            "doc_id": pa.array(shard["doc_ids"], pa.int64()),
            "start": doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids": pack_token_ids(token_ids, doc_offsets - doc_offsets[0]),
        }
        yield pa.record_batch(docs).filter(docs["n_tokens"] > 0)
