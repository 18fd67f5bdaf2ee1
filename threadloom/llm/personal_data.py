"""Detect personal data (PII) with Snowball-style bootstrapping (Agichtein and Gravano, 2000).

Identifiers with a known format are the seeds. Their surrounding text forms context patterns, which are scored by the
identifiers they co-occur with across the corpus. High-confidence patterns label identifiers of unknown format, which
in turn provide evidence for more patterns in the next iteration.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from threadloom.llm.columns import row_key
from threadloom.llm.identifiers import FORMATS, find_mentions
from threadloom.operators.skew import LookupTable, lookup_join
from threadloom.runtime import checkpoint

BASE_KINDS = tuple(FORMATS)

_MENTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "value": pa.string(),
            "patterns": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Settings for pattern scoring and bootstrapping.

    A pattern's confidence for a kind is ``positive / (positive + negative + unknown_weight * unknown + prior)``. The
    counts are of distinct identifiers, weighted by their confidence, so duplicate documents add no evidence.
    """

    min_confidence: float = 0.75
    unknown_weight: float = 0.2
    prior: float = 2.0
    iterations: int = 3
    """Maximum number of expansion steps from the seeds. Each step risks semantic drift."""


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Find personal data and return ``(row, spans)`` for each input row, where ``row`` is :func:`row_key`.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a ``learned`` flag that is
    false for base formats. Spans are sorted by kind (base kinds first), then by start. Spans of different base kinds
    may overlap. ``seeds`` supplies extra ``(kind, value)`` identifiers of any kind. Every occurrence of a discovered
    identifier is reported.

    Empty text has no spans. Rows with duplicate or null ids each get the spans of their own text.
    """
    # Every identifier contains a digit or an @, so other texts do not need to be sent to Python workers.
    texts = docs.select(
        row_key().alias("row"),
        F.when(F.col("text").rlike("[0-9@]"), F.col("text")).alias("text"),
    )
    schema = texts.select(
        "row", F.lit(None).cast(from_arrow_type(_MENTIONS_TYPE)).alias("mentions")
    ).schema
    scanned = checkpoint(texts.mapInArrow(_scan_mentions, schema))
    mentions = scanned.select("row", F.inline("mentions"))

    all_seeds = mentions.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(F.lower("value"), "kind"))
    edges = mentions.select("value", F.explode("patterns").alias("pattern")).distinct()
    identifiers = bootstrap(
        checkpoint(edges),
        all_seeds.dropna().groupBy("value").agg(F.min("kind").alias("kind")),
        settings,
    )

    discovered = identifiers.join_to(
        mentions.where(F.col("kind").isNull()).drop("kind"), "value", ["row", "start"]
    )
    learned_spans = discovered.groupBy("row").agg(
        F.collect_set(_build_span(F.struct("kind", "start", "end"), True)).alias(
            "added"
        )
    )
    base_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: _build_span(mention, False),
    )
    spans = F.sort_array(F.concat("base", F.coalesce("added", F.array())))
    merged = scanned.select("row", base_spans.alias("base")).join(
        LookupTable.of(learned_spans).join_side(), "row", "left"
    )
    return merged.select(
        "row", F.transform(spans, lambda span: span.dropFields("order")).alias("spans")
    )


def bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapSettings
) -> LookupTable:
    """Expand the seeds along ``(value, pattern)`` edges and return ``(value, kind, confidence)``, seeds included."""
    known = LookupTable.of(seeds.withColumn("confidence", F.lit(1.0)))
    for _ in range(settings.iterations):
        labelled_edges = known.join_to(edges, "value", ["pattern"], "left")
        patterns = score_patterns(labelled_edges, settings).where(
            F.col("confidence") >= settings.min_confidence
        )
        candidates = lookup_join(
            labelled_edges.where(F.col("kind").isNull()).select("value", "pattern"),
            patterns,
            "pattern",
            ["value"],
        )
        best_matches = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        discovered = LookupTable.of(
            best_matches.select("value", "best.kind", "best.confidence")
        )
        if discovered.is_empty:
            break
        known = LookupTable(
            known.rows.union(discovered.rows), known.size_bytes + discovered.size_bytes
        )
    return known


def score_patterns(edges: DataFrame, settings: BootstrapSettings) -> DataFrame:
    """Return ``(pattern, kind, confidence)`` for each pattern's best-supported kind.

    Each edge must include its identifier's ``kind`` and ``confidence``, which are null for unknown identifiers.
    """
    support_by_kind = edges.groupBy("pattern", "kind").agg(
        F.sum("confidence").alias("support"), F.count("*").alias("identifiers")
    )
    totals = support_by_kind.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"),
        F.sum("support").alias("known"),
        F.sum("identifiers").alias("all"),
    )
    evidence = (
        F.col("known")
        + settings.unknown_weight * (F.col("all") - F.col("known"))
        + settings.prior
    )
    return totals.where("known > 0").select(
        "pattern", "best.kind", (F.col("best.support") / evidence).alias("confidence")
    )


def redact(docs: DataFrame, detections: DataFrame) -> DataFrame:
    """Replace each span from :func:`find_personal_data` in ``docs`` with its kind in brackets, such as ``[EMAIL]``."""
    spans = LookupTable.of(detections.where(F.size("spans") > 0).distinct())
    joined = docs.select(F.struct("*").alias("doc"), row_key().alias("row")).join(
        spans.join_side(), "row", "left"
    )
    masked = F.arrow_udf(_mask_texts, "string")(
        F.when(F.col("spans").isNotNull(), F.col("doc.text")), "spans"
    )
    return joined.select(
        F.col("doc").withField("text", F.coalesce(masked, "doc.text")).alias("doc")
    ).select("doc.*")


def _build_span(mention: Column, learned: bool) -> Column:
    sort_order = F.array_position(
        F.array_append(F.lit(list(BASE_KINDS)), mention["kind"]), mention["kind"]
    )
    fields = [mention[name].alias(name) for name in ("kind", "start", "end")]
    return F.struct(sort_order.alias("order"), *fields, F.lit(learned).alias("learned"))


def _scan_mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mentions = [
            list(find_mentions(text.as_py())) if text.is_valid else []
            for text in batch["text"]
        ]
        yield pa.record_batch(
            {"row": batch["row"], "mentions": pa.array(mentions, _MENTIONS_TYPE)}
        )


def _mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def mask(text: str, row_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(row_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    return pa.array(
        [
            text and mask(text, row_spans)
            for text, row_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
        pa.string(),
    )
