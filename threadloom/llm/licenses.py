"""Detect license notices in text: retrieve candidate templates with MinHash LSH, then verify them by containment."""

from __future__ import annotations

import dataclasses
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadloom.llm.columns import (
    let,
    row_key,
    shingle_hashes,
    trunc_div,
    text_or_empty,
)
from threadloom.llm.license_templates import COMMON_LICENSES, Template
from threadloom.operators.skew import LookupTable

# Matching ignores punctuation, case, line breaks and comment markers.
_TERM_PATTERN = r"[\p{L}\p{N}]+"


@dataclass(frozen=True)
class ScanSettings:
    percent: int = 85
    """Minimum percentage of a template's shingles that a match must contain."""
    shingle_words: int = 2
    window: int = 4
    """Shingles per sliding window. Text windows advance by ``stride`` shingles, template windows by one."""
    stride: int = 2
    band_rows: int = 3
    miss_probability: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 < self.stride < self.window:
            raise ValueError("windows must overlap")

    def sure_overlap(self, n_shingles: int) -> int:
        """Return the shingle overlap guaranteed between at least one window of a match and one of its template.

        Missing shingles split a match into contiguous runs, the longest of which is at least the average length.
        """
        max_missing = n_shingles * (100 - self.percent) // 100
        run_length = math.ceil((n_shingles - max_missing) / (max_missing + 1))
        return min(
            run_length, self.window, (run_length + self.window - self.stride + 1) // 2
        )

    def bands(self, n_shingles: int) -> int:
        """Return the number of LSH bands that keeps a template's false negative rate within ``miss_probability``."""
        overlap = self.sure_overlap(n_shingles)
        collision_prob = (
            overlap / (self.window + min(n_shingles, self.window) - overlap)
        ) ** self.band_rows
        return (
            1
            if collision_prob == 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-collision_prob)
            )
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_LICENSES,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return ``(doc_id, license, family, containment, first_word)``, one row per text and matching template.

    ``containment`` is the exact fraction of the template's shingles found in a span a few times its length, and
    ``first_word`` is the zero-based word offset of the first matching shingle. Only the best matches in each family are
    returned. Unmatched or empty texts produce no rows. Identical rows are deduplicated; null is treated as a valid id.

    Texts are scanned twice, and are shuffled only if a very large number of them contain notices.
    """
    template_lookup = LookupTable.of(
        _template_shingles(docs.sparkSession, templates, settings)
    )
    template_rows = template_lookup.rows.select("template", "shingles").collect()
    if not template_rows or not all(row.shingles for row in template_rows):
        raise ValueError(
            f"give at least one template, each of at least {settings.shingle_words} words"
        )
    sizes = [len(row.shingles) for row in sorted(template_rows)]
    template_shingles = {shingle for row in template_rows for shingle in row.shingles}

    index = LookupTable.of(
        _build_band_index(
            template_lookup.rows, [settings.bands(size) for size in sizes], settings
        )
    )
    texts = docs.select(row_key().alias("row"), text_or_empty().alias("text"))
    windows = _text_windows(
        texts, template_shingles, min(map(settings.sure_overlap, sizes)), settings
    )
    probes = _band_keys(windows, F.lit(max(map(settings.bands, sizes))), settings)
    hits = index.join_to(
        probes.select("row", "at", "band_key"), "band_key", ["row", "at"]
    )
    span = F.struct(
        "template",
        "length",
        trunc_div(F.col("at"), F.col("length")).cast("int").alias("number"),
    )
    candidates = hits.groupBy("row").agg(F.collect_set(span).alias("stretches"))

    matches = _verify_candidates(
        texts.join(LookupTable.of(candidates).join_side(), "row"),
        template_lookup,
        settings,
    )
    max_containment = F.max("containment").over(Window.partitionBy("row", "family"))
    best_matches = matches.withColumn("best", max_containment).filter(
        F.col("containment") == F.col("best")
    )
    result = best_matches.groupBy("row", "family", "license", "containment").agg(
        F.min("first_word").alias("first_word")
    )
    return result.select("row.doc_id", "license", "family", "containment", "first_word")


def _shingles(text: Column, settings: ScanSettings) -> Column:
    return shingle_hashes(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0),
        settings.shingle_words,
    )


def _template_shingles(
    spark: SparkSession, templates: Sequence[Template], settings: ScanSettings
) -> DataFrame:
    templates_json = json.dumps(
        [dataclasses.asdict(template) for template in templates]
    )
    parsed = F.from_json(
        F.lit(templates_json),
        "array<struct<license string, family string, text string>>",
    )
    rows = spark.range(1, numPartitions=1).select(
        F.posexplode(parsed).alias("template", "entry")
    )
    return rows.select(
        "template",
        "entry.license",
        "entry.family",
        _shingles(F.col("entry.text"), settings).alias("shingles"),
    )


def _build_band_index(
    templates: DataFrame, band_counts: Sequence[int], settings: ScanSettings
) -> DataFrame:
    """Return ``(band_key, template, length)`` for every window and band of every template."""
    length = F.size("shingles")
    starts = F.sequence(F.lit(1), F.greatest(length - settings.window + 1, F.lit(1)))
    window = F.explode(
        F.transform(starts, lambda start: F.slice("shingles", start, settings.window))
    )
    windows = templates.select(
        "template", length.alias("length"), window.alias("window")
    )
    keys = _band_keys(windows, F.lit(list(band_counts))[F.col("template")], settings)
    return keys.select("band_key", "template", "length").distinct()


def _text_windows(
    texts: DataFrame,
    template_shingles: set[int],
    min_overlap: int,
    settings: ScanSettings,
) -> DataFrame:
    """Return ``(row, at, window)`` for windows with at least ``min_overlap`` template shingles.

    Every match has such a window, so the others can be skipped safely.
    """
    sql_literals = ", ".join(f"{shingle}L" for shingle in sorted(template_shingles))
    match_flags = F.expr(
        f"transform(shingles, shingle -> int(shingle IN ({sql_literals})))"
    )

    def find_candidate_offsets(flags: Column) -> Column:
        def has_min_overlap(offset: Column) -> Column:
            return (
                sum(
                    F.coalesce(F.get(flags, offset + i), F.lit(0))
                    for i in range(settings.window)
                )
                >= min_overlap
            )

        starts = F.sequence(F.lit(0), F.size(flags), F.lit(settings.stride))
        return F.when(F.array_contains(flags, 1), F.filter(starts, has_min_overlap))

    def slice_window(offset: Column) -> Column:
        return F.struct(
            offset.alias("at"),
            F.slice("shingles", offset + 1, settings.window).alias("window"),
        )

    shingled = texts.select(
        "row", F.explode(F.array(_shingles(F.col("text"), settings))).alias("shingles")
    )
    return shingled.select(
        "row",
        F.inline(F.transform(let(match_flags, find_candidate_offsets), slice_window)),
    )


def _band_keys(
    windows: DataFrame, n_bands: Column, settings: ScanSettings
) -> DataFrame:
    """Return one row per window and band, where ``band_key`` is a hash of the band's MinHash values."""
    shingles = [
        F.coalesce(F.get("window", i), F.get("window", 0))
        for i in range(settings.window)
    ]
    seeds = [
        F.col("band") * settings.band_rows + row for row in range(settings.band_rows)
    ]
    minhashes = [
        F.least(*(F.xxhash64(seed, shingle) for shingle in shingles)) for seed in seeds
    ]
    return windows.withColumn(
        "band", F.explode(F.sequence(F.lit(0), n_bands - 1))
    ).withColumn("band_key", F.xxhash64(*minhashes))


def _verify_candidates(
    candidates: DataFrame, template_lookup: LookupTable, settings: ScanSettings
) -> DataFrame:
    """Check each candidate template's containment within two template lengths on either side of the LSH collision."""

    def extract_spans(shingles: Column) -> Column:
        def slice_span(span: Column) -> Column:
            start = F.greatest((span["number"] - 2) * span["length"], F.lit(0))
            context = F.slice(shingles, start + 1, 5 * span["length"])
            return F.struct(
                span["template"].alias("template"),
                start.alias("start"),
                context.alias("nearby"),
            )

        return F.transform("stretches", slice_span)

    spans = candidates.select(
        "row", F.inline(let(_shingles(F.col("text"), settings), extract_spans))
    )
    joined = template_lookup.join_to(spans, "template", ["row"])
    intersection = F.array_intersect("nearby", "shingles")
    template_size = F.size(F.array_distinct("shingles"))
    return joined.filter(
        100 * F.size(intersection) >= settings.percent * template_size
    ).select(
        "row",
        "license",
        "family",
        (F.size(intersection) / template_size).alias("containment"),
        (F.col("start") + F.array_position("nearby", F.get(intersection, 0)) - 1).alias(
            "first_word"
        ),
    )
