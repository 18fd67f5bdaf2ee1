"""Filter documents by text statistics, using two fixed rules followed by a decision list learned from labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.llm.columns import (
    WORD_PATTERN,
    let,
    shingle_hashes,
    text_or_empty,
    split_words,
)
from threadloom.llm.decision_list import DecisionList

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TRAINING_ROWS = 20_000

_WINDOW = 3

# Ratio features available to learned rules, as (numerator, denominator) column pairs.
FEATURES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return each input row as a ``doc`` struct with its text counts, :data:`FEATURES` and ``base_failed`` flag.

    Words are delimited by ASCII whitespace, and ``word_chars`` is their total length in code points. ``n_symbols``
    counts ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts words covered by a repeated word trigram. All statistics are zero for empty text.
    No shuffle is needed.
    """
    # Use a generator so that Spark does not inline these expressions into every downstream filter.
    counts = F.inline(F.array(let(_split_text(text_or_empty()), _counts)))
    ratios = {
        name: F.col(numer) / F.greatest(denom, F.lit(1))
        for name, (numer, denom) in FEATURES.items()
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return docs.select(F.struct("*").alias("doc"), counts).withColumns(
        {**ratios, "base_failed": failed}
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> DecisionList:
    """Learn rules that reject documents that pass the fixed rules but have a ``(doc_id, quality)`` label of 0.

    Rules are fitted on the statistics of a seeded sample of at most ``training_rows`` labelled documents. Labels with a
    null id or quality are ignored, and a document with conflicting labels counts as good. If there are no labels, the
    decision list is empty.
    """
    sample_order = [F.xxhash64(F.lit(seed), "doc_id"), "doc_id"]
    targets = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") == 0).alias("bad"))
    )
    labelled = docs.select("doc_id", "text").join(
        F.broadcast(targets.orderBy(*sample_order).limit(training_rows)), "doc_id"
    )
    examples = (
        compute_text_statistics(labelled)
        .filter(~F.col("base_failed"))
        .select("doc.doc_id", "doc.bad", *FEATURES)
    )
    rows = (
        examples.distinct()
        .orderBy(*sample_order, *FEATURES)
        .limit(training_rows)
        .collect()
    )
    features = {name: np.array([row[name] for row in rows]) for name in FEATURES}
    return DecisionList.learn(
        features, np.array([row["bad"] for row in rows], bool), seed
    )


def evaluate_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return :func:`compute_text_statistics` plus each row's first matching learned ``rule`` and a ``kept`` flag.

    Each row is evaluated on its own text only, so duplicate and null ids do not affect the result.
    """
    evaluated = compute_text_statistics(docs).withColumn("rule", rules.first_match())
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def drop_low_quality(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`."""
    return evaluate_quality(docs, rules).filter("kept").select("doc.*")


def _split_text(text: Column) -> Column:
    """Split text into words, non-blank lines, and the usually short remainder after removing a-z and whitespace."""
    return F.struct(
        split_words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, r"[a-z\s]+", "").alias("rest"),
    )


def _counts(parts: Column) -> Column:
    words = parts["words"]
    lines = parts["lines"]
    remainder = parts["rest"]
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(remainder, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(
            let(shingle_hashes(words, _WINDOW), _repeated_windows), _count_covered_words
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": F.regexp_count(remainder, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(remainder, F.lit(r"[^\p{L}\p{M}]")),
    }
    return F.struct(
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _repeated_windows(hashes: Column) -> Column:
    """Return the positions of duplicate hashes in ascending order, in O(n log n) time.

    Integers sort much faster than structs, so candidates are found first by packing the low 32 bits of each hash with
    its position. They are then verified against the full hash.
    """
    packed = F.transform(hashes, lambda value, pos: F.shiftleft(value, 32) + pos)
    candidates = _filter_duplicate_entries(
        packed, lambda entry: F.shiftright(entry, 32)
    )
    positions = F.transform(
        candidates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    windows = F.transform(
        positions, lambda pos: F.struct(hashes[pos].alias("hash"), pos.alias("at"))
    )
    return F.sort_array(
        _filter_duplicate_entries(windows, lambda window: window["hash"])["at"]
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the entries and keep those with the same key as an adjacent entry."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(F.get(sorted_entries, i - 1))) | (
                key(entry) == key(F.get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW))
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda total, count: total + count)
