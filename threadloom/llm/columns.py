"""Column expressions shared by the document operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a composite key for joining results back to their text, even when ids are duplicated or null."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint")


def ascii_lower(text: Column) -> Column:
    """Lowercase only the letters A to Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def shingle_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each ``width``-word shingle in order, or an empty array if there are too few words."""

    def hash_shingles(tokens: Column) -> Column:
        first_words = F.slice(
            tokens, 1, F.greatest(F.size(tokens) - width + 1, F.lit(0))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(word, *(tokens[i + j] for j in range(1, width))),
        )

    return let(words, hash_shingles)


def trunc_div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))
