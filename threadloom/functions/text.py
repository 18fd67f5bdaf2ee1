"""Column expressions for tokenizing post text and matching keywords."""

from __future__ import annotations

import json
import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of two or more Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Maximum number of keywords inlined as separate expressions. Longer lists are evaluated as one array literal.
COMPILED_KEYWORDS = 64


def tokens(text: Column) -> Column:
    """Split the full text into lowercase tokens, keeping order and duplicates. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether the text contains the keyword. Matching is case-sensitive and ignores word boundaries.

    ``%`` matches any sequence of characters and ``_`` matches a single character; everything else is literal.
    """
    literal, pattern = _literal_and_like_pattern(keyword)
    # Prefilter with a substring check so that most rows skip the much slower LIKE match.
    return (
        text.contains(literal)
        if literal == keyword
        else text.contains(literal) & text.like(pattern)
    )


def matched_keywords(text: Column, keywords: Sequence[str]) -> Column:
    """Return an array of the distinct keywords found in the text, as matched by :func:`contains_keyword`."""
    keywords = sorted(set(keywords))
    if 0 < len(keywords) <= COMPILED_KEYWORDS:
        return F.array_compact(
            F.array(
                *(
                    F.when(contains_keyword(text, keyword), keyword)
                    for keyword in keywords
                )
            )
        )
    specs = F.from_json(
        F.lit(
            json.dumps(
                [[keyword, *_literal_and_like_pattern(keyword)] for keyword in keywords]
            )
        ),
        "array<array<string>>",
    )
    matches = F.filter(
        specs,
        lambda spec: text.contains(spec[1])
        & ((spec[0] == spec[1]) | F.like(text, spec[2])),
    )
    return F.transform(matches, lambda spec: spec[0])


def contains_any_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether :func:`contains_keyword` matches any keyword in a list of any size. An empty list never matches."""
    if len(keywords) > COMPILED_KEYWORDS:
        return F.size(matched_keywords(text, keywords)) > 0
    return reduce(
        operator.or_,
        (contains_keyword(text, keyword) for keyword in keywords),
        F.lit(False),
    )


def _literal_and_like_pattern(keyword: str) -> tuple[str, str]:
    """Return the keyword's longest wildcard-free substring and its ``LIKE`` pattern."""
    return (
        max(re.split("[%_]", keyword), key=len),
        "%" + keyword.replace("\\", "\\\\") + "%",
    )
