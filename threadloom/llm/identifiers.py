"""Scan text for identifiers in known formats and candidates in unknown formats, along with their context words."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

MIN_CANDIDATE_CHARS = 6
_CONTEXT_CHARS = 48


class Mention(NamedTuple):
    """An identifier at code point offsets ``[start, end)``. ``kind`` is None unless it matches a known format."""

    kind: str | None
    start: int
    end: int
    value: str
    patterns: list[str]


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each kind to (required substring, regex, validator for each leftmost match). Runs that cannot start an email or
# IP address are skipped entirely, which keeps the scan linear and gives the same matches as trying every position.
FORMATS: dict[str, tuple[str, re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: bool(match[1]),
    ),
    "ip": (
        ".",
        re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4_address,
    ),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_extract_digits(match)) <= 15,
    ),
}

# Candidate identifiers of unknown format: hexadecimal groups, digit groups, or a word containing a digit or @.
_CANDIDATE = re.compile(
    r"""(?<![\w.%+@-]) (?=[\w.%+(:-]{0,64}?[0-9@])
    (?: [0-9A-Fa-f]{1,4} (?::[0-9A-Fa-f]{0,4}){3,7} (?!\w)
      | [+(]? [0-9]++ (?:[ ()./-]{1,2}[0-9]++)*+ (?![\w@]|[.-]\w)
      | \w++ (?:[.%+@-]\w++)*+ )""",
    re.VERBOSE,
)
_CONTEXT_WORD = re.compile(r"\b[^\W\d_]+\b")


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield :data:`FORMATS` matches ordered by kind and position, then the candidates that do not overlap them."""
    known = [
        (kind, match)
        for kind, (required_substring, pattern, is_valid) in FORMATS.items()
        if required_substring in text
        for match in filter(is_valid, pattern.finditer(text))
    ]
    spans = sorted(match.span() for _, match in known)
    max_ends = list(accumulate((end for _, end in spans), max, initial=0))
    unknown = [
        match
        for match in _CANDIDATE.finditer(text)
        if max_ends[bisect_left(spans, (match.end(),))] <= match.start()
    ]
    for kind, match in [
        *known,
        *((None, match) for match in unknown if len(match[0]) >= MIN_CANDIDATE_CHARS),
    ]:
        yield Mention(
            kind,
            *match.span(),
            match[0].lower(),
            _context_patterns(text, *match.span()),
        )


def _context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return a mention's context patterns, such as ``reach me _``, each using up to two words from the same line."""
    before = text[max(start - _CONTEXT_CHARS, 0) : start].rpartition("\n")[2]
    after = text[end : end + _CONTEXT_CHARS].partition("\n")[0]
    left, right = (
        _CONTEXT_WORD.findall(context.lower()) for context in (before, after)
    )
    windows = [(1, 0), (2, 0), (1, 1), (0, 2)]
    return [
        " ".join([*left[len(left) - n_left :], "_", *right[:n_right]])
        for n_left, n_right in windows
        if n_left <= len(left) and n_right <= len(right)
    ]
