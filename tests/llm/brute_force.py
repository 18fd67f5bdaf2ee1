"""Brute-force reference implementations of the operators, written from their definitions."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from threadloom.llm.tokenization import get_tokenizer_path

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(name, texts, eos_id):
    encodings = tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def base_counts(text):
    """Return ``(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)``."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + j
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for j in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def without_repeated_lines(docs):
    """Deduplicate lines across ``(doc_id, text)`` pairs and return ``(doc_id, n_lines, n_dropped, kept_text)`` rows."""

    def dedup_key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    owners, result = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(dedup_key(line)) < 10
            or owners.setdefault(dedup_key(line), doc_id) == doc_id
        ]
        result.append(
            (doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines))
        )
    return result


def shingles(text):
    words = split_words((text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def near_duplicates(docs):
    """Return ``(doc_id, n_shingles, component_id, kept)`` rows by comparing all document pairs that share a shingle."""
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in sorted(docs, key=lambda doc: doc[0])
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for (a, b), overlap in Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    ).items():
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parents[high] = low
    return [
        (doc_id, len(doc_shingles), find_root(doc_id), find_root(doc_id) == doc_id)
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def base_spans(text):
    """Return PII spans as ``(kind, start, end)``, grouped by kind and ordered by start offset."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def passes_luhn(digits):
        doubled = [2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def top_matches(rows, query_stride, k=10):
    """Return top-k ``(query_id, rank, vec_id, score)`` rows for ``(vec_id, embedding)`` pairs, using integer math."""
    quantized = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    result = []
    for query_id, query in sorted(dict(sorted(quantized)).items()):
        if query_id % query_stride == 0:
            scored = sorted(
                (-sum(a * b for a, b in zip(query, vector)), n)
                for n, vector in quantized
                if n != query_id
            )
            result += [
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scored[:k], 1)
            ]
    return result


def mix_targets(sizes, weights=(5, 2, 1), budget=1.5, max_copies=2):
    """Compute each source's target size from the input source sizes."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: weights[i % len(weights)] for i, source in enumerate(sources)
    }
    targets = {}
    while True:
        remaining = budget * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_sources = [
            source
            for source, share in shares.items()
            if share > max_copies * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            del uncapped_weights[source]


def allocate_sainte_lague(votes, seats):
    """Allocate seats one at a time using the Sainte-Laguë method."""
    allocation = [0] * len(votes)
    for _ in range(seats):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: votes[party] / (2 * allocation[party] + 1),
            )
        ] += 1
    return allocation


def first_fit_decreasing(lengths, capacity):
    bin_loads, placements = [], {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        bin_index = next(
            (i for i, load in enumerate(bin_loads) if load + lengths[item] <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += lengths[item]
    return [placements[item] for item in range(len(lengths))]
