"""Re-Pair grammar compression (Larsson and Moffat, 1999) for one shard of token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Storing a rule costs as much as four 16-bit symbols, so it needs at least five uses to save space.
MIN_USES = 5
RULES_PER_PASS = 4096
# Stop when a pass shortens the sequence by no more than this fraction.
MIN_SAVING = 0.01

_NO_RULE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``first_rule`` are token ids; symbol ``first_rule + r`` expands to the pair ``rules[r]``."""

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> Grammar:
        """Iteratively replace the most frequent adjacent pairs with new symbols, handling many pairs per pass."""
        first_rule = int(ids.max(initial=0)) + 1
        dtype = np.dtype("<u2" if first_rule + RULES_PER_PASS <= 1 << 16 else "<u4")
        symbols = ids.astype(dtype)
        rules = np.empty((0, 2), dtype)
        lengths = np.ones(first_rule, "<u4")
        while max_rules := min(np.iinfo(dtype).max + 1 - len(lengths), RULES_PER_PASS):
            prev_length = len(symbols)
            symbols, pairs = _replace_pairs(symbols, len(lengths), max_rules)
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]]
            )
            if prev_length - len(symbols) <= MIN_SAVING * prev_length:
                break
        return cls(first_rule, rules, lengths[first_rule:], symbols)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, using expansion lengths to skip symbols outside the range."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        offsets = np.append(0, np.cumsum(lengths[self.symbols])) - start
        ids = np.empty(stop - start, self.symbols.dtype)
        first = np.searchsorted(offsets, 0, "right") - 1
        last = np.searchsorted(offsets, len(ids))
        symbols = self.symbols[first:last]
        positions = offsets[first:last]
        while len(symbols) and len(ids):
            # A rule symbol is later overwritten by its first token id. Only the first symbol can start before the range.
            skip = int(positions[0] < 0)
            ids[positions[skip:]] = symbols[skip:]
            nonterminal_idx = np.flatnonzero(symbols >= self.first_rule)
            pairs = self.rules.take(symbols[nonterminal_idx] - self.first_rule, axis=0)
            symbols = pairs.ravel()
            positions = np.repeat(positions[nonterminal_idx], 2)
            positions[1::2] += lengths[pairs[:, 0]]
            in_range = slice(
                max(np.searchsorted(positions, 0, "right") - 1, 0),
                np.searchsorted(positions, len(ids)),
            )
            symbols = symbols[in_range]
            positions = positions[in_range]
        return ids


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence and the replaced pairs (at most ``max_rules``)."""
    bits = 8 * symbols.itemsize
    keys = symbols[:-1].astype(f"u{2 * symbols.itemsize}") << bits | symbols[1:]
    top_keys = _most_frequent_keys(keys, max_rules)
    ranks = (
        pc.index_in(keys, value_set=pa.array(top_keys)).fill_null(_NO_RULE).to_numpy()
    )
    positions = _resolve_overlaps(ranks)

    used_ranks = ranks[positions]
    has_min_uses = np.bincount(used_ranks, minlength=len(top_keys)) >= MIN_USES
    positions = positions[has_min_uses[used_ranks]]
    used_ranks = used_ranks[has_min_uses[used_ranks]]
    symbols[positions] = (next_symbol + np.cumsum(has_min_uses) - 1)[used_ranks]
    pairs = np.column_stack(
        [top_keys[has_min_uses] >> bits, top_keys[has_min_uses]]
    ).astype(symbols.dtype)
    return np.delete(symbols, positions + 1), pairs


def _most_frequent_keys(keys: np.ndarray, limit: int) -> np.ndarray:
    """Return the top keys by descending frequency. Ties are shuffled so that long repeated passages shrink evenly."""
    distinct, counts = np.unique(keys, return_counts=True)
    candidate_idx = np.random.default_rng(0).permutation(
        np.flatnonzero(counts >= MIN_USES)
    )
    return distinct[
        candidate_idx[np.argsort(-counts[candidate_idx], kind="stable")[:limit]]
    ]


def _resolve_overlaps(ranks: np.ndarray) -> np.ndarray:
    """Return non-overlapping positions to replace, preferring more frequent pairs. Runs of one symbol are paired up."""
    ranks = np.pad(ranks, 1, constant_values=_NO_RULE)
    repeats = np.flatnonzero((ranks[1:] == ranks[:-1]) & (ranks[1:] != _NO_RULE)) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    ranks[repeats[(repeats - run_starts) % 2 == 0]] = _NO_RULE
    return np.flatnonzero((ranks[1:-1] < ranks[:-2]) & (ranks[1:-1] < ranks[2:]))
