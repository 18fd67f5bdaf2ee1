"""Deterministic sampling of tables keyed by ``num``."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadloom.operators.numbering import number_rows
from threadloom.settings import MAX_FIT_SAMPLE, SEED


def default_fit_sample_size(row_count: int, at_least: int = 0) -> int:
    """Return the default sample size for fitting a layout: 10% of the rows, clamped to the size limits."""
    return min(max(-(-row_count // 10), at_least), MAX_FIT_SAMPLE)


def bernoulli_condition(probability: Column | float, seed: int) -> Column:
    """Return a predicate that selects each ``num`` with ``probability``, independently of :func:`sample_condition`."""
    return F.xxhash64(_sample_hash(seed)) / 2.0**64 + 0.5 <= probability


def sample_condition(df: DataFrame, size: int, seed: int = SEED) -> Column:
    """Return a predicate that selects a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    The sample consists of the rows with the smallest hashes. Hashes are uniform, so the cutoff lies in a narrow,
    known range. One scan counts the hashes below that range and collects the roughly ``16 * sqrt(size)`` inside it.
    """
    total = df.count()
    if not 0 < size < total:
        return F.lit(size > 0)
    row_hash = _sample_hash(seed)
    margin = 8 * math.sqrt(size) + 8
    while True:
        low, high = (
            _hash_threshold(fraction)
            for fraction in ((size - margin) / total, (size + margin) / total)
        )
        count_below, candidates = df.agg(
            F.count_if(row_hash < low),
            F.collect_list(F.when(row_hash.between(low, high), row_hash)),
        ).collect()[0]
        if count_below < size <= count_below + len(candidates):
            return row_hash <= sorted(candidates)[size - count_below - 1]
        margin *= 2


def random_sample(df: DataFrame, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement. The rows are filtered, never shuffled."""
    return df.filter(sample_condition(df, size, seed))


def stride_sample(
    df: DataFrame, start: int = 0, stop: int = 2_000_000, step: int = 2
) -> DataFrame:
    """The rows whose ``position`` in ``num`` order lies in ``range(start, stop, step)``."""
    if start < 0 or step < 1:
        raise ValueError("start must not be negative and step must be positive")
    position = F.col("position")
    on_stride = (
        (position >= start) & (position < stop) & ((position - start) % step == 0)
    )
    return number_rows(
        _filter_leading_range(df, stop), ["num"], "position", start=0
    ).filter(on_stride)


def _filter_leading_range(df: DataFrame, min_rows: int) -> DataFrame:
    """Filter to a ``num`` range containing the first ``min_rows`` rows, to avoid sorting the remaining rows."""
    total, min_num, max_num = df.agg(
        F.count("*"), F.min("num"), F.max("num")
    ).collect()[0]
    span = max(2 * min_rows, 1)
    while total > min_rows and min_num + span < max_num:
        leading_rows = df.filter(F.col("num") <= min_num + span)
        if leading_rows.count() >= min_rows:
            return leading_rows
        span *= 8
    return df


def _sample_hash(seed: int) -> Column:
    """Return a seeded hash of ``num``. xxHash64 is one-to-one on a single 64-bit value, so there are no collisions."""
    return F.xxhash64(F.lit(seed), F.col("num").cast("bigint"))


def _hash_threshold(fraction: float) -> int:
    """Return the value below which the given fraction of hashes is expected to fall."""
    return min(max(int(fraction * 2**64), 0), 2**64 - 1) - 2**63
