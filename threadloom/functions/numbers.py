"""Arithmetic column expressions for numbers and numeric arrays."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact over the full ``bigint`` range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal from a single JSON string to avoid one JVM call per value."""
    return F.from_json(
        F.lit(json.dumps([float(value) for value in values])), "array<double>"
    )


def euclidean(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays, in double precision."""
    diffs = F.zip_with(left, right, lambda a, b: a.cast("double") - b.cast("double"))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff))
