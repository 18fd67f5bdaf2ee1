"""Decision lists of threshold rules, learned by RIPPER-style sequential covering (Cohen, 1995)."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_GROW_SHARE = 2 / 3

# Stop training after this many consecutive rules are discarded, each grown on a new random split.
_MAX_ATTEMPTS = 3

Features = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of conjunctive rules. The first matching rule rejects a row; rows that match none are kept."""

    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls, features: Features, rejected: np.ndarray, seed: int = 0
    ) -> DecisionList:
        """Grow a rule on two thirds of the rows, prune it on the rest, remove the rows it covers, and repeat.

        A rule is kept only if it reduces the total description length (MDL), which avoids overfitting to label noise.
        """
        rng = np.random.default_rng(seed)
        rules = []
        failures = 0
        while rejected.any() and failures < _MAX_ATTEMPTS:
            grow_mask = rng.random(len(rejected)) < _GROW_SHARE
            unpruned_rule = _grow_rule(
                _select_rows(features, grow_mask), rejected[grow_mask]
            )
            rule = _prune_rule(unpruned_rule, features, rejected, ~grow_mask)
            if rule and _bits_saved(rule, features, rejected) > 0:
                uncovered = ~_covers(rule, features)
                rules.append(rule)
                features = _select_rows(features, uncovered)
                rejected = rejected[uncovered]
                failures = 0
            else:
                failures += 1
        return cls(tuple(rules))

    def first_match(self) -> Column:
        """Build a ``CASE WHEN`` over the feature columns that returns the first matching rule as text, or null."""
        case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = reduce(
                operator.and_,
                (condition.test(F.col(condition.feature)) for condition in rule),
            )
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def _select_rows(features: Features, mask: np.ndarray) -> Features:
    return {name: values[mask] for name, values in features.items()}


def _covers(rule: Rule, features: Features) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.test(features[condition.feature]) for condition in rule]
    )


def _grow_rule(features: Features, rejected: np.ndarray) -> Rule:
    """Greedily add conditions by FOIL gain until the rule covers only rejected rows or no split has positive gain."""
    rule = ()
    while rejected.any() and not rejected.all():
        splits = (
            _find_best_split(name, above, values, rejected)
            for name, values in features.items()
            for above in (True, False)
        )
        gain, _, condition = max(splits, key=lambda split: split[:2])
        if gain <= 0:
            break
        rule += (condition,)
        covered = condition.test(features[condition.feature])
        features, rejected = _select_rows(features, covered), rejected[covered]
    return rule


def _find_best_split(
    name: str, above: bool, values: np.ndarray, rejected: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return the gain, margin and condition of the best split, with its threshold midway between observed values."""
    distinct, inverse, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(distinct) < 2:
        return 0.0, 0.0, None
    true_positives = np.cumsum(np.bincount(inverse, rejected))[:-1]
    n_covered = np.cumsum(counts)[:-1]
    if above:
        true_positives = rejected.sum() - true_positives
        n_covered = len(rejected) - n_covered
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / rejected.mean()
    )
    best = gains.argmax()
    low, high = distinct[best : best + 2].tolist()
    midpoint = round((low + high) / 2, 1 - math.floor(math.log10(high - low)))
    return (
        gains[best],
        (high - low) / values.std(),
        Condition(name, above, midpoint if low <= midpoint < high else low),
    )


def _prune_rule(
    rule: Rule, features: Features, rejected: np.ndarray, holdout_mask: np.ndarray
) -> Rule:
    """Return the best rule prefix, ranked by whether it saves bits, then fewest holdout errors, then shortest length."""

    def score_prefix(length: int) -> tuple[bool, int, int]:
        covered = rejected[_covers(rule[:length], features) & holdout_mask]
        return (
            _bits_saved(rule[:length], features, rejected) > 0,
            2 * covered.sum() - len(covered),
            -length,
        )

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]


def _bits_saved(rule: Rule, features: Features, rejected: np.ndarray) -> float:
    """Return the rule's net reduction in description length, in bits, or zero if its precision is at most 50%."""
    covered = _covers(rule, features)
    if 2 * rejected[covered].sum() <= covered.sum():
        return 0.0
    rule_bits = len(rule) * math.log2(2 * len(features) * len(rejected))
    return (
        _label_bits(rejected)
        - _label_bits(rejected[covered])
        - _label_bits(rejected[~covered])
        - rule_bits
    )


def _label_bits(labels: np.ndarray) -> float:
    return sum(
        count * math.log2(len(labels) / count)
        for count in (labels.sum(), (~labels).sum())
        if count
    )
