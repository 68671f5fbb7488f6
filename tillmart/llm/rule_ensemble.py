"""Sparse rule ensembles (Friedman and Popescu, 2008): fitted on a bounded sample, applied as a column expression."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tillmart.llm.logistic import fit_logistic

_LEARNING_RATE = 0.15
_ROW_SAMPLE_FRACTION = 0.7
_FEATURE_SAMPLE_FRACTION = 0.6
_MIN_LEAF_ROWS = 3


class Condition(NamedTuple):
    """A feature is above a threshold, or it is not."""

    feature: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Whether it holds, for a struct column of features or for a mapping of arrays."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Log odds as an intercept plus the weights of the rules that fire. Print it to read the rules."""

    intercept: float
    weighted_rules: tuple[tuple[float, Rule], ...]

    def probability(self, features: Column) -> Column:
        """The probability of label 1 as a plain expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for weight, rule in self.weighted_rules
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for weight, rule in self.weighted_rules
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def fit_rule_ensemble(
    features: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Take the path to every node of boosted trees as a rule, and let the lasso choose and weigh them."""
    by_coverage: dict[bytes, Rule] = {}
    for rule in sorted(
        set(_generate_candidate_rules(features, labels, trees, depth)),
        key=lambda rule: (len(rule), rule),
    ):
        by_coverage.setdefault(
            np.packbits(_evaluate_rule(rule, features)).tobytes(), rule
        )
    rules = list(by_coverage.values())
    fired = np.array([_evaluate_rule(rule, features) for rule in rules], bool).reshape(
        len(rules), len(labels)
    )
    intercept, weights = fit_logistic(fired.T, labels, penalty)
    chosen = [(weight, rule) for weight, rule in zip(weights.tolist(), rules) if weight]
    return RuleEnsemble(
        intercept, tuple(sorted(chosen, key=lambda weighted: -abs(weighted[0])))
    )


def _generate_candidate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[Rule]:
    random = np.random.default_rng(0)
    residuals = labels - labels.sum() / max(len(labels), 1)
    for _ in range(trees):
        is_drawn = random.random(len(labels)) < _ROW_SAMPLE_FRACTION
        names = random.choice(
            list(features),
            max(1, round(_FEATURE_SAMPLE_FRACTION * len(features))),
            replace=False,
        ).tolist()
        nodes = [((), np.ones(len(labels), bool))]
        while nodes:
            path, is_inside = nodes.pop()
            rows = np.flatnonzero(is_inside & is_drawn)
            sides = (
                _find_best_split(features, names, residuals, rows)
                if len(path) < depth
                else ()
            )
            for side in sides:
                nodes.append(((*path, side), is_inside & side.holds(features)))
                yield tuple(sorted((*path, side)))
            if len(rows) and not sides:
                residuals[is_inside] -= _LEARNING_RATE * residuals[rows].mean()


def _find_best_split(
    features: dict[str, np.ndarray],
    names: Sequence[str],
    residuals: np.ndarray,
    rows: np.ndarray,
) -> tuple[Condition, ...]:
    """The two sides of the split that most reduces the squared residuals, or none if no split does."""
    if len(rows) < 2 * _MIN_LEAF_ROWS:
        return ()
    values = np.array([features[name][rows] for name in names])
    order = values.argsort(axis=1)
    values = np.take_along_axis(values, order, axis=1)
    below = np.arange(1, len(rows))
    above = len(rows) - below
    gains = (residuals[rows] - residuals[rows].mean())[order].cumsum(axis=1)[
        :, :-1
    ] ** 2 / (below * above)
    gains *= (values[:, 1:] > values[:, :-1]) & (
        np.minimum(below, above) >= _MIN_LEAF_ROWS
    )
    feature, place = np.unravel_index(gains.argmax(), gains.shape)
    if gains[feature, place] < 1e-12:
        return ()
    threshold = float(values[feature, place : place + 2].mean())
    return Condition(names[feature], False, threshold), Condition(
        names[feature], True, threshold
    )


def _balanced_sum(terms: list[Column]) -> Column:
    """A sum whose expression tree is shallow, however many rules there are."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )
