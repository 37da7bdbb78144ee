"""A sparse rule ensemble (Friedman and Popescu, 2008) over named numeric statistics.

Shallow boosted trees generate candidate rules: the path to each node is one conjunction. A lasso
logistic regression selects a few of them, which compile into a native Spark expression.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, when

from starloom.functions.columns import all_of, sum_of
from starloom.llm.training import fit_logistic, sigmoid

# Shrinkage applied to each tree's prediction, and the fraction of statistics sampled per tree.
LEARNING_RATE = 0.3
STATISTIC_SHARE = 0.5
MIN_LEAF_ROWS = 2
MIN_GAIN = 1.0


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self, statistics: Column | dict[str, np.ndarray]) -> Column | np.ndarray:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Binary classifier whose log odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct column of statistics."""
        terms = (
            when(
                all_of(condition.holds(statistics) for condition in rule), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-(sum_of(terms) + self.intercept)))


def fit_rule_ensemble(
    statistics: dict[str, np.ndarray],
    labels: np.ndarray,
    trees: int,
    depth: int,
    l1: float,
) -> RuleEnsemble:
    """Extract rules of up to ``depth`` conditions from ``trees`` trees and fit weights with lasso penalty ``l1``."""
    # Deduplicate rules that match the same rows, keeping the shortest. Complementary rules count as duplicates.
    unique_rules: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule, rows in sorted(
        _boosted_paths(statistics, labels, trees, depth),
        key=lambda path: tuple(map(len, path)),
    ):
        row_mask = np.zeros(len(labels), bool)
        row_mask[rows] = True
        unique_rules.setdefault(
            np.packbits(row_mask ^ row_mask[0]).tobytes(), (rule, rows)
        )

    rules = [rule for rule, _ in unique_rules.values()]
    rows_by_rule = [rows for _, rows in unique_rules.values()]
    columns = np.repeat(np.arange(len(rules)), [len(rows) for rows in rows_by_rule])
    rows = np.concatenate(rows_by_rule) if rows_by_rule else columns
    weights, intercept = fit_logistic(
        rows, columns, np.ones(len(rules)), labels, l1, 0.0
    )
    order = np.argsort(-np.abs(weights), kind="stable")
    return RuleEnsemble(
        intercept,
        {rules[index]: float(weights[index]) for index in order if weights[index]},
    )


def _boosted_paths(
    statistics: dict[str, np.ndarray], labels: np.ndarray, trees: int, depth: int
) -> Iterator[tuple[Rule, np.ndarray]]:
    """Fit gradient-boosted trees and yield each non-root node's decision path and matching row indices."""
    rng = np.random.default_rng(0)
    names = list(statistics)
    margins = np.full(
        len(labels), np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        sampled_names = rng.permutation(names)[
            : max(1, round(STATISTIC_SHARE * len(names)))
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            split = (
                _best_split(statistics, sampled_names, rows, residuals, hessians)
                if len(path) < depth
                else None
            )
            if split is None:
                margins[rows] += (
                    LEARNING_RATE * residuals[rows].sum() / (hessians[rows].sum() + 1)
                )
                continue
            for condition in (split, split._replace(above=False)):
                nodes.append(
                    ((*path, condition), rows[condition.holds(statistics)[rows]])
                )
                yield nodes[-1]


def _best_split(
    statistics: dict[str, np.ndarray],
    names: list[str],
    rows: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> Condition | None:
    """Return the midpoint split of ``rows`` that most reduces log loss, or None if no gain exceeds ``MIN_GAIN``."""
    if len(rows) < 2 * MIN_LEAF_ROWS:
        return None
    best_split, best_gain = None, MIN_GAIN
    split_indices = np.arange(MIN_LEAF_ROWS - 1, len(rows) - MIN_LEAF_ROWS)
    for name in names:
        ordered = rows[np.argsort(statistics[name][rows])]
        values = statistics[name][ordered]
        grad = np.cumsum(residuals[ordered])
        hess = np.cumsum(hessians[ordered])
        gains = (
            grad**2 / (hess + 1)
            + (grad[-1] - grad) ** 2 / (hess[-1] - hess + 1)
            - grad[-1] ** 2 / (hess[-1] + 1)
        )
        gains = np.where(
            values[split_indices] < values[split_indices + 1], gains[split_indices], 0
        )
        if gains.max() > best_gain:
            split_index = split_indices[gains.argmax()]
            best_gain = gains.max()
            best_split = Condition(
                name, True, float(values[split_index] + values[split_index + 1]) / 2
            )
    return best_split
