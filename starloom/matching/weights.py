"""Unsupervised match weight estimation, following Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Each field of a record pair has a comparison level, or null if either value is missing. A level's
weight is the log ratio of its probability among matches (m) to that among non-matches (u).
Spark aggregates the pairs to one count per comparison pattern, which is all that fitting requires.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from starloom.functions.columns import sum_of

Pattern = tuple[str | None, ...]
# Maps each compared field to its comparison levels, from strongest to weakest agreement.
Levels = Mapping[str, Sequence[str]]

MIN_MATCH_PROBABILITY = 0.5
_ITERATIONS = 30


@dataclass(frozen=True)
class MatchWeights:
    """The prior log odds that a random pair matches, and the weight of each field's comparison levels.

    ``by_chance`` holds the u probabilities: the frequency of each level among non-matches.
    """

    prior: float
    fields: Mapping[str, Mapping[str, float]]
    by_chance: Mapping[str, Mapping[str, float]]

    def probability_of(self, pattern: Pattern) -> float:
        match_weight = sum(
            weights[level]
            for weights, level in zip(self.fields.values(), pattern, strict=True)
            if level
        )
        return 1 / (1 + exp(-self.prior - match_weight))

    def probability(self, extra_log_odds: Column | float = 0.0) -> Column:
        """Return ``probability_of`` as an expression over one level column per field, adding ``extra_log_odds``."""
        match_weight = sum_of(
            when(col(field) == level, weight).otherwise(0.0)
            for field, weights in self.fields.items()
            for level, weight in weights.items()
        )
        return 1 / (1 + F.exp(-self.prior - match_weight - extra_log_odds))


def exact_match_level(left: Column, right: Column) -> Column:
    """Return the comparison level ``same`` or ``different``, or null if either value is missing."""
    return when(left == right, "same").when(left != right, "different")


def count_patterns(comparisons: DataFrame, levels: Levels) -> dict[Pattern, int]:
    """Count the pairs with each comparison pattern; ``levels`` bounds the size of the collected result."""
    return {
        tuple(pattern): count
        for *pattern, count in comparisons.groupBy(*levels).count().collect()
    }


def _level_frequencies(
    pattern_counts: Mapping[Pattern, float], levels: Levels
) -> dict[str, dict[str, float]]:
    """Return each level's relative frequency where its field is not null, smoothed to avoid zero probabilities."""
    frequencies = {}
    for index, (field, names) in enumerate(levels.items()):
        counts = Counter(dict.fromkeys(names, 0.5))
        for pattern, count in pattern_counts.items():
            if pattern[index]:
                counts[pattern[index]] += count
        frequencies[field] = {name: counts[name] / counts.total() for name in names}
    return frequencies


def learn_weights(
    candidate_counts: Mapping[Pattern, int],
    random_counts: Mapping[Pattern, int],
    total_pairs: float,
    levels: Levels,
) -> MatchWeights:
    """Fit the weights by expectation maximisation, from the pattern counts of candidate and random pairs.

    All candidates are initialised as matches. Each iteration estimates the m probabilities from the
    expected matches, then reweights the candidates by their match probability.
    """
    u_probs = _level_frequencies(random_counts, levels)
    match_counts: Mapping[Pattern, float] = candidate_counts
    for _ in range(_ITERATIONS):
        m_probs, expected_matches = _level_frequencies(match_counts, levels), sum(
            match_counts.values()
        )
        weights = MatchWeights(
            log((expected_matches + 1) / (total_pairs - expected_matches + 1)),
            {
                field: {
                    name: log(m_probs[field][name] / u_probs[field][name])
                    for name in names
                }
                for field, names in levels.items()
            },
            u_probs,
        )
        match_counts = {
            pattern: count * weights.probability_of(pattern)
            for pattern, count in candidate_counts.items()
        }
    return weights
