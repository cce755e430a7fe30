"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995).

Examples are never collected to the driver. Each step is one aggregation whose size is independent of the row count.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asinh, ceil, col, expr, lit, posexplode, when

from flowguard.sources.scratch import materialize

_MAX_CONDITIONS = 4
_MIN_COVERED = 3
# Histogram bins have a relative width of 2%, and thresholds lie midway between the values of adjacent bins.
_BINS_PER_LOG_UNIT = 50
_SMALLEST_SCALE = 0.001


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    is_above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold!r}"

    def holds(self) -> Column:
        """Return the condition as a boolean column expression."""
        return (
            col(self.statistic) > self.threshold
            if self.is_above
            else col(self.statistic) <= self.threshold
        )


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, each a conjunction of conditions. ``str()`` renders them as a SQL expression."""

    rules: tuple[Rule, ...] = ()

    def __str__(self) -> str:
        cases = (
            f"  WHEN {' AND '.join(map(str, rule))} THEN {index}\n"
            for index, rule in enumerate(self.rules, 1)
        )
        return f"CASE\n{''.join(cases)}END" if self.rules else "CAST(NULL AS INT)"

    def first_match(self) -> Column:
        """Return the 1-based index of the first rule that a row matches, or null if it matches none."""
        cases = when(lit(False), 0)
        for index, rule in enumerate(self.rules, 1):
            cases = cases.when(_matches_rule(rule), index)
        return cases


def learn_decision_list(
    examples: DataFrame,
    feature_cols: Sequence[str],
    is_positive: Column,
    in_pruning_set: Column,
    max_rules: int,
) -> DecisionList:
    """Grow a rule, prune it on the pruning set and remove the rows it covers, repeating while new rules help."""
    uncovered = materialize(
        examples.select(
            *feature_cols,
            is_positive.alias("_target"),
            in_pruning_set.alias("_pruning"),
        )
    )
    rules: list[Rule] = []
    while len(rules) < max_rules and (
        rule := _prune_rule(
            _grow_rule(uncovered.filter("NOT _pruning"), feature_cols), uncovered
        )
    ):
        rules.append(rule)
        uncovered = uncovered.filter(~_matches_rule(rule))
    return DecisionList(tuple(rules))


def _matches_rule(rule: Rule) -> Column:
    return reduce(operator.and_, (condition.holds() for condition in rule), lit(True))


def _grow_rule(examples: DataFrame, feature_cols: Sequence[str]) -> Rule:
    """Greedily add the highest-gain condition until the rule covers only positives or no condition improves it."""
    rule: Rule = ()
    while len(rule) < _MAX_CONDITIONS:
        bins = _collect_histogram(examples.filter(_matches_rule(rule)), feature_cols)
        splits = [
            split
            for index, name in enumerate(feature_cols)
            for split in _candidate_splits(
                name, [row for row in bins if row.statistic == index]
            )
        ]
        if not splits:
            break
        _, covered_negatives, condition = max(splits, key=operator.itemgetter(0))
        rule += (condition,)
        if not covered_negatives:
            break
    return rule


def _collect_histogram(examples: DataFrame, feature_cols: Sequence[str]) -> list[Row]:
    values = examples.select(
        "_target", posexplode(array(*feature_cols)).alias("statistic", "value")
    )
    bin_index = ceil(asinh(col("value") / _SMALLEST_SCALE) * _BINS_PER_LOG_UNIT)
    bins = values.groupBy("statistic", bin_index.alias("cell")).agg(
        expr("count_if(_target) AS targets"),
        expr("count_if(NOT _target) AS others"),
        expr("min(value) AS lowest"),
        expr("max(value) AS highest"),
    )
    return sorted(bins.collect())


def _candidate_splits(
    feature_col: str, bins: list[Row]
) -> Iterator[tuple[tuple[float, int], int, Condition]]:
    """Yield ``((FOIL gain, bin gap), covered negatives, condition)`` for each split that improves precision."""
    total_positives = sum(row.targets for row in bins)
    total_negatives = sum(row.others for row in bins)
    positives_below = negatives_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        positives_below += lower_bin.targets
        negatives_below += lower_bin.others
        counts_by_side = {
            False: (positives_below, negatives_below),
            True: (
                total_positives - positives_below,
                total_negatives - negatives_below,
            ),
        }
        for is_above, (positives, negatives) in counts_by_side.items():
            if positives * total_negatives > negatives * total_positives:
                gain = positives * math.log2(
                    positives
                    / (positives + negatives)
                    * (total_positives + total_negatives)
                    / total_positives
                )
                condition = Condition(
                    feature_col,
                    is_above,
                    _round_between(lower_bin.highest, upper_bin.lowest),
                )
                yield (gain, upper_bin.cell - lower_bin.cell), negatives, condition


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep the error within 10% of the interval width."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 10
    )


def _prune_rule(rule: Rule, examples: DataFrame) -> Rule:
    """Return the rule prefix with the best score (covered positives minus covered negatives) on the pruning set.

    Return an empty rule if that score is negative or the prefix scores below ``_MIN_COVERED`` on all examples.
    """
    if not rule:
        return ()
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    row_score = when(col("_target"), 1).otherwise(-1)

    def score_prefix(prefix: Rule) -> Column:
        subsets = (col("_pruning"), lit(True))
        return array(
            *(
                F.sum(when(_matches_rule(prefix) & subset, row_score).otherwise(0))
                for subset in subsets
            )
        )

    scored_prefixes = zip(examples.agg(*map(score_prefix, prefixes)).first(), prefixes)
    (pruning_score, total_score), best_prefix = max(
        scored_prefixes, key=operator.itemgetter(0)
    )
    return best_prefix if pruning_score >= 0 and total_score >= _MIN_COVERED else ()
