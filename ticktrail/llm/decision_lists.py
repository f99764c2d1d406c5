"""Learn an ordered list of threshold rules by sequential covering.

Following Cohen, "Fast Effective Rule Induction" (1995), each rule is grown by information gain on
two thirds of the rows (the growing set) and pruned on the rest (the pruning set). The rows it
covers are removed before the next rule is learned. Each step is a single aggregation over all
remaining rows. Only the resulting histogram, whose size is independent of the row count, is
collected to the driver.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ticktrail.llm.staging import stage

_BINS_PER_DOUBLING = 8

# Row counts keyed by (is in the growing set, label).
LabelCounts = Counter[tuple[bool, bool]]


class Condition(NamedTuple):
    """A threshold test on a feature, given as a SQL expression. Null and NaN never match."""

    feature: str
    operator: str
    threshold: float

    def sql(self, value_expr: str | None = None) -> str:
        """Render the condition as SQL, substituting ``value_expr`` for the feature if given."""
        return f"nanvl({value_expr or self.feature}, NULL) {self.operator} {self.threshold!r}D"


class Rule(NamedTuple):
    """A rule assigning ``label`` to rows that match all ``conditions`` and no earlier rule."""

    conditions: tuple[Condition, ...]
    label: bool

    def sql(self) -> str:
        """Render the conditions as a SQL conjunction."""
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order, with a default label for unmatched rows."""

    rules: tuple[Rule, ...]
    default: bool

    def _case(self, results: Sequence[object], otherwise: object) -> str:
        branches = [
            f"WHEN {rule.sql()} THEN {result}"
            for rule, result in zip(self.rules, results)
        ]
        if not branches:
            return f"{otherwise}"
        return "\n".join(["CASE", *branches, f"ELSE {otherwise} END"])

    def sql(self) -> str:
        """Render the decision list as a standalone SQL expression to inspect, store or run."""
        return self._case([rule.label for rule in self.rules], self.default)

    def label(self) -> Column:
        """Return the predicted label for each row."""
        return F.expr(self.sql())

    def deciding_rule(self) -> Column:
        """Return the zero-based index of each row's first matching rule, or null if none match."""
        return F.expr(self._case(range(len(self.rules)), "NULL")).cast("int")


def _compute_histogram(examples: DataFrame) -> list[Row]:
    """Count rows by feature, bin, split and label, using logarithmic bins to handle any scale."""
    feature_values = examples.select(
        "growing", "label", F.posexplode("values").alias("feature", "value")
    )
    value = F.col("value")
    magnitude = F.floor(F.log2(F.abs(value)) * _BINS_PER_DOUBLING) / _BINS_PER_DOUBLING
    bin_edge = F.when(value == 0, 0.0).otherwise(
        F.signum(value) * F.pow(2.0, magnitude)
    )
    bins = feature_values.groupBy("feature", bin_edge.alias("edge"), "growing", "label")
    bounds = F.min(value).alias("low"), F.max(value).alias("high")
    return bins.agg(F.count("*").alias("n"), *bounds).collect()


def _count_labels(cells: Sequence[Row]) -> LabelCounts:
    counts: LabelCounts = Counter()
    for cell in cells:
        counts[cell.growing, cell.label] += cell.n
    return counts


def _choose_round_threshold(low: float, high: float) -> float:
    """Choose a threshold with few significant digits near the midpoint of ``[low, high)``."""
    candidates = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(2, 18))
    return next((threshold for threshold in candidates if low <= threshold < high), low)


def _generate_candidate_conditions(
    histogram: Sequence[Row], features: Sequence[str]
) -> Iterator[tuple[Condition, LabelCounts]]:
    """Yield ``<=`` and ``>`` conditions between adjacent bins, with counts of the matching rows."""
    histogram = sorted(cell for cell in histogram if cell.edge is not None)
    for feature_index, feature_cells in groupby(histogram, lambda cell: cell.feature):
        bins = [
            list(bin_cells)
            for _, bin_cells in groupby(feature_cells, lambda cell: cell.edge)
        ]
        total_counts = _count_labels([cell for bin_cells in bins for cell in bin_cells])
        left_counts = Counter()
        for lower_bin, upper_bin in pairwise(bins):
            gap = max(cell.high for cell in lower_bin), min(
                cell.low for cell in upper_bin
            )
            threshold = _choose_round_threshold(*gap)
            left_counts = left_counts + _count_labels(lower_bin)
            yield Condition(features[feature_index], "<=", threshold), left_counts
            yield Condition(
                features[feature_index], ">", threshold
            ), total_counts - left_counts


def _compute_information_gain(
    before: LabelCounts, after: LabelCounts, label: bool
) -> float:
    """Compute the information gain for ``label`` from refining a rule, on the growing set."""
    if not after[True, label]:
        return 0.0
    old_precision, new_precision = (
        counts[True, label] / (counts[True, label] + counts[True, not label])
        for counts in (before, after)
    )
    return after[True, label] * math.log2(new_precision / old_precision)


def _compute_pruning_score(counts: LabelCounts, label: bool) -> int:
    """Return a rule's correct minus incorrect predictions on the pruning set."""
    return counts[False, label] - counts[False, not label]


def _build_rule_predicate(
    conditions: Sequence[Condition], features: Sequence[str]
) -> Column:
    predicates = (
        condition.sql(f"values[{features.index(condition.feature)}]")
        for condition in conditions
    )
    return F.expr(" AND ".join(predicates)).eqNullSafe(True)


def _learn_rule(
    examples: DataFrame,
    histogram: list[Row],
    features: Sequence[str],
    label: bool,
    max_conditions: int,
) -> tuple[list[Condition], LabelCounts]:
    """Grow a rule for ``label``, then drop trailing conditions to maximize its pruning score."""
    conditions: list[Condition] = []
    counts_by_length = [
        _count_labels([cell for cell in histogram if cell.feature == 0])
    ]
    while counts_by_length[-1][True, not label] and len(conditions) < max_conditions:
        if conditions:
            histogram = _compute_histogram(
                examples.filter(_build_rule_predicate(conditions, features))
            )
        candidates = _generate_candidate_conditions(histogram, features)
        gains = [
            (
                _compute_information_gain(counts_by_length[-1], counts, label),
                candidate,
                counts,
            )
            for candidate, counts in candidates
        ]
        gain, condition, counts = max(
            gains, key=lambda entry: entry[0], default=(0, None, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        counts_by_length.append(counts)
    best_length = max(
        range(len(conditions), 0, -1),
        key=lambda n: _compute_pruning_score(counts_by_length[n], label),
        default=0,
    )
    return conditions[:best_length], counts_by_length[best_length]


def learn_decision_list(
    training_data: DataFrame,
    features: Sequence[str],
    label: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
) -> DecisionList:
    """Learn to predict the boolean ``label`` from ``features``, which are numeric SQL expressions.

    Rules predict the minority class and the default is the majority class, or true on a tie
    (including empty input). Training stops at the first rule whose correct predictions exceed its
    incorrect ones by less than ``min_support``, or whose error rate on the pruning set is above
    50%. Rows with a null label are ignored. Rows with identical features are assigned to the same
    split, and ties between features go to the one listed first.
    """
    feature_columns = (F.expr(feature).cast("double") for feature in features)
    values = F.array(
        *(F.when(F.abs(column) < math.inf, column) for column in feature_columns)
    )
    examples = training_data.select(
        values.alias("values"), label.alias("label")
    ).filter("label IS NOT NULL")
    examples = stage(
        examples.withColumn("growing", F.pmod(F.xxhash64("values"), F.lit(3)) > 0),
        "examples",
    )

    class_counts = Counter(dict(examples.groupBy("label").count().collect()))
    minority_label = class_counts[True] < class_counts[False]
    rules: list[Rule] = []
    while len(rules) < max_rules and class_counts[minority_label] >= min_support:
        conditions, coverage = _learn_rule(
            examples,
            _compute_histogram(examples),
            features,
            minority_label,
            max_conditions,
        )
        num_correct, num_incorrect = (
            coverage[True, value] + coverage[False, value]
            for value in (minority_label, not minority_label)
        )
        if (
            not conditions
            or num_correct - num_incorrect < min_support
            or _compute_pruning_score(coverage, minority_label) < 0
        ):
            break
        rules.append(Rule(tuple(conditions), minority_label))
        examples = examples.filter(~_build_rule_predicate(conditions, features))
        class_counts[minority_label] -= num_correct
    return DecisionList(tuple(rules), not minority_label)
