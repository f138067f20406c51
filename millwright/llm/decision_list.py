"""Decision lists: ordered rules, each a conjunction of threshold conditions, learned by sequential covering.

Following incremental reduced error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995), each rule is grown on two thirds
of the examples not covered by earlier rules and pruned on the remaining third. The list is applied as one CASE expression.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of Spark columns or NumPy arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions. A rule covers the examples that satisfy all of them."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics):
        """Evaluate the rule on a mapping of Spark columns or NumPy arrays."""
        return reduce(
            lambda left, right: left & right,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Rules for the positive class, in evaluation order. Examples that match no rule are classified as negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Return the first matching rule for each row as a string, or null if no rule matches."""
        case = when(lit(False), lit(None).cast("string"))
        return reduce(
            lambda acc, rule: acc.when(rule.covers(statistics), str(rule)),
            self.rules,
            case,
        )


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that each cover at least `min_support` new positive examples with at least `min_precision`.

    To exclude chance patterns, each rule must also reduce description length. The search stops when no candidate does.
    A region that skews positive but does not qualify as a rule is excluded so the search can continue elsewhere. Its
    examples still count towards the precision of later rules.
    """
    rules, uncovered, unexplored = (
        [],
        np.ones(len(labels), bool),
        np.ones(len(labels), bool),
    )
    while True:
        grow_mask, prune_mask = _split_grow_prune(labels, unexplored)
        conditions = _grow_rule(examples, labels, grow_mask)
        prefixes = [
            Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
        ]
        gains = {
            prefix: _description_length_gain(prefix, examples, labels, unexplored)
            for prefix in prefixes
        }
        if max(gains.values(), default=0) <= 0:
            return DecisionList(tuple(rules))
        rule = _prune_rule(prefixes, examples, labels, prune_mask)
        covered_labels = labels[rule.covers(examples) & uncovered]
        if (
            gains[rule] > 0
            and covered_labels.sum() >= min_support
            and covered_labels.mean() >= min_precision
        ):
            rules.append(rule)
            uncovered &= ~rule.covers(examples)
        else:
            rule = max(prefixes, key=gains.get)
        unexplored &= ~rule.covers(examples)


def _description_length_gain(
    rule: Rule, examples: Examples, labels: np.ndarray, mask: np.ndarray
) -> float:
    """Return the bits a rule saves in encoding the labels, minus half the bits needed to encode it (Cohen, 1995)."""

    def entropy_bits(subset: np.ndarray) -> float:
        return sum(
            count * np.log2(len(subset) / count)
            for count in np.bincount(subset)
            if count
        )

    covered = rule.covers(examples)
    num_candidates = 2 * len(examples) * mask.sum()
    bits_saved = (
        entropy_bits(labels[mask])
        - entropy_bits(labels[mask & covered])
        - entropy_bits(labels[mask & ~covered])
    )
    return bits_saved - len(rule.conditions) * np.log2(num_candidates) / 2


def _split_grow_prune(
    labels: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split `mask` into stratified grow and prune masks, holding out every third example of each class for pruning."""
    prune_mask = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        prune_mask[np.flatnonzero(mask & class_mask)[2::3]] = True
    return mask & ~prune_mask, prune_mask


def _grow_rule(
    examples: Examples, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative example is covered or no split has positive gain."""
    conditions = []
    while 0 < labels[covered].sum() < covered.sum():
        splits = (
            _find_best_split(name, above, values[covered], labels[covered])
            for name, values in examples.items()
            for above in (True, False)
        )
        best_split = max(filter(None, splits), key=lambda split: split[0], default=None)
        if best_split is None:
            break
        conditions.append(best_split[1])
        covered = covered & best_split[1].holds(examples)
    return conditions


def _find_best_split(
    name: str, above: bool, values: np.ndarray, labels: np.ndarray
) -> tuple[tuple, Condition] | None:
    """Return `(score, condition)` for the split with the highest FOIL gain in this direction, or None if there is no gain.

    The threshold is the midpoint between two adjacent values. The score breaks ties in gain in favour of the wider gap.
    """
    order = np.argsort(-values if above else values, kind="stable")
    values, labels = values[order], labels[order]
    true_positives = np.cumsum(labels)[:-1]
    gaps = np.abs(np.diff(values))
    precision = np.maximum(true_positives, 1) / np.arange(1, len(values))
    gains = np.where(
        gaps > 0, true_positives * np.log2(precision / labels.mean()), 0
    ).round(9)
    split_index = int(gains.argmax())
    if gains[split_index] <= 0:
        return None
    score = (
        gains[split_index],
        gaps[split_index] / (gaps[split_index] + values[~labels].std()),
    )
    return score, Condition(
        name, above, float(values[split_index] + values[split_index + 1]) / 2
    )


def _prune_rule(
    prefixes: list[Rule], examples: Examples, labels: np.ndarray, prune_mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the fewest errors on the pruning set.

    If no prefix covers more positives than negatives, the pruning set is uninformative and the full rule is kept.
    """
    margins = [
        np.where(labels, 1, -1)[prefix.covers(examples) & prune_mask].sum()
        for prefix in prefixes
    ]
    return prefixes[int(np.argmax(margins))] if max(margins) > 0 else prefixes[-1]
