"""Combine conditions and named validation rules. A rule fails when its condition is true; null is not a failure."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    map_filter,
    map_from_arrays,
    when,
)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true. Never null."""
    return reduce(operator.or_, conditions).eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Return whether every condition is true. Never null."""
    return reduce(operator.and_, conditions).eqNullSafe(True)


def none_of(conditions: Iterable[Column]) -> Column:
    """Return whether no condition is true. Never null.

    Prefer this to `~any_of(...)` when filtering on many columns. Constraint propagation expands each conjunct for
    every combination of column aliases, so one conjunct over 16 renamed columns becomes 65,536 constraints.
    """
    return reduce(
        operator.and_, (~condition.eqNullSafe(True) for condition in conditions)
    )


def first_failed_rule(
    rules: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first failed rule, or `otherwise` if all pass."""
    return coalesce(
        *(when(failed, name) for name, failed in rules.items()), lit(otherwise)
    )


def all_failed_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all failed rules as an array."""
    return array_compact(array(*(when(failed, name) for name, failed in rules.items())))


def count_by_value(
    column: Column, values: Iterable[str], weight: Column | int = 1
) -> Column:
    """Aggregate into a map from each of `values` present in `column` to its row count, weighted by `weight`."""
    values = list(values)
    counts = map_from_arrays(
        lit(values), array(*(F.sum(when(column == value, weight)) for value in values))
    )
    return map_filter(counts, lambda _, count: count > 0)
