"""General helpers for composing column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    create_map,
    explode,
    lit,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, or return an existing `Column` unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the key in a small literal mapping; return null if it is missing."""
    if not mapping:
        return lit(None)
    literal_map = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return try_element_at(literal_map, as_column(key))


def rank_in(value: ColumnOrName, ranking: Sequence[str]) -> Column:
    """Return the value's zero-based index in `ranking`; unlisted values rank last."""
    ranks = {entry: rank for rank, entry in enumerate(ranking)}
    return coalesce(map_lookup(value, ranks), lit(len(ranking)))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or `default` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the label of each true condition, in the given order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def single_distinct_value(value: ColumnOrName) -> Column:
    """Aggregate: return the group's only distinct non-null value; null if none or several."""
    return when(F.min(value) == F.max(value), F.min(value))


def has_several(value: ColumnOrName) -> Column:
    """Aggregate: return whether the group has more than one distinct non-null value."""
    return ~F.min(value).eqNullSafe(F.max(value))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression so that, when selected, it is evaluated once per row.

    The optimizer inlines a plain projection into every downstream filter that uses it. A
    generator acts as an optimization barrier.
    """
    return explode(array(expr))
