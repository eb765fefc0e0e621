"""Small helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return ~all_of(F.col(name).isNotNull() for name in names)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    (label, condition), *remaining = conditions.items()
    result = F.when(condition, label)
    for label, condition in remaining:
        result = result.when(condition, label)
    return result.otherwise(otherwise)
