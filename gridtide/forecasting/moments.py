"""Sufficient statistics for linear regression: row count, sums and cross-products.

They are additive and computed in a single aggregation, so one scan serves every fold, penalty and
feature subset. Grouping by series gives the statistics for per-series models.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return the aggregate expressions for ``Moments.from_aggregates``, in argument order."""
    values = [f"double(`{name}`)" for name in columns]
    products = [f"{a} * {b}" for a, b in combinations_with_replacement(values, 2)]

    def sum_each(expressions: list[str]) -> Column:
        return F.expr(f"array({', '.join(f'sum({e})' for e in expressions)})")

    return [
        F.count("*").alias("n_train"),
        sum_each(values).alias("sums"),
        sum_each(products).alias("products"),
    ]


@dataclass(frozen=True, eq=False)
class Moments:
    """Row count, sums and cross-products of the features and target, with the target last."""

    n: int
    sums: np.ndarray
    products: np.ndarray

    @classmethod
    def empty(cls, n_columns: int) -> Moments:
        """Return the all-zero moments of an empty dataset."""
        return cls(0, np.zeros(n_columns), np.zeros((n_columns, n_columns)))

    @classmethod
    def from_aggregates(
        cls, n: int, sums: list[float], products: list[float]
    ) -> Moments:
        """Build moments from the results of ``moment_aggregates``."""
        upper_idx = np.triu_indices(len(sums))
        matrix = np.zeros((len(sums), len(sums)))
        matrix[upper_idx] = matrix[upper_idx[::-1]] = products
        return cls(n, np.asarray(sums), matrix)

    def __add__(self, other: Moments) -> Moments:
        return Moments(
            self.n + other.n, self.sums + other.sums, self.products + other.products
        )
