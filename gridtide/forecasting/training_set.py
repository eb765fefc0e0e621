"""Training data shared across all candidate models and folds."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.forecasting.features import TARGET, build_training_rows
from gridtide.forecasting.moments import Moments, moment_aggregates
from gridtide.forecasting.predictors import Predictor
from gridtide.forecasting.spec import FeatureSpec
from gridtide.operators.series import OrderedSeries
from gridtide.sources.snapshots import Snapshot, materialize

_FIRST_FOLD = "_first_fold"


class Regressor(Protocol):
    """Interface for regression algorithms. Users can supply custom implementations."""

    def fit(self, training_set: TrainingSet) -> Predictor:
        """Fit a model that predicts the target from the features."""


class _SharedTrainingData:
    """Feature rows that are lazily materialized and aggregated, each at most once."""

    def __init__(self, rows: DataFrame, columns: Sequence[str]):
        self._rows = rows
        self._columns = columns
        self._written: Snapshot | None = None
        self._moments: dict[int, Moments] | None = None
        self._lock = threading.Lock()

    def written(self) -> Snapshot:
        with self._lock:
            if self._written is None:
                self._written = materialize(self._rows)
                self._rows = self._written.rows
            return self._written

    def moments_by_first_fold(self) -> dict[int, Moments]:
        with self._lock:
            if self._moments is None:
                moments_df = self._rows.groupBy(_FIRST_FOLD).agg(
                    *moment_aggregates(self._columns)
                )
                self._moments = {
                    fold: Moments.from_aggregates(*values)
                    for fold, *values in sorted(moments_df.collect())
                }
            return self._moments


@dataclass(frozen=True)
class TrainingSet:
    """Training data for a single fit, exposed to regressors as ``rows`` or ``moments``.

    Attributes:
        concurrent_fits: The number of fits of this type and size launched concurrently,
            including this one.
    """

    features: list[str]
    _shared: _SharedTrainingData
    _fold: int
    target: str = TARGET
    concurrent_fits: int = 1

    def rows(self) -> DataFrame:
        """Return the key, feature and target columns, materialized for cheap repeated scans."""
        return (
            self._shared.written()
            .rows.filter(F.col(_FIRST_FOLD) <= self._fold)
            .drop(_FIRST_FOLD)
        )

    def moments(self) -> Moments:
        """Return the sums and cross-products of the features and the target."""
        moments_by_fold = self._shared.moments_by_first_fold()
        included = (
            moments for fold, moments in moments_by_fold.items() if fold <= self._fold
        )
        return sum(included, Moments.empty(len(self.features) + 1))


def build_training_sets(
    series: OrderedSeries, spec: FeatureSpec, cutoffs: Sequence[Column]
) -> list[TrainingSet]:
    """Build one training set per cutoff. Cutoffs are inclusive and must be in ascending order.

    Features have no lookahead, so they are computed once and reused for every cutoff.
    """
    first_fold = sum(
        ((F.col("ds") > cutoff).cast("int") for cutoff in cutoffs), F.lit(1)
    )
    training_df = build_training_rows(series, spec, first_fold.alias(_FIRST_FOLD))
    shared = _SharedTrainingData(
        training_df.filter(F.col(_FIRST_FOLD) <= len(cutoffs)), [*spec.names, TARGET]
    )
    return [
        TrainingSet(spec.names, shared, fold) for fold in range(1, len(cutoffs) + 1)
    ]


def build_training_set(
    series: OrderedSeries, spec: FeatureSpec, cutoff: Column | None = None
) -> TrainingSet:
    """Build a training set from rows at or before ``cutoff``, or from all rows if it is None."""
    return build_training_sets(
        series, spec, [F.col("ds") if cutoff is None else cutoff]
    )[0]
