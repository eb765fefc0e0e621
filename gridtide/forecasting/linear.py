"""Ordinary least squares, ridge and lasso regression, fitted from aggregated moments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gridtide.forecasting.features import TARGET
from gridtide.forecasting.moments import Moments, moment_aggregates
from gridtide.forecasting.predictors import LinearPredictor
from gridtide.forecasting.training_set import TrainingSet

# Singular values below this fraction of the largest are rounding noise from collinear features.
_RANK_TOLERANCE = 1e-12

# To allow for rounding, treat a feature as constant if its scatter / sum of squares is below this.
_CONSTANT_TOLERANCE = 1e-10

_LASSO_TOLERANCE = 1e-12
_LASSO_MAX_ITERATIONS = 100_000


@dataclass(frozen=True)
class LinearRegressor:
    """Least squares regressor with optional regularization of the unscaled weights.

    Attributes:
        fit_intercept: Whether to fit an intercept. The intercept is never regularized.
        ridge: Strength of the L2 penalty, which is added to the sum of squared errors.
        lasso: Strength of the L1 penalty, which is added to half the mean squared error.
        features: Subset of features to fit. Defaults to all features.
    """

    fit_intercept: bool = True
    ridge: float = 0.0
    lasso: float = 0.0
    features: Sequence[str] | None = None

    def fit(self, training_set: TrainingSet) -> LinearPredictor:
        """Fit one global model across all series."""
        return self.solve(training_set.moments(), training_set.features)

    def fit_per_series(
        self, training_df: DataFrame, features: Sequence[str]
    ) -> DataFrame:
        """Fit one model per series and return its ``n_train``, ``intercept`` and ``weights``.

        Each series is first aggregated to one row, so task memory does not depend on its length.
        """

        def solve_batches(batches):
            for batch in batches:
                moment_rows = zip(
                    *(column.to_pylist() for column in batch.columns[1:]), strict=True
                )
                models = [
                    self.solve(Moments.from_aggregates(*row), features)
                    for row in moment_rows
                ]
                yield pa.record_batch(
                    {
                        "unique_id": batch["unique_id"],
                        "n_train": batch["n_train"],
                        "intercept": pa.array(
                            [model.intercept for model in models], pa.float64()
                        ),
                        "weights": pa.array(
                            [model.weights for model in models], pa.list_(pa.float64())
                        ),
                    }
                )

        moments_df = training_df.groupBy("unique_id").agg(
            *moment_aggregates([*features, TARGET])
        )
        schema = (
            "unique_id string, n_train bigint, intercept double, weights array<double>"
        )
        return moments_df.mapInArrow(solve_batches, schema)

    def solve(self, moments: Moments, feature_names: Sequence[str]) -> LinearPredictor:
        """Solve for the optimal weights given the moments. Uninformative features get weight 0."""
        weights = np.zeros(len(feature_names))
        if not moments.n:
            return LinearPredictor(0.0, weights)

        means = (
            moments.sums / moments.n
            if self.fit_intercept
            else np.zeros_like(moments.sums)
        )
        scatter = moments.products - moments.n * np.outer(means, means)
        is_active = (
            np.diag(scatter) > _CONSTANT_TOLERANCE * np.diag(moments.products)
        )[:-1]
        if self.features is not None:
            is_active &= np.isin(feature_names, list(self.features))

        active_idx = np.flatnonzero(is_active)
        gram = scatter[np.ix_(active_idx, active_idx)] + self.ridge * np.eye(
            len(active_idx)
        )
        if self.lasso:
            weights[active_idx] = _solve_lasso(
                gram, scatter[active_idx, -1], self.lasso * moments.n
            )
        else:
            weights[active_idx] = _solve_normal_equations(gram, scatter[active_idx, -1])
        return LinearPredictor(float(means[-1] - weights @ means[:-1]), weights)


def _solve_normal_equations(gram: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Solve the normal equations, scaled so that the features' units do not affect precision."""
    scale = np.sqrt(np.diag(gram))
    scaled_gram = gram / np.outer(scale, scale)
    return np.linalg.lstsq(scaled_gram, xty / scale, rcond=_RANK_TOLERANCE)[0] / scale


def _solve_lasso(gram: np.ndarray, xty: np.ndarray, penalty: float) -> np.ndarray:
    """Solve lasso by cyclic coordinate descent with soft thresholding (Friedman et al., 2010)."""
    weights = np.zeros(len(xty))
    for _ in range(_LASSO_MAX_ITERATIONS):
        previous_weights = weights.copy()
        for j in range(len(weights)):
            residual_corr = xty[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = (
                residual_corr - np.clip(residual_corr, -penalty, penalty)
            ) / gram[j, j]
        if np.allclose(weights, previous_weights, rtol=_LASSO_TOLERANCE, atol=0):
            break
    return weights
