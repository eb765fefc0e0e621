"""Recursive multi-step forecasting: each prediction is fed back as input to the next step.

This sequential dependency cannot be expressed with window functions. Spark has already aggregated
each series into a start row, so the loop runs as a narrow transformation, vectorized across the
series in each Arrow batch. There is no shuffle, and the query plan does not grow with each step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.forecasting.predictors import LinearPredictor, Predictor
from gridtide.forecasting.spec import FeatureSpec
from gridtide.forecasting.transforms import LagTransform, Past

_START_KEY = ["unique_id", "fold", "origin"]
_START_STATE = ["recent", "z_total", "z_count", "static", "future"]
_FORECAST_SCHEMA = (
    "unique_id string, fold int, origin timestamp_ntz, "
    "alias string, horizon_index int, ds timestamp_ntz, y double, y_pred double"
)

# Maps a batch of start rows to (alias, rows to forecast, predictor) tuples.
_PredictorAssigner = Callable[
    [pa.RecordBatch], Iterator[tuple[str, pa.RecordBatch, Predictor]]
]


class _TaskFeatureSpec(NamedTuple):
    """The subset of ``FeatureSpec`` needed by executor tasks."""

    differences: Sequence[int]
    lags: Sequence[int]
    transforms: Sequence[LagTransform]
    step: np.timedelta64


def forecast(
    starts_df: DataFrame, spec: FeatureSpec, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Forecast with each named predictor from every start row whose ``problem`` is null.

    The result has one row per start row, ``alias`` and step, with ``unique_id``, ``fold``,
    ``origin``, ``horizon_index``, ``ds``, the actual ``y`` if known, and ``y_pred``.
    """

    def assigner(batch):
        return ((alias, batch, predictor) for alias, predictor in predictors.items())

    return _forecast(starts_df, spec, assigner)


def forecast_folds(
    starts_df: DataFrame,
    spec: FeatureSpec,
    predictors: Mapping[tuple[str, int], Predictor],
) -> DataFrame:
    """Like ``forecast``, but use a separate predictor for each (alias, fold) pair."""

    def assigner(batch):
        folds = batch["fold"].to_numpy()
        for (alias, fold), predictor in predictors.items():
            yield alias, batch.filter(pa.array(folds == fold)), predictor

    return _forecast(starts_df, spec, assigner)


def forecast_with_row_weights(
    starts_df: DataFrame, spec: FeatureSpec, alias: str
) -> DataFrame:
    """Like ``forecast``, but use each start row's ``intercept`` and ``weights`` as the model."""

    def assigner(batch):
        intercepts = batch["intercept"].to_numpy()
        weights = _lists_to_matrix(batch["weights"])
        yield alias, batch, LinearPredictor(intercepts, weights)

    return _forecast(starts_df, spec, assigner, "intercept", "weights")


def _forecast(
    starts_df: DataFrame,
    spec: FeatureSpec,
    assigner: _PredictorAssigner,
    *extra_cols: str,
) -> DataFrame:
    task_spec = _TaskFeatureSpec(
        spec.differences,
        list(spec.named_lags.values()),
        list(spec.named_transforms.values()),
        np.timedelta64(spec.step),
    )

    def forecast_partition(batches):
        for batch in batches:
            for alias, assigned_batch, predictor in assigner(batch):
                if assigned_batch.num_rows:
                    yield _forecast_batch(assigned_batch, task_spec, alias, predictor)

    valid_df = starts_df.filter(F.col("problem").isNull()).select(
        *_START_KEY, *_START_STATE, *extra_cols
    )
    return valid_df.mapInArrow(forecast_partition, _FORECAST_SCHEMA)


def _lists_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list."""
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(lists), len(values) // len(lists))


def _forecast_batch(
    batch: pa.RecordBatch, task_spec: _TaskFeatureSpec, alias: str, predictor: Predictor
) -> pa.RecordBatch:
    """Forecast one batch, padding ``future`` to equal length and dropping padded steps after."""
    steps = batch["future"].flatten()
    n_steps = batch["future"].value_lengths().to_numpy()
    step_mask = np.arange(n_steps.max()) < n_steps[:, None]
    step_features = _lists_to_matrix(steps.field("features"))
    future_features = np.zeros((*step_mask.shape, step_features.shape[1]))
    future_features[step_mask] = step_features

    predictions = _unroll(batch, future_features, task_spec, predictor)
    start_index, step_index = np.nonzero(step_mask)
    keys = batch.select(_START_KEY).take(start_index)
    horizon_index = (step_index + 1).astype(np.int32)
    return pa.record_batch(
        {
            **{name: keys[name] for name in _START_KEY},
            "alias": pa.repeat(alias, len(start_index)).cast(keys["unique_id"].type),
            "horizon_index": horizon_index,
            "ds": keys["origin"].to_numpy() + horizon_index * task_spec.step,
            "y": steps.field("y"),
            "y_pred": predictions[step_mask],
        }
    )


def _unroll(
    batch: pa.RecordBatch,
    future_features: np.ndarray,
    task_spec: _TaskFeatureSpec,
    predictor: Predictor,
) -> np.ndarray:
    """Recursively predict the load for each series and step, given the known future features."""
    recent = _lists_to_matrix(batch["recent"])
    static = _lists_to_matrix(batch["static"])
    n_recent = recent.shape[1]
    horizon = future_features.shape[1]

    # Level 0 is the load. Each later level differences the previous one; the last is the target.
    levels = [np.pad(recent, ((0, 0), (0, horizon)))]
    for period in task_spec.differences:
        level = np.full_like(levels[-1], np.nan)
        level[:, period:] = levels[-1][:, period:] - levels[-1][:, :-period]
        levels.append(level)
    target = levels[-1]
    total = batch["z_total"].to_numpy()
    count = batch["z_count"].to_numpy()

    for step, t in enumerate(range(n_recent, n_recent + horizon)):
        history = Past(target[:, :t], total, count + step)
        features = [
            *(target[:, t - lag] for lag in task_spec.lags),
            *(transform.next_value(history) for transform in task_spec.transforms),
            future_features[:, step],
            static,
        ]
        target[:, t] = predictor.predict(np.column_stack(features))
        total = total + target[:, t]
        for i, period in reversed(list(enumerate(task_spec.differences))):
            levels[i][:, t] = levels[i + 1][:, t] + levels[i][:, t - period]
    return levels[0][:, n_recent:]
