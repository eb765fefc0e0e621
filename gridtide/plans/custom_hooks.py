"""Example forecaster that uses all four extension points, as a template for custom forecasters."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from gridtide.forecasting.candidates import LINEAR, Candidate, model_type
from gridtide.forecasting.mllib import SparkRegressor
from gridtide.forecasting.spec import DEFAULT_FEATURES
from gridtide.forecasting.transforms import RollingWindow, lag_transform
from gridtide.forecasting.validation import Holdout
from gridtide.functions.metrics import error_aggregates, rmse
from gridtide.operators.history import HISTORY_COLUMNS
from gridtide.operators.per_series import transform_series
from gridtide.plans.inputs import read_history
from gridtide.sources.snapshots import materialize

_INERTIA_ROWS = 6
_ENRICHED_SCHEMA = (
    "unique_id string, ds timestamp_ntz, y double, "
    "is_holiday int, temperature double, felt_temperature double"
)


def add_felt_temperature(series: pd.DataFrame) -> pd.DataFrame:
    """Custom per-series function: smooth the temperature to model buildings' thermal inertia."""
    smoothed = series["temperature"].rolling(_INERTIA_ROWS, min_periods=1).median()
    return series.drop(columns="id").assign(felt_temperature=smoothed)


@lag_transform
class RollingMax(RollingWindow):
    """Custom lag transform: the maximum over a rolling window."""

    def of_rows(self, value: Column, series: WindowSpec) -> Column:
        return F.max(value).over(series.rowsBetween(-self.reach, -self.lag))

    def of_arrays(self, values: np.ndarray) -> np.ndarray:
        return values.max(axis=1)


@model_type
def single_tree(max_depth: int = 8) -> SparkRegressor:
    """Custom regressor: a single decision tree."""
    return SparkRegressor(
        DecisionTreeRegressor(maxDepth=max_depth, minInstancesPerNode=20, seed=0)
    )


def wape(actual: Column, predicted: Column) -> Column:
    """Custom metric: weighted absolute percentage error (WAPE), as a fraction of total load."""
    return F.try_divide(F.sum(F.abs(actual - predicted)), F.sum(F.abs(actual)))


def custom_series_hooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute holdout metrics per series and model for forecasters built with the hooks above."""
    history = read_history(spark, tables_dir)
    history = history.select("id", *HISTORY_COLUMNS, *DEFAULT_FEATURES.input_columns)
    enriched = transform_series(
        history, add_felt_temperature, _ENRICHED_SCHEMA, _INERTIA_ROWS - 1
    )
    spec = replace(
        DEFAULT_FEATURES,
        lag_transforms=(
            *DEFAULT_FEATURES.lag_transforms,
            RollingMax(lag=1, window_size=24),
        ),
        dynamic_features=(*DEFAULT_FEATURES.dynamic_features, "felt_temperature"),
    )
    holdout = Holdout(materialize(enriched).rows, spec, test_hours=24)
    models = (Candidate("single_tree", "single_tree"), LINEAR)
    forecasts = holdout.forecast(
        {model.alias: model.fit(holdout.training) for model in models}
    )
    metric_aggs = error_aggregates(metrics={"rmse": rmse, "wape": wape})
    return forecasts.groupBy("unique_id", "alias").agg(*metric_aggs)
