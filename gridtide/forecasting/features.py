"""Build the differenced target and training features with a single sort of each series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.forecasting.spec import FeatureSpec
from gridtide.functions.columns import all_of
from gridtide.functions.numbers import is_finite
from gridtide.functions.times import DATE_FEATURES
from gridtide.operators.history import (
    HISTORY_COLUMNS,
    SERIES_KEY,
    to_deduplicated_series,
)
from gridtide.operators.series import OrderedSeries
from gridtide.sources.tables import require_columns

TARGET = "z"


def date_columns(names: Sequence[str], time_column: str = "ds") -> dict[str, Column]:
    """Return the requested date features of a timestamp column, keyed by output column name."""
    features = (DATE_FEATURES[name] for name in names)
    return {feature.column: feature.extract(F.col(time_column)) for feature in features}


def with_differences(
    series: OrderedSeries, source_column: str, differences: Mapping[str, int]
) -> OrderedSeries:
    """Apply successive differencing, adding one named column per step."""
    for name, lag in differences.items():
        lagged = F.lag(source_column, lag).over(series.window)
        series = series.with_columns(**{name: F.col(source_column) - lagged})
        source_column = name
    return series


def with_lag_features(
    series: OrderedSeries, target: str, spec: FeatureSpec
) -> OrderedSeries:
    """Add the lags and lag transforms of a column."""
    lags = {
        name: F.lag(target, lag).over(series.window)
        for name, lag in spec.named_lags.items()
    }
    series = series.with_columns(**lags)
    for name, transform in spec.named_transforms.items():
        series = transform.add_to(series, target, name)
    return series


def build_target_series(history: DataFrame, spec: FeatureSpec) -> OrderedSeries:
    """Deduplicate and order the history and add the target column, as input to all modelling."""
    required_columns = [*HISTORY_COLUMNS, *spec.input_columns]
    require_columns(history, required_columns, "The load history")
    columns = [name for name in history.columns if name in (*required_columns, "id")]
    series = to_deduplicated_series(history.select(columns), spec.lookback)
    difference_lags = {f"_level{i}": lag for i, lag in enumerate(spec.differences)}
    series = with_differences(series, "y", difference_lags)
    return series.with_columns(**{TARGET: F.col(["y", *difference_lags][-1])})


def build_training_rows(
    series: OrderedSeries, spec: FeatureSpec, *extra_columns: Column
) -> DataFrame:
    """Build the features and return the rows whose target and features are all finite.

    Lag features only use earlier rows, which prevents target leakage.

    Args:
        series: The output of ``build_target_series``.
        spec: The features to build.
        extra_columns: Additional columns to return.
    """
    return (
        with_lag_features(series, TARGET, spec)
        .rows()
        .withColumns(date_columns(spec.date_features))
        .filter(all_of(is_finite(name) for name in (TARGET, *spec.names)))
        .select(*SERIES_KEY, TARGET, *spec.names, *extra_columns)
    )
