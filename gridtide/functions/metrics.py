"""Forecast error metrics as aggregate expressions.

A metric is any function that takes the actual and predicted columns and returns an aggregate that
ignores rows where either is null. Users can pass custom metrics wherever ``metrics`` is accepted.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridtide.functions.columns import ColumnOrName, column
from gridtide.functions.numbers import is_finite

Metric = Callable[[Column, Column], Column]


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    error = actual - predicted
    return F.sqrt(F.avg(error * error))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(actual - predicted))


def bias(actual: Column, predicted: Column) -> Column:
    """Compute the mean signed error; positive values indicate over-forecasting."""
    return F.avg(predicted - actual)


def mape(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute percentage error as a fraction, skipping zero actuals."""
    return F.avg(F.try_divide(F.abs(actual - predicted), F.abs(actual)))


def smape(actual: Column, predicted: Column) -> Column:
    """Compute symmetric MAPE on a 0-1 scale; rows where both values are zero have zero error."""
    scale = F.abs(actual) + F.abs(predicted)
    return F.avg(F.when(scale == 0, 0.0).otherwise(F.abs(actual - predicted) / scale))


ABSOLUTE_METRICS: Mapping[str, Metric] = {"rmse": rmse, "mae": mae}
ALL_METRICS: Mapping[str, Metric] = {
    "mae": mae,
    "rmse": rmse,
    "mape": mape,
    "smape": smape,
}


def error_aggregates(
    actual: ColumnOrName = "y",
    predicted: ColumnOrName = "y_pred",
    metrics: Mapping[str, Metric] = ABSOLUTE_METRICS,
) -> list[Column]:
    """Build aggregates for ``n_points`` and each metric over rows where both values are finite."""
    is_valid = is_finite(actual) & is_finite(predicted)
    masked_cols = F.when(is_valid, column(actual)), F.when(is_valid, column(predicted))
    return [
        F.count_if(is_valid).alias("n_points"),
        *(metric(*masked_cols).alias(name) for name, metric in metrics.items()),
    ]
