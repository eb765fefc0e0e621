"""Forecast table operators: delivery validation, lookups and joins with actual load."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.columns import any_null, first_matching_label
from gridtide.functions.numbers import is_finite
from gridtide.functions.times import shift_time, time_literal
from gridtide.operators.history import HISTORY_COLUMNS, SERIES_KEY, deduplicate_history
from gridtide.operators.keys import keep_last
from gridtide.operators.series import OrderedSeries, Tally

FORECAST_KEY = (*SERIES_KEY, "forecast_origin_ts")
FORECAST_COLUMNS = (*FORECAST_KEY, "horizon_index", "y_pred")


def deduplicate_forecast_log(log: DataFrame) -> DataFrame:
    """Return the forecast with the highest serial ``id`` for each forecast key."""
    return keep_last(log, FORECAST_KEY, ["id"]).select(*FORECAST_COLUMNS)


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the valid delivery with the highest ``delivery_id`` for each forecast key."""
    valid_df = deliveries.filter(_delivery_rejection_reason().isNull()).select(
        *FORECAST_COLUMNS, "delivery_id"
    )
    return keep_last(valid_df, FORECAST_KEY, ["delivery_id"])


def get_rejected_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries with a null value or non-finite forecast, and the rejection ``reason``."""
    return deliveries.withColumn("reason", _delivery_rejection_reason()).filter(
        F.col("reason").isNotNull()
    )


def with_actuals(
    forecasts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each forecast to the actual ``y`` for its hour."""
    return forecasts.join(
        _filter_history_to_forecast_range(forecasts, history), list(SERIES_KEY), how
    )


def with_baseline(
    forecasts: DataFrame, history: DataFrame, season_hours: int
) -> DataFrame:
    """Inner-join finite forecasts to the actual ``y`` and the seasonal naive baseline ``y_naive``.

    The baseline is the load one season earlier. A forecast is dropped unless that load was already
    known at its origin.
    """
    actuals_df = _filter_history_to_forecast_range(forecasts, history, season_hours)
    baseline_df = actuals_df.withColumn(
        "ds", shift_time("ds", season_hours)
    ).withColumnRenamed("y", "y_naive")
    known_at_origin = shift_time("ds", -season_hours) <= F.col("forecast_origin_ts")
    comparable_df = forecasts.filter(known_at_origin & is_finite("y_pred"))
    return comparable_df.join(actuals_df, list(SERIES_KEY)).join(
        baseline_df, list(SERIES_KEY)
    )


def forecast_errors(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Return finite forecasts that have an actual, with ``y`` and ``error`` (``y - y_pred``)."""
    joined_df = with_actuals(
        forecasts.select(*FORECAST_COLUMNS).filter(is_finite("y_pred")), history
    )
    return joined_df.withColumn("error", F.col("y") - F.col("y_pred"))


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest origin's forecast and the number of origins for each series and hour."""
    origin_col = "forecast_origin_ts"
    return forecasts.groupBy(*SERIES_KEY).agg(
        *(
            F.max_by(name, origin_col).alias(name)
            for name in (origin_col, "horizon_index", "y_pred")
        ),
        F.count("*").alias("n_origins"),
    )


def get_latest_series_forecast(forecasts: DataFrame, unique_id: str) -> DataFrame:
    """Return one series' forecasts from its latest origin, numbered in time order as ``place``."""
    series_df = forecasts.filter(F.col("unique_id") == unique_id).select(
        *FORECAST_KEY, "y_pred"
    )
    latest_origin, n_rows = series_df.agg(
        F.max("forecast_origin_ts"), F.count("*")
    ).first()
    latest_df = series_df.filter(
        F.col("forecast_origin_ts") == time_literal(latest_origin)
    )
    series = OrderedSeries.of(latest_df, ["unique_id"], ["ds"], longest=n_rows)
    numbered_df = series.running(place=Tally.count()).rows()
    return numbered_df.withColumn("place", F.col("place").cast("int"))


def _filter_history_to_forecast_range(
    forecasts: DataFrame, history: DataFrame, lookback_hours: int = 0
) -> DataFrame:
    """Return deduplicated history for the forecast time range, extended by ``lookback_hours``.

    Forecasts cover a small fraction of history, so the range filter is pushed down to the scan.
    """
    min_ds, max_ds = (
        time_literal(bound) for bound in forecasts.agg(F.min("ds"), F.max("ds")).first()
    )
    in_range_df = history.filter(
        F.col("ds").between(shift_time(min_ds, -lookback_hours), max_ds)
    )
    return deduplicate_history(in_range_df).select(*HISTORY_COLUMNS)


def _delivery_rejection_reason() -> Column:
    rejection_rules = {
        "null_value": any_null([*FORECAST_COLUMNS, "delivery_id"]),
        "forecast_not_finite": ~is_finite("y_pred"),
    }
    return first_matching_label(rejection_rules)
