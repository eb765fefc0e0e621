"""Synthetic load series and a brute-force reference implementation of forecasting."""

import math
from collections import namedtuple
from random import Random

import numpy as np

from gridtide.functions.times import HOUR
from tests.support import INF, NAN, at

Load = namedtuple("Load", "id unique_id ds y is_holiday temperature humidity n_meters")

LAST_HOUR = 499
DEFAULT_EXOG_FEATURES = ("is_holiday", "temperature")


def weather_at(hour):
    """Return the holiday flag, temperature and humidity for an hour."""
    return (
        int(hour // 24 == 10),
        8 + 6 * math.sin(hour / 19),
        0.6 + 0.2 * math.cos(hour / 31),
    )


def make_series(unique_id, first=0, last=LAST_HOUR, level=10.0):
    """Generate load with daily seasonality, a weekend peak, a temperature effect and noise."""
    rng, rows = Random(unique_id), []
    for hour in range(first, last + 1):
        holiday, temperature, humidity = weather_at(hour)
        seasonality = 1 + 0.4 * math.sin(hour * math.pi / 12) + 0.1 * at(hour).weekday()
        y = level * seasonality - 0.1 * temperature + rng.gauss(0, 0.1)
        rows.append(
            Load(0, unique_id, at(hour), y, holiday, temperature, humidity, int(level))
        )
    return rows


def with_serial_ids(rows):
    """Assign sequential ids to the rows in input order."""
    return [row._replace(id=row_id) for row_id, row in enumerate(rows)]


def make_edge_case_history():
    """Build a history of clean, short, stopped, gapped and corrected series, plus invalid rows."""
    with_gap = [
        row for row in make_series("gappy", level=7) if not at(200) < row.ds < at(206)
    ]
    missing_weather = make_series("no_weather", level=12)
    missing_weather[300] = missing_weather[300]._replace(humidity=None)
    missing_weather[-5] = missing_weather[-5]._replace(temperature=NAN)
    clean = make_series("plain")
    late_row = clean[250]
    return with_serial_ids(
        [
            *clean,
            *make_series("Plain ", first=100, level=20),
            *make_series("short", first=400),
            *make_series("stopped", last=430, level=5),
            *with_gap,
            *missing_weather,
            late_row._replace(y=late_row.y + 1),
            late_row._replace(y=None),
            late_row._replace(y=INF),
            late_row._replace(ds=None),
            late_row._replace(unique_id=None),
            late_row._replace(unique_id="single"),
            with_gap[50]._replace(ds=at(50, minutes=7)),
        ]
    )


def make_exog_rows(last=LAST_HOUR + 48):
    """Generate hourly exogenous features covering the history plus two days."""
    return [(hour, at(hour), *weather_at(hour)) for hour in range(last + 1)]


def make_saved_model(version, stage, w_lag168=0.0, intercept=0.0):
    """Build a ``saved_models`` row. With ``w_lag168=1`` it fits the synthetic load well."""
    return (version, stage, at(), intercept, 0.0, 0.0, w_lag168, *[0.0] * 6)


def is_finite(value):
    return value is not None and math.isfinite(value)


def deduplicate_by_series(history):
    """Return each series' valid rows in time order, keeping the latest row per timestamp."""
    by_series = {}
    for row in sorted(history, key=lambda row: row.id):
        if row.unique_id is not None and row.ds is not None and is_finite(row.y):
            by_series.setdefault(row.unique_id, {})[row.ds] = row
    return {
        unique_id: [rows[ds] for ds in sorted(rows)]
        for unique_id, rows in by_series.items()
    }


def features(past_loads, row, exog_cols=DEFAULT_EXOG_FEATURES):
    """Compute a row's default features from the loads of all preceding rows."""
    z = np.subtract(past_loads[24:], past_loads[:-24])
    covariates = [
        row.ds.hour,
        row.ds.weekday(),
        *(getattr(row, name) for name in exog_cols),
    ]
    return [z[-1], z[-24], z[-168], z.mean(), z[-71:-23].mean(), *covariates]


def build_training_matrix(
    all_series, exog_cols=DEFAULT_EXOG_FEATURES, required_cols=DEFAULT_EXOG_FEATURES
):
    """Return the features and targets for all complete rows of the given series."""
    matrix = []
    for rows in all_series:
        ys = np.array([row.y for row in rows])
        for i, row in enumerate(rows):
            if i >= 192 and all(
                is_finite(getattr(row, name)) for name in required_cols
            ):
                matrix.append([*features(ys[:i], row, exog_cols), ys[i] - ys[i - 24]])
    return np.array(matrix)[:, :-1], np.array(matrix)[:, -1]


def fit_least_squares(x, z):
    """Fit OLS with an intercept and return its predictor. Constant features get zero weight."""
    weights = np.linalg.lstsq(x - x.mean(axis=0), z - z.mean(), rcond=None)[0]
    return lambda values: z.mean() + (np.array(values) - x.mean(axis=0)) @ weights


def forecast_recursively(history, future, predict, exog_cols=DEFAULT_EXOG_FEATURES):
    """Forecast the future rows, feeding each prediction back as load for the next step."""
    ys = [row.y for row in history]
    for row in future:
        ys.append(predict(features(ys, row, exog_cols)) + ys[-24])
    return ys[len(history) :]


def cut(rows, origin, required_cols=DEFAULT_EXOG_FEATURES, min_rows=192):
    """Split a series into history through ``origin`` and a 24-hour holdout, empty if ineligible."""
    history = [row for row in rows if row.ds <= origin]
    hours = {origin + step * HOUR for step in range(1, 25)}
    holdout = [
        r
        for r in rows
        if r.ds in hours and all(is_finite(getattr(r, n)) for n in required_cols)
    ]
    return history, holdout if len(holdout) == 24 and len(history) >= min_rows else []


def holdout_forecasts(
    all_series,
    origin,
    predict,
    exog_cols=DEFAULT_EXOG_FEATURES,
    required_cols=DEFAULT_EXOG_FEATURES,
):
    """Return ``(series, time) -> (actual, forecast)`` for every series eligible for evaluation."""
    results = {}
    for rows in all_series:
        history, holdout = cut(rows, origin, required_cols)
        for row, y_pred in zip(
            holdout,
            forecast_recursively(history, holdout, predict, exog_cols),
            strict=True,
        ):
            results[row.unique_id, row.ds] = row.y, y_pred
    return results


def rmse(pairs):
    return math.sqrt(np.mean([(y - y_pred) ** 2 for y, y_pred in pairs]))
