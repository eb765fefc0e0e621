"""Tests that approximate queries match exact results within their error bounds."""

from collections import defaultdict
from datetime import timedelta

import numpy as np

from gridtide.plans.meter_coverage import approx_active_meters
from gridtide.plans.meter_load import approx_reading_quantiles
from gridtide.plans.stored_forecasts import approx_error_quantiles, forecast_intervals
from tests.support import NAN, at, write_tables

INVALID_ROWS = [
    (None, at(), "1", "f"),
    ("m", None, "1", "f"),
    ("m", at(24 * 30 + 5), "Null", "f"),
]


def assert_quantiles(estimates, probabilities, values, tolerance):
    sorted_values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        assert (
            abs(sorted_values.index(estimate) + 1 - probability * len(values))
            <= tolerance * len(values) + 1
        )


def test_active_meters_per_day_and_trailing_week(spark, tmp_path):
    meters_by_day = {
        day: [f"m{n}" for n in range(1500 * day, 1500 * day + 4000)]
        for day in (0, 1, 6, 7)
    }
    meters_by_day[20] = ["", "m", "m", "M"]
    rows = [
        (meter, at(24 * day), "1", "f")
        for day, meters in meters_by_day.items()
        for meter in meters
    ]
    tables_dir = write_tables(spark, tmp_path, meter_readings=rows + INVALID_ROWS)
    result_df = approx_active_meters(spark, tables_dir)

    result_by_day = {
        (row.reading_date - at().date()) // timedelta(1): row
        for row in result_df.collect()
    }
    assert result_by_day.keys() == meters_by_day.keys()
    for day, row in result_by_day.items():
        week_meters = {
            meter
            for window_day in range(day - 6, day + 1)
            for meter in meters_by_day.get(window_day, ())
        }
        assert row.n_rows == len(meters_by_day[day])
        np.testing.assert_allclose(
            row[2:], [len(set(meters_by_day[day])), len(week_meters)], rtol=0.05
        )


def test_reading_quantiles_per_hour_of_day(spark, tmp_path):
    kwh_by_hour = {
        3: np.random.default_rng(0).lognormal(size=30_000).tolist(),
        23: [-1.0],
    }
    rows = [
        ("m", at(hour, 30), repr(kwh), "f")
        for hour, readings in kwh_by_hour.items()
        for kwh in readings
    ]
    tables_dir = write_tables(spark, tmp_path, meter_readings=rows + INVALID_ROWS)

    result = approx_reading_quantiles(spark, tables_dir).collect()
    assert sorted(row[:2] for row in result) == [(3, 30_000), (23, 1)]
    for row in result:
        assert_quantiles(
            row[2:], (0.25, 0.5, 0.75, 0.99), kwh_by_hour[row.hour_of_day], 0.005
        )


def test_error_quantiles_per_horizon_step(spark, tmp_path):
    forecast_rows = [(0, "a", at(), at(-1), 3, NAN), (1, "b", at(), at(-1), 4, 1.0)]
    errors_by_step = defaultdict(list)
    for n, y_pred in enumerate(
        np.random.default_rng(0).normal(size=20_000).tolist(), start=2
    ):
        forecast_rows.append((n, "a", at(), at(-n), n % 2 + 1, y_pred))
        errors_by_step[n % 2 + 1].append(5.0 - y_pred)
    history_rows = [
        (n, "a", at(), y, 0, 0.0, 0.0, 1) for n, y in enumerate([9.0, 5.0, None])
    ]
    tables_dir = write_tables(
        spark, tmp_path, forecast_log=forecast_rows, load_history=history_rows
    )

    result = approx_error_quantiles(spark, tables_dir).collect()
    assert sorted(row[:2] for row in result) == [(1, 10_000), (2, 10_000)]
    for row in result:
        assert_quantiles(
            row[2:], (0.05, 0.5, 0.95), errors_by_step[row.horizon_index], 0.01
        )


def test_prediction_intervals_cover_90_percent_of_holdout_loads(spark, tmp_path):
    loads = (10 + np.random.default_rng(0).exponential(size=(2, 4000))).tolist()
    history_rows = [
        (n, f"s{n}", at(1), y, 0, 0.0, 0.0, 1) for n, y in enumerate(loads[0])
    ]
    forecast_rows = [(n, f"s{n}", at(1), at(0), 1, 10.0) for n in range(4000)]
    forecast_rows += [
        (-1, "new", at(2), at(0), 2, 0.0),
        (-2, "new", at(2), at(1), 1, 10.0),
    ]
    forecast_rows += [(-3, "new", at(3), at(1), 2, 10.0)]
    tables_dir = write_tables(
        spark, tmp_path, forecast_log=forecast_rows, load_history=history_rows
    )

    result_df = (
        forecast_intervals(spark, tables_dir).filter("unique_id = 'new'").orderBy("ds")
    )
    calibrated_row, uncalibrated_row = result_df.collect()
    assert (
        0.88
        < np.mean(
            [calibrated_row.y_low <= y <= calibrated_row.y_high for y in loads[1]]
        )
        < 0.92
    )
    assert (uncalibrated_row.y_low, uncalibrated_row.y_high) == (None, None)
