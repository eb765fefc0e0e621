"""Tests that features are consistent between training and forecasting for any configuration."""

from dataclasses import replace

import numpy as np
import pytest

from gridtide.forecasting.features import build_target_series, build_training_rows
from gridtide.forecasting.forecaster import Forecaster
from gridtide.forecasting.predictors import LinearPredictor
from gridtide.forecasting.spec import DEFAULT_FEATURES, FeatureSpec
from gridtide.forecasting.transforms import ExpandingMean, RollingMean
from gridtide.operators.clock_lags import compute_clock_lags
from gridtide.plans.custom_hooks import RollingMax
from gridtide.sources.locations import Location
from gridtide.sources.tables import create_small_df
from tests import brute_force as brute
from tests.support import assert_close, at, collect_sorted_rows, table

LAG_ONLY_SPEC = FeatureSpec((), (1,), (), (), ())
MULTI_FEATURE_SPEC = FeatureSpec(
    differences=(),
    lags=(1, 5),
    lag_transforms=(
        ExpandingMean(1),
        ExpandingMean(3),
        RollingMean(2, 4),
        RollingMax(1, 3),
    ),
    date_features=("hour", "day", "week"),
    dynamic_features=("temperature",),
    static_features=("n_meters",),
)


def make_history_df(spark, rows):
    return create_small_df(spark, rows, "unique_id string, ds timestamp_ntz, y double")


def test_forecasts_recursively_at_configured_frequency(spark):
    doubling_forecaster = Forecaster(
        "x", replace(LAG_ONLY_SPEC, freq="30min"), LinearPredictor(0.0, np.array([2]))
    )
    history_df = make_history_df(spark, [("a", at(), 1.0), ("b", at(5), 3.0)])
    initial_states = doubling_forecaster.starts_at_own_end(
        history_df, table(spark, "exog_hours", []), horizon=2
    )
    assert collect_sorted_rows(doubling_forecaster.forecast(initial_states)) == [
        ("a", at(0, 30), at(), 1, 2.0),
        ("a", at(1), at(), 2, 4.0),
        ("b", at(5, 30), at(5), 1, 6.0),
        ("b", at(6), at(5), 2, 12.0),
    ]


def test_features_do_not_leak_current_or_future_targets(spark):
    rows = brute.with_serial_ids(brute.make_series("a", last=220))
    perturbed_rows = [
        row._replace(y=-50.0) if row.ds >= at(210) else row for row in rows
    ]

    def collect_features(history_rows):
        series = build_target_series(
            table(spark, "load_history", history_rows), DEFAULT_FEATURES
        )
        return collect_sorted_rows(
            build_training_rows(series, DEFAULT_FEATURES).drop("z")
        )

    before = collect_features(rows)
    after = collect_features(perturbed_rows)
    assert before[0][1] == at(192)
    assert before[: 211 - 192] == after[: 211 - 192]
    assert before[211 - 192] != after[211 - 192]


@pytest.mark.parametrize(
    ("level", "glitches"),
    [(0, {5: 1e18}), (1, {5: 3.4e38, 45: 999_999.0}), (200_000, {5: 1e18})],
)
def test_rolling_means_stay_accurate_after_extreme_outliers(
    spark, any_plan, level, glitches
):
    loads = [glitches.get(hour, level + hour / 7) for hour in range(70)]
    history_df = make_history_df(
        spark, [("a", at(hour), y) for hour, y in enumerate(loads)]
    )
    expected = {
        (at(hour),): sum(loads[hour - 24 : hour - 1]) / 23 for hour in range(24, 70)
    }

    spec = replace(LAG_ONLY_SPEC, lag_transforms=(RollingMean(2, 23),))
    row_window_df = build_training_rows(build_target_series(history_df, spec), spec)
    assert_close(
        row_window_df.select("ds", "rolling_mean"), expected, n_keys=1, tolerance=1e-12
    )
    time_window_df = compute_clock_lags(history_df, [1], window_hours=(2, 24)).filter(
        "n_window = 23"
    )
    assert_close(
        time_window_df.select("ds", "window_mean"), expected, n_keys=1, tolerance=1e-12
    )


def test_forecaster_save_load_round_trip_is_lossless(spark, tmp_path):
    weights = np.random.default_rng(0).normal(size=len(MULTI_FEATURE_SPEC.names))
    original = Forecaster("x", MULTI_FEATURE_SPEC, LinearPredictor(1 / 3, weights))
    loaded = Forecaster.load(
        original.save(Location(spark, str(tmp_path / "model.json")))
    )
    assert (loaded.alias, loaded.spec, loaded.predictor.intercept) == (
        "x",
        MULTI_FEATURE_SPEC,
        1 / 3,
    )
    assert loaded.predictor.weights.tolist() == weights.tolist()
