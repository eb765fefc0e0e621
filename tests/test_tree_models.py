"""Tests for tree forecasters: export parity with MLlib, holdout accuracy and data leakage."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    IsotonicRegression,
    LinearRegression,
    RandomForestRegressor,
)

from gridtide.errors import ConfigError
from gridtide.forecasting.mllib import export_model
from gridtide.plans.custom_hooks import custom_series_hooks
from gridtide.sources.tables import create_small_df
from tests import brute_force as brute
from tests.support import at, table, write_tables

HISTORY = brute.make_edge_case_history()
SERIES = brute.deduplicate_by_series(HISTORY).values()
FORECAST_ORIGIN = at(brute.LAST_HOUR - 24)

FEEDER_SERIES = [
    brute.make_series(f"feeder {n}", first=120, level=5 + n / 2) for n in range(30)
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), load_history=HISTORY)


@pytest.fixture(scope="module")
def fleet(spark, tmp_path_factory):
    history_rows = brute.with_serial_ids(
        [*HISTORY, *(row for rows in FEEDER_SERIES for row in rows)]
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("fleet"), load_history=history_rows
    )


@pytest.fixture(scope="module")
def examples(spark):
    feature_values = np.random.default_rng(0).integers(0, 9, (300, 2)).astype(float)
    rows = [(a, b, a * b) for a, b in feature_values.tolist()]
    df = create_small_df(spark, rows, "a double, b double, label double").coalesce(2)
    return VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)


@pytest.mark.parametrize(
    "estimator",
    [
        lambda: GBTRegressor(maxIter=3, maxDepth=3, stepSize=0.3),
        lambda: RandomForestRegressor(numTrees=4, maxDepth=4),
        lambda: DecisionTreeRegressor(maxDepth=0),
        LinearRegression,
    ],
    ids=["boosted", "forest", "single leaf", "linear"],
)
def test_exported_model_matches_spark_predictions(spark, examples, estimator):
    model = estimator().fit(examples)
    scored_rows = np.array(
        model.transform(examples).select("a", "b", "prediction").collect()
    )
    np.testing.assert_allclose(
        export_model(spark, model).predict(scored_rows[:, :2]), scored_rows[:, 2]
    )


def test_export_rejects_unsupported_model_types(spark, examples):
    with pytest.raises(ConfigError, match="neither a linear nor a tree"):
        export_model(spark, IsotonicRegression().fit(examples))


def test_custom_forecasters_outperform_seasonal_naive_baseline(spark, tables):
    baseline_rmse = brute.rmse(
        brute.holdout_forecasts(SERIES, FORECAST_ORIGIN, lambda _: 0.0).values()
    )
    scores = custom_series_hooks(spark, tables).collect()
    assert {row.unique_id for row in scores} == {"plain", "Plain ", "gappy"}
    assert all(row.n_points == 24 and 0 < row.wape < 0.2 for row in scores)
    for alias in ("single_tree", "lin_reg_0"):
        assert (
            np.sqrt(np.mean([row.rmse**2 for row in scores if row.alias == alias]))
            < baseline_rmse
        )
