"""Tests for error metrics, model selection and champion promotion history on small inputs."""

import json

import pytest

from gridtide.functions.metrics import ALL_METRICS, bias, error_aggregates
from gridtide.operators.run_records import (
    get_latest_runs,
    flatten_runs,
    get_malformed_records,
)
from gridtide.plans.training_runs import champion_history
from gridtide.sources.tables import create_small_df
from tests.support import INF, NAN, at, collect_sorted_rows, stored, table, write_tables

BACKTEST_SCHEMA = "unique_id string, cutoff timestamp_ntz, ds timestamp_ntz, y double"


def records(*runs):
    """Build ``run_records`` rows from (run ID, payload) pairs, JSON-encoding non-string payloads."""
    return [
        (
            row_id,
            run_id,
            "model",
            at(),
            payload if isinstance(payload, str) else json.dumps(payload),
        )
        for row_id, (run_id, payload) in enumerate(runs)
    ]


def test_metrics_skip_invalid_points_and_handle_zero_actuals(spark):
    points = [(4.0, 1.0), (0.0, 0.0), (0.0, 4.0), (None, 1.0), (1.0, NAN), (INF, 1.0)]
    df = create_small_df(spark, points, "y double, y_pred double")
    scores = df.agg(*error_aggregates(metrics={**ALL_METRICS, "bias": bias})).first()
    assert scores.asDict() == pytest.approx(
        {
            "n_points": 3,
            "mae": 7 / 3,
            "rmse": (25 / 3) ** 0.5,
            "mape": 0.75,
            "smape": (0.6 + 0 + 1) / 3,
            "bias": 1 / 3,
        }
    )


def test_run_score_uses_test_rmse_with_cross_validation_fallback(spark):
    # The truncated and wrongly typed payloads are synthetic test data.
    rows = records(
        (1, {"rmse": 5.0}),
        (1, {"rmse": 5.0, "rmse_test": 2.5}),
        (2, {"rmse": 3.5, "rmse_test": "0.1"}),
        (2, '{"rmse": 0.'),
        (3, {"rmse": None}),
    )
    records_df = table(spark, "run_records", rows)
    assert collect_sorted_rows(
        flatten_runs(get_latest_runs(records_df)), "run_id", "score"
    ) == [(1, 2.5), (2, 3.5)]
    assert collect_sorted_rows(
        get_malformed_records(records_df), "run_id", "reason"
    ) == [(2, "not_json"), (3, "no_rmse")]


def test_champion_promotion_requires_strictly_lower_score(spark, tmp_path):
    rows = records(*enumerate({"rmse": score} for score in (3.0, 3.0, 2.0, 2.5)))
    history_df = champion_history(
        spark, write_tables(spark, tmp_path, run_records=rows), tmp_path
    )
    assert collect_sorted_rows(
        history_df, "run_id", "accepted", "incumbent_run_id"
    ) == [
        (0, True, None),
        (1, False, 0),
        (2, True, 0),
        (3, False, 2),
    ]
    assert collect_sorted_rows(stored(spark, tmp_path / "tables/champions")) == [
        ("model", 2, 2.0, 2)
    ]
