"""Queries that compare candidate models using stored cross-validation predictions."""

from pyspark.sql import DataFrame, SparkSession

from gridtide.operators.backtests import (
    as_forecasts,
    best_per_series,
    fold_scores,
    macro_scores,
    newest_fold_in_context,
    pooled_scores,
)
from gridtide.plans.inputs import read_backtest, read_history


def backtest_pooled_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute RMSE and MAE per candidate, weighting all points equally, and flag the best."""
    return pooled_scores(read_backtest(spark, tables_dir))


def backtest_series_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and SMAPE per candidate, series and fold."""
    return fold_scores(read_backtest(spark, tables_dir))


def backtest_macro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average each candidate's metrics over series and folds, so large series do not dominate."""
    return macro_scores(read_backtest(spark, tables_dir))


def best_candidate_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the best candidate for each series, with its error metrics."""
    return best_per_series(read_backtest(spark, tables_dir))


def forecast_horizon_cut(
    spark: SparkSession, tables_dir: str, horizon: int = 12
) -> DataFrame:
    """Unpivot wide model output into indexed forecast rows, truncated to ``horizon`` steps."""
    return as_forecasts(read_backtest(spark, tables_dir), horizon)


def last_cutoff_view(
    spark: SparkSession, tables_dir: str, context_rows: int = 168
) -> DataFrame:
    """Return the latest fold's forecasts and preceding load (a week by default) for plotting."""
    history = read_history(spark, tables_dir)
    return newest_fold_in_context(
        read_backtest(spark, tables_dir), history, context_rows
    )
