"""Serving stored forecasts and evaluating them against actual load.

Given the scoring jobs' output directory, these queries read the table that those jobs wrote.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.functions.metrics import (
    ABSOLUTE_METRICS,
    bias,
    error_aggregates,
    mae,
    rmse,
)
from gridtide.operators.forecasts import (
    FORECAST_COLUMNS,
    forecast_errors,
    get_latest_forecasts,
    get_latest_series_forecast,
    with_actuals,
    with_baseline,
)
from gridtide.operators.keys import join_lookup
from gridtide.operators.sketches import approximate_quantiles
from gridtide.plans.inputs import read_forecasts, read_history
from gridtide.sources.runs import JobRun


def forecast_vs_actual(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write and return every stored forecast that has a matching actual, with its error."""
    errors_df = forecast_errors(*_inputs(spark, tables_dir, output_dir, settings))
    with JobRun(spark, "forecast_vs_actual", output_dir) as run:
        snapshot = run.snapshot("pairs", errors_df)
        run.report(pairs=snapshot.n_rows, nothing_overlaps=not snapshot.n_rows)
    return snapshot.rows


def accuracy_by_horizon(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute error metrics, bias, and total and evaluated forecast counts per horizon step."""
    error_aggs = error_aggregates(metrics={**ABSOLUTE_METRICS, "bias": bias})
    joined_df = with_actuals(
        *_inputs(spark, tables_dir, output_dir, settings), how="left"
    )
    return joined_df.groupBy("horizon_index").agg(
        F.count("*").alias("n_forecasts"), *error_aggs
    )


def forecast_skill(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each series' RMSE skill score against a 24-hour seasonal naive baseline.

    A negative ``skill`` means the shared model performs worse than the baseline on that series.
    """
    joined_df = with_baseline(
        *_inputs(spark, tables_dir, output_dir, settings), season_hours=24
    )
    scores_df = joined_df.groupBy("unique_id").agg(
        *error_aggregates(metrics={"rmse": rmse}),
        rmse(F.col("y"), F.col("y_naive")).alias("rmse_naive"),
    )
    return scores_df.withColumn("skill", 1 - F.try_divide("rmse", "rmse_naive"))


def latest_forecasts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest forecast for each series and hour."""
    return get_latest_forecasts(read_forecasts(spark, tables_dir, output_dir))


def series_forecast_lookup(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    unique_id: str = "feeder_1",
) -> DataFrame:
    """Return the latest forecast for one series, with one row per hour."""
    return get_latest_series_forecast(
        read_forecasts(spark, tables_dir, output_dir), unique_id
    )


def origin_metrics_records(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Upsert one JSON record of accuracy metrics per scoring run, keyed by forecast origin."""
    errors_df = forecast_errors(*_inputs(spark, tables_dir, output_dir, settings))
    metrics_df = errors_df.groupBy("forecast_origin_ts").agg(
        F.count_distinct("unique_id").alias("n_series"),
        *error_aggregates(metrics={"rmse_test": rmse, "mae_test": mae}),
    )
    with JobRun(spark, "origin_metrics_records", output_dir) as run:
        table = run.table("origin_metrics", ["forecast_origin_ts"], file_format="json")
        run.report(records_written=table.upsert(metrics_df).n_rows)
    return table.read()


def approx_error_quantiles(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute approximate 5th, 50th and 95th percentiles of forecast error per horizon step."""
    errors_df = forecast_errors(*_inputs(spark, tables_dir, output_dir, settings))
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return approximate_quantiles(
        errors_df, "horizon_index", "error", quantiles, count_as="n_points"
    )


def forecast_intervals(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the latest forecasts with empirical 90% prediction intervals per horizon step.

    The bounds are null for a horizon step whose forecasts have no matching actuals.
    """
    forecasts_df = get_latest_forecasts(read_forecasts(spark, tables_dir, output_dir))
    quantiles_df = approx_error_quantiles(spark, tables_dir, output_dir, settings)
    return join_lookup(forecasts_df, quantiles_df, ["horizon_index"], "left").select(
        *FORECAST_COLUMNS,
        (F.col("y_pred") + F.col("p05")).alias("y_low"),
        (F.col("y_pred") + F.col("p95")).alias("y_high"),
    )


def _inputs(
    spark: SparkSession, tables_dir: str, output_dir: str | None, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    return read_forecasts(spark, tables_dir, output_dir), read_history(
        spark, tables_dir, settings
    )
