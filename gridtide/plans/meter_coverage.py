"""Meter reading completeness and imputation of missing readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.operators.impute import complete_grid, fill_errors
from gridtide.operators.meter_days import (
    daily_time_counts,
    grid_reconciliation,
    meter_days,
    outages,
)
from gridtide.operators.presence import best_span, slot_completeness, span_counts
from gridtide.operators.sketches import estimate_active_meters
from gridtide.plans.inputs import read_readings
from gridtide.sources.runs import JobRun
from gridtide.sources.snapshots import materialize


def daily_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count distinct reading timestamps per meter for each day it reported."""
    return daily_time_counts(read_readings(spark, tables_dir))


def presence_window_counts(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the meters present throughout each candidate date span; ``is_best`` flags the best."""
    n_dates = settings.meters.span_dates
    days_df = meter_days(read_readings(spark, tables_dir)).select(
        "meter_id", "reading_date"
    )
    counts_df = materialize(span_counts(materialize(days_df).rows, n_dates)).rows
    span = best_span(counts_df, n_dates)
    is_best = (F.col("start_date") == span.start) & (F.col("end_date") == span.end)
    return counts_df.withColumn("is_best", is_best)


def meter_missing_ratio(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each meter's missing-slot ratio in the best span and flag those within the limit."""
    n_dates = settings.meters.span_dates
    max_missing_ratio = settings.meters.max_missing_ratio
    days_df = materialize(
        meter_days(read_readings(spark, tables_dir)).drop("observed")
    ).rows
    span = best_span(
        span_counts(days_df, n_dates), n_dates, settings.meters.whole_last_day
    )
    with JobRun(spark, "meter_missing_ratio", output_dir) as run:
        completeness = run.snapshot(
            "completeness",
            slot_completeness(days_df, span, max_missing_ratio),
            mean=F.avg("missing_ratio"),
            std=F.stddev("missing_ratio"),
            # Exact percentiles are cheap here: the slot count bounds the number of distinct ratios.
            range_and_quartiles=F.percentile(
                "missing_ratio", [0.0, 0.25, 0.5, 0.75, 1.0]
            ),
        )
        run.report(missing_ratio=completeness.figures)
    return completeness.rows


def missing_slot_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each meter's outages with their first and last missing half-hour slot and length."""
    return outages(meter_days(read_readings(spark, tables_dir)))


def impute_meter_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute a complete half-hourly grid for each meter, recording how each value was obtained."""
    return complete_grid(meter_days(read_readings(spark, tables_dir)))


def imputation_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the error of previous-week imputation and interpolation by gap length.

    Each observed slot is masked in turn, which shows the gap length at which the previous week's
    reading becomes the better estimate.
    """
    return fill_errors(
        meter_days(read_readings(spark, tables_dir)), reaches=(1, 2, 6, 12, 24)
    )


def imputed_vs_raw_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the readings that imputation keeps, changes, adds and drops for each meter."""
    return grid_reconciliation(read_readings(spark, tables_dir))


def approx_active_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of active meters for each day and its trailing week."""
    return estimate_active_meters(read_readings(spark, tables_dir))
