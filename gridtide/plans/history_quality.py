"""Data quality checks and imputation for the stored load history."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.operators.calendar import numeric_columns
from gridtide.operators.describe import describe
from gridtide.operators.gaps import summarize_gaps, get_worst_gaps
from gridtide.operators.history import (
    HISTORY_COLUMNS,
    deduplicate_history,
    to_deduplicated_series,
    sample_history_by_series,
    find_duplicate_hours,
)
from gridtide.operators.impute import fill_nearest, regularize
from gridtide.operators.quality import missing_counts, validation_report
from gridtide.plans.inputs import read_history
from gridtide.sources.tables import read_with_inferred_schema


def history_validation_report(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with the history's error counts, value ranges and pass/fail status."""
    return validation_report(
        read_history(spark, tables_dir, settings), settings.gap_rule
    )


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the missing values in each column of the load, feature and weather tables."""
    per_table = (
        missing_counts(read_with_inferred_schema(spark, tables_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("load_history", "exog_hours", "weather_hourly")
    )
    return reduce(DataFrame.unionByName, per_table)


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hours that were stored more than once, with their first value and the one that counts."""
    return find_duplicate_hours(read_history(spark, tables_dir))


def series_gap_report(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the gaps in each series and flag series with a gap too long for training."""
    series = to_deduplicated_series(
        read_history(spark, tables_dir, settings), lookback=1
    )
    return summarize_gaps(series, settings.gap_rule)


def worst_gap_series(
    spark: SparkSession,
    tables_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    n_series: int = 5,
) -> DataFrame:
    """Return the series that fail validation with the longest gaps, for error reporting."""
    series = to_deduplicated_series(
        read_history(spark, tables_dir, settings), lookback=1
    )
    return get_worst_gaps(series, n_series, settings.gap_rule)


def regularize_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resample each series to a regular hourly grid, so that a lag of n rows equals n hours."""
    return regularize(
        to_deduplicated_series(read_history(spark, tables_dir), lookback=1)
    )


def series_feature_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forward-fill, then backfill, missing weather values within each series of the history."""
    weather_columns = ["temperature", "humidity"]
    series = to_deduplicated_series(read_history(spark, tables_dir))
    return fill_nearest(series, weather_columns).select(
        *HISTORY_COLUMNS, *weather_columns
    )


def load_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the load and each numeric feature."""
    history = deduplicate_history(read_history(spark, tables_dir))
    return describe(history, numeric_columns(history))


def sample_series(
    spark: SparkSession, tables_dir: str, n_series: int = 4, seed: int = 0
) -> DataFrame:
    """Return a random sample of whole series, deterministic for a given seed."""
    history = read_history(spark, tables_dir)
    return sample_history_by_series(history, n_series, seed).select(*HISTORY_COLUMNS)
