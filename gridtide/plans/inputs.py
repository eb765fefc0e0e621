"""Readers that load and normalize the input tables for queries and jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.operators.backtests import BACKTEST_KEY
from gridtide.operators.history import normalize_history
from gridtide.operators.readings import get_valid_readings
from gridtide.sources.locations import Location
from gridtide.sources.stored import StoredTable
from gridtide.sources.tables import (
    SCHEMAS,
    read_with_inferred_schema,
    read_table,
    require_columns,
)

FORECAST_TABLE = "forecasts"


def read_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the valid meter readings, including duplicates."""
    return get_valid_readings(read_table(spark, tables_dir, "meter_readings"))


def read_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all weather columns, casting those in the declared schema to their declared types."""
    df = read_with_inferred_schema(spark, tables_dir, "weather_hourly")
    require_columns(df, ["obs_time"], "The weather table")
    declared_schema = StructType.fromDDL(SCHEMAS["weather_hourly"])
    common_fields = (field for field in declared_schema if field.name in df.columns)
    return df.withColumns(
        {f.name: F.col(f.name).try_cast(f.dataType) for f in common_fields}
    )


def read_history(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the load history with all feature columns; raise if a required column is missing.

    For Parquet files without a serial ``id``, file path and row index determine insertion order.
    """
    df = _read_job_output(spark, tables_dir, settings.history.table)
    if df is None:
        df = read_with_inferred_schema(spark, tables_dir, settings.history.table)
        if "id" not in df.columns:
            df = df.withColumn(
                "id", F.struct("_metadata.file_path", "_metadata.row_index")
            )
    return normalize_history(df, *settings.history.role_columns)


def read_expected(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Read the expected hourly exogenous features used to forecast future hours."""
    table_name = settings.scoring.feature_table
    df = _read_job_output(spark, tables_dir, table_name)
    return (
        read_with_inferred_schema(spark, tables_dir, table_name) if df is None else df
    )


def read_forecasts(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the scoring job's forecasts, falling back to ``forecast_log`` if it has not run yet."""
    search_dirs = [f"{output_dir}/tables", tables_dir] if output_dir else [tables_dir]
    for directory in search_dirs:
        if (df := _read_job_output(spark, directory, FORECAST_TABLE)) is not None:
            return df
    return read_table(spark, tables_dir, "forecast_log")


def read_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored backtest with all its candidate columns, deduplicated on the backtest key."""
    df = read_with_inferred_schema(spark, tables_dir, "backtest_rows")
    require_columns(df, [*BACKTEST_KEY, "y"], "The backtest")
    return df.dropDuplicates(list(BACKTEST_KEY))


def _read_job_output(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame | None:
    """Read an upstream job's output table, if it exists, so that jobs can be chained."""
    location = Location(spark, str(tables_dir)) / table_name
    return StoredTable.open(location).read() if StoredTable(location).exists() else None
