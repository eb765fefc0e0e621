"""Ingest CSV files into the Parquet input tables that all other jobs read."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from gridtide.errors import ConfigError
from gridtide.sources.csv_files import (
    read_holiday_file,
    read_hourly_file,
    read_meter_exports,
    read_meter_files,
    read_weather_file,
)
from gridtide.sources.snapshots import write_snapshot
from gridtide.sources.tables import locate_table

CSV_READERS = {
    "meter_readings": read_meter_exports,
    "meter_files": read_meter_files,
    "bank_holidays": read_holiday_file,
    "weather_hourly": read_weather_file,
    "load_history": read_hourly_file,
    "exog_hours": read_hourly_file,
}


def import_csv(
    spark: SparkSession, source: str, tables_dir: str, table: str, **options: Any
) -> DataFrame:
    """Create an input table from a CSV file or directory and return it as a DataFrame.

    CSV is parsed once here, so downstream jobs get column pruning and filter pushdown. Invalid
    rows are kept for those jobs to count and quarantine. An existing table is never overwritten.

    Args:
        spark: The Spark session.
        source: The CSV file or directory to read.
        tables_dir: The directory containing the input tables.
        table: The name of the table to create; must be a key of ``CSV_READERS``.
        options: Additional keyword arguments passed to the table's reader.
    """
    if table not in CSV_READERS:
        raise ConfigError(
            f"{table!r} cannot be imported; known are {list(CSV_READERS)}"
        )
    target = locate_table(spark, tables_dir, table)
    if target.exists():
        raise ConfigError(f"{target.path} exists already")
    return write_snapshot(CSV_READERS[table](spark, source, **options), target).rows
