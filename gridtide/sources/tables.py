"""Schemas and readers for the input tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, TimestampType

from gridtide.errors import MissingColumnsError
from gridtide.functions.times import to_utc
from gridtide.sources.locations import Location

FORECAST_SCHEMA = (
    "unique_id string, ds timestamp_ntz, forecast_origin_ts timestamp_ntz, "
    "horizon_index int, y_pred double"
)

SCHEMAS = {
    "meter_readings": "meter_id string, tstp timestamp_ntz, energy_kwh string, file_name string",
    "meter_files": "file_name string, received_at timestamp_ntz, content string",
    "weather_hourly": (
        "obs_time timestamp_ntz, temperature double, humidity double, visibility double, "
        "wind_bearing int, wind_speed double, pressure double, precip_type string, summary string"
    ),
    "bank_holidays": "holiday_date date, holiday_name string",
    "load_history": (
        "id bigint, unique_id string, ds timestamp_ntz, y double, "
        "is_holiday int, temperature double, humidity double, n_meters int"
    ),
    "load_uploads": (
        "line_id bigint, file_name string, unique_id string, ts string, y string, "
        "temperature string"
    ),
    "exog_hours": (
        "id bigint, ds timestamp_ntz, is_holiday int, temperature double, humidity double"
    ),
    "saved_models": (
        "model_version bigint, stage string, saved_at timestamp_ntz, intercept double, "
        "w_lag1 double, w_lag24 double, w_lag168 double, w_expanding double, w_rolling double, "
        "w_hour double, w_dayofweek double, w_is_holiday double, w_temperature double"
    ),
    "forecast_log": f"id bigint, {FORECAST_SCHEMA}",
    "forecast_batches": f"delivery_id bigint, {FORECAST_SCHEMA}",
    "run_records": (
        "record_id bigint, run_id bigint, model_name string, logged_at timestamp_ntz, "
        "metrics_json string"
    ),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or folder) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        locate_table(spark, tables_dir, name).path
    )


def read_optional(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it is missing, as in a new installation."""
    if locate_table(spark, tables_dir, name).exists():
        return read_table(spark, tables_dir, name)
    return create_small_df(spark, [], SCHEMAS[name])


def read_with_inferred_schema(
    spark: SparkSession, tables_dir: str, name: str
) -> DataFrame:
    """Read a table, inferring the schema from its Parquet files.

    Use this for tables whose feature or prediction columns vary. It also allows missing columns
    to be detected, whereas a declared schema would fill them with nulls.
    """
    return with_utc_times(
        spark.read.parquet(locate_table(spark, tables_dir, name).path)
    )


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_bytes_per_batch: int = 256 * 1024**3,
) -> DataFrame:
    """Read a table as a file stream that picks up new Parquet files."""
    table = locate_table(spark, tables_dir, name)
    # The file source requires a folder or glob, so match a single file with a glob pattern.
    source = (
        Location(spark, tables_dir) / f"{{{table.name}}}" if table.is_file() else table
    )
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(source.path)


def with_utc_times(df: DataFrame) -> DataFrame:
    """Convert timezone-aware timestamp columns to the naive UTC timestamps the library uses."""
    tz_fields = [
        field for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return df.withColumns(
        {field.name: to_utc(field.name, field.dataType) for field in tz_fields}
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as model weights or a check result."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def require_columns(df: DataFrame, required: Iterable[str], dataset_name: str) -> None:
    """Raise an error listing missing and available columns if any required column is absent."""
    available = df.columns
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the columns {missing}; it has {available}"
        )


def locate_table(spark: SparkSession, tables_dir: str, name: str) -> Location:
    """Return the location of an input table."""
    return Location(spark, str(tables_dir)) / f"{name}.parquet"
