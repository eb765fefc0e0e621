"""CSV readers that produce the same schemas as the Parquet input tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StructType,
    TimestampType,
)

from gridtide.errors import MissingColumnsError
from gridtide.functions.columns import any_null
from gridtide.functions.times import parse_any_time, to_utc
from gridtide.operators.keys import join_lookup, add_global_row_number
from gridtide.sources.locations import Location
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import SCHEMAS

# Unquoted empty cells are null and quoted ones are empty strings, as in gridtide's CSV snapshots.
_DIALECT = {"header": True, "escape": '"', "nullValue": "\\N"}

# Patterns for export column names, matched after lowercasing and removing non-letters.
_EXPORT_HEADERS = {
    "meter_id": "meterid|meter|lclid|id",
    "tstp": "tstp|ts|time|timestamp|datetime",
    "energy_kwh": "(energy|kwh).*",
}


def read_meter_exports(
    spark: SparkSession, folder: str, n_files: int | None = None
) -> DataFrame:
    """Read bulk exports with meter, timestamp and energy columns as ``meter_readings``.

    Columns are resolved from each file's header; a missing or ambiguous column fails the read.
    Large files are split across tasks. Timestamps are converted to UTC. Energy stays a string and
    unparseable timestamps become null, so one bad row never fails a whole file. ``n_files`` limits
    the read to the first files by name.
    """
    location = Location(spark, str(folder))
    paths = [location.path]
    if n_files is not None:
        paths = [(location / name).path for name in location.names()[:n_files]]

    layouts = materialize(
        _resolve_column_indexes(spark.read.text(paths)),
        width=F.max(F.greatest(*_EXPORT_HEADERS)) + 1,
        unclear=F.min(F.when(any_null(_EXPORT_HEADERS), F.col("file_path"))),
    )
    if bad_file := layouts.figures["unclear"]:
        raise MissingColumnsError(
            f"{bad_file} does not name each of {list(_EXPORT_HEADERS)} once"
        )

    schema = ", ".join(f"cell{i} string" for i in range(layouts.figures["width"] or 1))
    df = spark.read.options(**_DIALECT).csv(paths, schema)
    cells_df = df.select(
        F.array("*").alias("cells"), "_metadata.file_path", "_metadata.file_name"
    )
    return (
        join_lookup(cells_df, layouts.rows, ["file_path"], n_rows=layouts.n_rows)
        .select(
            *(F.get("cells", F.col(name)).alias(name) for name in _EXPORT_HEADERS),
            "file_name",
        )
        .withColumn("tstp", parse_any_time("tstp"))
    )


def read_meter_files(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read whole files, each with its own header, as ``meter_files`` with one row per file."""
    reader = spark.readStream if streaming else spark.read
    return reader.text(str(folder), wholetext=True).select(
        F.col("_metadata.file_name"),
        to_utc("_metadata.file_modification_time", TimestampType()).alias(
            "received_at"
        ),
        F.col("value").alias("content"),
    )


def read_holiday_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV whose first two columns are date and name as ``bank_holidays``."""
    raw_df = spark.read.csv(
        str(path), "holiday_date string, holiday_name string", header=True
    )
    return raw_df.withColumn("holiday_date", F.col("holiday_date").try_cast("date"))


def read_weather_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of observations with any set of measurement columns as ``weather_hourly``."""
    raw_df = spark.read.options(**_DIALECT).csv(str(path), enforceSchema=False)
    return _cast_to_schema(raw_df, SCHEMAS["weather_hourly"], ["obs_time", "time"])


def read_hourly_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV of load or future exogenous features as ``load_history`` or ``exog_hours``.

    Without an ``id`` column, rows are numbered by file name and line, so a later line overrides an
    earlier one.
    """
    raw_df = spark.read.options(**_DIALECT).csv(str(path), enforceSchema=False)
    typed_df = _cast_to_schema(
        raw_df, SCHEMAS["load_history"], ["ds", "ts", "timestamp"]
    )
    if "id" in typed_df.columns:
        return typed_df
    row_id = F.monotonically_increasing_id()
    sort_key = F.struct(
        "_metadata.file_path", "_metadata.file_block_start", row_id
    ).alias("_place")
    numbered_df, _ = add_global_row_number(
        typed_df.select("*", sort_key), ["_place"], "id"
    )
    return numbered_df.select("id", *(f"`{name}`" for name in typed_df.columns))


def _resolve_column_indexes(lines_df: DataFrame) -> DataFrame:
    """Return each required column's index per file, or null unless exactly one name matches.

    Spark uses sort-based aggregation for strings. To avoid sorting every row, lines that cannot be
    a header (they name no energy column) are first reduced to their minimum line ID per file.
    """
    is_header_candidate = F.col("letters").rlike(_EXPORT_HEADERS["energy_kwh"])
    headers_df = (
        lines_df.select("value", "_metadata.file_path", "_metadata.file_block_start")
        .filter((F.col("file_block_start") == 0) & (F.trim("value") != ""))
        .withColumn("letters", F.regexp_replace(F.lower("value"), "[^a-z,]+", ""))
        .withColumn("line", F.monotonically_increasing_id())
        .groupBy(
            "file_path", F.when(is_header_candidate, F.col("letters")).alias("header")
        )
        .agg(F.min("line").alias("line"))
        .groupBy("file_path")
        .agg(F.min_by("header", "line").alias("header"))
    )
    names = F.split("header", ",")

    def find_column_index(pattern: str) -> Column:
        matches = F.transform(
            names, lambda name, i: F.when(name.rlike(f"^(?:{pattern})$"), i)
        )
        return F.when(
            F.array_min(matches) == F.array_max(matches), F.array_min(matches)
        )

    indexes = {
        name: find_column_index(pattern) for name, pattern in _EXPORT_HEADERS.items()
    }
    return headers_df.withColumns(indexes).drop("header")


def _cast_to_schema(
    df: DataFrame, schema: str, time_aliases: Sequence[str]
) -> DataFrame:
    """Cast string columns to the schema's types; values that fail the cast become null.

    The time column may use any of ``time_aliases``; it is renamed to the first and converted to
    UTC. Columns outside the schema are cast to double if most of their non-null values are numeric,
    so they can be used as features.
    """
    time_col = next((name for name in time_aliases if name in df.columns), None)
    if time_col is None:
        raise MissingColumnsError(
            f"The file has none of {list(time_aliases)}, only {df.columns}"
        )
    cols = {name: F.col(f"`{name}`") for name in df.columns if name != time_col}
    types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    if extra_cols := [name for name in cols if name not in types]:
        checks = (
            2 * F.count(cols[c].try_cast("double")) > F.count(cols[c])
            for c in extra_cols
        )
        is_numeric = dict(zip(extra_cols, df.agg(*checks).first(), strict=True))
        types |= {name: DoubleType() for name in extra_cols if is_numeric[name]}
    typed_cols = {
        name: _cast_cell(col, types[name])
        for name, col in cols.items()
        if name in types
    }
    typed_df = df.withColumns({**typed_cols, time_col: parse_any_time(time_col)})
    return typed_df.withColumnRenamed(time_col, time_aliases[0])


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, parsing integers via double as they are often exported as "1.0"."""
    return (cell.try_cast("double") if data_type == IntegerType() else cell).try_cast(
        data_type
    )
