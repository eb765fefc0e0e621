"""Parsing, validation and merging of load data that users upload as text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.columns import any_null, first_matching_label
from gridtide.functions.numbers import parse_number
from gridtide.functions.times import parse_zoned_time
from gridtide.operators.gaps import HOURLY_GAPS, GapRule, summarize_gaps
from gridtide.operators.history import SERIES_KEY
from gridtide.operators.keys import keep_last
from gridtide.operators.series import OrderedSeries
from gridtide.sources.tables import require_columns


def valid_uploads(uploads: DataFrame) -> DataFrame:
    """Return rows with a series ID, a valid timestamp and a finite load, parsed and in UTC."""
    return (
        _parse_uploads(uploads)
        .filter(F.col("reason").isNull())
        .select(
            "line_id",
            "file_name",
            *SERIES_KEY,
            F.col("load").alias("y"),
            parse_number("temperature").alias("temperature"),
        )
    )


def get_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the invalid rows as raw text, with the rejection ``reason``."""
    return (
        _parse_uploads(uploads).filter(F.col("reason").isNotNull()).drop("ds", "load")
    )


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Keep the most recently uploaded valid row for each series and timestamp."""
    return keep_last(valid_uploads(uploads), SERIES_KEY, ["line_id"]).drop(
        "line_id", "file_name"
    )


def validate_files(uploads: DataFrame, rule: GapRule = HOURLY_GAPS) -> DataFrame:
    """Return each file's error counts and the first failed check that would block training."""
    error_counts = (
        _parse_uploads(uploads)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("reason") == "null_values").alias("n_null"),
            (F.count("ts") - F.count("ds")).alias("n_bad_time"),
            (F.count("y") - F.count("load")).alias("n_bad_y"),
            F.count_if(F.col("reason").isNull()).alias("n_valid"),
        )
    )
    timestamps = valid_uploads(uploads).select("file_name", *SERIES_KEY)
    series = OrderedSeries.of(
        timestamps, ["file_name", "unique_id"], ["ds"], lookback=1, keep_highest="ds"
    )
    gaps = (
        summarize_gaps(series, rule)
        .groupBy("file_name")
        .agg(
            F.sum("n_times").alias("n_times"),
            F.count_if("too_long").alias("n_gap_series"),
        )
    )
    error_conditions = {
        "null_values": F.col("n_null") > 0,
        "bad_time": F.col("n_bad_time") > 0,
        "bad_y": F.col("n_bad_y") > 0,
        "large_gap": F.col("n_gap_series") > 0,
    }
    return (
        error_counts.join(gaps, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "n_rows",
            "n_null",
            "n_bad_time",
            "n_bad_y",
            (F.col("n_valid") - F.col("n_times")).alias("n_duplicates"),
            "n_gap_series",
            first_matching_label(error_conditions, "passed").alias("verdict"),
        )
    )


def fill_from_stored(uploaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Align uploaded rows to the stored table's columns, filling missing values from that table."""
    update_columns = [
        name
        for name in uploaded.columns
        if name in stored.columns and name not in SERIES_KEY
    ]
    return (
        uploaded.select(*SERIES_KEY, F.struct(*update_columns).alias("upload"))
        .join(stored, list(SERIES_KEY), "left")
        .withColumns(
            {name: F.coalesce(F.col("upload")[name], name) for name in update_columns}
        )
        .select(stored.columns)
    )


def _parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add parsed ``ds`` and ``load`` columns, and a rejection ``reason`` for invalid rows."""
    if "ts" not in uploads.columns:
        uploads = uploads.withColumnRenamed("timestamp", "ts")
    if "temperature" not in uploads.columns:
        uploads = uploads.withColumn("temperature", F.lit(None).cast("string"))
    require_columns(
        uploads, ["line_id", "file_name", "unique_id", "ts", "y"], "The upload"
    )
    error_conditions = {
        "null_values": any_null(["unique_id", "ts", "y"]),
        "bad_time": F.col("ds").isNull(),
        "bad_y": F.col("load").isNull(),
    }
    parsed = uploads.withColumns(
        {"ds": parse_zoned_time("ts"), "load": parse_number("y")}
    )
    return parsed.withColumn("reason", first_matching_label(error_conditions))
