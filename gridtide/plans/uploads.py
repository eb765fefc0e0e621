"""Validation of user-uploaded load data before it is merged into history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.numbers import finite_or_null
from gridtide.operators.compare import compare_tables
from gridtide.operators.history import SERIES_KEY, deduplicate_history
from gridtide.operators.uploads import (
    deduplicate_uploads,
    get_rejected_uploads,
    valid_uploads,
    validate_files,
)
from gridtide.plans.inputs import read_history
from gridtide.sources.runs import JobRun
from gridtide.sources.tables import read_with_inferred_schema


def upload_normalize(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return valid uploaded rows, typed and in UTC; count and quarantine the invalid rows."""
    uploads_df = read_with_inferred_schema(spark, tables_dir, "load_uploads")
    with JobRun(spark, "upload_normalize", output_dir) as run:
        run.quarantine("uploads", get_rejected_uploads(uploads_df))
    return (
        valid_uploads(uploads_df)
        .drop("file_name")
        .withColumn("hour_of_day", F.hour("ds"))
    )


def upload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each uploaded file's validation errors and whether it is valid for training."""
    return validate_files(read_with_inferred_schema(spark, tables_dir, "load_uploads"))


def upload_history_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the matching, changed, upload-only and history-only hours for each series."""
    uploads_df = deduplicate_uploads(
        read_with_inferred_schema(spark, tables_dir, "load_uploads")
    )
    history_df = deduplicate_history(read_history(spark, tables_dir))
    history_df = history_df.withColumn("temperature", finite_or_null("temperature"))
    return compare_tables(
        {"upload": uploads_df, "history": history_df}, SERIES_KEY, per=["unique_id"]
    )
