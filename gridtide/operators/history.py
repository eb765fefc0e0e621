"""Validation and deduplication of stored load history.

History is a long-format table of ``unique_id`` (series ID), ``ds`` (timestamp), ``y`` (load) and
features. Stored tables also have a serial ``id``: if an hour was written more than once, the valid
row with the highest ``id`` is kept. A DataFrame without ``id`` is assumed to have no duplicates.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.columns import any_null, first_matching_label
from gridtide.functions.numbers import is_finite
from gridtide.functions.times import shift_time, time_literal, to_utc
from gridtide.operators.keys import join_lookup, keep_last_by_series, split_hot_keys
from gridtide.operators.series import OrderedSeries
from gridtide.sources.locations import new_step_folder
from gridtide.sources.snapshots import write_buckets
from gridtide.sources.tables import require_columns
from gridtide.tuning import estimate_task_count

SERIES_KEY = ("unique_id", "ds")
HISTORY_COLUMNS = ("unique_id", "ds", "y")


def normalize_history(
    df: DataFrame,
    series_col: str = "unique_id",
    time_col: str = "ds",
    target_col: str = "y",
) -> DataFrame:
    """Cast and rename the series, time and target columns to match the history schema."""
    require_columns(df, [series_col, time_col, target_col], "The load history")
    casts = {
        series_col: F.col(series_col).cast("string"),
        time_col: to_utc(time_col, df.schema[time_col].dataType),
        target_col: F.col(target_col).try_cast("double"),
    }
    new_names = dict(zip(casts, HISTORY_COLUMNS, strict=True))
    return df.withColumns(casts).withColumnsRenamed(new_names)


def is_valid_history_row() -> Column:
    """Return whether a row has a series ID, a timestamp and a finite load."""
    return F.col("unique_id").isNotNull() & F.col("ds").isNotNull() & is_finite("y")


def filter_valid_history(history: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates."""
    return history.filter(is_valid_history_row())


def get_rejected_history(history: DataFrame) -> DataFrame:
    """Return the invalid rows with a rejection ``reason``."""
    error_conditions = {
        "no_series": F.col("unique_id").isNull(),
        "no_time": F.col("ds").isNull(),
        "no_load": F.col("y").isNull(),
    }
    return history.filter(~is_valid_history_row()).withColumn(
        "reason", first_matching_label(error_conditions, "load_not_finite")
    )


def deduplicate_history(history: DataFrame) -> DataFrame:
    """Return the latest valid row for each series and timestamp."""
    valid_df = filter_valid_history(history)
    if "id" not in valid_df.columns:
        return valid_df
    return keep_last_by_series(valid_df, SERIES_KEY, ["id"]).drop("id")


def to_deduplicated_series(history: DataFrame, lookback: int = 0) -> OrderedSeries:
    """Deduplicate the valid rows and partition them for window functions in the same shuffle."""
    version_col = "id" if "id" in history.columns else None
    return OrderedSeries.of(
        filter_valid_history(history),
        ["unique_id"],
        ["ds"],
        lookback=lookback,
        keep_highest=version_col,
    )


def bucket_by_series(history: DataFrame) -> DataFrame:
    """Stage valid rows bucketed by series so ``to_deduplicated_series`` can skip the shuffle.

    The write is skipped if the data fits in one task, where a copy is not worth the cost, or if a
    hot series would skew a bucket. In those cases the rows are read directly from the source.
    """
    spark = history.sparkSession
    valid_df = filter_valid_history(history)
    skew_split = split_hot_keys(valid_df, ["unique_id"])
    n_buckets = estimate_task_count(spark, skew_split.n_rows)
    if n_buckets == 1 or skew_split.hot is not None:
        return valid_df
    return write_buckets(valid_df, new_step_folder(spark), "unique_id", n_buckets)


def latest_time(history: DataFrame) -> datetime | None:
    """Collect the latest valid timestamp overall, so later filters on it can be pushed down."""
    return filter_valid_history(history).agg(F.max("ds")).first()[0]


def filter_recent_rows(
    history: DataFrame, end: datetime | None, hours: int
) -> DataFrame:
    """Return the rows from ``hours`` hours before ``end`` through ``end``, inclusive."""
    return history.filter(
        F.col("ds").between(shift_time(time_literal(end), -hours), time_literal(end))
    )


def find_duplicate_hours(history: DataFrame) -> DataFrame:
    """Report hours with duplicate valid rows: row count, distinct count, first and last value."""
    return (
        filter_valid_history(history)
        .groupBy(*SERIES_KEY, "y")
        .agg(
            F.count("*").alias("n"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_values"),
            F.max("last_id").alias("kept_id"),
            F.max_by("y", "last_id").alias("kept_y"),
            F.min_by("y", "first_id").alias("first_y"),
        )
        .filter(F.col("n_rows") > 1)
    )


def count_invalid_rows(history: DataFrame) -> dict[str, int]:
    """Count all rows, rows with a null required column, and other rows with a non-finite load."""
    has_null = any_null(HISTORY_COLUMNS)
    counts = history.agg(
        F.count("*").alias("n_rows"),
        F.count_if(has_null).alias("n_null"),
        F.count_if(~has_null & ~is_finite("y")).alias("n_not_finite"),
    )
    return counts.first().asDict()


def sample_history_by_series(history: DataFrame, n_series: int, seed: int) -> DataFrame:
    """Return the deduplicated history for a random sample of series.

    Series are ranked by a seeded hash of their ID, so the sample is independent of series length
    and data partitioning.
    """
    valid_df = filter_valid_history(history)
    id_hash = F.xxhash64(F.lit(seed), "unique_id")
    sampled_ids = (
        valid_df.select("unique_id")
        .distinct()
        .orderBy(id_hash, "unique_id")
        .limit(n_series)
    )
    return deduplicate_history(
        join_lookup(valid_df, sampled_ids, ["unique_id"], "left_semi", n_rows=n_series)
    )
