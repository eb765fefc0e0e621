"""Time-based splits of the history: holdout set, rolling folds and the latest rows per series."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.columns import all_of, first_matching_label
from gridtide.functions.numbers import is_finite
from gridtide.functions.times import HOUR, shift_time, time_literal
from gridtide.operators.history import (
    SERIES_KEY,
    deduplicate_history,
    latest_time,
    filter_valid_history,
)
from gridtide.operators.horizon import with_future_steps
from gridtide.operators.series import OrderedSeries, Tally


def get_holdout_origin(history: DataFrame, test_hours: int) -> datetime | None:
    """Return the training cutoff: ``test_hours`` before the latest timestamp across all series."""
    latest = latest_time(history)
    return latest and latest - test_hours * HOUR


def split_label(origin: datetime | None) -> Column:
    """Label rows after the origin as ``test`` and all others as ``train``."""
    return F.when(F.col("ds") > time_literal(origin), "test").otherwise("train")


def with_fold_cutoffs(
    series: OrderedSeries, n_folds: int, fold_length: timedelta
) -> tuple[OrderedSeries, list[Column]]:
    """Return the series with ``last_ds`` added, and the fold cutoffs, oldest first.

    Folds are contiguous and end at each series' own last timestamp.
    """
    cutoffs = [shift_time("last_ds", -n, fold_length) for n in range(n_folds, 0, -1)]
    return series.overall(last_ds=Tally.max("ds")), cutoffs


def summarize_folds(
    series: OrderedSeries, n_folds: int, fold_length: timedelta
) -> DataFrame:
    """Return the cutoff and split sizes for each series and fold that has training rows."""
    series, cutoffs = with_fold_cutoffs(series, n_folds, fold_length)
    ds, folds = F.col("ds"), []
    for fold_number, cutoff in enumerate(cutoffs, start=1):
        train_ds = F.when(ds <= cutoff, ds)
        folds.append(
            F.struct(
                F.lit(fold_number).alias("fold"),
                F.max(cutoff).alias("cutoff"),
                F.min(train_ds).alias("train_start"),
                F.max(train_ds).alias("train_end"),
                F.count(train_ds).alias("n_train"),
                F.count_if(
                    (ds > cutoff) & (ds <= shift_time(cutoff, 1, fold_length))
                ).alias("n_valid"),
            )
        )
    per_series = series.rows().groupBy(*series.keys).agg(F.array(*folds).alias("folds"))
    return per_series.select(*series.keys, F.inline("folds")).filter(
        F.col("n_train") > 0
    )


def get_last_n_rows(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the latest rows per series. Spark limits each input partition before the shuffle."""
    row_num = F.row_number().over(Window.partitionBy("unique_id").orderBy(F.desc("ds")))
    return df.withColumn("_age", row_num).filter(F.col("_age") <= n_rows).drop("_age")


def check_feature_availability(
    history: DataFrame, origin: datetime | None, horizon: int, features: Sequence[str]
) -> DataFrame:
    """Check that test rows provide the features for each hour after a series' own training end."""
    is_test = F.col("ds") > time_literal(origin)
    train_ends = (
        filter_valid_history(history)
        .filter(~is_test)
        .groupBy("unique_id")
        .agg(F.max("ds").alias("end"))
    )
    test_df = deduplicate_history(history.filter(is_test)).select(
        *SERIES_KEY, "y", *features
    )
    error_conditions = {
        "no_row": F.col("y").isNull(),
        "missing_feature": ~all_of(is_finite(name) for name in features),
    }
    return (
        with_future_steps(train_ends, F.col("end"), horizon)
        .join(test_df, list(SERIES_KEY), "left")
        .select(
            *SERIES_KEY,
            "horizon_index",
            *features,
            first_matching_label(error_conditions, "ok").alias("status")
        )
    )


def forecast_seasonal_naive(
    history: DataFrame, origin: datetime | None, season_hours: int
) -> DataFrame:
    """Return one season of rows after the origin, with the load one season earlier as ``y_pred``.

    Only two seasons are read, and a single aggregation both aligns the hours and selects the
    latest version of each row.
    """
    start = time_literal(origin)
    ds, is_test = F.col("ds"), F.col("is_test")
    version = F.col("id") if "id" in history.columns else F.lit(0)
    return (
        filter_valid_history(history)
        .filter(
            (ds > shift_time(start, -season_hours))
            & (ds <= shift_time(start, season_hours))
        )
        .withColumn("is_test", ds > start)
        .groupBy(
            "unique_id",
            F.when(is_test, ds).otherwise(shift_time(ds, season_hours)).alias("ds"),
        )
        .agg(
            F.max_by("y", F.when(is_test, version)).alias("y"),
            F.max_by("y", F.when(~is_test, version)).alias("y_pred"),
        )
        .filter(F.col("y").isNotNull())
    )
