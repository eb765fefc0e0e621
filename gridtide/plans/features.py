"""Feature tables for training and scoring forecasters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.forecasting.features import (
    date_columns,
    build_target_series,
    build_training_rows,
    with_differences,
    with_lag_features,
)
from gridtide.forecasting.spec import FeatureSpec
from gridtide.forecasting.transforms import ExpandingMean, RollingMean
from gridtide.functions.times import DATE_FEATURES
from gridtide.operators.clock_lags import compute_clock_lags
from gridtide.operators.history import (
    HISTORY_COLUMNS,
    SERIES_KEY,
    to_deduplicated_series,
    filter_valid_history,
)
from gridtide.operators.horizon import (
    get_exog_features,
    cross_join_times,
    filter_within_horizon,
)
from gridtide.operators.keys import keep_last_by_series
from gridtide.operators.readings import READING_KEY
from gridtide.operators.series import OrderedSeries
from gridtide.operators.splits import (
    check_feature_availability,
    summarize_folds,
    get_holdout_origin,
)
from gridtide.plans.inputs import read_expected, read_history, read_readings
from gridtide.sources.runs import JobRun
from gridtide.sources.snapshots import materialize

# Lags of 30 minutes, one day and one week, plus a two-day rolling mean lagged by one day.
_HOUSEHOLD_FEATURES = FeatureSpec(
    differences=(),
    lags=(1, 48, 336),
    lag_transforms=(ExpandingMean(1), RollingMean(48, 96)),
    date_features=(),
    dynamic_features=(),
    freq="30min",
)

_MAX_REPORT_EXAMPLES = 10


def feature_frame(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the training table: differenced load and configured features, complete rows only."""
    series = build_target_series(
        read_history(spark, tables_dir, settings), settings.features
    )
    return build_training_rows(series, settings.features)


def seasonal_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply daily and then weekly seasonal differencing to the load."""
    differences = {"diff24": 24, "diff24_168": 168}
    history = read_history(spark, tables_dir)
    series = to_deduplicated_series(history, lookback=sum(differences.values()))
    df = with_differences(series, "y", differences).rows()
    return df.filter(F.col("diff24").isNotNull()).select(*HISTORY_COLUMNS, *differences)


def meter_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute lags and expanding and rolling means of each household's half-hourly readings."""
    spec = _HOUSEHOLD_FEATURES
    readings = read_readings(spark, tables_dir).select(*READING_KEY, "kwh")
    series = OrderedSeries.of(
        readings, ["meter_id"], ["tstp"], lookback=spec.lookback, keep_highest="kwh"
    )
    return (
        with_lag_features(series, "kwh", spec)
        .rows()
        .select(*READING_KEY, "kwh", *spec.names)
    )


def clock_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute load lags of exactly one hour, day and week, and a lagged two-day rolling mean."""
    history = read_history(spark, tables_dir).select("id", *HISTORY_COLUMNS)
    return compute_clock_lags(history, lag_hours=(1, 24, 168), window_hours=(24, 71))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute all supported date features for each series and timestamp."""
    timestamps = filter_valid_history(read_history(spark, tables_dir)).select(
        *SERIES_KEY
    )
    deduplicated = keep_last_by_series(timestamps, SERIES_KEY, order=[])
    return deduplicated.withColumns(date_columns(list(DATE_FEATURES)))


def rolling_origin_folds(
    spark: SparkSession, tables_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' cross-validation cutoffs, with training and validation row counts."""
    series = to_deduplicated_series(read_history(spark, tables_dir, settings))
    fold_length = settings.training.horizon * settings.features.step
    return summarize_folds(series, settings.training.n_folds, fold_length)


def future_exog_grid(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Cross join all series with the exogenous features for the horizon after the latest load."""
    features = settings.features.dynamic_features
    exog = get_exog_features(read_expected(spark, tables_dir, settings), features)
    per_series = filter_valid_history(
        read_history(spark, tables_dir, settings)
    ).groupBy("unique_id")
    series_ends = materialize(
        per_series.agg(F.max("ds").alias("end")), last=F.max("end")
    )
    horizon_length = settings.scoring.horizon * settings.features.step
    with JobRun(spark, "future_exog_grid", output_dir) as run:
        future_exog = filter_within_horizon(
            exog, series_ends.figures["last"], horizon_length
        )
        grid, n_hours = cross_join_times(series_ends.rows, future_exog)
        run.report(
            origin=series_ends.figures["last"],
            feature_hours=n_hours,
            range_is_empty=not n_hours,
        )
    return grid.select(*SERIES_KEY, *features)


def holdout_feature_gate(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Check that each hour of the holdout forecast horizon has a row with the required features."""
    history = read_history(spark, tables_dir, settings)
    test_hours = settings.training.test_hours
    origin = get_holdout_origin(history, test_hours)
    availability = check_feature_availability(
        history, origin, test_hours, settings.features.dynamic_features
    )
    is_blocked = F.col("status") != "ok"
    with JobRun(spark, "holdout_feature_gate", output_dir) as run:
        snapshot = run.snapshot("gate", availability, n_blocked=F.count_if(is_blocked))
        examples = (
            snapshot.rows.filter(is_blocked)
            .orderBy(*SERIES_KEY)
            .take(_MAX_REPORT_EXAMPLES)
        )
        run.report(
            hours_not_ok=snapshot.figures["n_blocked"],
            examples=[row.asDict() for row in examples],
        )
    return snapshot.rows
