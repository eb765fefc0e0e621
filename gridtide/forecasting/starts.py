"""Start rows: the initial state needed to forecast one series from one origin.

A start row has a fixed size regardless of series length, and contains:

- ``unique_id``, ``fold`` (the 1-based index of the origin) and ``origin``;
- ``recent``, the load values in the feature lookback window, and ``last_known_ds``;
- ``z_total`` and ``z_count``, the sum and count of the target over its full history;
- ``static``, the static features;
- ``future``, each step's calendar and dynamic ``features`` and, in backtests, the actual ``y``;
- ``problem``, the reason the series cannot be forecast, or null if the row is valid.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.forecasting.features import TARGET, date_columns
from gridtide.forecasting.spec import FeatureSpec
from gridtide.functions.columns import (
    ColumnOrName,
    all_of,
    column,
    first_matching_label,
)
from gridtide.functions.numbers import finite_or_null, is_finite
from gridtide.functions.times import shift_time, steps_between, time_literal
from gridtide.operators.horizon import (
    get_exog_features,
    with_future_steps,
    filter_within_horizon,
)
from gridtide.operators.keys import join_lookup
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import create_small_df


def build_backtest_starts(
    series: OrderedSeries, spec: FeatureSpec, origins: Sequence[Column], horizon: int
) -> DataFrame:
    """Build start rows at historical origins, taking features and actuals from later rows.

    A series is backtested only if every step has a row with finite features, so hours that are
    hard to forecast cannot be silently excluded from the metrics.

    Args:
        series: The output of ``build_target_series``.
        spec: The forecaster's feature spec.
        origins: Forecast origins in ascending order; they may vary by series.
        horizon: The number of steps to forecast.
    """
    checks = {
        **_history_checks(spec),
        "incomplete_test_rows": F.size("future") < horizon,
    }
    return _aggregate_by_origin(series, spec, origins, horizon).withColumn(
        "problem", first_matching_label(checks)
    )


def build_scoring_starts(
    series: OrderedSeries,
    spec: FeatureSpec,
    exog_df: DataFrame,
    origin: datetime | None,
    horizon: int,
) -> DataFrame:
    """Build start rows for a shared origin. A series needs a row at the origin to be forecast."""
    starts_df = _aggregate_by_origin(series, spec, [time_literal(origin)])
    origins_df = create_small_df(
        exog_df.sparkSession, [(origin,)], "origin timestamp_ntz"
    )
    horizon_exog_df = filter_within_horizon(exog_df, origin, horizon * spec.step)
    future_df = _build_future_features(origins_df, spec, horizon_exog_df, horizon)
    return _join_future_features(starts_df, spec, future_df, n_steps=horizon)


def build_per_series_scoring_starts(
    series: OrderedSeries, spec: FeatureSpec, exog_df: DataFrame, horizon: int
) -> DataFrame:
    """Build start rows using each series' latest timestamp as its origin."""
    with_last_ds = series.overall(last_ds=Tally.max("ds"))
    starts_snapshot = materialize(
        _aggregate_by_origin(with_last_ds, spec, [F.col("last_ds")])
    )
    return with_per_series_future_features(starts_snapshot.rows, spec, exog_df, horizon)


def with_per_series_future_features(
    starts_df: DataFrame, spec: FeatureSpec, exog_df: DataFrame, horizon: int
) -> DataFrame:
    """Add ``future`` and ``problem`` to partial start rows, which must be cheap to scan twice."""
    origins_df = starts_df.select("origin").distinct()
    future_snapshot = materialize(
        _build_future_features(origins_df, spec, exog_df, horizon)
    )
    # Each row holds a full horizon, so count it as ``horizon`` rows for the broadcast threshold.
    return _join_future_features(
        starts_df, spec, future_snapshot.rows, future_snapshot.n_rows * horizon
    )


def _tail_length(spec: FeatureSpec) -> int:
    return max(spec.lookback, 1)


def _history_checks(spec: FeatureSpec) -> dict[str, Column]:
    return {
        "short_history": F.size("recent") < _tail_length(spec),
        "no_static_features": F.size(F.array_compact("static"))
        < len(spec.static_features),
    }


def _to_double_array(cols: Sequence[ColumnOrName]) -> Column:
    return F.array(*(column(col).cast("double") for col in cols)).cast("array<double>")


def _collect_future_steps(spec: FeatureSpec, is_step: Column, actual: Column) -> Column:
    """Collect the forecast steps that have finite features into a sorted ``future`` array."""
    features = _to_double_array(
        [*date_columns(spec.date_features).values(), *spec.dynamic_features]
    )
    step = F.struct("horizon_index", features.alias("features"), actual.alias("y"))
    is_valid = is_step & all_of(is_finite(name) for name in spec.dynamic_features)
    return F.sort_array(F.collect_list(F.when(is_valid, step))).alias("future")


def _aggregate_by_origin(
    series: OrderedSeries,
    spec: FeatureSpec,
    origins: Sequence[Column],
    horizon: int = 0,
) -> DataFrame:
    """Aggregate to one row per series and origin, dropping old rows before exploding by fold."""
    ds = F.col("ds")
    origin = F.col("origin")
    row_num = F.col("_row")
    n_known = F.col("n_known")
    n_tail = _tail_length(spec)
    static_aggs = {
        f"_static_{name}": Tally.last(finite_or_null(name))
        for name in spec.static_features
    }
    count_aggs = {
        f"_known{i}": Tally.count_if(ds <= ts) for i, ts in enumerate(origins)
    }
    folds = (
        F.struct(
            F.lit(i + 1).alias("fold"),
            ts.alias("origin"),
            F.col(count_col).alias("n_known"),
        )
        for i, (ts, count_col) in enumerate(zip(origins, count_aggs, strict=True))
    )
    near_origin_df = (
        series.overall(**count_aggs)
        .running(_row=Tally.count(), _z_total=Tally.sum(TARGET), **static_aggs)
        .rows()
        .filter(row_num > F.col("_known0") - n_tail)
        .select("*", F.inline(F.array(*folds)))
        .filter(
            (row_num > n_known - n_tail)
            & (ds <= shift_time(origin, horizon, spec.step))
        )
        .withColumn(
            "horizon_index", F.when(ds > origin, steps_between(origin, ds, spec.step))
        )
    )

    def get_last_known(col: ColumnOrName) -> Column:
        return F.max(F.when(row_num == n_known, column(col)))

    tail = F.sort_array(
        F.collect_list(F.when(row_num <= n_known, F.struct(row_num, "y")))
    )
    aggregates = [
        tail["y"].alias("recent"),
        get_last_known("ds").alias("last_known_ds"),
        F.coalesce(get_last_known("_z_total"), F.lit(0.0)).alias("z_total"),
        (F.max(n_known) - sum(spec.differences)).alias("z_count"),
        _to_double_array([get_last_known(name) for name in static_aggs]).alias(
            "static"
        ),
    ]
    if horizon:
        is_aligned = F.col("horizon_index") == F.floor("horizon_index")
        aggregates.append(_collect_future_steps(spec, is_aligned, F.col("y")))
    return near_origin_df.groupBy("unique_id", "fold", "origin").agg(*aggregates)


def _build_future_features(
    origins_df: DataFrame, spec: FeatureSpec, exog_df: DataFrame, horizon: int
) -> DataFrame:
    """Build ``future`` for each origin, truncated before the first step with missing features."""
    steps_df = with_future_steps(origins_df, F.col("origin"), horizon, spec.step)
    return (
        steps_df.join(get_exog_features(exog_df, spec.dynamic_features), "ds", "left")
        .groupBy("origin")
        .agg(_collect_future_steps(spec, F.lit(True), F.lit(None).cast("double")))
        .withColumn(
            "future", F.filter("future", lambda step, i: step["horizon_index"] == i + 1)
        )
    )


def _join_future_features(
    starts_df: DataFrame, spec: FeatureSpec, future_df: DataFrame, n_steps: int
) -> DataFrame:
    checks = {
        **_history_checks(spec),
        "no_row_at_origin": F.col("last_known_ds") != F.col("origin"),
        "no_future_features": F.size("future") == 0,
    }
    joined_df = join_lookup(starts_df, future_df, ["origin"], n_rows=n_steps)
    return joined_df.withColumn("problem", first_matching_label(checks))
