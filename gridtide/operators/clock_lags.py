"""Lags and a trailing window based on time rather than row offsets, so gaps cannot shift them."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.times import EPOCH, micros_between, time_literal
from gridtide.operators.history import HISTORY_COLUMNS, SERIES_KEY, filter_valid_history
from gridtide.operators.keys import keep_last, repartition_by_keys, split_hot_keys
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.sources.snapshots import materialize

_MICROS_PER_HOUR = 3_600_000_000


def compute_clock_lags(
    history: DataFrame, lag_hours: Sequence[int], window_hours: tuple[int, int]
) -> DataFrame:
    """Compute exact time lags of ``y`` and a trailing count and mean for each deduplicated row.

    Only values inside a window are ever summed, so values outside it cannot affect its mean.

    Args:
        history: Stored load history.
        lag_hours: Lags in hours; each produces a column such as ``y_24h``.
        window_hours: Minimum and maximum lag of the window in hours, both inclusive.
    """
    lags = {f"y_{hours}h": hours * _MICROS_PER_HOUR for hours in lag_hours}
    min_lag, max_lag = (hours * _MICROS_PER_HOUR for hours in window_hours)

    key_split = split_hot_keys(filter_valid_history(history), ["unique_id"])
    regular_df = _with_time_key(
        repartition_by_keys(key_split.ordinary, ["unique_id"], key_split.n_rows)
    )
    features_df = _lags_via_window_frames(regular_df, lags, min_lag, max_lag)
    if key_split.hot is not None:
        hot_df = materialize(_with_time_key(key_split.hot)).rows
        features_df = features_df.unionByName(
            _lags_for_long_series(hot_df, lags, min_lag, max_lag)
        )
    return features_df.drop("at")


def _with_time_key(df: DataFrame) -> DataFrame:
    epoch_micros = micros_between(time_literal(EPOCH), "ds").alias("at")
    latest_df = keep_last(df, SERIES_KEY, ["id"]) if "id" in df.columns else df
    return latest_df.select(*HISTORY_COLUMNS, epoch_micros)


def _lags_via_window_frames(
    df: DataFrame, lags: dict[str, int], min_lag: int, max_lag: int
) -> DataFrame:
    series_window = Window.partitionBy("unique_id").orderBy("at")
    window = series_window.rangeBetween(-max_lag, -min_lag)
    lag_cols = {
        name: F.max("y").over(series_window.rangeBetween(-t, -t))
        for name, t in lags.items()
    }
    return df.withColumns(
        {
            **lag_cols,
            "n_window": F.count("y").over(window),
            "window_mean": F.avg("y").over(window),
        }
    )


def _lags_for_long_series(
    df: DataFrame, lags: dict[str, int], min_lag: int, max_lag: int
) -> DataFrame:
    """Compute features for series too long for one task by shifting values forward by each lag."""
    shifted_dfs = (
        df.select("unique_id", (F.col("at") + lag).alias("at"), F.col("y").alias(name))
        for name, lag in lags.items()
    )
    dfs = (df, _partial_window_aggregates(df, min_lag, max_lag), *shifted_dfs)
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("unique_id", "at")
        .agg(
            *(F.max(name).alias(name) for name in ("ds", "y", *lags)),
            F.sum("n").alias("n_window"),
            F.try_divide(F.sum("total"), F.sum("n")).alias("window_mean"),
        )
        .filter(F.col("y").isNotNull())
    )


def _partial_window_aggregates(df: DataFrame, min_lag: int, max_lag: int) -> DataFrame:
    """Return two partial aggregates per row, whose ``n`` and ``total`` sum to those of its window.

    Time is divided into window-length blocks, so each window covers a suffix of one block and a
    prefix of the next. The window boundaries are sorted among the rows of those blocks, in reverse
    and forward order, to read off running sums. Running sums can be partitioned at any row,
    regardless of how dense a series is.
    """
    ts = F.col("at")
    block_length = max_lag - min_lag + 1

    def make_event(event_ts: Column, direction: int, is_edge: bool) -> Column:
        return F.struct(
            F.lit(direction).alias("direction"),
            (event_ts - F.pmod(event_ts, F.lit(block_length))).alias("block"),
            ((2 * event_ts + int(is_edge)) * direction).alias("place"),
            F.when(F.lit(not is_edge), F.col("y")).alias("value"),
        )

    value_events = make_event(ts, 1, is_edge=False), make_event(ts, -1, is_edge=False)
    edge_events = make_event(ts - min_lag, 1, is_edge=True), make_event(
        ts - max_lag - 1, -1, is_edge=True
    )
    events_df = df.select(
        "unique_id", "at", F.inline(F.array(*value_events, *edge_events))
    )
    return (
        OrderedSeries.of(events_df, ["unique_id", "direction", "block"], ["place"])
        .running(n=Tally.count("value"), total=Tally.sum("value"))
        .rows()
        .filter(F.col("value").isNull())
        .select("unique_id", "at", "n", "total")
    )
