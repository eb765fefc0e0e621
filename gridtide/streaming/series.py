"""Streaming queries over incoming load history."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.config import DEFAULT_SETTINGS, Settings
from gridtide.forecasting.forecaster import Forecaster
from gridtide.forecasting.registry import Champion, ModelRegistry
from gridtide.forecasting.spec import FeatureSpec
from gridtide.forecasting.starts import with_per_series_future_features
from gridtide.functions.times import shift_time
from gridtide.operators.gaps import HOURLY_GAPS, GapRule, merge_intervals
from gridtide.operators.history import (
    SERIES_KEY,
    get_rejected_history,
    filter_valid_history,
)
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.plans.inputs import read_expected
from gridtide.sources.locations import Location
from gridtide.sources.runs import resolve_output_folder, resolve_stream_folder
from gridtide.sources.tables import stream_table
from gridtide.streaming.live_table import DayLog, LiveTable
from gridtide.threads import run_concurrently


class OpenGaps(LiveTable):
    """Live table of the unfilled gaps in each series.

    The state holds one row per contiguous interval rather than per hour. New timestamps are merged
    into their series' intervals, and an interval absorbed by another is marked as not current.
    """

    _KEY = ("unique_id", "first_ds")

    def __init__(self, folder: Location, rule: GapRule = HOURLY_GAPS):
        super().__init__(folder)
        self._rule = rule
        schema = (
            "unique_id string, first_ds timestamp_ntz, previous_ds timestamp_ntz, "
            "last_ds timestamp_ntz, is_current boolean"
        )
        self._stretches = self.table("stretches", self._KEY, schema=schema)

    def apply(self, batch: DataFrame, tag: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._stretches.upsert(self._changes(filter_valid_history(batch))),
            lambda: self.quarantine(get_rejected_history(batch), tag),
        )

    def read(self) -> DataFrame:
        start = F.col("previous_ds")
        end = F.col("first_ds")
        after_gap = self._stretches.read().filter(
            F.col("is_current") & start.isNotNull()
        )
        return after_gap.select(
            "unique_id",
            start.alias("gap_start"),
            end.alias("gap_end"),
            self._rule.is_too_long(end - start).alias("too_long"),
        )

    def _changes(self, batch: DataFrame) -> DataFrame:
        ds = F.col("ds")
        incoming = batch.select("unique_id", ds.alias("first_ds"), ds.alias("last_ds"))
        affected_ids = batch.select("unique_id").distinct()
        stored = (
            self._stretches.read()
            .filter("is_current")
            .join(affected_ids, "unique_id", "left_semi")
        )
        merged = merge_intervals(
            incoming.unionByName(stored.select(incoming.columns)), self._rule
        )

        bounds = F.struct("previous_ds", "last_ds")
        new, old = F.col("new"), F.col("old")
        return (
            merged.select(*self._KEY, bounds.alias("new"))
            .join(
                stored.select(*self._KEY, bounds.alias("old")), list(self._KEY), "full"
            )
            .filter(~new.eqNullSafe(old))
            .select(*self._KEY, "new.*", new.isNotNull().alias("is_current"))
        )


class NextStepForecast(LiveTable):
    """Live table of the champion model's one-step-ahead forecast for each series.

    With one seasonal difference, the sum of all past targets telescopes to the last season's loads
    minus the first season's. A series' state is therefore its row count and its ``edges``: its
    first season and its lookback window. A late row in between changes only the count, and history
    is only reread to distinguish new timestamps from duplicates. Models with other differences or
    with static features are supported too, but read the full history of the affected series.

    The model and the expected exogenous features are looked up for every batch. After a model
    promotion, the forecasts of all series are recomputed.
    """

    def __init__(
        self,
        folder: Location,
        registry: ModelRegistry,
        tables_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        super().__init__(folder)
        self._model = partial(registry.require_in_use, tables_dir)
        self._exog = partial(read_expected, self.spark, tables_dir, settings)
        self._seen = DayLog(folder / "seen", "ds", SERIES_KEY)
        edges_type = "array<struct<ds: timestamp_ntz, id: bigint, y: double>>"
        self._states = self.table(
            "states",
            ["unique_id"],
            schema=f"unique_id string, n_rows bigint, edges {edges_type}",
        )
        # This table's tag is the version of the model that produced its rows.
        self._forecasts = self.table(
            "forecasts",
            ["unique_id"],
            schema="unique_id string, ds timestamp_ntz, y_pred double",
        )

    def apply(self, batch: DataFrame, tag: int) -> None:
        model, incoming, _ = run_concurrently(
            self.spark,
            self._model,
            lambda: self._seen.stage(filter_valid_history(batch)),
            lambda: self.quarantine(get_rejected_history(batch), tag),
        )
        spec = model.forecaster.spec
        affected_ids = incoming.rows.select("unique_id").distinct()
        if self._is_new(model) or not _supports_incremental_state(spec):
            self._seen.add(incoming)
            history = self._seen.all_versions(incoming.rows.schema)
            if not self._is_new(model):
                history = history.join(affected_ids, "unique_id", "left_semi")
            self._start_over(model, history, tag)
            return
        # Counts are additive, so apply each batch to the state exactly once, before marking it seen.
        if self._states.last_tag() != tag:
            stored = self._states.read().join(affected_ids, "unique_id", "left_semi")
            unseen = incoming.rows.join(
                self._seen.on_days_of(incoming), list(SERIES_KEY), "anti"
            )
            self._store(model, _update_states(stored, incoming.rows, unseen, spec), tag)
        self._seen.add(incoming)

    def run(self, source: DataFrame, every: str | None = None) -> DataFrame:
        """Like ``LiveTable.run``, but apply a model promotion even if no new load has arrived."""
        self._model()
        self.follow(source, every).awaitTermination()
        if self._is_new(model := self._model()):
            self._start_over(
                model, self._seen.all_versions(source.schema), self._states.last_tag()
            )
        return self.read()

    def read(self) -> DataFrame:
        return self._forecasts.read()

    def _is_new(self, model: Champion) -> bool:
        return self._forecasts.last_tag() not in (None, model.version)

    def _start_over(self, model: Champion, history: DataFrame, tag: int | None) -> None:
        """Recompute forecasts from the full history, writing them last to mark completion."""
        forecaster = model.forecaster
        spec = model.forecaster.spec
        if _supports_incremental_state(spec):
            states = _build_states(history, spec)
            inputs = _build_forecast_inputs(
                self._states.upsert(states, tag).rows, spec, self._exog()
            )
        else:
            inputs = forecaster.starts_at_own_end(history, self._exog(), horizon=1)
        forecasts = self._forecasts.stage(_forecast_next_step(forecaster, inputs))
        write = (
            self._forecasts.replace if self._is_new(model) else self._forecasts.upsert
        )
        write(forecasts, model.version)

    def _store(self, model: Champion, states: DataFrame, tag: int) -> None:
        staged = self._states.stage(states)
        inputs = _build_forecast_inputs(
            staged.rows, model.forecaster.spec, self._exog()
        )
        self._forecasts.upsert(
            _forecast_next_step(model.forecaster, inputs), model.version
        )
        self._states.upsert(staged, tag)


def _supports_incremental_state(spec: FeatureSpec) -> bool:
    return len(spec.differences) == 1 and not spec.static_features


def _update_states(
    states: DataFrame, incoming: DataFrame, unseen: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Merge ``incoming`` rows into the states; ``unseen`` is the subset excluding corrections."""
    counts = (
        states.select("unique_id", "n_rows")
        .unionByName(unseen.select("unique_id", F.lit(1).alias("n_rows")))
        .groupBy("unique_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    stored = states.select("unique_id", F.inline("edges"))
    edges = _build_states(
        stored.unionByName(incoming.select(stored.columns)), spec
    ).drop("n_rows")
    return counts.join(edges, "unique_id")


def _build_states(history: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build each series' state from ``history`` alone, keeping the latest row per timestamp."""
    rows = history.select("unique_id", "ds", "id", "y")
    row_number = F.col("place")
    edges = F.sort_array(F.collect_list(F.struct("ds", "id", "y")))
    return (
        OrderedSeries.of(rows, ["unique_id"], ["ds"], keep_highest="id")
        .running(place=Tally.count())
        .overall(length=Tally.count())
        .rows()
        .filter(
            (row_number <= spec.differences[0])
            | (row_number > F.col("length") - spec.lookback)
        )
        .groupBy("unique_id")
        .agg(F.max("length").alias("n_rows"), edges.alias("edges"))
    )


def _build_forecast_inputs(
    states: DataFrame, spec: FeatureSpec, exog: DataFrame
) -> DataFrame:
    loads = F.col("edges.y")
    last_ds = F.element_at("edges", -1)["ds"]
    season = spec.differences[0]

    def sum_season(start: int) -> Column:
        return F.aggregate(
            F.slice(loads, start, season), F.lit(0.0), lambda acc, x: acc + x
        )

    eligible = states.filter(F.col("n_rows") >= spec.lookback).select(
        "unique_id",
        F.lit(1).alias("fold"),
        last_ds.alias("origin"),
        last_ds.alias("last_known_ds"),
        F.slice(loads, -spec.lookback, spec.lookback).alias("recent"),
        (sum_season(-season) - sum_season(1)).alias("z_total"),
        (F.col("n_rows") - season).alias("z_count"),
        F.array().cast("array<double>").alias("static"),
    )
    return with_per_series_future_features(eligible, spec, exog, horizon=1)


def _forecast_next_step(forecaster: Forecaster, inputs: DataFrame) -> DataFrame:
    """Forecast each series with enough history; ``y_pred`` is null where features are missing."""
    eligible = inputs.filter(~F.col("problem").eqNullSafe("short_history"))
    timestamps = eligible.select(
        "unique_id", shift_time("origin", 1, forecaster.spec.step).alias("ds")
    )
    return timestamps.join(
        forecaster.forecast(eligible).select("unique_id", "y_pred"), "unique_id", "left"
    )


def stream_gap_alerts(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the table of open gaps as load arrives; late rows close or split gaps."""
    gaps = OpenGaps(resolve_stream_folder(spark, "gap_alerts", output_dir))
    return gaps.run(stream_table(spark, tables_dir, "load_history"), every)


def stream_next_hour_forecast(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh a series' next-hour forecast whenever load data arrives for it."""
    output_root = resolve_output_folder(spark, "next_hour_forecast", output_dir)
    folder = resolve_stream_folder(spark, "next_hour_forecast", output_root.path)
    forecasts = NextStepForecast(
        folder, ModelRegistry(output_root), tables_dir, settings
    )
    return forecasts.run(stream_table(spark, tables_dir, "load_history"), every)
