"""Streaming jobs for forecast upserts and accuracy metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.functions.numbers import is_finite
from gridtide.operators.forecasts import (
    FORECAST_KEY,
    get_latest_deliveries,
    deduplicate_forecast_log,
    get_rejected_deliveries,
)
from gridtide.operators.history import HISTORY_COLUMNS, SERIES_KEY, filter_valid_history
from gridtide.sources.locations import Location
from gridtide.sources.runs import resolve_stream_folder
from gridtide.sources.snapshots import Snapshot, materialize
from gridtide.sources.tables import read_optional, stream_table
from gridtide.streaming.live_table import DayLog, LiveTable
from gridtide.threads import run_concurrently


class ForecastUpsertTable(LiveTable):
    """A forecast table updated by streaming upserts, keeping the highest delivery ID per key."""

    def __init__(self, folder: Location, initial: DataFrame):
        super().__init__(folder)
        self._forecasts = self.table("forecasts", FORECAST_KEY, prefer=["delivery_id"])
        seed_df = initial.withColumn("delivery_id", F.lit(None).cast("long"))
        self._forecasts.create_if_absent(seed_df)

    def apply(self, batch_df: DataFrame, tag: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._forecasts.upsert(get_latest_deliveries(batch_df)),
            lambda: self.quarantine(get_rejected_deliveries(batch_df), tag),
        )

    def read(self) -> DataFrame:
        return self._forecasts.read()


class SeriesAccuracy(LiveTable):
    """Forecast error metrics per series, computed from a combined stream of forecasts and actuals.

    Errors are summed per series and day. Each batch rejoins only the affected days, so a corrected
    actual applies to all its matching forecasts, and then updates the series totals.
    """

    _DAY_KEY = ("unique_id", "day")
    _SUMS = ("n_points", "squared", "absolute")

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._forecasts = DayLog(folder / "forecasts", "ds", FORECAST_KEY)
        self._actuals = DayLog(folder / "actuals", "ds", SERIES_KEY)
        self._daily = DayLog(folder / "daily_errors", "day", self._DAY_KEY)
        schema = (
            "unique_id string, n_points bigint, squared double, absolute double, peak double, "
            "rmse double, mae double"
        )
        self._accuracy = self.table("accuracy", ["unique_id"], schema=schema)

    @staticmethod
    def source(forecasts_df: DataFrame, history_df: DataFrame) -> DataFrame:
        """Union valid forecasts and actuals. Each row has either ``y_pred`` or ``y``."""
        valid_df = forecasts_df.filter(is_finite("y_pred")).select(
            "id", *FORECAST_KEY, "y_pred"
        )
        actuals_df = filter_valid_history(history_df).select("id", *HISTORY_COLUMNS)
        return valid_df.unionByName(actuals_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, tag: int) -> None:
        is_actual = F.col("y").isNotNull()
        forecasts, actuals = run_concurrently(
            self.spark,
            lambda: self._forecasts.stage(batch_df.filter(~is_actual).drop("y")),
            lambda: self._actuals.stage(
                batch_df.filter(is_actual).select("id", *HISTORY_COLUMNS)
            ),
        )
        self._forecasts.add(forecasts)
        self._actuals.add(actuals)

        # Totals are cumulative, so skip replayed batches to avoid double counting.
        if self._accuracy.last_tag() != tag:
            error_sums_df = self._pair(forecasts, actuals).withColumn("id", F.lit(tag))
            daily = self._daily.stage(error_sums_df, is_unique=True)
            self._daily.add(daily)
            self._accuracy.upsert(self._totals(daily, tag), tag)

    def read(self) -> DataFrame:
        return self._accuracy.read().select("unique_id", "n_points", "rmse", "mae")

    def _pair(self, forecasts: Snapshot, actuals: Snapshot) -> DataFrame:
        """Join forecasts to actuals and sum the errors for each series and day in the batch."""
        keys = list(self._DAY_KEY)
        error = F.col("y") - F.col("y_pred")
        affected_keys_df = (
            forecasts.rows.select(keys).union(actuals.rows.select(keys)).distinct()
        )
        return (
            self._forecasts.on_days_of(forecasts, actuals)
            .join(affected_keys_df, keys, "left_semi")
            .join(self._actuals.on_days_of(actuals, forecasts), [*keys, "ds"])
            .groupBy(keys)
            .agg(F.count("*"), F.sum(error * error), F.sum(F.abs(error)))
            .toDF(*keys, *self._SUMS)
        )

    def _totals(self, daily: Snapshot, tag: int) -> DataFrame:
        """Return totals for the affected series, replacing previous daily sums with the new ones.

        Subtracting a very large error can cause catastrophic cancellation. If a series' total
        falls far below its ``peak``, it is recomputed from all its daily sums.
        """
        previous_df = self._daily.on_days_of(daily, where=F.col("id") < tag)
        stale_df = previous_df.join(daily.rows, list(self._DAY_KEY), "left_semi")
        delta_df = daily.rows.unionByName(
            stale_df.withColumns({s: -F.col(s) for s in self._SUMS})
        )
        stored_df = self._accuracy.read().join(daily.rows, "unique_id", "left_semi")
        is_precise = ~F.isnan("squared") & (F.col("squared") >= F.col("peak") * 1e-4)
        totals = materialize(
            self._summed(
                stored_df.unionByName(delta_df, allowMissingColumns=True), F.max("peak")
            ),
            n_precise=F.count_if(is_precise),
        )
        if totals.figures["n_precise"] == totals.n_rows:
            return totals.rows
        all_days_df = self._daily.on_all_days(daily.rows.schema)
        recompute_df = all_days_df.join(
            totals.rows.filter(~is_precise), "unique_id", "left_semi"
        )
        return totals.rows.filter(is_precise).unionByName(
            self._summed(recompute_df, F.lit(0.0))
        )

    def _summed(self, df: DataFrame, previous_peak: Column) -> DataFrame:
        return df.groupBy("unique_id").agg(
            *(F.sum(name).alias(name) for name in self._SUMS),
            F.greatest(previous_peak, F.sum("squared")).alias("peak"),
            F.sqrt(F.sum("squared") / F.sum("n_points")).alias("rmse"),
            (F.sum("absolute") / F.sum("n_points")).alias("mae"),
        )


def stream_forecast_upsert(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming forecast deliveries. An older delivery never overwrites a newer one."""
    table = ForecastUpsertTable(
        resolve_stream_folder(spark, "forecast_upsert", output_dir),
        deduplicate_forecast_log(read_optional(spark, tables_dir, "forecast_log")),
    )
    return table.run(stream_table(spark, tables_dir, "forecast_batches"), every)


def stream_forecast_errors(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain RMSE and MAE per series. Forecasts and actuals may arrive in any order."""
    source = SeriesAccuracy.source(
        stream_table(spark, tables_dir, "forecast_log"),
        stream_table(spark, tables_dir, "load_history"),
    )
    return SeriesAccuracy(
        resolve_stream_folder(spark, "forecast_errors", output_dir)
    ).run(source, every)
