"""Gap detection for time series."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import HOUR, steps_between
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import create_small_df

_WORST_GAPS_SCHEMA = (
    "place int, unique_id string, gap_start timestamp_ntz, gap_end timestamp_ntz, "
    "gap_hours double, n_failing bigint"
)


@dataclass(frozen=True)
class GapRule:
    """Gap thresholds: a delta over ``step + tolerance`` is a gap, and over ``longest`` fails."""

    step: timedelta = HOUR
    tolerance: timedelta = timedelta(minutes=5)
    longest: timedelta = timedelta(hours=24)

    def is_gap(self, delta: Column) -> Column:
        """Return whether the time delta between two rows is a gap."""
        return delta > F.lit(self.step + self.tolerance)

    def is_too_long(self, delta: Column) -> Column:
        """Return whether the time delta exceeds the limit for training, or false if null."""
        return F.coalesce(delta > F.lit(self.longest), F.lit(False))


HOURLY_GAPS = GapRule()


def with_time_deltas(series: OrderedSeries) -> OrderedSeries:
    """Add ``step``, the time since the previous row. Requires a lookback of at least one."""
    return series.with_columns(step=F.col("ds") - F.lag("ds").over(series.window))


def summarize_gaps(
    series: OrderedSeries, rule: GapRule = HOURLY_GAPS, *extra_aggs: Column
) -> DataFrame:
    """Return the row count, gap count, longest gap and any extra aggregates for each series."""
    delta = F.col("step")
    gap_hours = F.when(rule.is_gap(delta), steps_between(F.col("ds") - delta, "ds"))
    return (
        with_time_deltas(series)
        .rows()
        .groupBy(*series.keys)
        .agg(
            F.count("*").alias("n_times"),
            F.count_if(rule.is_gap(delta)).alias("n_gaps"),
            F.max(gap_hours).alias("max_gap_hours"),
            rule.is_too_long(F.max(delta)).alias("too_long"),
            *extra_aggs,
        )
    )


def get_worst_gaps(
    series: OrderedSeries, n_series: int, rule: GapRule = HOURLY_GAPS
) -> DataFrame:
    """Return the top failing series ranked by longest gap, with the total number that fail."""
    gap_sort_key = F.struct((-F.col("step")).alias("negated"), "ds")
    failing_series = materialize(
        with_time_deltas(series)
        .rows()
        .filter(rule.is_too_long(F.col("step")))
        .groupBy("unique_id")
        .agg(F.min(gap_sort_key).alias("gap"))
        .select(
            "unique_id",
            (F.col("gap.ds") + F.col("gap.negated")).alias("gap_start"),
            F.col("gap.ds").alias("gap_end"),
        )
        .withColumn("gap_hours", steps_between("gap_start", "gap_end"))
    )
    worst_gaps = failing_series.rows.orderBy(F.desc("gap_hours"), "unique_id").take(
        n_series
    )
    ranked = [
        (rank, *row, failing_series.n_rows)
        for rank, row in enumerate(worst_gaps, start=1)
    ]
    return create_small_df(failing_series.rows.sparkSession, ranked, _WORST_GAPS_SCHEMA)


def merge_intervals(intervals: DataFrame, rule: GapRule = HOURLY_GAPS) -> DataFrame:
    """Merge each series' ``[first_ds, last_ds]`` intervals that are not separated by a gap.

    An interval may be a single timestamp. Each merged interval includes ``previous_ds``, the end
    of the previous interval, so gaps can be derived directly.
    """
    series = OrderedSeries.of(
        intervals, ["unique_id"], ["first_ds"], keep_highest="last_ds"
    )
    prev_max_end = F.col("reach")
    is_new_interval = prev_max_end.isNull() | rule.is_gap(
        F.col("first_ds") - prev_max_end
    )
    start_marker = F.when(
        is_new_interval, F.struct("first_ds", prev_max_end.alias("previous_ds"))
    )
    return (
        series.preceding(reach=Tally.max("last_ds"))
        .running(opening=Tally.last(start_marker))
        .rows()
        .groupBy("unique_id", "opening.first_ds", "opening.previous_ds")
        .agg(F.max("last_ds").alias("last_ds"))
    )
