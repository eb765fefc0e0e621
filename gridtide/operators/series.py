"""Skew-aware window functions over series of any length.

``Window.partitionBy(series)`` sends an entire series to one task, which fails when one ID holds a
large share of the rows. ``OrderedSeries`` first counts the rows per series. Ordinary series use a
standard window and a single shuffle. Hot series are split into equal-length segments. Each segment
overlaps the end of the previous one so lags work across boundaries, and running aggregates are
carried forward from one summary row per segment. Both paths produce the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridtide.functions.columns import ColumnOrName, column
from gridtide.operators.keys import (
    KeySkewSplit,
    join_lookup,
    keep_last,
    add_global_row_number,
    repartition_by_keys,
    split_hot_keys,
)
from gridtide.tuning import get_hot_key_threshold

_RANK = "_rank"
_SEGMENT = "_segment"
_IS_OWN = "_is_own"

# Segments are hash partitioned, so several per partition are needed to balance the load.
_SEGMENTS_PER_PARTITION = 8


@dataclass(frozen=True)
class Tally:
    """An aggregate that ignores nulls and can merge partial results from adjacent segments.

    Attributes:
        value: Expression to aggregate.
        aggregate: Aggregate function applied to ordered rows.
        merge: Combines the partial results for earlier and later rows.
        pick: For order-sensitive aggregates, the equivalent over unordered rows with a rank.
        of_results: Aggregate function for per-segment results, if different from ``aggregate``.
    """

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]
    pick: Callable[[Column, Column], Column] | None = None
    of_results: Callable[[ColumnOrName], Column] | None = None

    @classmethod
    def sum(cls, value: ColumnOrName) -> Tally:
        """Sum the values."""
        return cls(column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))

    @classmethod
    def count(cls, value: ColumnOrName | None = None) -> Tally:
        """Count the non-null values, or all rows if ``value`` is omitted."""
        count_col = F.lit(1) if value is None else value
        return replace(cls.sum(count_col), aggregate=F.count, of_results=F.sum)

    @classmethod
    def count_if(cls, condition: Column) -> Tally:
        """Count the rows that match a condition."""
        return cls.count(F.when(condition, 1))

    @classmethod
    def min(cls, value: ColumnOrName) -> Tally:
        """Take the minimum value."""
        return cls(column(value), F.min, F.least)

    @classmethod
    def max(cls, value: ColumnOrName) -> Tally:
        """Take the maximum value."""
        return cls(column(value), F.max, F.greatest)

    @classmethod
    def first(cls, value: ColumnOrName) -> Tally:
        """Take the first non-null value."""
        return cls(
            column(value), partial(F.first, ignorenulls=True), F.coalesce, F.min_by
        )

    @classmethod
    def last(cls, value: ColumnOrName) -> Tally:
        """Take the last non-null value."""
        last_non_null = partial(F.last, ignorenulls=True)
        return cls(
            column(value), last_non_null, lambda a, b: F.coalesce(b, a), F.max_by
        )

    def of_group(self, rank: Column) -> Column:
        """Return the equivalent ``groupBy`` aggregate expression, which requires no sort."""
        if self.pick is None:
            return self.aggregate(self.value)
        return self.pick(self.value, F.when(self.value.isNotNull(), rank))


@dataclass(frozen=True)
class OrderedSeries:
    """Rows partitioned for per-series windows. Create with ``of``; get the result with ``rows``."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _whole: DataFrame
    _segments: DataFrame | None = None
    _n_segments: int = 0
    n_input_rows: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        lookback: int = 0,
        keep_highest: str | None = None,
        longest: int | None = None,
    ) -> OrderedSeries:
        """Arrange rows, which are scanned more than once and so should be cheap to read.

        Args:
            rows: The rows of all series.
            keys: The columns that name a series, never null.
            order: The columns that order it, never null.
            lookback: How many rows back the expressions on ``window`` reach in total.
            keep_highest: If rows can share their place in the order, the column whose highest
                value decides which one stays.
            longest: A known bound on the rows of a series; a low one saves the count.
        """
        series = cls(tuple(keys), tuple(order), df)
        if longest is None or longest > get_hot_key_threshold(df.sparkSession):
            skew_split = split_hot_keys(df, keys)
            ordinary_df = repartition_by_keys(
                skew_split.ordinary, keys, skew_split.n_rows
            )
            series = replace(series, _whole=ordinary_df, n_input_rows=skew_split.n_rows)
            if skew_split.hot is not None:
                series = series._cut(skew_split, lookback, keep_highest)
        return series._without_repeats(keep_highest) if keep_highest else series

    @property
    def window(self) -> WindowSpec:
        """The per-series window spec, valid for lags and frames up to ``lookback`` rows back."""
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def with_columns(self, **columns: Column) -> OrderedSeries:
        """Add or replace columns, which may use ``window``."""
        segments = (
            None if self._segments is None else self._segments.withColumns(columns)
        )
        return replace(
            self, _whole=self._whole.withColumns(columns), _segments=segments
        )

    def running(self, **aggs: Tally) -> OrderedSeries:
        """Add running aggregates over the series, including the current row."""
        return self._tally(aggs, Window.currentRow)

    def preceding(self, **aggs: Tally) -> OrderedSeries:
        """Add running aggregates over the series, excluding the current row."""
        return self._tally(aggs, -1)

    def overall(self, **aggs: Tally) -> OrderedSeries:
        """Add aggregates over the whole series to each of its rows."""
        return self._tally(aggs, Window.unboundedFollowing)

    def rows(self) -> DataFrame:
        """Return a DataFrame with the columns added so far and segment overlap rows removed."""
        if self._segments is None:
            return self._whole
        hot_df = self._segments.where(_IS_OWN).drop(_RANK, _IS_OWN)
        return self._whole.unionByName(hot_df).drop(_SEGMENT)

    def apply_in_pandas(self, func: Callable, schema: str) -> DataFrame:
        """Apply a row-preserving function to each sorted series, with ``lookback`` context rows."""
        order = list(self.order)
        ordinary_df = self._whole.drop(_SEGMENT)

        def map_series(pdf):
            return func(pdf.sort_values(order, ignore_index=True))

        def map_segment(pdf):
            result = map_series(pdf.drop(columns=[_RANK, _SEGMENT, _IS_OWN]))
            return result.tail(pdf[_IS_OWN].sum())

        mapped = ordinary_df.groupBy(*self.keys).applyInPandas(map_series, schema)
        if self._segments is None:
            return mapped
        segments = self._segments.groupBy(*self._partition)
        return mapped.unionByName(segments.applyInPandas(map_segment, schema))

    @property
    def _partition(self) -> list[str]:
        return list(self.keys) if self._segments is None else [*self.keys, _SEGMENT]

    def _cut(
        self, skew_split: KeySkewSplit, lookback: int, keep_highest: str | None
    ) -> OrderedSeries:
        sort_cols = [*self.keys, *self.order]
        hot_df = (
            keep_last(skew_split.hot, sort_cols, [keep_highest])
            if keep_highest
            else skew_split.hot
        )
        ranked, n_hot_rows = add_global_row_number(hot_df, sort_cols, _RANK)
        segment_size = max(skew_split.limit // _SEGMENTS_PER_PARTITION, lookback, 1)
        own_segment, last_segment = (
            F.floor((F.col(_RANK) + offset) / segment_size) for offset in (0, lookback)
        )
        segments = ranked.withColumn(
            _SEGMENT, F.explode(F.sequence(own_segment, last_segment))
        )
        return replace(
            self,
            _whole=self._whole.withColumn(_SEGMENT, F.lit(0).cast("long")),
            _segments=segments.withColumn(_IS_OWN, F.col(_SEGMENT) == own_segment),
            _n_segments=n_hot_rows // segment_size + len(skew_split.hot_keys),
        )

    def _without_repeats(self, keep_highest: str) -> OrderedSeries:
        """Deduplicate unsegmented series, reusing the window's sort to avoid an extra shuffle."""
        sort_cols = dict.fromkeys([*self.order, keep_highest])
        order_key = (
            F.col(self.order[0]) if len(self.order) == 1 else F.struct(*self.order)
        )
        next_key = F.lead(order_key).over(
            Window.partitionBy(*self._partition).orderBy(*sort_cols)
        )
        flagged = self._whole.withColumn("_is_replaced", order_key.eqNullSafe(next_key))
        return replace(
            self, _whole=flagged.where(~F.col("_is_replaced")).drop("_is_replaced")
        )

    def _tally(self, aggs: dict[str, Tally], frame_end: int) -> OrderedSeries:
        frame = self.window.rowsBetween(Window.unboundedPreceding, frame_end)
        results = {
            name: agg.aggregate(agg.value).over(frame) for name, agg in aggs.items()
        }
        segments = (
            None if self._segments is None else self._tally_segments(aggs, frame_end)
        )
        return replace(
            self, _whole=self._whole.withColumns(results), _segments=segments
        )

    def _tally_segments(self, aggs: dict[str, Tally], frame_end: int) -> DataFrame:
        """Aggregate each segment, accumulate across segments, and merge the results per row."""
        is_overall = frame_end == Window.unboundedFollowing
        carry_cols = {name: f"_carried_{name}" for name in aggs}
        by_segment = Window.partitionBy(*self.keys).orderBy(_SEGMENT)
        carry_frame = by_segment.rowsBetween(
            Window.unboundedPreceding, frame_end if is_overall else -1
        )
        carry_exprs = {
            carry_cols[name]: (agg.of_results or agg.aggregate)(carry_cols[name]).over(
                carry_frame
            )
            for name, agg in aggs.items()
        }
        summaries = (
            self._segments.where(_IS_OWN)
            .groupBy(*self._partition)
            .agg(
                *(
                    agg.of_group(F.col(_RANK)).alias(carry_cols[name])
                    for name, agg in aggs.items()
                )
            )
            .withColumns(carry_exprs)
        )

        local_frame = self.window.rowsBetween(Window.unboundedPreceding, frame_end)
        results = {name: F.col(carry_cols[name]) for name in aggs}
        if not is_overall:
            for name, agg in aggs.items():
                local_result = agg.aggregate(F.when(F.col(_IS_OWN), agg.value)).over(
                    local_frame
                )
                results[name] = agg.merge(results[name], local_result)
        joined = join_lookup(
            self._segments, summaries, self._partition, "left", self._n_segments
        )
        return joined.withColumns(results).drop(*carry_cols.values())
