"""Summary statistics with exact quartiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.numbers import interpolate, is_finite
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.sources.snapshots import materialize
from gridtide.sources.tables import create_small_df

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and quartiles of each column's finite values.

    Spark's exact ``percentile`` collects all distinct values in one task. This instead computes
    cumulative value counts across tasks and selects the values at the quartile ranks.
    """
    frequencies = materialize(
        df.select(*(F.col(name).cast("double") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .filter(is_finite("value"))
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    value = F.col("value")
    n = F.col("n")
    n_values = F.col("n_values")
    cumulative_df = (
        OrderedSeries.of(
            frequencies.rows, ["column_name"], ["value"], longest=frequencies.n_rows
        )
        .running(n_through=Tally.sum(n))
        .overall(n_values=Tally.sum(n), total=Tally.sum(value * n))
        .rows()
    )
    mean = F.col("total") / n_values
    variance = F.try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    is_constant = (F.count("*") == 1) & (F.sum(n) > 1)
    stats_df = cumulative_df.groupBy("column_name").agg(
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean_value"),
        F.when(is_constant, 0.0).otherwise(F.sqrt(variance)).alias("std_value"),
        F.min(value).alias("min_value"),
        *(
            _exact_quantile(quantile).alias(name)
            for name, quantile in _QUARTILES.items()
        ),
        F.max(value).alias("max_value"),
    )
    names_df = create_small_df(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return names_df.join(stats_df, "column_name", "left").fillna(0, ["n_values"])


def _exact_quantile(quantile: float) -> Column:
    position = quantile * (F.col("n_values") - 1)
    lower, upper = (
        F.min(F.when(F.col("n_through") > index, F.col("value")))
        for index in (F.floor(position), F.ceil(position))
    )
    return interpolate(lower, upper, F.max(position - F.floor(position)))
