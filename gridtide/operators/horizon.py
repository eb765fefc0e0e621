"""Forecast horizon timestamps and their exogenous features."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import HOUR, shift_time, time_literal
from gridtide.operators.keys import join_lookup, add_global_row_number
from gridtide.sources.tables import require_columns


def with_future_steps(
    df: DataFrame, origin: Column, horizon: int, step: timedelta = HOUR
) -> DataFrame:
    """Explode each row over ``horizon_index`` 1 to ``horizon``, with the timestamp in ``ds``."""
    steps = df.withColumn(
        "horizon_index", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return steps.withColumn("ds", shift_time(origin, F.col("horizon_index"), step))


def filter_within_horizon(
    df: DataFrame, origin: datetime | None, duration: timedelta
) -> DataFrame:
    """Return the rows with ``ds`` in ``(origin, origin + duration]``."""
    start = time_literal(origin)
    return df.filter(
        (F.col("ds") > start) & (F.col("ds") <= shift_time(start, 1, duration))
    )


def get_exog_features(exog: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the given features per timestamp, keeping the row with the lowest ``id``, if any."""
    require_columns(exog, ["ds", *features], "The table of expected features")
    if "id" not in exog.columns or not features:
        return exog.select("ds", *features).dropDuplicates(["ds"])
    return exog.groupBy("ds").agg(
        *(F.min_by(name, "id").alias(name) for name in features)
    )


def cross_join_times(series: DataFrame, times: DataFrame) -> tuple[DataFrame, int]:
    """Cross join the series with a table keyed by ``ds``, also returning that table's row count.

    Each series is exploded over the table's row numbers and then joined on them. This preserves
    the parallelism of the series' partitions and only broadcasts after a size check.
    """
    numbered, n_times = add_global_row_number(times, ["ds"], "_time_no")
    row_numbers = F.sequence(F.lit(0).cast("long"), F.lit(max(n_times - 1, 0)))
    exploded = series.withColumn("_time_no", F.explode(row_numbers))
    return (
        join_lookup(exploded, numbered, ["_time_no"], n_rows=n_times).drop("_time_no"),
        n_times,
    )
