"""Approximate distinct counts and quantiles using fixed-size, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtide.functions.times import day_of

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_K = 14

# Limits the relative rank error to 1/1000.
_QUANTILE_ACCURACY = 1000


def estimate_active_meters(readings: DataFrame, trailing_days: int = 7) -> DataFrame:
    """Count rows and estimate daily and trailing distinct meters for each date with readings.

    Readings are scanned once; the trailing estimate is a union of the daily HLL sketches.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("meter_id"), _HLL_LG_K)
    is_same_day = F.col("days_later") == 0
    return (
        readings.groupBy(day_of("tstp").alias("day"))
        .agg(F.count("*").alias("n_rows"), sketch.alias("meters"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("day", "days_later").alias("reading_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("meters"))).alias(
                "meters_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("meters")).alias("meters_week"),
        )
        .filter(F.col("n_rows").isNotNull())
    )


def approximate_quantiles(
    df: DataFrame,
    key_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    count_as: str,
) -> DataFrame:
    """Return the exact row count and an estimate of each named quantile, per key."""
    estimates = F.percentile_approx(
        value_col, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        df.groupBy(key_col)
        .agg(F.count("*").alias(count_as), estimates.alias("estimates"))
        .select(
            key_col,
            count_as,
            *(F.col("estimates")[i].alias(q) for i, q in enumerate(quantiles))
        )
    )
