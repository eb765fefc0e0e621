"""Tests that operators stay correct on skewed data and distribute hot keys across tasks."""

from itertools import accumulate
from random import Random

from pyspark.sql import functions as F

from gridtide.operators.keys import join_lookup, add_global_row_number, split_hot_keys
from gridtide.operators.per_series import transform_series
from gridtide.operators.series import OrderedSeries, Tally
from gridtide.sources.tables import create_small_df
from gridtide.tuning import BROADCAST_ROWS_SETTING, HOT_KEY_ROWS_SETTING
from tests.support import at, collect_sorted_rows, session_settings

VALUES = {
    "hot": [None] * 30 + [n * 7 % 11 for n in range(40)] + [None] * 30,
    "warm": list(range(25)),
    "cold": [3],
    "void": [None, None],
}


def shuffled_rows(spark):
    """Return ``VALUES`` as a randomly ordered DataFrame, with a stale duplicate of each row."""
    rows = [
        (key, position, version, value if version else -1)
        for key, values in VALUES.items()
        for position, value in enumerate(values)
        for version in (0, 1)
    ]
    Random(0).shuffle(rows)
    return create_small_df(
        spark, rows, "key string, place int, version int, value bigint"
    )


def test_lags_and_aggregates_span_segment_boundaries(spark, any_plan):
    series = OrderedSeries.of(
        shuffled_rows(spark), ["key"], ["place"], lookback=9, keep_highest="version"
    )
    result_df = (
        series.with_columns(lagged=F.lag("value", 9).over(series.window))
        .running(total=Tally.sum("value"), latest=Tally.last("value"))
        .preceding(highest=Tally.max("value"))
        .overall(earliest=Tally.first("value"), n=Tally.count())
        .rows()
    )
    expected = []
    for key, values in sorted(VALUES.items()):
        prefixes = list(
            accumulate(
                values, lambda acc, x: acc if x is None else [*acc, x], initial=[]
            )
        )
        for i, value in enumerate(values):
            preceding = prefixes[i]
            inclusive = prefixes[i + 1]
            running = (sum(inclusive), inclusive[-1]) if inclusive else (None, None)
            overall = next(iter(prefixes[-1]), None), len(values)
            lagged = values[i - 9] if i >= 9 else None
            preceding_max = max(preceding, default=None)
            expected.append(
                (key, i, 1, value, lagged, *running, preceding_max, *overall)
            )
    assert collect_sorted_rows(result_df) == expected


def test_hot_series_is_split_across_partitions(spark):
    key = F.when(F.col("id") < 6000, -1).otherwise(F.col("id") % 100)
    skewed_df = spark.range(9000).withColumn("key", key)
    settings = {
        HOT_KEY_ROWS_SETTING: 1000,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with session_settings(spark, settings):
        key_split = split_hot_keys(skewed_df, ["key"])
        assert (key_split.n_rows, len(key_split.hot_keys), key_split.hot.count()) == (
            9000,
            1,
            6000,
        )
        numbered_df = (
            OrderedSeries.of(skewed_df, ["key"], ["id"]).running(n=Tally.count()).rows()
        )
        partition_stats = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("n"))
            .collect()
        )
    assert max(max_row_number for _, _, max_row_number in partition_stats) == 6000
    assert max(n_rows for _, n_rows, _ in partition_stats) < 2500


def test_pandas_transform_receives_lookback_rows(spark, any_plan):
    lengths = {"hot": 60, "cold": 2}
    rows = [
        (unique_id, at(hour), float(hour))
        for unique_id, n in lengths.items()
        for hour in range(n)
    ]
    schema = "unique_id string, ds timestamp_ntz, y double"

    def rolling_sum(series_pdf):
        return series_pdf.assign(y=series_pdf["y"].rolling(3, min_periods=1).sum())

    result_df = transform_series(
        create_small_df(spark, rows[::-1], schema), rolling_sum, schema, 2
    )
    expected = [
        (unique_id, ds, y + max(y - 1, 0) + max(y - 2, 0)) for unique_id, ds, y in rows
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_lookup_join_does_not_drop_or_duplicate_rows(spark, any_plan):
    lookup_df = create_small_df(
        spark, [("hot", 1), ("absent", 2)], "key string, found int"
    )
    joined_df = join_lookup(shuffled_rows(spark), lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df.groupBy("found").count()) == [
        (None, 56),
        (1, 200),
    ]
    assert (
        join_lookup(shuffled_rows(spark), lookup_df, ["key"], "left_anti").count() == 56
    )


def test_large_lookup_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(9000).withColumn(
        "key", F.greatest(F.col("id") - 6000, F.lit(0))
    )
    lookup_df = spark.range(3000).select(F.col("id").cast("int").alias("key"))
    settings = {
        HOT_KEY_ROWS_SETTING: 1000,
        BROADCAST_ROWS_SETTING: 10,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, settings):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], n_rows=3000)
        partition_sizes = [
            n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 600


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(1000).select((F.col("id") * 337 % 1000).alias("value"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        ranked_df, n_rows = add_global_row_number(df, ["value"], "rank")
    assert (n_rows, collect_sorted_rows(ranked_df)) == (
        1000,
        [(n, n) for n in range(1000)],
    )
