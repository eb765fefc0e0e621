"""Skew-aware deduplication, lookup joins and global row numbering."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gridtide.sources.snapshots import materialize
from gridtide.tuning import (
    broadcast_rows,
    get_hot_key_threshold,
    get_shuffle_partitions,
    estimate_task_count,
)

# monotonically_increasing_id() is the partition ID followed by this many bits of row number.
_ROW_NUMBER_BITS = 33


@dataclass(frozen=True)
class KeySkewSplit:
    """Rows split by whether their key is hot, meaning it exceeds the per-task row threshold."""

    ordinary: DataFrame
    hot: DataFrame | None
    hot_keys: list[int]
    n_rows: int
    limit: int


def split_hot_keys(df: DataFrame, keys: Sequence[str]) -> KeySkewSplit:
    """Count the rows per key, shuffling only the counts, and split out the rows with hot keys.

    Each hot key exceeds one partition's share of rows, so there are fewer hot keys than partitions.
    Keys are counted by hash; at worst, a collision misclassifies an ordinary key as hot.
    """
    spark = df.sparkSession
    hash_col = F.xxhash64(*keys)
    observation = Observation()
    top_key_counts = (
        df.groupBy(hash_col)
        .count()
        .observe(observation, F.sum("count").alias("n_rows"))
        .orderBy(F.desc("count"))
        .take(get_shuffle_partitions(spark))
    )
    n_rows = observation.get["n_rows"] if top_key_counts else 0
    threshold = get_hot_key_threshold(spark, n_rows)
    hot_keys = [key_hash for key_hash, count in top_key_counts if count > threshold]
    if not hot_keys:
        return KeySkewSplit(df, None, [], n_rows, threshold)
    is_hot = hash_col.isin(hot_keys)
    return KeySkewSplit(
        df.filter(~is_hot), df.filter(is_hot), hot_keys, n_rows, threshold
    )


def repartition_by_keys(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by key, sizing the partition count from ``n_rows``. Assumes no hot keys."""
    n_tasks = estimate_task_count(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks > 1 else df.repartition(*keys)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``, using partial aggregation to reduce the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    if not value_cols:
        return df.distinct()
    # Don't wrap a single column in a struct, which would turn the hash aggregate into a sort.
    sort_key = F.col(order[0]) if len(order) == 1 else F.struct(*order)
    deduped = df.groupBy(*keys).agg(
        *(F.max_by(name, sort_key).alias(name) for name in value_cols)
    )
    return deduped.select(df.columns)


def keep_last_by_series(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Apply ``keep_last`` to input that is cheap to scan twice and whose first key is a series ID.

    With few duplicates, partial aggregation holds entire input splits in memory and only widens
    the rows. Only hot series, which may be all duplicates, are aggregated before the shuffle.
    """
    skew_split = split_hot_keys(df, keys[:1])
    deduped = keep_last(
        repartition_by_keys(skew_split.ordinary, keys[:1], skew_split.n_rows),
        keys,
        order,
    )
    return (
        deduped
        if skew_split.hot is None
        else deduped.unionByName(keep_last(skew_split.hot, keys, order))
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    n_rows: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup table with one row per key, handling skewed join keys.

    The lookup is broadcast if it is small enough. ``n_rows`` is an upper bound on its row count;
    if omitted, the lookup is materialized and counted. If it is too large to broadcast, the input
    rows are counted by key and only the hot keys are salted, each across all shuffle partitions.
    """
    if n_rows is None:
        materialized = materialize(lookup)
        lookup = materialized.rows
        n_rows = materialized.n_rows
    if n_rows <= broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup), list(keys), how)
    hot_keys = split_hot_keys(df, keys).hot_keys
    if not hot_keys:
        return df.join(lookup, list(keys), how)

    cast_keys = (F.col(key).cast(df.schema[key].dataType) for key in keys)
    is_hot = F.xxhash64(*cast_keys).isin(hot_keys)
    n_salts = F.when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salts must be stable across task retries; a recomputed float sum can differ in its last bit.
    stable_cols = [
        name for name, dtype in df.dtypes if not re.search("double|float|map<", dtype)
    ]
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*stable_cols), n_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def add_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> tuple[DataFrame, int]:
    """Add a zero-based global row number in the given order, also returning the row count.

    Range partitions are numbered in parallel, and only their sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_NUMBER_BITS).cast("int")
    sizes = dict(numbered.rows.groupBy(partition_id).count().collect())
    offsets = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))])
    row_number = F.get(F.lit(offsets), partition_id) + F.col(output_col) % (
        1 << _ROW_NUMBER_BITS
    )
    return numbered.rows.withColumn(output_col, row_number), numbered.n_rows
