"""Skew-resistant joins and group aggregations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.functions.columns import ColumnOrName
from gridtide.sources.snapshots import materialize
from gridtide.tuning import broadcast_rows, get_shuffle_partitions

AggregateSpec = tuple[Callable[[ColumnOrName], Column], ColumnOrName]


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow, document-keyed join side if its row count allows.

    Otherwise hint a shuffle hash join, which avoids sorting the wide side.
    """
    return df.hint(
        "broadcast" if n_rows <= broadcast_rows(df.sparkSession) else "shuffle_hash"
    )


def exclude_doc_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id``, keeping all columns of ``docs``."""
    ids = materialize(excluded.select("doc_id"))
    join_condition = docs["doc_id"] == ids.rows["doc_id"]
    return docs.join(
        broadcast_if_small(ids.rows, ids.n_rows), join_condition, "left_anti"
    )


def hash_bucket(n_buckets: Column | int, *keys: ColumnOrName) -> Column:
    """Hash the keys to a bucket in ``[0, n_buckets)`` that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_buckets))


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate the row once for each bucket that ``hash_bucket`` can return."""
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_buckets).cast("long") - 1)
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add group-level aggregates to each row, such as ``size=(F.sum, F.lit(1))``.

    Unlike a window, this never shuffles a whole group into one partition. Rows are salted by
    ``salt_by`` and only one partial aggregate per salt is merged, so each aggregate must be able to
    merge its own results, as ``min``, ``max`` and ``sum`` do. The input is scanned twice.
    """
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_salt", hash_bucket(n_salts, salt_by))
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(key)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [key, "_salt"]).drop("_salt")
