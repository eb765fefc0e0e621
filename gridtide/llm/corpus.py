"""Corpus table I/O, deduplication by id, holdout splits and training samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.sources.locations import Location
from gridtide.sources.snapshots import write_buckets
from gridtide.sources.tables import locate_table
from gridtide.tuning import get_shuffle_partitions

_HASH_STEPS = 1 << 52


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` using its stored schema."""
    return spark.read.parquet(locate_table(spark, tables_dir, name).path)


def store_by_id(docs: DataFrame, folder: Location) -> DataFrame:
    """Write documents with unique ids to a new Parquet folder, bucketed by id, and read them back.

    Bucketing avoids shuffling the text in later joins and counts on ``doc_id``, and when writing a
    filtered subset.
    """
    return write_buckets(
        docs, folder, "doc_id", get_shuffle_partitions(docs.sparkSession)
    )


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per ``key``, so that results can reference rows by id.

    Rows with a null id are dropped. Among duplicates, the row with the greatest ``order_by`` value
    is kept. If the ids are already unique, this costs one scan of the id column.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    packed_df = valid_df.select(key, order_by, F.struct("*").alias("row"))
    max_row = F.max_by("row", F.struct(order_by, F.to_json("row")))
    return packed_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def is_held_out(key: str = "doc_id") -> Column:
    """Flag rows in the fixed 20% holdout set excluded from training; false for a null id."""
    return (F.crc32(F.col(key).cast("string")) % 5).eqNullSafe(0)


def lottery(key: str) -> Column:
    """Hash ``key`` to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(key, F.lit("lottery")), F.lit(_HASH_STEPS)) / _HASH_STEPS


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Return a reproducible random sample of at most ``size`` rows for model fitting."""
    n_rows = df.count()
    if n_rows <= size:
        return df
    # Prefiltering keeps the final merge small, regardless of the number of partitions.
    candidates = df.filter(lottery(key) < (1.2 * size + 50) / n_rows)
    return candidates.orderBy(lottery(key), *df.columns).limit(size)
