"""Size-bounded sharding by extendible hashing, using only DataFrame operations.

A bucket holds the rows whose key hash starts with its prefix. A bucket over the byte limit splits
on the next bit without affecting other buckets. A key can therefore be located from its hash alone,
and shards that remain within the limit are stable as the corpus grows.

A bucket's id is its prefix with a leading 1 bit: 1 is the whole table, and ``n`` splits into ``2n``
and ``2n + 1``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.errors import ConfigError
from gridtide.llm.joins import hash_bucket
from gridtide.operators.keys import join_lookup
from gridtide.sources.locations import Location
from gridtide.sources.snapshots import materialize, write_snapshot

_HASH_BITS = 62

# Number of split levels resolved in one pass over the row sizes.
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class ShardDirectory:
    """The non-empty buckets and the settings used to build them.

    ``buckets`` has ``shard_id``, ``local_depth``, ``shard_rows`` and ``shard_bytes``.
    """

    buckets: DataFrame
    n_buckets: int
    max_bytes: int
    key: str

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the matching bucket's columns to each row. ``df`` must have the key column.

        Existing columns with the same names are replaced. The added columns are null for a new key
        whose bucket is empty.
        """
        depth = min(self.n_buckets.bit_length(), _HASH_BITS)
        packed_df = df.select(
            F.struct("*").alias("row"), _deepest_bucket_id(self.key).alias("path")
        )
        joined_df = join_lookup(
            packed_df.withColumn("slot", F.shiftright("path", _HASH_BITS - depth)),
            self._slots(depth),
            ["slot"],
            "left",
            n_rows=(1 << depth) + self.n_buckets,
        )
        matching_buckets = F.filter(
            "buckets",
            lambda b: _shift_right("path", _HASH_BITS - b["local_depth"])
            == b["shard_id"],
        )
        row = F.col("row")
        for name in self.buckets.columns:
            row = row.withField(name, F.col("bucket")[name])
        assigned_df = joined_df.select(
            "row", F.get(matching_buckets, 0).alias("bucket")
        )
        return assigned_df.select(row.alias("row")).select("row.*")

    def _slots(self, depth: int) -> DataFrame:
        """Build a lookup table from each ``depth``-bit prefix to its buckets.

        A shallower bucket spans several slots. Deeper buckets share a slot, so a single oversized
        row cannot force the directory to double repeatedly.
        """
        depth_diff = depth - F.col("local_depth")
        n_slots = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.greatest(depth_diff, F.lit(0))
        )
        first_slot = (
            _shift_right("shard_id", F.greatest(-depth_diff, F.lit(0))) * n_slots
        )
        exploded_df = self.buckets.select(
            F.explode(F.sequence(first_slot, first_slot + n_slots - 1)).alias("slot"),
            F.struct(*self.buckets.columns).alias("bucket"),
        )
        return exploded_df.groupBy("slot").agg(
            F.collect_list("bucket").alias("buckets")
        )


def build_shard_directory(
    df: DataFrame, max_bytes: int = 64 << 20, key: str = "doc_id", payload: str = "text"
) -> ShardDirectory:
    """Split buckets until each holds at most ``max_bytes`` of UTF-8 ``payload``.

    All rows count, including duplicates, and a null payload counts as zero bytes. Rows with the
    same key, including null, stay together; if one key or one long text exceeds the limit by
    itself, it gets its own bucket. Other columns are ignored. Empty input produces no buckets.
    """
    if max_bytes < 1:
        raise ConfigError("A shard must be allowed at least one byte")
    n_bytes = F.coalesce(F.octet_length(payload), F.lit(0)).alias("n_bytes")
    pending_df = materialize(
        df.select(_deepest_bucket_id(key).alias("path"), n_bytes)
    ).rows
    leaf_dfs, n_buckets = [], 0
    for min_depth in range(0, _HASH_BITS + 1, _BITS_PER_PASS):
        max_depth = min(min_depth + _BITS_PER_PASS - 1, _HASH_BITS)
        needs_next_pass = F.col("splits") & (F.col("local_depth") == max_depth)
        tree = materialize(
            _split_buckets(pending_df, min_depth, max_depth, max_bytes),
            n_leaves=F.count_if(~F.col("splits")),
            n_open=F.count_if(needs_next_pass),
        )
        leaf_dfs.append(tree.rows.filter(~F.col("splits")).drop("splits"))
        n_buckets += tree.figures["n_leaves"]
        if not tree.figures["n_open"]:
            break
        pending_df = join_lookup(
            pending_df.withColumn(
                "shard_id", F.shiftright("path", _HASH_BITS - max_depth)
            ),
            tree.rows.filter(needs_next_pass).select("shard_id"),
            ["shard_id"],
            n_rows=tree.figures["n_open"],
        ).drop("shard_id")
    return ShardDirectory(reduce(DataFrame.union, leaf_dfs), n_buckets, max_bytes, key)


def write_shards(df: DataFrame, directory: ShardDirectory, folder: str) -> DataFrame:
    """Write ``shards/shard_id=<id>`` and ``directory`` into a new folder; return the written rows.

    Each shard is one file, unless a single key exceeds the limit. That shard then overflows into
    additional files, written by different tasks.
    """
    output_dir = Location(df.sparkSession, str(folder))
    assigned_df = directory.assign(df)
    n_files = F.ceil(F.col("shard_bytes") / directory.max_bytes)
    salt = F.when(n_files > 1, hash_bucket(n_files, F.to_json(F.struct("*"))))
    salted_df = assigned_df.select(F.struct("*").alias("row"), salt.alias("overflow"))
    partitioned_df = salted_df.repartition("row.shard_id", "overflow").select("row.*")
    shards = write_snapshot(
        partitioned_df, output_dir / "shards", partition_by="shard_id"
    )
    write_snapshot(directory.buckets, output_dir / "directory")
    return shards.rows


def _deepest_bucket_id(key: str) -> Column:
    """Return the key's bucket id at the maximum depth."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).bitwiseOR(
        1 << _HASH_BITS
    )


def _shift_right(col_name: str, bits: Column) -> Column:
    return F.call_function("shiftright", F.col(col_name), bits)


def _split_buckets(
    sizes_df: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the reachable buckets from ``min_depth`` to ``max_depth``, flagging those that split.

    Rows are aggregated once at the deepest level, then rolled up to the shallower levels.
    """

    def bucket_aggs(
        n_rows: Column, bytes_col: str, min_col: str, max_col: str
    ) -> list[Column]:
        return [
            F.sum(n_rows).alias("shard_rows"),
            F.sum(bytes_col).alias("shard_bytes"),
            F.min(min_col).alias("low"),
            F.max(max_col).alias("high"),
        ]

    buckets_df = (
        sizes_df.groupBy(F.shiftright("path", _HASH_BITS - max_depth).alias("cell"))
        .agg(*bucket_aggs(F.lit(1), "n_bytes", "path", "path"))
        .withColumn(
            "local_depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        )
        .withColumn("shard_id", _shift_right("cell", max_depth - F.col("local_depth")))
        .groupBy("shard_id", "local_depth")
        .agg(*bucket_aggs(F.col("shard_rows"), "shard_bytes", "low", "high"))
    )

    def should_split(n_bytes: Column, min_hash: Column, max_hash: Column) -> Column:
        return (n_bytes > max_bytes) & (min_hash < max_hash)

    sibling_window = Window.partitionBy(F.shiftright("shard_id", 1))
    parent_stats = (
        agg.over(sibling_window)
        for agg in (F.sum("shard_bytes"), F.min("low"), F.max("high"))
    )
    flagged_df = buckets_df.withColumns(
        {
            "splits": should_split(F.col("shard_bytes"), F.col("low"), F.col("high")),
            "is_reached": (F.col("local_depth") == 0) | should_split(*parent_stats),
        }
    )
    return flagged_df.filter("is_reached").drop("low", "high", "is_reached")
