"""Exact deduplication using Karp-Miller-Rosenberg block naming.

Texts are split into fixed-size blocks. The blocks are sorted, and each run of equal blocks gets an
integer label, its "name". Adjacent names are then paired and named in the same way until each text
is reduced to one name. Equality is checked on bytes, so hash collisions cannot merge two texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridtide.llm.batches import map_texts
from gridtide.llm.corpus import deduplicate_by_id
from gridtide.llm.joins import with_group_aggregates
from gridtide.operators.keys import join_lookup
from gridtide.sources.snapshots import materialize

WHITE_SPACE = b" \t\n\v\f\r"

# Bit layout of a name, from high to low: level, partition id, rank of the run in that partition.
_RANK_BITS, _PARTITION_BITS = 33, 24

# Block location: `position` is its index among the document's `width` blocks at the current level.
_PLACE = ("doc_id", "position", "width")


def find_exact_duplicates(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Group documents whose texts are identical after removing all ASCII whitespace.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (the digest of the
    text without whitespace) for each document. Each group keeps the document with the most code
    points in its original text, breaking ties by the lowest ``doc_id``.

    Null, empty and blank texts form one group. Long texts only add levels. Rows with a null id are
    dropped and the rest are deduplicated by id. Extra columns are ignored, and empty input produces
    no rows.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    length = F.coalesce(F.length("text"), F.lit(0)).alias("length")
    digests = map_texts(
        docs, _hash_texts, "text_sha256 string", keep=["doc_id", length]
    )
    identities = materialize(
        digests.join(assign_text_identities(docs, block_bytes), "doc_id")
    ).rows
    groups = with_group_aggregates(
        identities,
        "identity",
        "doc_id",
        best=(F.min, F.struct(-F.col("length"), "doc_id")),
        group_size=(F.sum, F.lit(1)),
    )
    return groups.select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id") == F.col("best.doc_id")).alias("kept"),
        "text_sha256",
    )


def assign_text_identities(docs: DataFrame, block_bytes: int = 4096) -> DataFrame:
    """Assign an ``identity`` that documents share if and only if their texts are equal.

    ``doc_id`` must be unique. Whitespace is ignored. Identities are only comparable within a single
    result.
    """
    split_docs = map_texts(
        docs, partial(_cut, size=block_bytes), "blocks array<binary>"
    )
    blocks = split_docs.select(
        "doc_id",
        F.size("blocks").alias("width"),
        F.posexplode("blocks").alias("position", "block"),
    )
    resolved = []
    while True:
        names, max_width = _name_blocks(blocks, level=len(resolved))
        resolved.append(
            names.filter("width = 1").select("doc_id", F.col("name").alias("identity"))
        )
        if max_width <= 1:
            return reduce(DataFrame.union, resolved)
        blocks = _pair_adjacent_names(names.filter("width > 1"))


def _hash_texts(texts: list[bytes]) -> Iterator[tuple[str]]:
    for text in texts:
        yield (sha256(text.translate(None, WHITE_SPACE)).hexdigest(),)


def _cut(texts: list[bytes], size: int) -> Iterator[tuple[list[bytes]]]:
    for text in texts:
        stripped = text.translate(None, WHITE_SPACE)
        yield (
            [
                stripped[start : start + size]
                for start in range(0, max(len(stripped), 1), size)
            ],
        )


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Build the next level's blocks by pairing adjacent names; an odd last name stays unpaired."""
    pair = (
        F.max(F.when(F.col("position") % 2 == parity, F.col("name")))
        for parity in (0, 1)
    )
    return names.groupBy("doc_id", F.shiftright("position", 1).alias("position")).agg(
        F.shiftright(F.max("width") + 1, 1).alias("width"),
        F.concat_ws(",", *pair).cast("binary").alias("block"),
    )


def _sort_key(block: str) -> Column:
    """Hash a block for use as the leading sort key, which keeps range partition bounds small."""
    return F.xxhash64(block)


def _name_blocks(blocks: DataFrame, level: int) -> tuple[DataFrame, int]:
    """Replace each block with its name, and return the result along with the maximum width.

    To avoid skew, the range partitioning key includes the block location, so copies of a frequent
    block can span partitions. Each partition assigns names independently and emits its boundary
    blocks; equal boundary blocks are then merged under their minimum name.
    """
    sorted_blocks = (
        blocks.select(*_PLACE, _sort_key("block").alias("key"), "block")
        .repartitionByRange("key", "doc_id", "position")
        .sortWithinPartitions("key", "block")
    )
    schema = sorted_blocks.withColumnRenamed("key", "name").schema.toNullable()
    named = materialize(
        sorted_blocks.mapInArrow(partial(_name_runs, level=level), schema),
        widest=F.max("width"),
        n_ends=F.count("block"),
    )
    name_map = named.rows.filter(F.col("block").isNotNull()).select(
        "name", F.min("name").over(Window.partitionBy("block")).alias("merged")
    )
    local_names = named.rows.filter(F.col("block").isNull()).drop("block")
    joined = join_lookup(
        local_names, name_map, ["name"], "left", n_rows=named.figures["n_ends"]
    )
    global_names = joined.select(*_PLACE, F.coalesce("merged", "name").alias("name"))
    return global_names, named.figures["widest"] or 0


def _name_runs(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    """Name the runs in a sorted partition, then emit a row per run with its first or last key."""
    last_name = (
        level << _PARTITION_BITS | TaskContext.get().partitionId()
    ) << _RANK_BITS
    columns, boundaries, last_block = [*_PLACE, "name", "block"], None, None
    for batch in batches:
        *location, keys, blocks = batch.columns
        differs = pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False)
        is_run_start = np.concatenate([[blocks[0].as_py() != last_block], differs])
        names = last_name + np.cumsum(is_run_start)
        last_block = blocks[-1].as_py()
        last_name = int(names[-1])
        yield pa.record_batch(
            [*location, names, pa.nulls(len(names), blocks.type)], columns
        )

        runs = pa.table({"key": keys, "name": names, "block": blocks}).filter(
            is_run_start
        )
        boundaries = (
            runs if boundaries is None else pa.concat_tables([boundaries, runs])
        )
        run_keys = boundaries["key"].to_numpy()
        boundaries = boundaries.filter(
            (run_keys == run_keys[0]) | (run_keys == run_keys[-1])
        )
    if boundaries is not None:
        nulls = [pa.nulls(len(boundaries), column.type) for column in location]
        yield from pa.table(
            [*nulls, boundaries["name"], boundaries["block"]], columns
        ).to_batches()
