"""Tests for extendible hashing against a reference that splits one bucket at a time."""

import pytest
from pyspark.sql import functions as F

from gridtide.llm.queries import document_shards
from gridtide.llm.sharding import build_shard_directory, write_shards
from gridtide.tuning import BROADCAST_ROWS_SETTING
from tests.llm.support import documents
from tests.support import collect_sorted_rows, session_settings


def split(rows, max_bytes, bucket=1, depth=0):
    """Recursively bucket (id, hash, bytes) rows, returning (id, bucket, depth, bucket bytes)."""
    total_bytes = sum(n_bytes for _, _, n_bytes in rows)
    if total_bytes <= max_bytes or len({key_hash for _, key_hash, _ in rows}) == 1:
        return [(doc_id, bucket, depth, total_bytes) for doc_id, _, _ in rows]
    children = [
        [row for row in rows if row[1] >> 63 - depth & 1 == bit] for bit in (0, 1)
    ]
    return [
        x
        for bit in (0, 1)
        for x in split(children[bit], max_bytes, 2 * bucket + bit, depth + 1)
    ]


@pytest.mark.parametrize(("limit", "broadcast_rows"), [(3000, 10**6), (20, -1)])
def test_only_oversized_buckets_split(spark, limit, broadcast_rows):
    rows = [(n, "é" * (n % 11)) for n in range(1500)]
    rows += [(-1, None), (-2, "x" * 500_000), (None, "no id"), *[(7, "again")] * 700]
    docs_df = documents(spark, rows)
    sizes_df = docs_df.select(
        "doc_id", F.xxhash64("doc_id"), F.expr("coalesce(octet_length(text), 0)")
    )
    with session_settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        assigned_df = build_shard_directory(docs_df, limit).assign(docs_df)
        actual = collect_sorted_rows(
            assigned_df, "doc_id", "shard_id", "local_depth", "shard_bytes"
        )
    assert sorted(actual, key=str) == sorted(split(sizes_df.collect(), limit), key=str)
    assert assigned_df.columns == [
        *docs_df.columns,
        "local_depth",
        "shard_rows",
        "shard_bytes",
    ]
    assert all(
        n_bytes <= limit or doc_id in (-2, 7) for doc_id, _, _, n_bytes in actual
    )


def test_hot_key_shard_is_written_to_multiple_files(spark, tmp_path):
    rows = [(n if n % 3 else -1, f"text {n:05}") for n in range(300)]
    docs_df = documents(spark, rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        written_df = write_shards(
            docs_df, build_shard_directory(docs_df, 300), tmp_path
        )
    assert collect_sorted_rows(written_df, "doc_id", "text", "row") == sorted(
        (*row, "mine") for row in rows
    )
    hot_shard_id = written_df.where("doc_id = -1").first()["shard_id"]
    for shard_dir in (tmp_path / "shards").glob("shard_id=*"):
        assert (len(list(shard_dir.glob("*.parquet"))) > 1) == (
            shard_dir.name == f"shard_id={hot_shard_id}"
        )


def test_empty_input(spark, tmp_path):
    docs_df = documents(spark, [])
    directory = build_shard_directory(docs_df)
    assert directory.n_buckets == 0
    assert write_shards(docs_df, directory, tmp_path).isEmpty()


def test_sample_corpus_is_sharded_without_data_loss(spark, data_dir, tmp_path):
    assignments = document_shards(
        spark, data_dir / "sf0.01", tmp_path, max_bytes=200_000
    ).toPandas()
    assert sorted(assignments["doc_id"]) == list(range(1000))
    shard_sizes = assignments.groupby("shard_id")["n_bytes"].sum()
    assert shard_sizes.max() <= 200_000
    directory_df = spark.read.parquet(str(tmp_path / "directory"))
    assert collect_sorted_rows(directory_df, "shard_id", "shard_bytes") == sorted(
        shard_sizes.items()
    )
