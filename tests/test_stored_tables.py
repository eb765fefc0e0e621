"""Tests that stored table writes are atomic and refresh jobs are idempotent."""

from types import SimpleNamespace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from gridtide.errors import ConcurrentWriteError, ConfigError, DataQualityError
from gridtide.plans.stored_forecasts import origin_metrics_records
from gridtide.sources.locations import CommitLog, Location, new_scratch_folder
from gridtide.sources.snapshots import FILE_FORMATS, write_snapshot
from gridtide.sources.stored import StoredTable
from gridtide.sources.tables import create_small_df
from tests.support import at, collect_sorted_rows, write_tables


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def pairs(spark, *rows):
    return create_small_df(spark, rows, "key string, value int")


def load(row_id, unique_id, hour, y):
    return row_id, unique_id, at(hour), y, 0, 5.0, 0.5, 1


def test_repeated_upserts_insert_and_update_rows(spark, folder, any_plan):
    table = StoredTable(folder, ["key"])
    expected = {str(n): -1 for n in range(30)}
    table.replace(pairs(spark, *expected.items()))
    for n in range(9):
        changes = {str(n * 5): n, "0 ": n}
        table.upsert(pairs(spark, *changes.items()))
        expected |= changes
    assert collect_sorted_rows(StoredTable.open(folder).read()) == sorted(
        expected.items()
    )
    assert (
        collect_sorted_rows(table.compact().rows)
        == collect_sorted_rows(table.read())
        == sorted(expected.items())
    )


def test_small_upserts_do_not_rewrite_large_parts(spark, folder):
    table = StoredTable(folder, ["id"])
    large_df = spark.range(400_000)
    large_folders = {table.upsert(large_df).folder.name for _ in range(2)}
    for n in range(9):
        table.upsert(spark.range(n, n + 1, 1, 1))
    active_folders = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert large_folders < active_folders
    assert len(active_folders) <= 8


def test_upsert_keeps_row_with_highest_precedence_value(spark, folder, any_plan):
    table = StoredTable(folder, ["key"], prefer=["value"])
    table.upsert(pairs(spark, ("a", 5), ("b", None)))
    table.upsert(pairs(spark, ("a", 3), ("b", 1)))
    assert collect_sorted_rows(table.read()) == [("a", 5), ("b", 1)]


def test_reads_are_isolated_from_failed_and_later_writes(spark, folder):
    table = StoredTable(folder, ["key"])
    table.replace(pairs(spark, ("a", 1)))
    original_df = table.read()
    failing_expr = F.when(F.col("key") == "c", F.raise_error("disk full")).otherwise(
        F.col("value")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            pairs(spark, ("b", 2), ("c", 3))
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]

    table.replace(pairs(spark, ("d", 4)))
    assert (collect_sorted_rows(original_df), collect_sorted_rows(table.read())) == (
        [("a", 1)],
        [("d", 4)],
    )


def test_upsert_rejects_schema_mismatch(spark, folder):
    table = StoredTable(folder, ["key"])
    table.replace(pairs(spark, ("a", 1)))
    with pytest.raises(DataQualityError, match="has the columns"):
        table.upsert(pairs(spark, ("a", 2)).withColumnRenamed("value", "other"))


def test_conflicting_commit_raises_concurrent_write_error(folder):
    commit_log = CommitLog(folder)
    for n in range(5):
        assert commit_log.length() == n
        commit_log.append({"n": n})
    with pytest.raises(ConcurrentWriteError):
        commit_log.append({"n": "late"}, after=4)
    assert [entry["n"] for entry in commit_log.entries()] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_snapshot_round_trip_is_lossless(spark, folder, file_format):
    texts = [None, "", " padded ", 'a,"b"\\', "two\nlines"]
    rows = [(n, text, at(146, 30, 1e-6), 0.1 + 0.2) for n, text in enumerate(texts)]
    df = create_small_df(spark, rows, "n int, text string, ds timestamp_ntz, y double")
    snapshot = write_snapshot(df, folder, file_format=file_format, top=F.max("n"))
    assert (collect_sorted_rows(snapshot.rows), snapshot.figures) == (
        rows,
        {"n_rows": 5, "top": 4},
    )


def test_cluster_scratch_folder_requires_shared_checkpoint_dir():
    spark_context = mock.Mock(master="yarn", getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert new_scratch_folder(cluster_session, "step").path.startswith(
        "hdfs:///shared/gridtide/step-"
    )
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "step")


def test_corrected_actual_replaces_origin_metrics_record(spark, tmp_path):
    forecast_rows = [(1, "a", at(1), at(), 1, 0.1)]
    for y in (5.0, 0.3):
        tables_dir = write_tables(
            spark,
            tmp_path,
            forecast_log=forecast_rows,
            load_history=[load(1, "a", 1, y)],
        )
        metrics_df = origin_metrics_records(spark, tables_dir, tmp_path)
        assert collect_sorted_rows(metrics_df) == [(at(), 1, 1, y - 0.1, y - 0.1)]
