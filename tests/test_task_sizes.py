"""Tests that task count, not task size, scales with row count, without changing results."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from gridtide.operators.history import (
    SERIES_KEY,
    deduplicate_history,
    filter_valid_history,
)
from gridtide.plans.features import calendar_features, clock_lag_features, feature_frame
from gridtide.plans.inputs import read_history
from gridtide.sources.locations import Location
from gridtide.sources.stored import StoredTable
from gridtide.streaming import live_table
from gridtide.tuning import (
    BROADCAST_ROWS_SETTING,
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
)
from tests import brute_force as brute
from tests.support import (
    assert_same_rows,
    run_sql,
    session_settings,
    get_reference_sql,
    write_tables,
)

ROWS_PER_TASK = 500
SERIES = [brute.make_series(f"feeder {n}", level=5 + n / 2) for n in range(30)]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    history_rows = brute.with_serial_ids(
        [*brute.make_edge_case_history(), *(row for rows in SERIES for row in rows)]
    )
    return write_tables(
        spark, tmp_path_factory.mktemp("tables"), load_history=history_rows
    )


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {TASK_ROWS_SETTING: ROWS_PER_TASK}):
        yield


def spy_on_method(target, method_name):
    return mock.patch.object(
        target, method_name, autospec=True, side_effect=getattr(target, method_name)
    )


def assert_shuffled_first(df, capsys):
    df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    assert df.rdd.getNumPartitions() >= df.count() / ROWS_PER_TASK


@pytest.mark.parametrize(
    "query", [calendar_features, clock_lag_features, feature_frame]
)
def test_features_shuffle_once_and_scale_partitions_with_row_count(
    spark, tables, capsys, query
):
    features_df = query(spark, tables)
    expected = run_sql(get_reference_sql(query), tables)
    features_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert features_df.rdd.getNumPartitions() >= len(expected) / ROWS_PER_TASK
    assert_same_rows(features_df, expected)


def test_history_merge_avoids_map_side_aggregation(spark, tables, tmp_path, capsys):
    deduplicated_df = deduplicate_history(read_history(spark, tables))
    assert_shuffled_first(deduplicated_df, capsys)
    with session_settings(spark, {HOT_KEY_ROWS_SETTING: 200}):
        assert_same_rows(
            deduplicate_history(read_history(spark, tables)), deduplicated_df
        )

    target_table = StoredTable(Location(spark, str(tmp_path)), SERIES_KEY)
    is_changed = F.hour("ds") < 6
    expected_df = deduplicated_df.withColumn(
        "y", F.when(is_changed, -1.0).otherwise(F.col("y"))
    )
    target_table.create_if_absent(deduplicated_df)
    target_table.upsert(expected_df.filter(is_changed))
    with session_settings(spark, {BROADCAST_ROWS_SETTING: 10}):
        assert_shuffled_first(target_table.read(), capsys)
        assert_same_rows(target_table.read(), expected_df)


def test_batch_staging_avoids_map_side_aggregation(spark, tables, tmp_path, capsys):
    log = live_table.DayLog(Location(spark, str(tmp_path)), "ds", SERIES_KEY)
    history_df = read_history(spark, tables)
    with spy_on_method(live_table, "materialize") as materialize_spy:
        staged_batch = log.stage(filter_valid_history(history_df))
    assert_shuffled_first(materialize_spy.call_args.args[0], capsys)
    log.add(staged_batch)
    assert_same_rows(
        log.on_days_of(staged_batch).drop("id", "day"), deduplicate_history(history_df)
    )
