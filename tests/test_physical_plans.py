"""Tests for the physical plan properties that determine performance at scale."""

import pytest
from gridtide.plans.features import feature_frame
from gridtide.plans.history_quality import series_gap_report
from gridtide.plans.meter_coverage import impute_meter_grid
from gridtide.plans.meter_intake import (
    first_files_load,
    meter_day_lookup,
    meters_per_file,
)
from gridtide.plans.meter_load import (
    future_weather_grid,
    group_hourly_load,
    hourly_meter_load,
)
from gridtide.tuning import BROADCAST_ROWS_SETTING
from tests.support import session_settings


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            query(spark, str(data_dir / "sf0.001")).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (feature_frame, 1),
        (series_gap_report, 1),
        (hourly_meter_load, 2),
        (impute_meter_grid, 2),
    ],
)
def test_windows_and_aggregates_share_shuffles(plan_of, query, n_shuffles):
    plan = plan_of(query)
    assert (
        plan.count("Exchange") == plan.count("Exchange hashpartitioning") == n_shuffles
    )


def test_read_does_not_modify_session_config(spark, data_dir):
    feature_frame(spark, str(data_dir / "sf0.001"))
    assert not [key for key in spark.conf.getAll if key.startswith("spark.sql.files.")]


def test_grids_are_built_without_a_cross_join(plan_of):
    plan = plan_of(future_weather_grid)
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_lookup_above_row_threshold_is_not_broadcast(spark, plan_of):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert "BroadcastHashJoin" in plan_of(group_hourly_load)
        with session_settings(spark, {BROADCAST_ROWS_SETTING: 1}):
            assert "Broadcast" not in plan_of(group_hourly_load)
