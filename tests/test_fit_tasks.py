"""Tests that large concurrent tree model fits share cores and still train on all their rows."""

from unittest import mock

import pytest
from pyspark import SparkContext

from gridtide import tuning
from tests.support import session_settings

FOUR_FOLD_STUMP_CONFIG = {
    "models": {
        "gbt": {"type": "gbt", "params_list": [{"n_estimators": 2, "num_leaves": 2}]}
    },
    "training": {"n_folds": 4},
    "meters": {"span_dates": 20, "whole_last_day": True},
}


@pytest.fixture(autouse=True)
def twelve_cores_of_a_hundred_rows(spark):
    with (
        session_settings(spark, {tuning.TASK_ROWS_SETTING: 100}),
        mock.patch.object(SparkContext, "defaultParallelism", 12),
    ):
        yield


@pytest.mark.parametrize(
    ("n_rows", "n_fits", "n_tasks"),
    [
        pytest.param(100, 6, 1, id="small"),
        pytest.param(260, 1, 12, id="alone"),
        pytest.param(260, 3, 8, id="three fits"),
        pytest.param(260, 7, 6, id="room for four"),
        pytest.param(700, 7, 12, id="room for one"),
        pytest.param(3000, 7, 36, id="larger than the room"),
    ],
)
def test_task_count_is_reduced_only_when_fits_can_run_concurrently(
    spark, n_rows, n_fits, n_tasks
):
    assert tuning.estimate_tasks_per_fit(spark, n_rows, n_fits) == n_tasks
