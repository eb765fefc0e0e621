"""Tests that recurring jobs clean up only their own intermediate results."""

import pytest
from gridtide.sources.locations import Location, new_scratch_folder, transient_steps
from gridtide.sources.snapshots import materialize, write_snapshot
from gridtide.streaming.meters import stream_hourly_meter_load
from gridtide.threads import run_concurrently
from tests.support import at, append_stream_file, collect_sorted_rows, table


def step_folders(spark):
    scratch_root = new_scratch_folder(spark, "probe").path.rpartition("/")[0]
    return {
        name
        for name in Location(spark, scratch_root).names()
        if name.startswith("step-")
    }


def test_transient_steps_deletes_only_intermediates_created_in_scope(spark):
    def materialize_step():
        return materialize(spark.range(1))

    existing_snapshot = materialize_step()
    with transient_steps():
        outer_snapshots = [
            materialize_step(),
            *run_concurrently(spark, materialize_step, materialize_step),
        ]
        with transient_steps():
            inner_snapshot = materialize_step()
        assert not inner_snapshot.folder.exists()
        result = write_snapshot(
            outer_snapshots[0].rows.union(outer_snapshots[2].rows),
            new_scratch_folder(spark, "result"),
        )
    assert not any(snapshot.folder.exists() for snapshot in outer_snapshots)
    assert collect_sorted_rows(existing_snapshot.rows.union(result.rows)) == [(0,)] * 3


def test_stream_cleans_up_intermediate_results(spark, tmp_path):
    readings_df = table(spark, "meter_readings", [("m", at(), "1", "f")])
    append_stream_file(tmp_path, "meter_readings", readings_df.toArrow())
    folders_before = step_folders(spark)
    load_df = stream_hourly_meter_load(spark, str(tmp_path))
    assert step_folders(spark) == folders_before
    assert collect_sorted_rows(load_df) == [("m", at(), 1.0, 1)]
