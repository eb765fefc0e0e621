"""Tests that streaming results match batch results despite out-of-order data and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gridtide.sources.locations import Location
from gridtide.sources.tables import stream_table
from gridtide.streaming import forecasts, meters, series
from gridtide.streaming.live_table import DayLog
from tests.odd_tables import write_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    append_stream_file,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
    stop_at_commit,
    stored,
    table,
)

# Each entry is (stream, streaming source tables, last table a micro-batch commits to). Failing
# at that commit leaves the most completed work that the replayed batch must not duplicate.
STREAMS = [
    (meters.stream_hourly_meter_load, ["meter_readings"], "/readings/"),
    (meters.stream_total_load_with_weather, ["meter_readings"], "/readings/"),
    (meters.stream_meter_files, ["meter_files"], "/readings/"),
    (series.stream_gap_alerts, ["load_history"], "/quarantine/"),
    (series.stream_next_hour_forecast, ["load_history"], "/seen/"),
    (forecasts.stream_forecast_upsert, ["forecast_batches"], "/quarantine/"),
    (forecasts.stream_forecast_errors, ["forecast_log", "load_history"], "/accuracy/"),
]


@pytest.fixture(scope="module")
def odd_tables(data_dir, tmp_path_factory):
    return write_edge_case_tables(data_dir / "sf0.001", tmp_path_factory.mktemp("odd"))


def expect_stream_stop():
    return pytest.raises(StreamingQueryException, match="Stop")


@pytest.mark.parametrize(
    ("stream", "arriving", "last_table"),
    STREAMS,
    ids=[stream.__name__ for stream, *_ in STREAMS],
)
def test_stream_matches_batch_after_out_of_order_data_and_restart(
    spark, odd_tables, tmp_path, stream, arriving, last_table
):
    tables_dir = str(tmp_path / "tables")
    output_dir = str(tmp_path / "output")
    tables = {path.stem: pq.read_table(path) for path in odd_tables.iterdir()}
    for name in tables.keys() - set(arriving):
        append_stream_file(tables_dir, name, tables[name])

    for batch_index in range(3):
        for name in arriving:
            append_stream_file(
                tables_dir,
                name,
                tables[name].take(np.arange(batch_index, len(tables[name]), 3)),
            )
        if batch_index == 1:
            with stop_at_commit(1, last_table), expect_stream_stop():
                stream(spark, tables_dir, output_dir)
        else:
            assert_same_rows(
                stream(spark, tables_dir, output_dir),
                run_sql(get_reference_sql(stream), tables_dir),
            )


def test_replayed_batch_does_not_duplicate_quarantined_rows(spark, tmp_path):
    rows = [("m", at(), "1", "f"), ("m", at(1), "Null", "f")]
    append_stream_file(
        tmp_path, "meter_readings", table(spark, "meter_readings", rows).toArrow()
    )
    with stop_at_commit(1, "/hourly/"), expect_stream_stop():
        meters.stream_hourly_meter_load(spark, str(tmp_path), tmp_path)

    load_df = meters.stream_hourly_meter_load(spark, str(tmp_path), tmp_path)
    assert collect_sorted_rows(load_df) == [("m", at(), 1.0, 1)]
    quarantined_df = stored(spark, tmp_path / "streams/hourly_meter_load/quarantine")
    assert collect_sorted_rows(quarantined_df, "tstp", "reason") == [
        (at(1), "null_energy")
    ]


def test_batch_does_not_read_or_rewrite_unaffected_day_partitions(spark, tmp_path):
    load_table = meters.HourlyMeterLoad(Location(spark, str(tmp_path)))
    for day in range(1, 13):
        rows = [("m", at(24 * day), "1", "f"), ("m", at(0, day), "1", "f")]
        load_table.apply(table(spark, "meter_readings", rows), day)
        # Deliberately corrupt the file so that any batch that reads it fails.
        [file] = (tmp_path / f"readings/day={at(24 * day).date()}").glob("*.parquet")
        file.write_text("damaged")
    file_sizes = [file.stat().st_size for file in tmp_path.glob("readings/*/*.parquet")]
    assert (len(file_sizes), file_sizes.count(len("damaged"))) == (24, 12)
    expected = [(at(24 * day), 1.0 if day else 12.0) for day in range(13)]
    assert collect_sorted_rows(load_table.read(), "ds", "kwh") == expected


def test_skewed_day_partition_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [(n, "a", at(24 * max(n - 90, 0)), 1.0, 0, 0.0, 0.0, 1) for n in range(100)]
    log = DayLog(Location(spark, str(tmp_path)), "ds")
    staged_batch = log.stage(table(spark, "load_history", rows))
    log.add(staged_batch)
    assert len(list(tmp_path.glob(f"day={at().date()}/*.parquet"))) > 4
    assert collect_sorted_rows(log.on_days_of(staged_batch)) == collect_sorted_rows(
        staged_batch.rows
    )


def test_accuracy_recovers_when_extreme_actual_is_corrected(spark, tmp_path):
    def apply_batch_and_collect(batch_id, batch_forecasts, *actuals):
        rows = [(batch_id, "a", at(hour), y, 0, 0.0, 0.0, 1) for hour, y in actuals]
        source_dfs = table(spark, "forecast_log", batch_forecasts), table(
            spark, "load_history", rows
        )
        accuracy_table.apply(accuracy_table.source(*source_dfs), batch_id)
        return collect_sorted_rows(accuracy_table.read())

    accuracy_table = forecasts.SeriesAccuracy(Location(spark, str(tmp_path)))
    forecast_rows = [(hour, "a", at(hour), at(), hour, 10.0) for hour in (1, 25)]
    assert (
        apply_batch_and_collect(0, forecast_rows, (1, 11.0), (25, 3.4e38))[0][3]
        == 1.7e38
    )
    assert apply_batch_and_collect(1, [], (25, 3.0)) == [("a", 2, 5.0, 4.0)]


def test_late_rows_split_and_close_gaps_in_running_stream(spark, tmp_path):
    def ingest_and_collect_gaps(*hours):
        rows = [(hour, "a", at(hour), 1.0, 0, 0.0, 0.0, 1) for hour in hours]
        batch_df = table(spark, "load_history", rows).coalesce(1)
        batch_df.write.mode("append").parquet(str(tmp_path / "load_history.parquet"))
        query.processAllAvailable()
        return collect_sorted_rows(
            gaps_table.read(), "gap_start", "gap_end", "too_long"
        )

    (tmp_path / "load_history.parquet").mkdir()
    gaps_table = series.OpenGaps(Location(spark, str(tmp_path / "gaps")))
    query = gaps_table.follow(
        stream_table(spark, str(tmp_path), "load_history"), "100 milliseconds"
    )
    try:
        assert ingest_and_collect_gaps(0, 26) == [(at(0), at(26), True)]
        assert ingest_and_collect_gaps(2) == [
            (at(0), at(2), False),
            (at(2), at(26), False),
        ]
        assert ingest_and_collect_gaps(1, 2) == [(at(2), at(26), False)]
    finally:
        query.stop()
